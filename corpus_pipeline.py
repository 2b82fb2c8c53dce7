"""Prepare a training corpus: from raw documents to packed token sequences.

Each stage takes the documents that the one before it kept, and all but the
last return the same columns.  ``run`` stores every stage's result below the
shared checkpoint folder, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.exact_dedup import drop_exact_duplicates
from rivulet.llm.jaccard import near_duplicate_classes
from rivulet.llm.jobs import held_out, tokenizer_file
from rivulet.llm.packing import pack_documents
from rivulet.llm.personal_data import redact_documents
from rivulet.llm.storage import saved, small_keys
from rivulet.llm.toxicity import toxicity_model, toxicity_scores
from rivulet.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` except for those whose id is in ``dropped``."""
    return docs.join(small_keys(saved(dropped.select("doc_id"), "dropped")), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity_model(docs, read_table(spark, base_dir, "labels").where(~held_out()))
    return _without(docs, toxicity_scores(docs, model).where("score >= 0.5"))


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one of the documents that are equal but for white space."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each class that shares four fifths of its 5-word shingles."""
    return _without(docs, near_duplicate_classes(docs).where("doc_id != component_id"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redact_documents(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every document with their place in sequences of equal length."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("personal data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name.replace(" ", "_"))
    return docs
