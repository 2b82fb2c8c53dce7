"""The operators of this package applied to recorded tables.

Each function takes the Spark session and the folder that holds the tables as
``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.exact_dedup import exact_duplicates
from rivulet.llm.jaccard import near_duplicate_classes
from rivulet.llm.licences import licence_notices
from rivulet.llm.packing import pack_documents
from rivulet.llm.personal_data import KINDS, personal_data
from rivulet.llm.pieces import encode_pieces
from rivulet.llm.sharding import shard_documents
from rivulet.llm.toxicity import toxicity_model, toxicity_scores
from rivulet.llm.url_rules import ALLOW, BLOCK, url_verdicts
from rivulet.llm.vector_codes import vector_codes
from rivulet.llm.vectors import near_duplicate_vectors
from rivulet.llm.warc import archived_records, read_warc, write_warc
from rivulet.session import fresh_dir
from rivulet.sources.tables import read_table

SHARDS = 40
SHINGLE_WORDS = 4
LINK_PERCENT = 85

# Host, path and verdict of each rule on the web pages.
URL_RULES = [("net", "/", BLOCK), ("example.net", "/en/", ALLOW), ("example.com", "/de/", BLOCK), ("org", "/fr/", ALLOW)]


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents exact de-duplication keeps, white space aside."""
    return exact_duplicates(read_table(spark, base_dir, "documents"))


def jaccard_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate classes of documents that share 85 per cent of their 4-word shingles."""
    return near_duplicate_classes(read_table(spark, base_dir, "documents"), words=SHINGLE_WORDS, percent=LINK_PERCENT)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard and position there, along a Hilbert curve through language, source and size."""
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(content) + 16).cast("long").alias("size"), F.crc32(content).alias("text_crc32")
    )
    placed = shard_documents(docs, SHARDS, ["lang", "source", "size"], ["text_crc32", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def warc_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to WARC archives and report each record as it reads back."""
    path = fresh_dir(spark, "warc")
    write_warc(read_table(spark, base_dir, "pages"), path, "page_id", "url", "html")
    return archived_records(read_warc(spark, path)).select(
        F.col("record").cast("long").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), F.col("refers_to").cast("long")
    )


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: one in five, by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labelled ones that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    model = toxicity_model(docs, read_table(spark, base_dir, "labels").where(~held_out()))
    scores = toxicity_scores(docs, model)
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def vector_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate classes of embeddings with equal labels and a cosine of at least 0.98."""
    return near_duplicate_vectors(read_table(spark, base_dir, "embeddings"))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licence_notices(read_table(spark, base_dir, "documents"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document: strict finds by kind and a digest of them, and all spans."""
    found = personal_data(read_table(spark, base_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = map(number, KINDS[:4])
    return found.select("doc_id", *counts, F.sha2(listed("strict"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return encode_pieces(read_table(spark, base_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each web page's address is blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_verdicts(read_table(spark, base_dir, "pages"), rules)


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, with their errors."""
    return vector_codes(read_table(spark, base_dir, "embeddings"))
