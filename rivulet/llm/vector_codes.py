"""Compresses vectors to one code byte for each of their parts.

Vectors of whole numbers are cut into parts, and every part position has a
codebook of up to 256 entries.  The codebooks are trained on all vectors:
equal parts are counted first, and the distinct ones are stored in
lexicographic order.  In that order they are the leaves of a trie whose levels
are the dimensions.  Going down it, the squared distances to all entries add up
dimension by dimension, and parts that begin alike share the sums of their
common beginning.  At a leaf, the least distance names the entry, and the part
adds to that entry's sum as often as it occurs.

All distances and means are whole numbers, so the result depends neither on
how the rows are spread nor on their order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.storage import saved, small_keys

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024

# Scaled components beyond this (in size) count as this, so that sums of squares stay exact.
LARGEST = 1 << 26

# Neighbouring leaves that go down the trie together.
LEAVES = 512

Books = dict[tuple[int, int], np.ndarray]


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of ``book`` (ties: the lowest) for each of the sorted ``parts``, and the squared distance."""
    codes, errors = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    for at in range(0, len(parts), LEAVES):
        run = parts[at : at + LEAVES]
        # Row k of ``reached`` holds the distances for the k-th distinct beginning; ``own`` tells each leaf's.
        reached, own = np.zeros((1, len(book)), np.int64), np.zeros(len(run), np.int64)
        opens = np.zeros(len(run), bool)
        opens[0] = True
        for values, entries in zip(run.T, book.T, strict=True):
            opens[1:] |= values[1:] != values[:-1]
            heads = np.flatnonzero(opens)
            reached = reached[own[heads]] + (values[heads, None] - entries) ** 2
            own = np.cumsum(opens) - 1
        codes[at : at + LEAVES] = reached.argmin(1)[own]
        errors[at : at + LEAVES] = reached.min(1)[own]
    return codes, errors


def _cut(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, PARTS, axis=1)


def _first_books(vectors: DataFrame) -> Books:
    """For each vector length and part position, that part of the vectors with the smallest ids."""
    first = vectors.withColumn("at", F.row_number().over(Window.partitionBy("size").orderBy("id", "v"))).where(F.col("at") <= ENTRIES)
    rows = first.orderBy("size", "at").select("size", "v").toArrow().to_pandas()
    cut = lambda own: _cut(np.array(own["v"].tolist(), np.int64).reshape(len(own), -1))
    return {(int(size), part): values for size, own in rows.groupby("size") for part, values in enumerate(cut(own))}


def _trained(parts: DataFrame, books: Books) -> Books:
    """The codebooks after one round: every entry becomes the mean, rounded down, of the parts nearest to it."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {key: np.zeros((len(book), book.shape[1] + 1), np.int64) for key, book in books.items()}
        for batch in batches:
            for key, own in batch.groupby(["size", "part"]):
                values = np.array(own["v"].tolist(), np.int64).reshape(len(own), -1)
                codes, _ = nearest_entries(values, books[key])
                np.add.at(sums[key], codes, np.column_stack([values, np.ones(len(own), np.int64)]) * own["n"].to_numpy()[:, None])
        used = [(*key, k, total.tolist()) for key, own in sums.items() for k, total in enumerate(own) if total[-1]]
        yield pd.DataFrame(used, columns=["size", "part", "entry", "total"])

    found = parts.mapInPandas(gather, "size int, part int, entry int, total array<long>").select("size", "part", "entry", F.posexplode("total").alias("at", "x"))
    sums = {key: np.zeros((len(book), book.shape[1] + 1), np.int64) for key, book in books.items()}
    for size, part, entry, at, x in found.groupBy("size", "part", "entry", "at").agg(F.sum("x").alias("x")).collect():
        sums[size, part][entry, at] = x
    return {key: np.where(own[:, -1:] > 0, own[:, :-1] // np.maximum(own[:, -1:], 1), books[key]) for key, own in sums.items()}


def vector_codes(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """The code of every vector, and how far it is from what the code stands for.

    Components are scaled by 1024 and rounded down.  Returns the id, ``code``
    (two hexadecimal digits for each of four parts), ``error`` (squared
    distance), ``label_error`` (the errors of all vectors with that label, null
    being one; null if beyond 64 bits) and ``codebooks_sha256``, a digest of the final codebooks.

    Vectors that are null or hold null or non-finite components are dropped.
    Vectors of another length have codebooks of their own.  Parts are as equal
    as the length allows.  Repeated rows each count.  Other columns are ignored.
    """
    x = F.col(embedding).cast("array<double>")
    sound = x.isNotNull() & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(x, lambda c: F.floor(F.greatest(F.least(c * SCALE, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int"))
    rows = saved(vectors.where(sound).select(F.col(vec_id).alias("id"), F.col(label).alias("label"), whole.alias("v"), F.size(x).alias("size")), "vectors")

    ends = lambda k: F.floor(F.col("size") / PARTS).cast("int") * k + F.least(F.col("size") % PARTS, F.lit(k))
    cut = [F.struct(F.lit(k).alias("part"), F.slice("v", ends(k) + 1, ends(k + 1) - ends(k)).alias("v")) for k in range(PARTS)]
    parts = rows.select("size", F.inline(F.array(*cut))).groupBy("size", "part", "v").agg(F.count("*").alias("n"))
    parts = saved(parts.repartitionByRange("size", "part", "v").sortWithinPartitions("size", "part", "v"), "parts")
    books = _first_books(rows)
    for _ in range(ROUNDS):
        books = _trained(parts, books)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, own in batch.groupby("size"):
                codes, errors = np.zeros((len(own), PARTS), np.uint8), np.zeros(len(own), np.int64)
                for part, values in enumerate(_cut(np.array(own["v"].tolist(), np.int64).reshape(len(own), -1))):
                    order = np.lexsort(values.T[::-1]) if values.shape[1] else np.arange(len(own))
                    codes[order, part], distance = nearest_entries(values[order], books[size, part])
                    errors[order] += distance
                yield pd.DataFrame({"id": own["id"], "label": own["label"], "code": [c.tobytes().hex() for c in codes], "error": errors})

    kinds = {c: rows.schema[c].dataType.simpleString() for c in ("id", "label")}
    coded = saved(rows.mapInPandas(encode, f"id {kinds['id']}, label {kinds['label']}, code string, error long"), "codes")
    labels = saved(coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error")), "label_errors")
    listed = ",".join(str(c) for key in sorted(books) for entry in books[key] for c in entry)
    result = coded.join(small_keys(labels), F.col("label").eqNullSafe(F.col("of")), "left")
    return result.select(F.col("id").alias(vec_id), "code", "error", "label_error", F.lit(hashlib.sha256(listed.encode()).hexdigest()).alias("codebooks_sha256"))
