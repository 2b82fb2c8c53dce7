"""Exact de-duplication in two passes over a Bloom filter.

Texts are equal when they agree after all spaces, tabs and line breaks are
removed.  The first pass sends four bytes a text to build a filter of hashes
that may occur more than once.  The second pass tests every row against it:
only possible repeats are shuffled, all other rows pass straight through.

The filter has a fixed largest size, so it can always be broadcast.  Past
that size it lets more single rows into the shuffle; the result is the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.hashing import mix
from rivulet.llm.storage import saved

WHITE_SPACE = " \t\n\x0b\x0c\r"

# Bits of one filter segment, filter bits aimed at per row, bits tested per row, most segments (64 MiB).
SEGMENT_BITS = 1 << 23
BITS_PER_ROW = 16
PROBES = 4
MAX_SEGMENTS = 64


def normalised(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _cells(keys: np.ndarray) -> Iterator[np.ndarray]:
    """The cells of a segment that each 32-bit key occupies, one array per probe."""
    for k in range(PROBES):
        yield mix(keys.astype(np.uint64) + np.uint64((k + 1) << 32)) % np.uint64(SEGMENT_BITS)


def _split(hashes: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    mixed = mix(hashes.view(np.uint64))
    return (mixed >> np.uint64(32)) % np.uint64(segments), (mixed & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def repeat_test(hashes: DataFrame, rows: int) -> Callable[[Column], Column]:
    """A test for 64-bit hashes that may occur more than once in the only column of ``hashes``.

    It is true for every hash that does, and for few others.
    """
    segments = min(MAX_SEGMENTS, rows * BITS_PER_ROW // SEGMENT_BITS + 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, times = np.unique(batch.column(0).to_numpy(zero_copy_only=False), return_counts=True)
            segment, key = _split(np.repeat(values, np.minimum(times, 2)), segments)
            found = np.unique(segment)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.astype(np.int32)), pa.array([key[segment == s].tobytes() for s in found], pa.binary())], ["segment", "keys"]
            )

    def merge(group: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once, twice = {}, {}
        for part in group:
            for segment, packed in zip(part["segment"], part["keys"], strict=True):
                seen = once.setdefault(segment, np.zeros(SEGMENT_BITS, bool))
                again = twice.setdefault(segment, np.zeros(SEGMENT_BITS, bool))
                keys, times = np.unique(np.frombuffer(packed, np.uint32), return_counts=True)
                for cells in _cells(keys):
                    again[cells[seen[cells] | (times > 1)]] = True
                for cells in _cells(keys):
                    seen[cells] = True
        for segment, bits in twice.items():
            yield pd.DataFrame({"segment": [segment], "bits": [np.packbits(bits).tobytes()]})

    packed = hashes.mapInArrow(pack, "segment int, keys binary")
    merged = packed.repartition(segments, "segment").mapInPandas(merge, "segment int, bits binary")
    planes = [b""] * segments
    for row in merged.toLocalIterator():
        planes[row["segment"]] = bytes(row["bits"])
    filters = hashes.sparkSession.sparkContext.broadcast(planes)

    @F.pandas_udf("boolean")
    def may_repeat(values: pd.Series) -> pd.Series:
        segment, key = _split(values.to_numpy(np.int64), segments)
        out = np.ones(len(key), bool)
        for s in np.unique(segment):
            own = np.flatnonzero(segment == s)
            plane = np.frombuffer(filters.value[s], np.uint8)
            for cells in _cells(key[own]):
                out[own] &= (plane[cells >> np.uint64(3)] >> (7 - (cells & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
        return pd.Series(out)

    return may_repeat


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """What exact de-duplication decides for every row of ``docs``.

    Of equal texts the one with the most characters stays, then the smallest
    id.  Returns ``doc_id``, ``keep_id`` (id of the row that stays),
    ``group_size``, ``kept`` and ``text_sha256`` of the text without white
    space.  Null, empty and blank texts are equal.  A null id counts as the
    smallest.  Repeated rows with the id that stays are all marked as kept;
    ``drop_exact_duplicates`` leaves one of them.  Other columns are ignored.
    """
    sha = F.sha2(normalised(F.col(text)), 256)
    hashed = docs.select(F.col(doc_id).alias("id"), sha.alias("sha"), F.char_length(F.coalesce(text, F.lit(""))).alias("length"))
    hashed = saved(hashed.withColumn("hash", F.xxhash64("sha")), "hashed")
    may_repeat = repeat_test(hashed.select("hash"), hashed.count())
    tested = hashed.withColumn("again", may_repeat("hash"))
    single = tested.where("not again").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "sha")
    again = tested.where("again")
    first = F.min(F.struct((-F.col("length")).alias("shorter"), "id"))["id"]
    groups = again.groupBy("sha").agg(first.alias("keep_id"), F.count("*").alias("group_size"))
    decided = single.unionByName(again.select("id", "sha").join(groups, "sha"))
    return decided.select(
        F.col("id").alias(doc_id), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("sha").alias("text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with exactly one row of equal texts, chosen as ``exact_duplicates`` does; all columns stay."""
    hash_of = F.xxhash64(normalised(F.col(text)))
    may_repeat = repeat_test(docs.select(hash_of.alias("hash")), docs.count())
    single = docs.where(~may_repeat(hash_of))
    again = docs.where(may_repeat(hash_of)).select(
        F.sha2(normalised(F.col(text)), 256).alias("sha"),
        F.struct((-F.char_length(F.coalesce(text, F.lit("")))).alias("shorter"), F.col(doc_id).alias("id")).alias("order"),
        F.struct(*docs.columns).alias("row"),
    )
    return single.union(again.groupBy("sha").agg(F.min_by("row", "order").alias("row")).select("row.*"))
