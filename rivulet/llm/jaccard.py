"""Exact Jaccard similarity join of documents over their word shingles.

Two documents link when their shingle sets overlap in at least ``percent`` per
cent of their union.  Sets are compared by 64-bit shingle hashes.

1. Identical sets are one node from here on.
2. Each set is put in one order for all documents, rare shingles first.  Sets
   that link must share a shingle among their first ones, so only those are
   indexed, with their position.
3. An index entry is skipped, without looking at the sets, if its position and
   its set's size rule out enough overlap with the other set.  A bitmap with
   about one bit a shingle rules out most of the other pairs.
4. Every index list first compares its sets with a few leading ones: those
   with the fewest rare shingles, since what copies have of their own is rare
   and the least changed copy links to most others.  A set that links to one
   takes over that set's class, and with it all that is already known of the
   class's links.  Only lists in which several classes are left are searched
   further, and only across classes.  A set too far from the leading ones has
   so many rare shingles that its position rules out most others as well, so
   few pairs of a large group of near copies are ever looked at.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.components import connected_components
from rivulet.llm.hashing import distinct, shingles_of
from rivulet.llm.storage import passing, saved, small_keys

# Most shingles for which a frequency is broadcast, at 9 bytes each.
FREQUENT = 1 << 21

# Sets of each index list that all others of the list are compared with first, one from each random share of it.
LEADS = 4

# Shingles that cut hashes may add to what two small sets have in common.
NARROW = 3

# Documents among which a task looks for frequent shingles.
REPORTED = 10_000

# Texts hashed at a time within an Arrow batch.
TEXTS = 256


def _slices(batches: Iterator[pa.RecordBatch], size: int = TEXTS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, size):
            yield batch.slice(k, size)


def _binaries(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([a.tobytes() for a in arrays], pa.binary())


def _parities(shingles: np.ndarray) -> np.ndarray:
    """Bit ``i``: whether an odd number of shingles end in the binary digits of ``i``."""
    width = max(64, 1 << len(shingles).bit_length())
    return np.packbits(np.bincount((shingles & np.uint64(width - 1)).view(np.int64), minlength=width).astype(np.uint8) & 1, bitorder="little")


def least_difference(x: np.ndarray, y: np.ndarray) -> int:
    """How many shingles at least are in one of two sets only, by their parities."""
    if len(x) < len(y):
        x, y = y, x
    while len(x) > len(y):
        x = x[: len(x) // 2] ^ x[len(x) // 2 :]
    return int(np.bitwise_count(x ^ y).sum())


def frequent_shingles(docs: DataFrame, text: str, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles in many documents (sorted hashes) and the binary order of magnitude of their number.

    Each task reports the shingles that stand out among its own documents.
    They only set the order in which shingles are indexed, so a missed one
    costs time and never a link.  At most ``FREQUENT`` are returned: no more
    can each hold that fraction of all shingles.
    """

    def report(found: list[tuple[np.ndarray, np.ndarray]], total: int, rows: int) -> pa.RecordBatch:
        values, where = np.unique(np.concatenate([v for v, _ in found]), return_inverse=True)
        times = np.bincount(where, np.concatenate([t for _, t in found]), len(values)).astype(np.int64)
        keep = times > rows / 2048
        return pa.RecordBatch.from_arrays(
            [pa.array([None, *values[keep].view(np.int64).tolist()], pa.int64()), pa.array([total, *times[keep].tolist()], pa.int64())], ["shingle", "n"]
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total, rows = [], 0, 0
        for part in _slices(batches):
            shingles, at = shingles_of(part.column(0), words)
            sets = [distinct(shingles[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
            values, times = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
            found.append((values[times > 1], times[times > 1]))
            total, rows = total + int(times.sum()), rows + part.num_rows
            if rows >= REPORTED:
                yield report(found, total, rows)
                found, total, rows = [], 0, 0
        if found:
            yield report(found, total, rows)

    counts = docs.select(text).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    counts = saved(counts, "shingle_counts")
    total = counts.where("shingle is null").agg(F.sum("n")).first()[0] or 0
    top = counts.where(F.col("shingle").isNotNull() & (F.col("n") * FREQUENT >= total)).toArrow().to_pandas()
    values = top["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(values)
    return values[order], np.log2(np.maximum(top["n"].to_numpy(np.float64), 1)).astype(np.int8)[order]


def _heads(docs: DataFrame, doc_id: str, text: str, words: int, percent: int) -> DataFrame:
    """Per document: set size, digest of the set, its parities, and the shingles to index in their common order."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, text, words))

    def head(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rank = frequent.value
        for part in _slices(batches):
            shingles, at = shingles_of(part.column(1), words)
            sizes, digests, parities, heads = [], [], [], []
            for a, b in zip(at[:-1], at[1:], strict=True):
                own = distinct(shingles[a:b])
                n = len(own)
                own_rank = np.zeros(n, np.int8)
                if n and len(known):
                    near = np.minimum(np.searchsorted(known, own), len(known) - 1)
                    own_rank = np.where(known[near] == own, rank[near], 0)
                heads.append(own[np.argsort(own_rank, kind="stable")][: n - -(-percent * n // 100) + 1 if n else 0].view(np.int64))
                sizes.append(n)
                parities.append(_parities(own))
                odd = own * (own | np.uint64(1))
                digests.append(np.array([own.sum(dtype=np.uint64), odd.sum(dtype=np.uint64)], np.uint64))
            flat = np.concatenate([*heads, np.zeros(0, np.int64)])
            ends = np.cumsum([0, *map(len, heads)])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array(sizes, pa.int64()),
                    _binaries(digests),
                    _binaries(parities),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
                ],
                ["doc", "n", "digest", "parities", "head"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(head, f"doc {kind}, n long, digest binary, parities binary, head array<long>")


def _may_link(percent: int, n: Column, at: Column, other_n: Column, other_at: Column) -> Column:
    """Whether two sets that meet at these positions of their orders can overlap enough."""
    most = F.least(n - at, other_n - other_at)
    return most * (100 + percent) >= percent * (n + other_n)


def _alike(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that the parities of their sets do not rule out."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            x, y = ([np.frombuffer(v.as_buffer(), np.uint8) for v in part.column(k)] for k in (3, 4))
            least = np.array([least_difference(*two) for two in zip(x, y, strict=True)], np.int64)
            yield part.select([0, 1]).filter(pa.array(least * (100 + percent) <= part.column(2).to_numpy() * (100 - percent)))

    side = lambda c: members.where("doc = lead").select(F.col("doc").alias(c), F.col("n").alias(f"{c}_n"), F.col("parities").alias(f"{c}_parities"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", F.expr("a_n + b_n"), "a_parities", "b_parities")
    return both.mapInArrow(judge, pairs.select("a", "b").schema)


def false_matches(shingles: int) -> float:
    """More equal pairs than chance makes among so many shingles once their hashes are cut to 32 bits."""
    usual = shingles**2 / 2**33
    return NARROW + 2 * usual + 12 * usual**0.5


def _compared(pairs: DataFrame, docs: DataFrame, doc_id: str, text: str, words: int, percent: int, kind: type) -> DataFrame:
    """The pairs whose sets overlap enough, and whether that is ``sure``: by more shingles than cut hashes could have added.

    ``kind`` is the number type that shingle hashes are cut to for the
    comparison; a shorter one moves fewer bytes.
    """

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, 64):
            shingles, at = shingles_of(part.column(1), words)
            sets = [distinct(shingles[a:b]).astype(kind) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([part.column(0), _binaries(sets)], ["doc", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            spare, sure = [], []
            for x, y in zip(part.column(2), part.column(3), strict=True):
                x, y = np.frombuffer(x.as_buffer(), kind), np.frombuffer(y.as_buffer(), kind)
                both = np.sort(np.concatenate([x, y]))
                common = int((both[1:] == both[:-1]).sum())
                spare.append(common - -(-percent * len(both) // (100 + percent)))
                sure.append(kind is np.uint64 or spare[-1] >= false_matches(len(both)))
            columns = [*part.select([0, 1]).columns, pa.array(sure, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "sure"]).filter(pa.array([s >= 0 for s in spare], pa.bool_()))

    id_type = docs.schema[doc_id].dataType.simpleString()
    with passing(docs.sparkSession) as keep:
        pairs = keep(pairs, "pairs")
        ids = keep(pairs.select(F.col("a").alias("doc")).union(pairs.select("b")).distinct(), "pair_docs")
        chosen = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")).join(small_keys(ids), "doc", "left_semi")
        sets = keep(chosen.mapInArrow(full, f"doc {id_type}, shingles binary"), "sets")
        side = lambda c: sets.select(F.col("doc").alias(c), F.col("shingles").alias(f"{c}_set"))
        found = pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "a_set", "b_set")
        return saved(found.mapInArrow(compare, f"a {id_type}, b {id_type}, sure boolean"), "compared")


def _linked(pairs: DataFrame, docs: DataFrame, doc_id: str, text: str, words: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets overlap enough.

    Half of each hash decides first.  It can only make sets look more alike,
    so pairs that pass too narrowly for their size are compared again.
    """
    likely = _compared(pairs, docs, doc_id, text, words, percent, np.uint32)
    narrow = _compared(likely.where("not sure").select("a", "b"), docs, doc_id, text, words, percent, np.uint64)
    return likely.where("sure").select("a", "b").union(narrow.select("a", "b"))


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate class of every document.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of
    its shingle set) and ``component_id``, the smallest id reachable by links.
    Texts that are null, empty or white space have the empty set and are alone
    in their class.  Rows that repeat an id count as that one document.  Other
    columns are ignored.
    """
    with passing(docs.sparkSession) as keep:
        return saved(_classes(docs, doc_id, text, words, percent, keep), "classes")


def _members(docs: DataFrame, doc_id: str, text: str, words: int, percent: int, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Every document with its ``lead``, the first of those with the same set; only leads carry what describes the set."""
    with passing(docs.sparkSession) as keep_heads:
        heads = keep_heads(_heads(docs, doc_id, text, words, percent), "heads")
        same = heads.where("n > 0").groupBy("n", "digest").agg(F.min("doc").alias("lead"))
        led = heads.join(same, ["n", "digest"], "left").withColumn("lead", F.coalesce("lead", "doc"))
        of_lead = lambda c: F.when(F.col("doc") == F.col("lead"), F.col(c)).alias(c)
        return keep(led.select("doc", "n", "lead", of_lead("parities"), of_lead("head")), "members")


def _classes(docs: DataFrame, doc_id: str, text: str, words: int, percent: int, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The result of ``near_duplicate_classes``; ``keep`` stores the steps."""
    members = _members(docs, doc_id, text, words, percent, keep)
    entries = members.where("doc = lead").select("doc", "n", F.posexplode("head").alias("at", "shingle"))
    shared = keep(entries.groupBy("shingle").agg(F.count("*").alias("length")).where("length > 1").select("shingle"), "shared")
    index = keep(entries.join(small_keys(shared), "shingle"), "index")

    may = lambda x, y: _may_link(percent, F.col(f"{x}n"), F.col(f"{x}at"), F.col(f"{y}n"), F.col(f"{y}at"))
    ordered = lambda x, y: (F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
    share = F.pmod(F.xxhash64("doc"), F.lit(LEADS))
    lead = lambda k: F.min_by(F.struct("doc", "n", "at"), F.struct(share != k, "at", "doc"))
    leads = index.groupBy("shingle").agg(F.array_distinct(F.array(*[lead(k) for k in range(LEADS)])).alias("leads"))
    led = index.join(leads, "shingle").select("doc", "n", "at", F.explode("leads").alias("lead")).where(F.col("doc") != F.col("lead.doc"))
    compared = led.where(may("", "lead.")).select(*ordered("doc", "lead.doc")).distinct()
    compared = keep(compared, "compared")
    linked = _linked(_alike(compared, members, percent), docs, doc_id, text, words, percent)

    classes = connected_components(linked)
    classed = index.join(classes.withColumnRenamed("node", "doc"), "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    classed = keep(classed.select("shingle", "doc", "n", "at", "component"), "classed")
    mixed = classed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_lists = keep(classed.join(mixed.select("shingle"), "shingle"), "open_lists")
    x, y = open_lists.alias("x"), open_lists.alias("y")
    across = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") < F.col("y.component")) & may("x.", "y."))
    rest = across.select(*ordered("x.doc", "y.doc")).distinct().join(compared, ["a", "b"], "left_anti")
    linked = linked.union(_linked(_alike(rest, members, percent), docs, doc_id, text, words, percent))

    classes = connected_components(linked).select(F.col("node").alias("lead"), "component")
    result = members.select("doc", "n", "lead").join(classes, "lead", "left").select("doc", "n", F.coalesce("component", "lead").alias("component"))
    return result.select(F.col("doc").alias(doc_id), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))
