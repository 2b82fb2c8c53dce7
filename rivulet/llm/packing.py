"""Token sequences of equal length packed from whole corpora by cutting-stock patterns.

1. Every document becomes token ids plus an end id.  What exceeds a sequence
   is cut into full sequences and a rest.
2. The histogram of piece lengths, whose size the sequence length bounds, is a
   cutting-stock problem: which combinations of lengths fill sequences with
   the least padding.  Column generation solves its linear program; a
   knapsack finds each next pattern by the current prices.
3. Patterns are used a whole number of times and handed to the pieces by their
   rank within their length class, in one pass over the ranked pieces.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.ranking import ranked
from rivulet.llm.storage import saved

SEQUENCE = 2048

# Lengths are rounded up to this many tokens for the patterns.
GRAIN = 16

# The linear program ends within this share of its optimum, or after so many patterns.
GAP = 5e-3
MOST_PATTERNS = 5000

# Words whose ids a task remembers, and the bytes of the longest of them.
REMEMBERED = 1 << 18
LONGEST_REMEMBERED = 64


def _byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordIds(dict):
    """Token ids, as little-endian 32-bit numbers, of each word between white space.

    Most words of a corpus repeat, so the ids of the first ``REMEMBERED``
    distinct short ones are kept.  A new word of letters goes straight to the
    byte-pair model; one that ends in a full stop or comma is looked up in two
    parts; any other passes through the whole tokenizer.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.characters = _byte_characters()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        lower = "".join(map(str.lower, text))
        if lower.isalpha() and is_normalized("NFC", text):
            pieces = self.tokenizer.model.tokenize("".join(map(self.characters.__getitem__, lower.encode())))
            ids = array("I", [p.id for p in pieces]).tobytes()
        elif word[-1:] in (b".", b",") and text[:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self) < REMEMBERED and len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids

    def of(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text."""
        return b"".join(map(self.__getitem__, text.split()))


_TOKENIZERS: dict[str, WordIds] = {}


def _tokenizer(path: str) -> WordIds:
    """The worker's tokenizer, kept between tasks; a task clears the words it remembered."""
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = WordIds(path)
    return _TOKENIZERS[path]


def token_pieces(docs: DataFrame, tokenizer: str, doc_id: str, text: str, sequence: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """Every document's ids, cut into full sequences and a rest.

    Returns ``doc``, ``start``, ``length``, ``ids_crc32`` of the ids as
    little-endian 32-bit numbers, ``doc_tokens`` and, if asked for, ``ids``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = _tokenizer(tokenizer)
        try:
            yield from pieces_of(batches, ids_of)
        finally:
            ids_of.clear()

    def pieces_of(batches: Iterator[pa.RecordBatch], ids_of: WordIds) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                rows, pieces = [], []
                for at, text in enumerate(part.column(1)):
                    ids = np.frombuffer(ids_of.of(text.as_py() or b"") + end, "<u4")
                    for start in range(0, len(ids), sequence):
                        piece = ids[start : start + sequence]
                        rows.append((at, start, len(piece), zlib.crc32(piece), len(ids)))
                        pieces.append(piece)
                at, *columns = np.array(rows, np.int64).reshape(-1, 5).T
                out = [part.column(0).take(pa.array(at)), *map(pa.array, columns)]
                if with_ids:
                    ends = np.concatenate([[0], np.cumsum(columns[1])]).astype(np.int32)
                    out.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*pieces, np.zeros(0, "<u4")]).astype(np.int32))))
                yield pa.RecordBatch.from_arrays(out, names)

    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    names = [f.split()[0] for f in schema.split(", ")]
    return docs.select(doc_id, F.col(text).cast("binary")).mapInArrow(cut, schema)


def _best_fill(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes within the capacity, as its value and counts."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, "right")
        values = best[room - sizes[:fits]] + prices[:fits]
        best[room] = best[room - 1]
        if fits and (top := values.argmax()) is not None and values[top] > best[room]:
            best[room], choice[room] = values[top], top
    counts, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            counts[choice[room]] += 1
            room -= sizes[choice[room]]
    return best[capacity], counts


def cutting_patterns(demand: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns (how many pieces of each size) and how often to use each, so that every piece is placed once."""
    sizes = np.array(sorted(s for s, n in demand.items() if n), np.int64)
    if not len(sizes):
        return []
    wanted = np.array([demand[int(s)] for s in sizes], np.float64)
    basis = np.diag(capacity // sizes).astype(np.float64)
    times = wanted / np.diag(basis)
    for _ in range(MOST_PATTERNS):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, pattern = _best_fill(sizes, np.maximum(prices, 0), capacity)
        if value <= 1 + GAP:
            break
        change = np.linalg.solve(basis, pattern.astype(np.float64))
        ratio = np.where(change > 1e-9, times / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, ratio.argmin()] = pattern
        times = np.maximum(np.linalg.solve(basis, wanted), 0)
    used, rest = [], wanted.astype(np.int64)
    for pattern, n in zip(basis.T.astype(np.int64), times, strict=True):
        own = pattern > 0
        if n := int(min(n + 1e-6, (rest[own] // pattern[own]).min())):
            rest -= n * pattern
            used.append((pattern, n))
    while rest.any():
        pattern, room = np.zeros_like(rest), capacity
        for k in range(len(sizes) - 1, -1, -1):
            pattern[k] = min(rest[k], room // sizes[k])
            room -= pattern[k] * sizes[k]
        own = pattern > 0
        n = int((rest[own] // pattern[own]).min())
        rest -= n * pattern
        used.append((pattern, n))
    return [({int(sizes[k]): int(p[k]) for k in np.flatnonzero(p)}, n) for p, n in used]


def _places(patterns: list[tuple[dict[int, int], int]]) -> dict[int, tuple[np.ndarray, ...]]:
    """For each size, over the patterns that hold it: pieces placed up to and with it, pieces a sequence, first sequence, first slot."""
    rows: dict[int, list[tuple[int, int, int, int]]] = {}
    sequence = 0
    for pattern, times in patterns:
        slot = 0
        for size, n in sorted(pattern.items(), reverse=True):
            own = rows.setdefault(size, [])
            own.append(((own[-1][0] if own else 0) + n * times, n, sequence, slot))
            slot += n
        sequence += times
    return {size: tuple(np.array(own, np.int64).T) for size, own in rows.items()}


def pack(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """``pieces`` (``doc``, ``start``, ``length``, more) with ``sequence_id`` and ``offset``, their place in a sequence."""
    size = F.ceil(F.col("length") / GRAIN).cast("int")
    rows = ranked(pieces.withColumn("size", size), "size", "doc", "start")
    counts = {r["size"]: r["n"] for r in rows.groupBy("size").agg(F.count("*").alias("n")).collect()}
    places = _places(cutting_patterns(counts, sequence // GRAIN))
    first, total = {}, 0
    for s in sorted(counts):
        first[s], total = total, total + counts[s]

    @F.pandas_udf("sequence_id long, slot long")
    def place(sizes: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(sizes), 2), np.int64)
        for s in sizes.unique():
            own = (sizes == s).to_numpy()
            upto, each, sequence_id, slot = places[s]
            k = ranks.to_numpy()[own] - first[s]
            at = np.searchsorted(upto, k, "right")
            k = k - np.where(at > 0, upto[at - 1], 0)
            out[own, 0], out[own, 1] = sequence_id[at] + k // each[at], slot[at] + k % each[at]
        return pd.DataFrame(out, columns=["sequence_id", "slot"])

    placed = rows.withColumn("place", place("size", "rank")).select(*pieces.columns, "place.*")
    before = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("slot")


def pack_documents(
    docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", sequence: int = SEQUENCE, end_id: int = 1, with_ids: bool = False
) -> DataFrame:
    """Pack all documents into sequences of ``sequence`` tokens.

    ``tokenizer`` is the path of a ``tokenizers`` file whose words do not
    depend on each other across white space.  Returns one row per piece:
    ``doc_id``, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset`` in it, plus
    ``ids`` if asked for.  A null or blank text is its end id alone.  Rows that
    repeat an id are packed each.  Other columns are ignored.
    """
    pieces = token_pieces(docs, tokenizer, doc_id, text, sequence, end_id, with_ids)
    pieces = saved(pieces.withColumn("piece", F.monotonically_increasing_id()), "pieces")
    placed = pack(pieces.drop("ids"), sequence)
    if with_ids:
        placed = placed.join(pieces.select("piece", "ids"), "piece")
    return placed.drop("piece").withColumnRenamed("doc", doc_id)
