"""Toxicity scores for texts whose insults may be disguised.

Words written with look-alike digits and signs, doubled or stretched letters or
letters set apart are decoded first: each such word is a lattice of the
characters it may stand for, and a Viterbi search picks the spelling that a
character language model of the whole corpus finds most likely.  The text and
these spellings are then scored by the word and word-beginning features that
labelled texts show to go with toxicity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.hashing import distinct, mix, span_hashes, text_buffer, word_spans
from rivulet.llm.storage import limit_batches, saved, small_keys

# Characters that stand for letters in disguised words.
LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}

# Cells of the feature table, lengths of word beginnings in bytes, and longest whole word that counts.
CELLS = 1 << 20
BEGINNINGS = (4, 5, 6, 7)
LONGEST_WORD = 24

# Standard errors taken off a feature's weight, and steps of the calibration.
CAUTION = 1.5
STEPS = 64
STEP = 0.25

_GAPS = np.ones(256, bool)
_GAPS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_CODES = np.zeros(256, np.int64)
_CODES[97:123] = _CODES[65:91] = np.arange(1, 27)

_SPACED = re.compile(r"(?<![^\W_])[^\W_](?:([ .*_-])[^\W_](?:\1[^\W_]){2,})(?![^\W_])")
_WORD = re.compile(r"[\w@$!|+]+")
_DISGUISED = re.compile(r"[a-z][0-9@$!|+]|[0-9@$!|+][a-z]|([a-z])\1")

# Letters that are words of their own next to a word set apart, and the cost of a
# word boundary: contexts of two letters alone make boundaries look too likely.
ALONE = frozenset("aeiouy")
BOUNDARY = 1.5

# Words whose spelling a task remembers, and the longest of them.
REMEMBERED = 1 << 18
LONGEST_REMEMBERED = 64


def letter_model(docs: DataFrame, text: str) -> np.ndarray:
    """Log-probability of a letter after the two before it, over all texts; 0 stands for anything but a-z."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27**3, np.int64)
        for batch in batches:
            raw, _ = text_buffer(batch.column(0))
            for k in range(0, len(raw), 1 << 20):
                codes = _CODES[raw[k : k + (1 << 20) + 2]]
                total += np.bincount(codes[:-2] * 729 + codes[1:-1] * 27 + codes[2:], minlength=27**3) if len(codes) > 2 else 0
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    counts = docs.select(text).mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    table = np.full(27**3, 0.1)
    table[counts["cell"].to_numpy(np.int64)] += counts["n"].to_numpy(np.float64)
    table = table.reshape(27, 27, 27)
    return np.log(table / table.sum(axis=2, keepdims=True))


def decode(word: str, model: list[float], spaced: bool = False) -> str:
    """The most likely spelling of a disguised word: Viterbi search with the last two letters as state.

    Repeated letters may stand for one.  Letters that were ``spaced`` may be several words.
    ``model`` is the flat table of ``letter_model``.
    """
    runs = [(char, len(list(run))) for char, run in groupby(word.lower())]
    paths = {(0, 0): (0.0, None)}
    for k, (char, n) in enumerate(runs):
        if n == 1 and len(paths) == 1 and not spaced and char not in LOOK_ALIKES:
            # One path and nothing to choose: no score can change the outcome.
            [((_, b), (score, before))] = paths.items()
            paths = {(b, ord(char) - 96 if "a" <= char <= "z" else 0): (score, (before, char))}
            continue
        options = [letter * size for letter in LOOK_ALIKES.get(char, char) for size in {min(n, 2), 1}]
        if spaced:
            options += [" ".join(option) for option in options if len(option) == 2]
            options += [" " + option for option in options] if k else []
        if char == "!" and k == len(runs) - 1:
            options.append("")
        step: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (score, before) in paths.items():
            for option in options:
                x, y, total = a, b, score - BOUNDARY * option.count(" ")
                for letter in option:
                    code = ord(letter) - 96 if "a" <= letter <= "z" else 0
                    total += model[x * 729 + y * 27 + code]
                    x, y = y, code
                if total > step.get((x, y), (-np.inf,))[0]:
                    step[x, y] = total, (before, option)
        paths = step
    _, best = max(((score + model[a * 729 + b * 27], path) for (a, b), (score, path) in paths.items()), key=lambda p: p[0])
    parts = []
    while best:
        best, option = best
        parts.append(option)
    return "".join(reversed(parts))


def decode_spaced(letters: str, model: list[float]) -> str:
    """The spellings of letters set apart: as likely words, as one word, and as one word next to one-letter words."""
    parts = {letters[a:b] for a in (0, letters[0] in ALONE) for b in (len(letters), len(letters) - (letters[-1] in ALONE))}
    return " ".join([decode(letters, model, spaced=True), *(decode(part, model) for part in sorted(parts))])


def restore(text: str, model: list[float], seen: dict[str, str]) -> str:
    """``text``, followed by the plain spellings of its disguised words; ``seen`` remembers them."""
    lower, added = text.lower(), []
    spaced = {m[0]: m[1] for m in _SPACED.finditer(lower)}
    for word in dict.fromkeys([*_WORD.findall(lower), *spaced]):
        plain = seen.get(word)
        if plain is None:
            if word in spaced:
                plain = decode_spaced(word.replace(spaced[word], ""), model)
            else:
                plain = decode(word, model) if _DISGUISED.search(word) else ""
            plain = "" if plain == word else plain
            if len(word) <= LONGEST_REMEMBERED:
                if len(seen) >= REMEMBERED:
                    seen.clear()
                seen[word] = plain
        if plain:
            added.append(plain)
    return " ".join([text, *added])


def _restored(texts: pa.Array, model: list[float], seen: dict[str, str]) -> pa.Array:
    return pa.array([restore(t or "", model, seen) for t in texts.to_pylist()], pa.large_string())


def _features(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct cells of its words and word beginnings."""
    raw, offsets = text_buffer(texts)
    starts, ends = word_spans(raw, offsets, _GAPS)
    short = ends - starts <= LONGEST_WORD
    cells, places = [span_hashes(raw, starts[short], ends[short])], [starts[short]]
    for n in BEGINNINGS:
        longer = ends - starts > n
        cells.append(mix(span_hashes(raw, starts[longer], starts[longer] + n) + np.uint64(n)))
        places.append(starts[longer])
    owner = np.searchsorted(offsets, np.concatenate(places), "right") - 1
    keys = distinct(owner.astype(np.uint64) * np.uint64(CELLS) + np.concatenate(cells) % np.uint64(CELLS))
    ends = np.searchsorted(keys, np.arange(1, len(texts) + 1, dtype=np.uint64) * np.uint64(CELLS))
    start = 0
    for end in ends:
        yield (keys[start:end] % np.uint64(CELLS)).astype(np.int64)
        start = end


def _weights(toxic: np.ndarray, clean: np.ndarray, totals: tuple[int, int]) -> np.ndarray:
    """How much more often features occur in toxic texts, as cautious log-odds."""
    odds = np.log((toxic + 0.5) / (totals[0] + 1)) - np.log((clean + 0.5) / (totals[1] + 1))
    return odds - CAUTION * np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))


def _step_of(weights: np.ndarray) -> int:
    return int(np.clip(weights.max(initial=0) / STEP, 0, STEPS - 1))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, 256):
            yield batch.slice(k, 256)


def _labelled(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, int]]:
    """Features and label of each text of a batch of (cells, toxic)."""
    for cells, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
        yield cells.values.to_numpy(), toxic


def toxicity_model(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> dict[str, np.ndarray]:
    """Learn from the rows of ``docs`` that ``labels`` (``doc_id``, ``toxic`` 0 or 1) covers.

    All labelled rows count.  The feature table has a fixed size.
    """
    limit_batches(docs.sparkSession)
    letters = letter_model(docs, text)
    known = docs.select(doc_id, text).join(small_keys(saved(labels.where("toxic is not null").select(doc_id, "toxic"), "labels")), doc_id)
    known = known.select(F.coalesce(text, F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = letters.ravel().tolist(), {}
        for part in _parts(batches):
            cells = pa.array([c.astype(np.int32) for c in _features(_restored(part.column(0), model, seen))], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([cells, part.column(1)], ["cells", "toxic"])

    # Texts are decoded once; counting and grading read their features.
    known = saved(known.mapInArrow(extract, "cells array<int>, toxic int"), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, CELLS + 1), np.int64)
        for batch in batches:
            for cells, toxic in _labelled(batch):
                found[toxic, cells] += 1
                found[toxic, CELLS] += 1
        cells = np.flatnonzero(found.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(cells), *map(pa.array, found[:, cells])], ["cell", "clean", "toxic"])

    sums = known.mapInArrow(count, "cell long, clean long, toxic long").groupBy("cell").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    counts = np.zeros((2, CELLS + 1), np.int64)
    table = sums.toArrow().to_pandas()
    counts[:, table["cell"].to_numpy(np.int64)] = table[["clean", "toxic"]].to_numpy(np.int64).T
    totals = int(counts[1, CELLS]), int(counts[0, CELLS])
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each labelled text by the features of all others."""
        clean, toxic = shared.value
        found = np.zeros((2, STEPS), np.int64)
        for batch in batches:
            for cells, own in _labelled(batch):
                found[own, _step_of(_weights(toxic[cells] - own, clean[cells] - (1 - own), totals))] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(STEPS)), *map(pa.array, found)], ["step", "clean", "toxic"])

    steps = known.mapInArrow(grade, "step long, clean long, toxic long").groupBy("step").agg(F.sum("clean"), F.sum("toxic")).toArrow().to_pandas()
    graded = np.zeros((2, STEPS))
    graded[:, steps["step"].to_numpy(np.int64)] = steps.iloc[:, 1:].to_numpy(np.float64).T
    return {"letters": letters, "weights": _weights(counts[1, :CELLS], counts[0, :CELLS], totals).astype(np.float32), "scores": _rising(graded)}


def _rising(graded: np.ndarray) -> np.ndarray:
    """Share of toxic texts per step, pooled over neighbours until it never falls."""
    pools: list[list[float]] = []
    for clean, toxic in graded.T:
        pools.append([toxic + 0.01, clean + toxic + 0.1, 1])
        while len(pools) > 1 and pools[-2][0] / pools[-2][1] >= pools[-1][0] / pools[-1][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return np.concatenate([np.full(int(n), toxic / total) for toxic, total, n in pools])


def toxicity_scores(docs: DataFrame, model: dict[str, np.ndarray], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; null and empty texts get the score of a text without features.

    Only the text enters the score.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, weights, scores = shared.value["letters"].ravel().tolist(), shared.value["weights"], shared.value["scores"]
        seen: dict[str, str] = {}
        for part in _parts(batches):
            steps = [_step_of(weights[cells]) for cells in _features(_restored(part.column(1), letters, seen))]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores[steps])], ["doc", "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(doc_id, F.coalesce(text, F.lit("")).alias("text"))
    return texts.mapInArrow(score, f"doc {kind}, score double").withColumnRenamed("doc", doc_id)
