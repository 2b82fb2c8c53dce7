"""Personal data in documents: strict patterns, plus spans that boosted trees accept.

Strict e-mail addresses, IPv4 addresses, payment card and international phone
numbers are always reported.  Wider generators propose more spans: addresses
written out with "at" and "dot", national phone numbers, numbers as long as a
card's and random-looking keys.  Trees learn from the corpus itself what
such spans look like: strict finds and values given after words such as
"password" are examples, and look-alikes that fail the strict tests are
counter-examples.  Two sets of trees each judge the spans whose text the other
learnt from.  What is added is decided by a threshold for each kind, set on
all spans of known nature.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm import boosting
from rivulet.llm.storage import saved, small_keys

KINDS = ("email", "ip", "card", "phone", "secret")

# Numbers that describe a span.
FEATURES = 13

# Texts whose spans a task holds at a time.
TEXTS = 256

# Proposed spans that train the trees, precision that known spans must reach, and steps of the scores from 0 to 1.
SAMPLE = 20_000
PRECISION = 0.95
STEPS = 1000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_WRITTEN_OUT = re.compile(r"(?i)[a-z0-9._-]{1,64} ?[\[(] ?at ?[\])] ?[a-z0-9-]{1,64}(?: ?[\[(] ?dot ?[\])] ?[a-z0-9-]{1,64})+")
_NATIONAL = re.compile(r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")
_KEY = re.compile(r"(?<![A-Za-z0-9+/_])(?=[A-Za-z+/_]*[0-9])[A-Za-z0-9+/_]{12,}")
_GIVEN = re.compile(r"(?i)(?:password|passwd|secret|token|api_?key)\s{0,3}[=:]\s{0,3}[\"']?$")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


class Taken:
    """The stretches of a text that spans cover, in order and apart from each other."""

    def __init__(self, spans: Iterable[tuple[int, int]]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted(spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(end, self.ends[-1])
            else:
                self.starts.append(start)
                self.ends.append(end)

    def leaves(self, start: int, end: int) -> bool:
        """Whether all of this stretch is still free."""
        before = bisect_left(self.starts, end)
        return not before or self.ends[before - 1] <= start

    def add(self, start: int, end: int) -> None:
        """Take a stretch that is still free."""
        insort(self.starts, start)
        insort(self.ends, end)


def _is_byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def strict_spans(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Strict finds as (kind, start, end), and the look-alikes that failed their tests."""
    found, failed = [("email", a, b) for a, b in _emails(text)], []
    tests = (
        ("ip", _IP, lambda m: all(map(_is_byte, m.split(".")))),
        ("card", _CARD, lambda m: 16 <= len(d := _digits(m)) <= 19 and luhn(d)),
        ("phone", _PHONE, lambda m: 8 <= len(_digits(m)) <= 15),
    )
    for kind, pattern, holds in tests:
        for m in pattern.finditer(text):
            if holds(m[0]):
                found.append((kind, m.start(), m.end()))
            elif m.end() - m.start() >= 7:
                failed.append((kind, m.start(), m.end()))
    return found, failed


def _describe(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format and context of a span as numbers."""
    span, before, after = text[start:end], text[max(start - 1, 0) : start], text[end : end + 1]
    size, digits = len(span), len(_digits(span))
    changes = sum(a.isdigit() != b.isdigit() for a, b in zip(span, span[1:]))
    return [
        float(KINDS.index(kind)), size, digits, digits / size, len(set(span)) / size, changes / size,
        sum(c.isupper() for c in span) / size, sum(not c.isalnum() for c in span) / size,
        before in "=:\"'(<[", after in "\"')>];,", span[0] in "+(", span.count("."), span.count("-") + span.count(" "),
    ]


def proposals(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int, int, list[float]]]]:
    """Strict finds, and all spans to learn from or to judge.

    The latter are (kind, start, end, example, description); ``example`` is 1
    or 0 for spans whose nature is known, -1 for those to judge.
    """
    found, failed = strict_spans(text)
    free = Taken((a, b) for _, a, b in found).leaves
    judged = [(k, a, b, 1) for k, a, b in found] + [(k, a, b, 0) for k, a, b in failed if free(a, b)]
    if "at" in text and ("[" in text or "(" in text):
        judged += [("email", m.start(), m.end(), -1) for m in _WRITTEN_OUT.finditer(text)]
    judged += [("phone", m.start(), m.end(), -1) for m in _NATIONAL.finditer(text)]
    for m in _KEY.finditer(text) if any(c in text for c in "0123456789") else ():
        given = _GIVEN.search(text, max(0, m.start() - 24), m.start())
        plain = _digits(m[0]) == m[0]
        judged.append(("secret", m.start(), m.end(), 1 if given else 0 if plain else -1))
    judged = [s for s in judged if s[3] == 1 and s[0] != "secret" or free(s[1], s[2])]
    return found, [(*s, _describe(text, *s[:3])) for s in judged]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, TEXTS):
            yield batch.slice(k, TEXTS)


def _steps(trees: list[list], about: np.ndarray, half: np.ndarray) -> np.ndarray:
    """The score step of each span, by the trees that did not learn from its half."""
    scores = np.where(half == 0, boosting.predict(trees[0], about), boosting.predict(trees[1], about))
    return np.minimum((scores * STEPS).astype(np.int64), STEPS - 1)


def _threshold(wrong: np.ndarray, right: np.ndarray) -> int:
    """The lowest score step from which on known spans are precise enough; ``STEPS`` (never) if there is none."""
    above = np.cumsum(right[::-1])[::-1], np.cumsum((wrong + right)[::-1])[::-1]
    good = np.flatnonzero((wrong + right > 0) & (above[0] >= PRECISION * above[1]) & (np.arange(STEPS) >= STEPS // 2))
    return int(good[0]) if len(good) else STEPS


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> DataFrame:
    """All personal data in every row of ``docs``.

    Returns ``doc_id``, ``strict`` and ``spans``, both arrays of ``kind``,
    ``start`` and ``end`` (characters, end exclusive) by kind as in ``KINDS``,
    then start.  ``strict`` holds the strict finds, ``spans`` the added ones
    too, which never overlap them or each other.  A null text counts as empty.
    About ``sample`` proposed spans at most, as many of each kind, train the
    trees; all spans of known nature set the thresholds.  Other columns are ignored.
    """
    span = "struct<kind:string,start:long,end:long>"
    judged = "struct<kind:string,start:long,end:long,example:int,half:int,about:array<double>>"
    kind = docs.schema[doc_id].dataType.simpleString()
    arrow_span = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    arrow_judged = pa.list_(pa.struct([*arrow_span, ("example", pa.int32()), ("half", pa.int32()), ("about", pa.list_(pa.float64()))]))
    arrow_spans = pa.list_(pa.struct(arrow_span))
    order = lambda s: (KINDS.index(s[0]), s[1])
    named = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in sorted(spans, key=order)]

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            strict, open_spans = [], []
            for value in batch.column(1):
                body = value.as_py() or ""
                found, known = proposals(body)
                strict.append(named(found))
                half = lambda s: crc32(body[s[1] : s[2]].encode()) % 2
                open_spans.append([dict(zip(("kind", "start", "end", "example", "about", "half"), (*s, half(s)))) for s in known])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(strict, arrow_spans), pa.array(open_spans, arrow_judged)], ["doc", "strict", "judged"])

    found = saved(docs.select(doc_id, text).mapInArrow(propose, f"doc {kind}, strict array<{span}>, judged array<{judged}>"), "proposals")
    known = found.select("doc", F.explode("judged").alias("s")).where("s.example >= 0").select("doc", "s.*")
    share = {r["kind"]: sample / len(KINDS) / r["count"] for r in known.groupBy("kind").count().collect()}
    shares = F.create_map(*[F.lit(x) for k in KINDS for x in (k, share.get(k, 0.0))])
    drawn = known.withColumn("draw", F.xxhash64("doc", "start")).where(F.pmod("draw", F.lit(1 << 40)) < shares[F.col("kind")] * float(1 << 40))
    drawn = drawn.orderBy("draw", "start").select("half", "example", "about").toArrow().to_pandas()
    x, y = np.array(drawn["about"].tolist(), np.float64).reshape(-1, FEATURES), drawn["example"].to_numpy(np.float64)
    trees = [boosting.fit(x[other], y[other]) for other in (drawn["half"].to_numpy() != half for half in (0, 1))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(KINDS) * STEPS * 2, np.int64)
        for batch in batches:
            about = batch.column(2).flatten().to_numpy().reshape(-1, FEATURES)
            cells = (about[:, 0].astype(np.int64) * STEPS + _steps(trees, about, batch.column(0).to_numpy())) * 2 + batch.column(1).to_numpy()
            total += np.bincount(cells, minlength=len(total))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    counts = known.select("half", "example", "about").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    table = np.zeros(len(KINDS) * STEPS * 2, np.int64)
    table[counts["cell"].to_numpy(np.int64)] = counts["n"].to_numpy(np.int64)
    limits = {k: _threshold(*steps.T) for k, steps in zip(KINDS, table.reshape(len(KINDS), STEPS, 2), strict=True)}

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            spans = []
            for strict, judged in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                kept = [(s["kind"], s["start"], s["end"]) for s in strict]
                taken = Taken((a, b) for _, a, b in kept)
                open_spans = [s for s in judged if s["example"] < 0 or s["kind"] == "secret"]
                if open_spans:
                    steps = _steps(trees, np.array([s["about"] for s in open_spans]), np.array([s["half"] for s in open_spans]))
                    ranked = sorted(zip(steps.tolist(), open_spans), key=lambda p: (-p[0], p[1]["start"]))
                    for step, s in ranked:
                        if step >= limits[s["kind"]] and taken.leaves(s["start"], s["end"]):
                            taken.add(s["start"], s["end"])
                            kept.append((s["kind"], s["start"], s["end"]))
                spans.append(named(kept))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1).cast(arrow_spans), pa.array(spans, arrow_spans)], ["doc", "strict", "spans"])

    return found.mapInArrow(choose, f"doc {kind}, strict array<{span}>, spans array<{span}>").withColumnRenamed("doc", doc_id)


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each span replaced by its kind in square brackets; overlapping spans become one."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def redact_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced by its kind; ids must be unique.

    Only documents in which something was found meet their spans in a shuffle;
    all others pass straight through.
    """
    found = personal_data(docs, doc_id, text).where(F.size("spans") > 0).select(F.col(doc_id).alias("found_in"), "spans")
    found = saved(found, "found")
    ids = small_keys(found.select("found_in"))

    @F.pandas_udf("string")
    def redacted(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([redact(t, [(x["kind"], x["start"], x["end"]) for x in s]) for t, s in zip(texts, spans, strict=True)])

    rows, same = docs.select(F.struct("*").alias("doc")), F.col(f"doc.{doc_id}") == F.col("found_in")
    clean = rows.join(ids, same, "left_anti")
    changed = rows.join(ids, same, "left_semi").join(found, same)
    changed = changed.select(F.col("doc").withField(text, redacted(f"doc.{text}", "spans")).alias("doc"))
    return clean.union(changed).select("doc.*")
