"""Very long texts: exact comparison of large shingle sets, and personal data in linear time."""

import random
import re
import time

import numpy as np
import pyarrow as pa

from rivulet.llm.jaccard import near_duplicate_classes
from rivulet.llm.personal_data import Taken, personal_data, proposals, redact_documents, strict_spans
from rivulet.llm.storage import BATCH_BYTES, limit_batches, saved

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_long_texts_just_below_the_threshold_stay_apart(spark):
    # Sets of 925,000 shingles that share 84.994 per cent; cut hashes alone would add about 200 false matches.
    rng, n, shared = np.random.default_rng(1), 925_000, 849_970
    words = np.char.mod("%x", rng.integers(0, 1 << 40, 2 * n - shared))
    texts = [" ".join(words[:n]), " ".join([*words[:shared], *words[n:]])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.component_id for r in near_duplicate_classes(docs, words=1, percent=85).orderBy("doc_id").collect()] == [0, 1]
    assert [r.component_id for r in near_duplicate_classes(docs, words=1, percent=84).orderBy("doc_id").collect()] == [0, 0]


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    luhn = lambda d: sum(int(c) if k % 2 == 0 else sum(divmod(2 * int(c), 10)) for k, c in enumerate(d[::-1])) % 10 == 0
    holds = {
        "email": lambda m: True,
        "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
        "card": lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m)),
        "phone": lambda m: 8 <= len(digits(m)) <= 15,
    }
    return [(k, m.start(), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text) if holds[k](m[0])]


def test_strict_spans_match_plain_patterns():
    rng = random.Random(4)
    # Made-up addresses and numbers, joined in ways that make them overlap.
    parts = ["a@b.co", "@", "x.y", "10.0.0.1", "999.1.1.1", ".", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+44 20 7946 0958", "+1(2)", "-", " ", "0", "é", "+"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=6))
        assert strict_spans(text)[0] == plain_spans(text)


def test_a_long_run_of_digits_and_a_long_log(spark):
    # A made-up log of a megabyte with an address in each line.
    log = "\n".join(f"10.0.{k % 256}.{k // 256 % 256} user{k}@example.com token=ab12cd34ef56{k}" for k in range(20_000))
    start = time.monotonic()
    found, judged = proposals(log)
    assert len(found) == 40_000 and len(judged) >= 60_000
    assert time.monotonic() - start < 10
    rows = [(1, "0" * 5000 + ".0.0.0", "a"), (2, "9" * 5000 + ".0.0.0", "b"), (3, log, None), (4, None, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found_in string").withColumnRenamed("text", "spans")
    got = {r.doc_id: r for r in personal_data(docs, text="spans").collect()}
    assert [[s.kind for s in got[k].strict] for k in (1, 2, 4)] == [["ip"], [], []]
    assert len(got[3].strict) == 40_000
    clean = {r.doc_id: r for r in redact_documents(docs, text="spans").collect()}
    assert clean[1].spans == "[IP]" and clean[1].found_in == "a" and clean[2].spans == rows[1][1] and clean[4].spans is None


def test_taken_stretches():
    taken = Taken([(5, 8), (7, 10), (20, 21)])
    assert [taken.leaves(a, b) for a, b in ((0, 5), (4, 6), (9, 12), (10, 20), (10, 21), (21, 30))] == [True, False, False, True, False, True]
    taken.add(12, 15)
    assert not taken.leaves(14, 16) and taken.leaves(15, 20)


def test_long_texts_reach_python_a_few_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["rows", "bytes"])

    docs = spark.range(0, 4000, 1, 1).selectExpr("repeat(cast(id % 10 as string), 4000) AS text")
    found = saved(docs.mapInArrow(sizes, "rows long, bytes long"), "sizes").collect()
    assert sum(r["rows"] for r in found) == 4000
    assert max(r["bytes"] for r in found) <= BATCH_BYTES + 10_000


def test_a_chosen_batch_limit_stays(spark):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "123456")
    try:
        limit_batches(spark)
        assert spark.conf.get(key) == "123456"
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)
