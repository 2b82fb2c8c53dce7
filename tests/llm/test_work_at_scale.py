"""How much work large groups of copies and texts without personal data cause, on rows made up for the tests."""

import random

from rivulet.llm import jaccard
from rivulet.llm.personal_data import redact_documents


def test_a_large_group_of_near_copies_takes_few_comparisons(spark, monkeypatch):
    rng, texts = random.Random(3), []
    for k in range(400):
        words = [f"w{i}" for i in range(120)]
        for i in rng.sample(range(120), rng.randint(1, 3)):
            words[i] = f"own{k}x{i}"
        texts.append(" ".join(words))
    pairs, alike = [], jaccard._alike

    def counted(rows, *args):
        pairs.append(rows.count())
        return alike(rows, *args)

    monkeypatch.setattr(jaccard, "_alike", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard.near_duplicate_classes(docs).collect()}

    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    want = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b in range(a):
            if want[a] != want[b] and 100 * len(x & sets[b]) >= 80 * len(x | sets[b]):
                low, high = sorted((want[a], want[b]))
                want = [low if c == high else c for c in want]
    assert got == dict(enumerate(want))
    assert 1 < len(set(want)) < len(texts)
    assert sum(pairs) < 12 * len(texts), pairs


def written(plan) -> int:
    """Rows that the shuffles of an executed plan wrote."""
    own = plan.metrics().get("shuffleRecordsWritten")
    below = plan.children()
    return (own.get().value() if own.isDefined() else 0) + sum(written(below.apply(k)) for k in range(below.size()))


def test_only_texts_with_personal_data_are_shuffled(spark):
    # Made-up addresses.
    texts = [f"write to ann{k}@example.com today" if k % 50 == 0 else f"nothing to see in text {k}" for k in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (None, "no id"), (1000, None)], "doc_id long, text string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        clean = redact_documents(docs)
        got = {r.doc_id: r.text for r in clean.collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == {k: "write to [EMAIL] today" if k % 50 == 0 else t for k, t in enumerate(texts)} | {None: "no id", 1000: None}
    assert written(clean._jdf.queryExecution().executedPlan()) <= 16
