"""All pipeline stages over a small table with nulls, repeated rows, empty texts and extra columns."""

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, rank int"


def tables(spark, path, rows):
    docs = spark.createDataFrame([(k, t, None, "s", len(t or ""), None, 1) for k, t in rows], SCHEMA)
    docs.write.parquet(f"{path}/documents.parquet")
    # Made-up labels: "grumblefoot" stands for an insult.
    labels = [(k, 1, int("grumblefoot" in t)) for k, t in dict(rows).items() if t]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return docs


def test_stages_on_odd_rows(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(2)
    words = [f"{a}{b}" for a in ("river", "stone", "quiet", "garden", "paper") for b in ("s", "ly", "ing", "er", "ed", "")]
    body = lambda n: " ".join(rng.choices(words, k=n))
    clean = [body(60) for _ in range(120)]
    near = clean[0].split()
    near[-1] = "changed"
    rows = [(k, t) for k, t in enumerate(clean)]
    rows += [(200 + k, f"{body(12)} grumblefoot {body(3)}") for k in range(40)]
    rows += [(300, clean[1].replace(" ", "\n ")), (301, " ".join(near)), (302, None), (303, ""), (304, "write to ann@example.com " + body(50)), (5, clean[5])]
    docs, seen = tables(spark, str(tmp_path), rows), {}
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, str(tmp_path))
        if name != "packing":
            assert after.columns == docs.columns
        docs = spark.createDataFrame(after.collect(), after.schema)
        seen[name] = {r.doc_id: r for r in docs.collect()}
    assert not any(200 <= k < 240 for k in seen["toxicity"]) and set(range(120)) <= set(seen["toxicity"])
    # The copy with more characters stays; of null and empty texts, one.
    assert 300 in seen["exact dedup"] and 1 not in seen["exact dedup"] and len({302, 303} & set(seen["exact dedup"])) == 1
    assert 301 not in seen["near duplicates"] and 0 in seen["near duplicates"]
    assert seen["personal data"][304].text.startswith("write to [EMAIL] ")
    assert set(seen["packing"]) == set(seen["personal data"])


def test_stages_on_an_empty_table(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    tables(spark, str(tmp_path), [(1, "one text")])
    empty = spark.read.parquet(f"{tmp_path}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, empty, str(tmp_path)).count() == 0
    assert corpus_pipeline.pack_sequences(spark, empty, str(tmp_path)).count() == 0
