"""Corpus operators against plain Python versions, on small rows made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from rivulet.llm.jaccard import near_duplicate_classes
from rivulet.llm.licences import licence_notices
from rivulet.llm.packing import pack_documents
from rivulet.llm.personal_data import personal_data, proposals, redact_documents
from rivulet.llm.pieces import PieceModel, decode_pieces, encode_pieces
from rivulet.llm.sharding import hilbert_index, shard_documents
from rivulet.llm.toxicity import toxicity_model, toxicity_scores
from rivulet.llm.vectors import near_duplicate_vectors
from rivulet.llm.warc import archived_records, read_warc, write_warc

# Extra columns named like the operators' own must not matter.
SCHEMA = "doc_id long, text string, length string, sha string, rank int"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    words = [f"w{k}" for k in range(300)]
    bodies = [" ".join(rng.choices(words, k=rng.randint(20, 60))) for _ in range(12)]
    for body in bodies[:6]:
        for _ in range(5):
            changed = body.split()
            changed[rng.randrange(len(changed))] = rng.choice(words)
            bodies.append(" ".join(changed))
    return [*bodies, bodies[0], bodies[0].replace(" ", "\n "), None, "", " \t", "one", "ONE", "two words", "é " * 30, "x" * 70_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, t, "n", None, 0) for k, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def classes(n, linked):
    lead = list(range(n))
    for _ in range(n):
        for a in range(n):
            for b in range(n):
                if linked(a, b):
                    lead[a] = lead[b] = min(lead[a], lead[b])
    return lead


def test_exact_dedup_matches_grouping_by_text(docs, texts, empty):
    plain = [re.sub("[\x20\x09-\x0d]", "", t or "") for t in texts]
    groups = {}
    for k, t in enumerate(plain):
        groups.setdefault(t, []).append(k)
    best = {t: min(g, key=lambda k: (-len(texts[k] or ""), k)) for t, g in groups.items()}
    got = {r.doc_id: r for r in exact_duplicates(docs).collect()}
    for k, t in enumerate(plain):
        assert (got[k].keep_id, got[k].group_size, got[k].kept) == (best[t], len(groups[t]), best[t] == k)
        assert got[k].text_sha256 == hashlib.sha256(t.encode()).hexdigest()
    kept = drop_exact_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(best.values())
    assert exact_duplicates(empty).count() == drop_exact_duplicates(empty).count() == 0


def test_jaccard_classes_match_all_pairs(docs, texts, empty):
    def shingles(text):
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[k : k + 4]) for k in range(max(len(words) - 3, 1))} if words else set()

    sets = [shingles(t) for t in texts]
    want = classes(len(sets), lambda a, b: sets[a] and sets[b] and 10 * len(sets[a] & sets[b]) >= 7 * len(sets[a] | sets[b]))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_classes(docs, words=4, percent=70).collect()}
    assert got == {k: (len(s), want[k]) for k, s in enumerate(sets)}
    assert len(set(want)) < len(sets) - 10
    assert near_duplicate_classes(empty).count() == 0


@pytest.mark.parametrize("words", [4, 5])
def test_jaccard_takes_a_table_of_one_short_text(spark, words):
    rows = near_duplicate_classes(spark.createDataFrame([(1, "two words")], "doc_id long, text string"), words=words).collect()
    assert [(r.doc_id, r.n_shingles, r.component_id) for r in rows] == [(1, 1, 1)]


def test_hilbert_curve_visits_neighbours():
    grid = np.indices((8, 8, 8)).reshape(3, -1)
    order = np.argsort(hilbert_index(list(grid), 3))
    assert (np.abs(np.diff(grid[:, order], axis=1)).sum(axis=0) == 1).all()


def test_shards_have_equal_counts_and_gapless_slots(docs, empty):
    rows = docs.select("doc_id", "text", F.length("text").alias("size"))
    got = shard_documents(rows, 7, ["text", "size"], ["doc_id"]).collect()
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(7)}
    assert len(got) == docs.count() and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(s == list(range(len(s))) for s in slots.values())
    assert shard_documents(empty.select("doc_id"), 7, ["doc_id"], ["doc_id"]).count() == 0


def test_warc_round_trip_in_chunks(spark, tmp_path):
    bodies = [b"", None, b"short", b"short", b"a\r\n\r\nb\r\n" * 30, b"a\r\n\r\nb\r\n" * 30, bytes(range(256)) * 9, "é".encode() * 500 + b"\r\n"]
    pages = spark.createDataFrame([(k, None if k == 2 else "http://a/\r\nb", b) for k, b in enumerate(bodies)], "id long, u string, b binary")
    write_warc(pages, f"{tmp_path}/warc", "id", "u", "b", chunk=100)
    chunks = read_warc(spark, f"{tmp_path}/warc")
    parts = {}
    for r in sorted(chunks.collect(), key=lambda r: r.chunk):
        parts[int(r.record)] = parts.get(int(r.record), b"") + bytes(r.payload)
        assert len(r.payload) <= 100 and (r.type == "revisit" or r.sha256_so_far == hashlib.sha256(parts[int(r.record)]).hexdigest())
    assert parts == {k: b"" if k == 5 else b or b"" for k, b in enumerate(bodies)}
    got = {int(r.record): (r.payload_bytes, r.payload_digest, r.type, r.refers_to) for r in archived_records(chunks).collect()}
    for k, b in enumerate(b or b"" for b in bodies):
        assert got[k] == (len(b), hashlib.sha256(b).hexdigest(), *(("revisit", "4") if k == 5 else ("response", None)))


def test_packing_places_every_id_once(docs, texts, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    rows = pack_documents(docs, path, sequence=256, with_ids=True).collect()
    for k, text in enumerate(texts):
        ids = [i for r in sorted((r for r in rows if r.doc_id == k), key=lambda r: r.start) for i in r.ids]
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
    for s in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == s), key=lambda r: r.offset):
            assert (r.offset, r.length, r.ids_crc32) == (end, len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes()))
            end += r.length
        assert end <= 256
    assert pack_documents(empty, path).count() == 0


def test_pieces_equal_the_library_and_decode_exactly(docs, texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, own = SentencePieceProcessor(model_file=path), PieceModel(path)
    for text in ["  a  b\n\n c ", "=" * 300, "thethe" * 90, "don't (x), 3.14 <s>", "🙂é日本"]:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text)
    encoded = encode_pieces(docs, path)
    assert all(r.ids == (None if texts[r.doc_id] is None else library.encode(texts[r.doc_id])) for r in encoded.collect())
    assert {r.doc_id: r.text for r in decode_pieces(encoded, path).collect()} == dict(enumerate(texts))


def test_toxicity_finds_disguised_words_of_unseen_texts(spark, empty):
    rng = random.Random(3)
    words = ["river", "stone", "quiet", "garden", "window", "paper", "yellow", "morning"]
    # Made-up texts in which "grumblefoot" stands for an insult.
    make = lambda bad: " ".join([*rng.choices(words, k=12), *(["grumblefoot"] if bad else [])])
    known = spark.createDataFrame([(k, make(k % 4 == 0), int(k % 4 == 0)) for k in range(400)], "doc_id long, text string, toxic int")
    model = toxicity_model(known.drop("toxic"), known.drop("text"))
    tests = ["you Grumblefoot", "g r u m b l e f o o t", "grumbl3f00t", "gruuuumblefoot", "quiet garden", None, "", "a a a a 12 !!"]
    tests += ["you are a g r u m b l e f o o t", "I g r u m b l e f o o t", "9rum813f007", "ggrruummbblleeffoott", "grummblefoot"]
    rows = spark.createDataFrame(list(enumerate(tests)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity_scores(rows, model).collect()}
    assert [scores[k] >= 0.5 for k in range(len(tests))] == [True] * 4 + [False] * 4 + [True] * 5
    assert toxicity_scores(empty, model).count() == 0


def test_vector_classes_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(30, 16))
    vectors = [*base, *(base[:10] + rng.normal(size=(10, 16)) * 0.05), *(base[:1] + rng.normal(size=(40, 16)) * 0.04), base[0], base[0] * 3]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None, *[1.0] * 15]]
    rows = [(k, v.tolist(), k % 2 if k < 40 else 0) for k, v in enumerate(vectors)]
    rows += [(100 + k, v, 0) for k, v in enumerate(odd)] + [(200, base[0].tolist(), None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[: len(vectors)]])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    want = classes(len(vectors), lambda a, b: near[a, b])
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(df).collect()}
    assert got == {k: (int(near[k].sum()) - 1, want[k], want[k] == k) for k in range(len(vectors))} | {k: (0, k, True) for k in (100, 101, 102, 103, 200)}
    assert near_duplicate_vectors(df.limit(0)).count() == 0


def test_vectors_of_every_dimension_link_among_themselves(spark):
    rng = np.random.default_rng(5)
    vectors = []
    for size, n in ((8, 40), (3, 12), (1, 3), (30, 12)):
        base = rng.normal(size=(n, size))
        vectors += [*base, *(base * 2), *(base + rng.normal(size=base.shape) * 0.02)]
    df = spark.createDataFrame([(k, v.tolist(), 0) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    unit = [v / np.linalg.norm(v) for v in vectors]
    near = np.array([[len(a) == len(b) and a @ b >= 0.98 for a in unit] for b in unit])
    want = classes(len(vectors), lambda a, b: near[a, b])
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(df).collect()}
    assert got == {k: (int(near[k].sum()) - 1, want[k]) for k in range(len(vectors))}


def test_licence_notices(spark):
    lines = ["Text.\nLicensed under the Apache License, Version 2.0.\nMore.", "licensed under  CC BY-SA 4.0", "Her licence expired.", None, "", "Licensed under the Apache License, Version 1.1"]
    rows = licence_notices(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence, r.words_different) for r in rows) == [(0, "Apache-2.0", 0), (1, "CC-BY-SA-4.0", 0)]
    assert lines[0][rows[0].start : rows[0].end].startswith("Licensed")


def test_every_licence_notice_of_a_text_is_found(spark):
    apache, mit = "Licensed under the Apache License, Version 2.0", "Released under the MIT License"
    lines = [f"{apache}. {mit}. {apache}.", f"A licence {'x ' * 90}{apache} and more", apache.replace(", ", ",\n"), f"{mit}\n{apache}"]
    rows = licence_notices(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    got = [[(r.licence, lines[k][r.start : r.end]) for r in sorted(rows, key=lambda r: r.start) if r.doc_id == k] for k in range(4)]
    a, m = ("Apache-2.0", apache), ("MIT", mit)
    assert got == [[a, m, a], [a], [("Apache-2.0", lines[2])], [m, a]]


def test_personal_data_and_redaction(spark, docs, empty):
    # Invented addresses and numbers.
    lines = ["Mail a.b@ex-1.example.org, call +1 (555) 010-9999.", "10.0.0.1 and 10.0.0.999", "4111 1111 1111 1111 4111111111111112", None, "", "@ a@b +1"]
    rows = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, lines[r.doc_id][s.start : s.end]) for s in r.strict] for r in personal_data(rows).collect()}
    assert got == {0: [("email", "a.b@ex-1.example.org"), ("phone", "+1 (555) 010-9999")], 1: [("ip", "10.0.0.1")], 2: [], 3: [], 4: [], 5: []}
    clean = {r.doc_id: r.text for r in redact_documents(rows).collect()}
    assert clean[0] == "Mail [EMAIL], call [PHONE]." and clean[3] is None
    assert personal_data(docs).count() == docs.count() and personal_data(empty).count() == 0


def test_rare_keys_are_found_among_many_addresses(spark):
    # Made-up keys, numbers and addresses.
    rng = random.Random(11)
    key = lambda: "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ", k=12)) + "".join(rng.choices("a1B2c3D4e5F6", k=12))
    lines = [" ".join(f"10.{rng.randrange(256)}.{k % 256}.{rng.randrange(256)}" for k in range(200)) for _ in range(200)]
    lines += [f"token = {key()}" for _ in range(100)] + [f"number = {rng.randrange(10**23, 10**24)}" for _ in range(100)]
    lines += [f"see {key()} there" for _ in range(20)]
    rows = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {r.doc_id for r in personal_data(rows, sample=1000).collect() if any(s.kind == "secret" for s in r.spans)}
    assert found == {*range(200, 300), *range(400, 420)}


@pytest.mark.parametrize("size", [12, 201, 342, 100_000])
def test_keys_of_any_length_are_proposed(size):
    # A made-up key.
    key = ("abcdefgh1J" * size)[:size]
    spans = proposals(f"token = {key};")[1]
    assert [s[:4] for s in spans] == [("secret", 8, 8 + size, 1)]
