"""URL rules, vector codes and spelling variants against plain Python versions, on small rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from rivulet.llm.spelling import neighbours, spelling_variants, split_words, word_counts
from rivulet.llm.url_rules import url_verdicts
from rivulet.llm.vector_codes import vector_codes

RULES = [("net", "/", "block"), ("example.NET", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr", "allow"), ("b.org", None, "block"), (None, "/", "block"), ("a.org", "/x/y/z/", "block"), ("a.org", "/x/y/z/", "allow")]


@pytest.fixture(scope="module")
def urls():
    rng = random.Random(3)
    hosts = ["net", "a.net", "example.net", "WWW.Example.Net", "myexample.net", "example.com", "x.example.com", "b.org", "a.b.org", "a.org", "..net", "", "net.", "example.net:80"]
    paths = ["", "/", "/en", "/en/", "/en/1", "/de/", "/fr", "/french", "/x/y/z/", "/x/y/zz/", "//en/", "/x/y/z/w?a=/de/", "?q=/en/", "#/en/", "/de/\n1"]
    made = [f"{rng.choice(['http', 'https'])}://{h}{p}" for h in hosts for p in paths]
    return [*made, *made[:20], None, "", "example.net/en/", "a://b://example.net/", "http://example.net" + "/en" * 20_000, "http://" + "a." * 20_000 + "net/"]


def decide(url):
    after = url.split("://", 1)[1] if url and "://" in url else ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", after).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [
        (len(h) + len(p or ""), len(h), verdict, h.lower() + (p or ""))
        for h, p, verdict in RULES
        if h and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p or "")
    ]
    _, _, verdict, rule = max(fits, default=(0, 0, "allow", None))
    return host, path, rule, verdict


def test_url_verdicts_match_trying_every_rule(spark, urls):
    pages = spark.createDataFrame([(k, u, "h", "p", "r") for k, u in enumerate(urls)], "page_id long, url string, host string, path string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in url_verdicts(pages.repartition(3), rules).collect()}
    assert got == {k: decide(u) for k, u in enumerate(urls)}
    assert url_verdicts(pages.limit(0), rules).count() == 0
    assert url_verdicts(pages.union(pages), rules).count() == 2 * len(urls)
    assert {r.verdict for r in url_verdicts(pages, rules.limit(0), otherwise="block").collect()} == {"block"}


def plain_codes(rows):
    kept = {k: [math.floor(1024 * x) for x in v] for k, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // 4
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(kept[k], p) for k in sorted(kept)[:256]] for p in range(4)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), k) for k, e in enumerate(book))

    for _ in range(4):
        for p, book in enumerate(books):
            near = {}
            for v in kept.values():
                near.setdefault(nearest(cut(v, p), book)[1], []).append(cut(v, p))
            for k, own in near.items():
                book[k] = [sum(c) // len(own) for c in zip(*own, strict=True)]
    found = {k: [nearest(cut(v, p), books[p]) for p in range(4)] for k, v in kept.items()}
    errors = {k: sum(d for d, _ in f) for k, f in found.items()}
    labels = {k: label for k, _, label in rows}
    by_label = Counter()
    for k, e in errors.items():
        by_label[labels[k]] += e
    digest = hashlib.sha256(",".join(str(c) for book in books for e in book for c in e).encode()).hexdigest()
    return {k: ("".join(f"{c:02x}" for _, c in f), errors[k], by_label[labels[k]], digest) for k, f in found.items()}


def test_vector_codes_match_plain_training(spark):
    rng = random.Random(5)
    rows = [(k, [rng.choice([-1.0, 0.0, 0.5, rng.gauss(0, 1)]) for _ in range(8)], rng.choice([None, 1, 2])) for k in range(270)]
    rows += [(400 + k, rows[7][1], 1) for k in range(30)]
    rows += [(501, None, 1), (502, [None] * 8, 1), (503, [float("nan")] + [0.0] * 7, 2), (504, [float("inf")] + [0.0] * 7, None), (505, [-0.0001] * 8, 3)]
    table = spark.createDataFrame([(*r, "c", 0) for r in rows], "vec_id long, embedding array<double>, label int, code string, part int")
    got = {r.vec_id: tuple(r)[1:] for r in vector_codes(table.repartition(5)).collect()}
    assert got == plain_codes(rows)
    assert vector_codes(table.limit(0)).count() == 0


def test_vectors_of_other_lengths_have_their_own_codebooks(spark):
    rows = [(1, [1.0, 2.0, 3.0, 4.0, 5.0], 1), (2, [1.0, 2.0], 1), (3, [], None), (4, [1e300] * 5, 2)]
    got = {r.vec_id: r for r in vector_codes(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert {k: (r.code, r.error) for k, r in got.items()} == {1: ("00000000", 0), 2: ("00000000", 0), 3: ("00000000", 0), 4: ("01010101", 0)}


def edits(word, known):
    letters = "abéxlonely"
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    made = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return (made & known) - {word}


def test_spelling_variants_match_trying_every_edit(spark):
    rng = random.Random(9)
    counts = {"".join(rng.choices("abé", k=rng.choice([1, 2, 5, 6, 7]))): rng.randint(1, 99) for _ in range(500)}
    long = "".join(rng.choices("abcdefgh", k=50_000))
    counts |= {long: 8, long[:30_000] + long[30_001:]: 3, "x" + long: 1, long[:9] + "x" + long[10:]: 40, "lonely": 2, "": 5}
    words = spark.createDataFrame([(w, n, "f") for w, n in [*counts.items(), (None, 3)]], "word string, n long, form string")
    got = {r.word: tuple(r)[1:] for r in spelling_variants(words).collect()}
    near = {w: edits(w, counts.keys() - {w for w in counts if len(w) > 9}) for w in counts if len(w) <= 9}
    a, b, c, d = list(counts)[-6:-2]
    near |= {a: {b, c, d}, b: {a}, c: {a}, d: {a}}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v is not None and counts[v] >= 2 * counts[w] else None for w, v in best.items()}

    def root(word):
        return word if form[word] is None else root(form[word])

    assert got == {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert spelling_variants(words.limit(0)).count() == neighbours(words.limit(0)).count() == 0


def test_words_are_runs_of_letters(spark):
    texts = ["Über-ÜBER über’s naïve Ωmega a1b", None, "", "Hello hello, HELLO", "x" * 3_000_000 + " " + "word " * 400_000, "ŀangle\U0001f600angle", "×÷×÷×"]
    plain = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-z\u00c0-\u00ff]+", t or ""))
    assert Counter(w for t in texts for part in split_words(t or "") for w in part) == plain
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    assert {r.word: r.n for r in word_counts(docs, least_letters=4, least_count=2).collect()} == {w: n for w, n in plain.items() if len(w) >= 4 and n >= 2}
    assert word_counts(docs.limit(0)).count() == 0
