"""Hard negatives, URL rules and ranked word search against brute force on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.llm import negatives, ranked, urls

VECTORS = "vec_id long, embedding array<double>, label int, row string, positive_id int, share string"


def expected_negatives(rows, scale=256):
    """Rows (id, vector, label) sorted out one anchor at a time."""
    x = np.floor(np.array([r[1] for r in rows]) * scale).astype(np.int64)
    out = []
    for a in (i for i, r in enumerate(rows) if r[0] % 10 == 0):
        score = [int(s) for s in x @ x[a]]
        order = sorted((i for i in range(len(rows)) if rows[i][0] != rows[a][0]), key=lambda i: (-score[i], rows[i][0]))
        for p in [i for i in order if rows[i][2] == rows[a][2]][:5]:
            fits = [i for i in order if rows[i][2] != rows[a][2] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out += [(rows[a][0], rows[p][0], k + 1, rows[i][0], score[p], score[i]) for k, i in enumerate(fits[:10])]
    return sorted(out)


@pytest.mark.parametrize("size", [0.3, 4000.0, 1e6])
def test_hard_negatives_match_brute_force(spark, size):
    rng = np.random.default_rng(1)
    x = np.abs(rng.normal(size=(150, 6))) * size
    x[40:70] = x[40]  # ties
    rows = [(i, [float(v) for v in row], int(rng.integers(0, 3))) for i, row in enumerate(x)]
    rows += [rows[20], rows[33]]  # repeated rows
    odd = [(200, None, 1), (210, [1.0] * 6, None), (220, [float("nan")] * 6, 1), (230, [None] * 6, 1), (None, [1.0] * 6, 1)]
    df = spark.createDataFrame([(*r, "x", 7, "y") for r in rows + odd], VECTORS)
    got = negatives.hard_negatives(df, F.col("vec_id") % 10 == 0, "vec_id", "embedding", "label")
    assert sorted(map(tuple, got.collect())) == expected_negatives(rows)


def test_hard_negatives_of_an_empty_table(spark):
    df = spark.createDataFrame([], VECTORS)
    assert negatives.hard_negatives(df, F.col("vec_id") % 10 == 0, "vec_id", "embedding", "label").count() == 0


def test_packed_products_are_exact():
    rng = np.random.default_rng(2)
    for largest in (3, 100, 2 ** 20, 2 ** 27):
        a, x = rng.integers(-largest, largest + 1, (7, 40)), rng.integers(-largest, largest + 1, (11, 40))
        fields = negatives.Fields.fitting(40, largest)
        assert fields.count > 1 or fields.kind is np.float64
        assert (negatives.products(a, x, fields) == a @ x.T).all()


def expected_verdict(url, rules):
    rest = (url or "").partition("://")[2]
    host = re.match("[^/?#]*", rest).group()
    path = re.match("[^?#]*", rest[len(host):]).group()
    host = re.sub("[A-Z]", lambda c: c.group().lower(), host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[2], best[3] if best else "allow" if host else "block"


@pytest.mark.parametrize("partitions", [1, 7])
def test_url_rules_match_brute_force(spark, partitions):
    rng = random.Random(3)
    hosts = ["org", "a.org", "b.a.org", "xa.org", "com", "c.com", "C.Com", "a.org.", "", "b.a.org:80", "é.com"]
    paths = ["", "/", "/e", "/en", "/en/", "/en/1", "/en/12", "/en/1/x", "/EN/", "/é"]
    rules = [(h, p, rng.choice(["allow", "block"])) for h in hosts[:6] for p in paths if rng.random() < 0.6]
    pages = [f"http://{h}{p}{end}" for h in hosts for p in paths for end in ("", "?q=/en/", "#a://b")]
    pages += [None, "", "a.org/en/", "://", "http://x://a.org/", "http://" + "a." * 3000 + "org/" + "e" * 50_000, "http://a.org/\nen", pages[5]]
    df = spark.createDataFrame([(i % 300, u, "x", "y") for i, u in enumerate(pages)], "page_id long, url string, host string, rule string")
    given = spark.createDataFrame([*rules, (None, "/", "block"), ("com", "/", None)], "host string, path string, verdict string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    got = sorted(map(tuple, urls.judge(df, given).collect()), key=str)
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == sorted([(i % 300, *expected_verdict(u, rules)) for i, u in enumerate(pages)], key=str)


def test_url_rules_on_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x")], "page_id long, url string")
    rules = spark.createDataFrame([("org", None, "block")], "host string, path string, verdict string")
    assert urls.judge(pages.limit(0), rules).count() == 0
    assert [tuple(r) for r in urls.judge(pages, rules.limit(0)).collect()] == [(1, "a.org", "/x", None, "allow")]
    assert [r.rule for r in urls.judge(pages, rules).collect()] == ["org"]


def terms_of(text):
    return Counter(re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c.group().lower(), text or "")))


def expected_ranking(docs, items, k):
    held = [(i, terms_of(t)) for i, t in docs if terms_of(t)]
    n, words = len(held), sum(sum(c.values()) for _, c in held)
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            m, score = 25 + 75 * sum(c.values()) * n // words, 0
            for t, times in terms_of(text).items():
                df = sum(t in other for _, other in held)
                w = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
                score += times * w * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
            scores += [(-score, i)] if score and i is not None else []
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def test_ranked_search_matches_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    vocabulary = [f"W{i}" if i % 3 else f"é{i}" for i in range(60)]
    docs = [(i, " ".join(rng.choices(vocabulary, range(60, 0, -1), k=rng.choice([1, 5, 40, 300])))) for i in range(150)]
    docs += [(200 + i, docs[7][1]) for i in range(20)]  # ties
    docs += [(300, None), (301, ""), (302, "..."), (None, "w1 w2"), (303, "w1 " * 20_000), docs[3]]
    items = [(i, " ".join(rng.choices(vocabulary, k=12))) for i in range(8)] + [(50, None), (51, "nowhere"), (52, "")]
    monkeypatch.setattr(ranked, "BUCKET_ROWS", 16)
    rows = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, words int, score string")
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    assert sorted(map(tuple, ranked.top_documents(rows, asked, k=7).collect())) == expected_ranking(docs, items, 7)
    monkeypatch.setattr(ranked, "ITEM_CHARS", 250)  # several passes
    assert sorted(map(tuple, ranked.top_documents(rows, asked, k=7).collect())) == expected_ranking(docs, items, 7)
    assert ranked.top_documents(rows.limit(0), asked).count() == 0 == ranked.top_documents(rows, asked.limit(0)).count()
