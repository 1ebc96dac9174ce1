"""Texts that once stalled or misled the corpus operators; all of them are made up."""

from __future__ import annotations

import os
import time

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from modelyard.llm import  packing, secrets, topk


def test_mid_sized_texts_fill_their_sequences(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.range(4500).select(F.col("id").alias("doc_id"), F.lit(" the" * 599).alias("text")).coalesce(1)
    held = packing.pack(packing.document_examples(docs), "doc_id", path).groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert all(r.tokens == r.end for r in held) and sum(r.tokens for r in held) == 4500 * 600
    assert sum(r.tokens < 1024 for r in held) <= 1


def test_topping_up_respects_every_limit():
    rng, limits = np.random.default_rng(1), packing.Limits(tokens=100, segments=4, loss_tokens=30)
    short = []
    for i in range(60):
        learn = np.zeros(int(rng.integers(1, 70)), bool)
        learn[:int(rng.integers(0, 20))] = True
        short.append([packing.Piece(i, 0, np.arange(len(learn)), learn, len(learn))])
    whole = {s[0].example: len(s[0].ids) for s in short}
    full, left = packing.top_up(short, limits)
    assert len(left) <= 1
    for held in full + left:
        assert len(held) <= 4 and sum(len(p.ids) for p in held) <= 100 and sum(int(p.learn.sum()) for p in held) <= 30
    for example, n in whole.items():
        parts = sorted((p for held in full + left for p in held if p.example == example), key=lambda p: p.start)
        assert np.concatenate([p.ids for p in parts]).tolist() == list(range(n))


def test_lines_of_delimiters_take_linear_time():
    start = time.process_time()
    for text in ("-=" * 40_000, 'a="' * 30_000, "x='\\'" * 20_000, "key=" * 20_000, "a" * 200_000 + "="):
        secrets.named_spans(text)
    assert time.process_time() - start < 60
    text = "=-" * 5000 + "\ndb_password = 'x9Kd82ls'"
    assert "x9Kd82ls" not in secrets.redacted(text)


def test_repeated_queries_get_their_own_lists(spark):
    x = np.random.default_rng(4).normal(size=(60, 5))
    df = spark.createDataFrame([(i % 50, [float(v) for v in row]) for i, row in enumerate(x)], "vec_id long, embedding array<double>")
    rows = [(r.query_id, r["rank"], r.vec_id, r.score) for r in topk.top_k(df, df.filter("vec_id = 3"), "vec_id", "embedding", k=4).collect()]
    whole, want = np.floor(x * 1024).astype(int), []
    for q in (3, 53):
        order = sorted((-int(s), i % 50) for i, s in enumerate(whole @ whole[q]) if i % 50 != 3)[:4]
        want += [(3, k + 1, i, -s) for k, (s, i) in enumerate(order)]
    assert sorted(rows) == sorted(want)
