"""Passages cover all texts, and a text's leaks are the same whatever texts stand before it in its batch."""

import numpy as np
import pyarrow as pa

from modelyard.llm import contamination
from modelyard.llm.byteblocks import text_blocks


def test_leaks_do_not_depend_on_neighbouring_texts():
    words = " ".join(f"word{i}" for i in range(20))
    items = contamination.read_items([(1, words)])
    vocabulary = np.unique(items[0].words)
    n = len(vocabulary)
    index = contamination.Index(items, vocabulary, np.append(np.ones(n), 0.0), np.ones(contamination.CELLS),
                                np.vstack([np.eye(n), np.zeros(n)]).astype(np.float32),
                                np.full((1, n), n ** -0.5, dtype=np.float32))
    classes = contamination._window_classes(items)
    found = []
    for before in range(4):
        block = next(text_blocks(pa.array(["x " * before, "other " * 4 + words])))
        found.append(contamination.search_block(index, classes, block))
    assert found[0].keys() == {(1, 0)}
    assert all(f == found[0] for f in found)


def test_latent_space_sees_every_word_of_the_corpus(spark):
    vocabulary = np.unique(contamination._hashes_of("red green blue"))
    texts = spark.createDataFrame([(f"red x{i} green " + "blue " * (i % 7),) for i in range(300)] + [(None,), ("",)], "text string")
    passages = [r.words for r in contamination.corpus_passages(texts, vocabulary, 4).collect()]
    assert max(map(len, passages)) <= 4
    assert sum(map(len, passages)) == 300 * 2 + sum(i % 7 for i in range(300))

    # The same product as with the whole matrix at once.
    weights, items = np.array([1.0, 2.0, 3.0]), np.array([[0.0, 0.6, 0.8]])
    rows = np.array([np.bincount(p, minlength=3) * weights for p in passages])
    rows /= np.sqrt(np.maximum(1.0, [(weights[p] ** 2).sum() for p in passages]))[:, None]
    whole = np.vstack([rows, items])
    basis = contamination.latent_basis(spark.createDataFrame([(p,) for p in passages], "words array<int>"), items, weights, 1)
    start = np.random.default_rng(7).standard_normal((3, 1))
    once = np.linalg.qr(whole.T @ (whole @ start))[0]
    assert np.allclose(abs(basis), abs(np.linalg.qr(whole.T @ (whole @ once))[0]), atol=1e-5)
