"""Text that all documents have in common doesn't make all of them candidates for near duplicates."""

from __future__ import annotations

from itertools import combinations

from modelyard.llm import jaccard


def test_common_passage_makes_few_candidates(spark, monkeypatch):
    common = " ".join(f"common{i}" for i in range(60))
    blocks = [" ".join(f"block{b}word{i}" for i in range(12)) for b in range(60)]
    chosen = [p for p in combinations(range(60), 2) if (p[1] - p[0]) in (1, 7, 19, 31)]
    texts = [f"{common} {blocks[a]} {blocks[b]}" for a, b in chosen]
    texts.append(texts[0] + " more")
    compared = []
    possible = jaccard._possible

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return possible(pairs, *rest)

    monkeypatch.setattr(jaccard, "_possible", counted)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in jaccard.similar_groups(docs, words=3, percent=80).collect()}
    assert groups == {i: i for i in range(len(texts) - 1)} | {len(texts) - 1: 0}
    assert sum(compared) < 10 * len(texts)
