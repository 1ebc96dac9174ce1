"""Connected components take little work on long chains, and tables too large for one task give the same."""

from __future__ import annotations

import random

import pytest

from modelyard.llm import components


@pytest.mark.parametrize("task_links", [1000, 500_000])
def test_chains_are_resolved_in_few_rows(spark, monkeypatch, task_links):
    nodes = list(range(5000))
    random.Random(3).shuffle(nodes)
    chains = [nodes[:4000], nodes[4000:4990], nodes[4990:]]
    links = [(a, b) for chain in chains for a, b in zip(chain, chain[1:])]
    written = []
    save = components.saved

    def counted(df, name):
        table = save(df, name)
        written.append(table.count())
        return table

    monkeypatch.setattr(components, "saved", counted)
    monkeypatch.setattr(components, "TASK_LINKS", task_links, raising=False)
    got = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {node: min(chain) for chain in chains for node in chain}
    assert sum(written) < 10 * len(links)
