"""Connected components against plain label spreading."""

from __future__ import annotations

import numpy as np
import pytest

from runway.llm import components

LINKS = {
    "none": [],
    "alone": [(3, 3), (-1, -1)],
    "chain": [(7 * i % 1009, 7 * (i + 1) % 1009) for i in range(1000)],
    "star": [(i, 500) for i in range(1000)],
    "random": np.random.default_rng(5).integers(-900, 900, (1000, 2)).tolist(),
}


def _spread(links: list) -> dict:
    label = {x: x for link in links for x in link}
    while True:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label


@pytest.mark.parametrize("name", LINKS)
def test_components_take_few_steps(spark, monkeypatch, name):
    steps = []
    monkeypatch.setattr(components, "written", lambda df, purpose, write=components.written: steps.append(purpose) or write(df, purpose))
    links = spark.createDataFrame(LINKS[name], "a bigint, b bigint").repartition(16)
    found = [tuple(row) for row in components.connected(links).collect()]
    assert len(found) == len(dict(found)) and dict(found) == _spread(LINKS[name])
    assert len(steps) <= 3


def test_tasks_contract_links_in_parts(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(components, "MOST_LINKS", 2)
    batches = [pa.RecordBatch.from_pydict({"a": [i], "b": [i + 1]}) for i in range(5)]
    parts = [batch.to_pydict() for batch in components._contracted(iter(batches))]
    assert parts == [{"a": [1, 2], "b": [0, 0]}, {"a": [3, 4], "b": [2, 2]}, {"a": [5], "b": [4]}]
