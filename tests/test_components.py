"""Links that connected components can do without."""

from __future__ import annotations

from itertools import combinations

import pyarrow as pa

from civicflow.operators.components import _needed_links


def test_a_dense_group_needs_one_link_for_each_further_node():
    pairs = list(combinations(range(1, 41), 2)) + [(50, 52), (51, 52)]
    batches = [pa.RecordBatch.from_pydict({"a": [a for a, _ in part], "b": [b for _, b in part]}) for part in (pairs[::2], pairs[1::2])]
    links = [tuple(link.values()) for batch in _needed_links(iter(batches)) for link in batch.to_pylist()]
    assert sorted(links) == [(n, 1) for n in range(2, 41)] + [(51, 50), (52, 50)]
