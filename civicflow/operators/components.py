"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.session import staged

# Links that a task takes in at once, which bounds its memory.
STRETCH = 500_000


def connected_components(links: DataFrame) -> DataFrame:
    """node and its component (the smallest node reachable), for every node with a link.

    ``links`` has BIGINT columns ``a`` and ``b``. Each round first ties a node's larger
    neighbours to its smallest one, then its smaller neighbours likewise, until every node
    hangs on its component's smallest node. Only the links move, and each round is staged.
    Before the first round each task leaves out links between nodes that its other links connect,
    so that a dense graph takes no more room than its nodes.
    """
    needed = links.where("a <> b").select("a", "b").mapInArrow(_needed_links, "a BIGINT, b BIGINT")
    edges = staged(needed.distinct(), "links")
    state = None
    while True:
        new_state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new_state == state or not new_state[0]:
            break
        state = new_state
        both = edges.union(edges.select("b", "a"))
        edges = _star(both, "b > a").distinct()
        edges = staged(_star(edges, "true").distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )


def _needed_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each stretch of links, one link from every node to the smallest node that it reaches there."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while (up := above.setdefault(node, node)) != node:
            above[node] = node = above[up]
        return node

    def found() -> pa.RecordBatch:
        tied = [(node, top(node)) for node in list(above)]
        a, b = zip(*[link for link in tied if link[0] != link[1]])
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    taken = 0
    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            a, b = top(a), top(b)
            above[max(a, b)] = min(a, b)
        taken += len(batch)
        if taken >= STRETCH:
            yield found()
            above.clear()
            taken = 0
    if above:
        yield found()


def _star(edges: DataFrame, which: str) -> DataFrame:
    """Tie the neighbours ``b`` of each ``a`` that meet ``which``, and ``a`` itself, to the least of them."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    moved = edges.where(which).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", "m")).where("a <> b") if which == "true" else moved.where("a <> b")
