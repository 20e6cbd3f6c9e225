"""Near-duplicates by SimHash fingerprints and BK-trees.

A document's fingerprint has a bit set where more than half of its word shingles' hashes have
it. Documents link when their fingerprints differ in few bits. Two fingerprints that differ in
at most two of 64 bits agree on at least two of four 16-bit blocks, so each fingerprint goes to
six groups, one for each pair of blocks. A group is a shard: its fingerprints form a BK-tree,
whose children are keyed by their Hamming distance to the parent, and each search follows only
edges within the radius. Trees stay in the task that built them; nothing that grows with the
corpus is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.llm.staging import stage
from civicflow.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
BLOCK_PAIRS = tuple(combinations(range(4), 2))
# Above this many fingerprints a group is split into several trees; see _split_groups.
TREE_SIZE = 20_000


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text, unsigned; 0 without words.

    ``bytes.lower`` and ``bytes.split`` treat only ASCII letters and white space.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), seed=42)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(s), 42) for s in zip(*(words[i:] for i in range(shingle_words)))], "<u8")
    counts = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, fingerprint (BIGINT with the fingerprint's 64 bits) and text_key (a hash) of every row, staged."""
    @F.pandas_udf("bigint")
    def marked(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return stage(
        docs.select("doc_id", marked("text").alias("fingerprint"), F.xxhash64("text").alias("text_key")), "fingerprints"
    )


class BKTree:
    """Distinct numbers under the Hamming distance."""

    def __init__(self, root: int):
        self.root = (root, {})

    def add(self, value: int, radius: int) -> list[int]:
        """Insert ``value``; return the earlier values within ``radius``."""
        near, stack = [], [self.root]
        while stack:
            other, children = stack.pop()
            distance = (other ^ value).bit_count()
            if distance <= radius:
                near.append(other)
            if len(children) <= 2 * radius + 1:
                stack += [child for d, child in children.items() if abs(d - distance) <= radius]
            else:
                stack += [children[d] for d in range(distance - radius, distance + radius + 1) if d in children]
        node = self.root
        while (distance := (node[0] ^ value).bit_count()) in node[1]:
            node = node[1][distance]
        node[1][distance] = (value, {})
        return near


def _tree_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect what lies within the radius, one fewer than the values joined."""
    tree, parent, links = BKTree(values[0]), {}, []

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    for value in values[1:]:
        for other in tree.add(value, radius):
            if (a := root(value)) != (b := root(other)):
                parent[a] = b
                links.append((value, other))
    return links


def _search(radius: int):
    """Links inside each run of equal keys; the rows of a partition arrive sorted by key."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (r for b in batches for r in zip(b["key"], b["fingerprint"].to_numpy().view(np.uint64).tolist()))
        links = []
        for _, group in groupby(rows, key=itemgetter(0)):
            links += _tree_links([value for _, value in group], radius)
            if len(links) > 10_000:
                yield _signed(links)
                links = []
        yield _signed(links)

    return run


def _signed(links: list[tuple[int, int]]) -> pd.DataFrame:
    return pd.DataFrame(np.array(links, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])


def _split_groups(rows: DataFrame) -> DataFrame:
    """Groups too large for one tree, split by more equal bits.

    Two blocks are equal in such a group. Of the four bytes in the other two blocks, two are equal as
    well where at most two bits differ. The new groups have a key for each pair of bytes and its value,
    and hold no more than the 65,536 values of the remaining bits.
    """
    others = [[i for i in range(4) if i not in pair] for pair in BLOCK_PAIRS]

    def byte(k: int) -> Column:
        starts = F.array(*(F.lit(16 * other[k // 2] + 8 * (k % 2)) for other in others))
        return F.call_function("shiftrightunsigned", F.col("fingerprint"), F.get(starts, F.pmod("key", F.lit(8)))).bitwiseAND(F.lit(0xFF))

    keys = F.array(*(
        F.lit(1 << 62) + F.col("key") * F.lit(1 << 19) + (byte(i) * F.lit(1 << 8) + byte(j)) * F.lit(8) + F.lit(n)
        for n, (i, j) in enumerate(BLOCK_PAIRS)
    ))
    return rows.select(F.explode(keys).alias("key"), "fingerprint")


def near_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (a, b) that connect all fingerprints reachable in steps of ``max_bits`` or fewer.

    ``distinct`` has each fingerprint once. ``max_bits`` may be 1 or 2.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    blocks = [F.shiftrightunsigned("fingerprint", 16 * k).bitwiseAND(F.lit(0xFFFF)) for k in range(4)]
    keys = F.array(*(
        (blocks[i] * F.lit(1 << 16) + blocks[j]) * F.lit(8) + F.lit(n) for n, (i, j) in enumerate(BLOCK_PAIRS)
    ))
    rows = distinct.select(F.explode(keys).alias("key"), "fingerprint")
    sizes = stage(rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "group-sizes")
    grouped = rows.join(sizes, "key")
    small = grouped.where(F.col("n") <= tree_size).select("key", "fingerprint")
    return (
        small.union(_split_groups(grouped.where(F.col("n") > tree_size)))
        .repartition("key").sortWithinPartitions("key", "fingerprint")
        .mapInPandas(_search(max_bits), "a bigint, b bigint")
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (BIGINT), component_id (the smallest doc_id reachable) and text_key of every row.

    Texts without words (null ones too) have fingerprint 0 and link like others. ``doc_id`` must
    be a whole number. Rows with a null id take part, but never name a group that has another id.
    """
    marked = fingerprints(docs, shingle_words)
    distinct = stage(
        marked.groupBy("fingerprint").agg(F.min(F.col("doc_id").cast("bigint")).alias("first_id")), "distinct-fingerprints"
    )
    joined = connected_components(near_fingerprints(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = stage(grouped.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id", "text_key")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest ``doc_id``.

    Rows that share an id are judged by their own texts, and those in their id's group stay
    together as one document. Rows with a null id are kept, as no group can name them.
    """
    groups = near_duplicate_groups(docs.where("doc_id IS NOT NULL"), shingle_words, max_bits)
    dropped = groups.where("doc_id <> component_id").select("doc_id", "text_key")
    same = (docs["doc_id"] == dropped["doc_id"]) & (F.xxhash64(docs["text"]) == dropped["text_key"])
    return docs.join(dropped, same, "left_anti")
