"""Hard negatives: for an anchor and each of its best positives, vectors of other labels that score
nearly as high as the positive, but not so high that they are likely positives without a label.

Scores are exact inner products of whole-number vectors. Anchors are compared with all rows, a
bounded number of anchors at a time. One-bit codes give each pair an interval for its score, and
only pairs whose interval reaches a range that still takes rows are scored. Each task keeps just the
best rows of each range, whatever the number of rows that it reads.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.one_bit_codes import LEVELS, Codes, Queries, encode
from civicflow.llm.staging import stage
from civicflow.llm.vectors import as_matrix, longest, whole_vectors
from civicflow.session import work_dir

ANCHORS_AT_ONCE = 20_000
ROWS_AT_ONCE = 2_048
PAIRS_AT_ONCE = 100_000
UNBOUNDED = np.iinfo(np.int64).max
CODED = "id BIGINT, label BIGINT, vector ARRAY<BIGINT>, bits BINARY, lengths ARRAY<DOUBLE>"
FOUND = "anchor_id BIGINT, wanted BIGINT, id BIGINT, score BIGINT"
RESULT = "anchor_id BIGINT, positive_id BIGINT, rank INT, negative_id BIGINT, positive_score BIGINT, negative_score BIGINT"


def _with_codes(rows: DataFrame, width: int) -> DataFrame:
    """Adds each vector's one-bit codes, and its alignments, remaining length and length."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = encode(as_matrix(batch["vector"], width))
            lengths = np.column_stack([codes.alignments, codes.rest, codes.length])
            columns = [batch["id"], batch["label"], batch["vector"], pa.array([b.tobytes() for b in codes.bits], pa.binary()),
                       pa.array(list(lengths), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "label", "vector", "bits", "lengths"])

    return rows.mapInArrow(code, CODED)


@dataclass
class Coded:
    """A few rows of the coded table in memory."""

    id: np.ndarray
    label: np.ndarray
    vector: np.ndarray
    codes: Codes

    @staticmethod
    def of(batch: pa.RecordBatch | pa.Table, width: int) -> Coded:
        columns = {name: batch[name].combine_chunks() if isinstance(batch, pa.Table) else batch[name] for name in batch.schema.names}
        n = len(columns["id"])
        lengths = columns["lengths"].flatten().to_numpy().reshape(n, LEVELS + 2)
        bits = np.frombuffer(b"".join(columns["bits"].to_pylist()), np.uint64).reshape(n, LEVELS, -1)
        return Coded(columns["id"].to_numpy(), columns["label"].to_numpy(), as_matrix(columns["vector"], width),
                     Codes(bits, lengths[:, :LEVELS], lengths[:, LEVELS], lengths[:, LEVELS + 1]))

    def take(self, rows: np.ndarray | slice) -> Coded:
        return Coded(self.id[rows], self.label[rows], self.vector[rows], self.codes.take(rows))


@dataclass
class Wanted:
    """Score ranges to fill, sorted by anchor: each takes the ``most`` best rows from ``low`` to ``high``."""

    anchor: np.ndarray  # position of the anchor
    low: np.ndarray
    high: np.ndarray
    most: int
    same_label: bool


class _Best:
    """The best rows found so far for each wanted range; higher scores first, then smaller ids."""

    def __init__(self, wanted: Wanted, anchors: int):
        self.wanted = wanted
        self.range = self.id = self.score = np.empty(0, np.int64)
        self.first = np.searchsorted(wanted.anchor, np.arange(anchors + 1))
        self.least = wanted.low.copy()  # a range that is full takes only rows at or above its last score

    def limits(self) -> tuple[np.ndarray, np.ndarray]:
        """For each anchor, the lowest and the highest score that any of its ranges still takes."""
        low, high = np.full(len(self.first) - 1, UNBOUNDED), np.full(len(self.first) - 1, -UNBOUNDED)
        np.minimum.at(low, self.wanted.anchor, self.least)
        np.maximum.at(high, self.wanted.anchor, self.wanted.high)
        return low, high

    def add(self, anchor: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        ranges = self.first[anchor + 1] - self.first[anchor]
        pair = np.repeat(np.arange(len(anchor)), ranges)
        which = self.first[anchor][pair] + np.arange(len(pair)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
        fits = (scores[pair] >= self.least[which]) & (scores[pair] <= self.wanted.high[which])
        which, pair = which[fits], pair[fits]
        which, ids, scores = (np.concatenate(c) for c in ((self.range, which), (self.id, ids[pair]), (self.score, scores[pair])))
        order = np.lexsort((ids, -scores, which))
        which, ids, scores = which[order], ids[order], scores[order]
        rank = np.arange(len(which)) - np.searchsorted(which, which)
        kept = rank < self.wanted.most
        self.range, self.id, self.score = which[kept], ids[kept], scores[kept]
        full = rank[kept] == self.wanted.most - 1
        self.least[self.range[full]] = self.score[full]


def _compare(anchors: Coded, queries: Queries, which: np.ndarray, rows: Coded, best: _Best) -> None:
    """Score the pairs of the anchors ``which`` with ``rows`` that may still matter."""
    low, high = best.limits()
    at_once = max(1, PAIRS_AT_ONCE // max(1, len(rows.id)))
    for start in range(0, len(which), at_once):
        part = which[start : start + at_once]
        least, most = queries.intervals(part, rows.codes)
        a, r = np.nonzero((most >= low[part, None]) & (least <= high[part, None]))
        a = part[a]
        allowed = (anchors.label[a] == rows.label[r]) == best.wanted.same_label
        allowed &= anchors.id[a] != rows.id[r]
        a, r = a[allowed], r[allowed]
        for at in range(0, len(a), PAIRS_AT_ONCE):
            i, j = a[at : at + PAIRS_AT_ONCE], r[at : at + PAIRS_AT_ONCE]
            best.add(i, rows.id[j], np.einsum("ij,ij->i", anchors.vector[i], rows.vector[j]))


def _search(rows: DataFrame, anchors: Coded, wanted: Wanted, width: int) -> DataFrame:
    """anchor_id, wanted (position of the range), id, score: the best rows of each range."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, queries = _Best(wanted, len(anchors.id)), Queries(anchors.vector)
        asked = np.unique(wanted.anchor)
        for batch in batches:
            coded = Coded.of(batch, width)
            for start in range(0, len(coded.id), ROWS_AT_ONCE):
                some = coded.take(slice(start, start + ROWS_AT_ONCE))
                if not wanted.same_label:
                    _compare(anchors, queries, asked, some, best)
                    continue
                for label in np.intersect1d(some.label, anchors.label[asked]):
                    _compare(anchors, queries, asked[anchors.label[asked] == label], some.take(some.label == label), best)
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors.id[wanted.anchor[best.range]]), pa.array(best.range), pa.array(best.id), pa.array(best.score)],
            names=["anchor_id", "wanted", "id", "score"],
        )

    place = F.row_number().over(Window.partitionBy("wanted").orderBy(F.desc("score"), "id"))
    return rows.mapInArrow(search, FOUND).withColumn("rank", place).where(F.col("rank") <= wanted.most)


def mine_hard_negatives(
    rows: DataFrame,
    anchor: Column,
    id: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    share: tuple[int, int] = (50, 95),
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Components become ``floor(scale * x)``. The rows for which ``anchor`` holds are the anchors. An
    anchor's positives are the ``positives`` best other rows of its label; the negatives of a
    positive are the ``negatives`` best rows of other labels that score from ``share[0]`` to
    ``share[1]`` percent of the positive's score. Equal scores go by smaller id.

    Rows with a null label or vector, or with a null or non-finite component, take no part. Of rows
    with the same id the one with the smallest label, then vector, counts. Vectors shorter than the
    longest count as filled with zeros. An anchor without positives, or a positive without
    negatives, gives no rows, and so does an empty table.
    """
    spark = rows.sparkSession
    usable = whole_vectors(rows.where(F.col(id).isNotNull() & F.col(label).isNotNull()), vector, scale)
    one = F.min(F.struct(F.col(label).cast("bigint").alias("label"), F.col(vector).alias("vector")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    asked = F.max(F.when(anchor, 1).otherwise(0)).alias("asked")
    distinct = usable.repartition(parts, F.col(id)).groupBy(F.col(id).cast("bigint").alias("id")).agg(one.alias("one"), asked)
    plain = stage(distinct.select("id", "one.label", "one.vector", "asked"), "whole-vectors")
    width = longest(plain, "vector")
    coded = stage(_with_codes(plain, width), "one-bit-codes")
    count = plain.where("asked = 1").count()
    blocks = -(-count // ANCHORS_AT_ONCE)
    if not blocks:
        return spark.createDataFrame([], RESULT)
    named = plain.where("asked = 1").select("id")
    path = work_dir(spark, "llm-hard-negatives")
    for block in range(blocks):
        ids = named.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
        anchors = Coded.of(coded.join(ids, "id", "left_semi").toArrow(), width)
        _mine(coded, anchors, width, positives, negatives, share).write.parquet(f"{path}/block={block}")
    return spark.read.schema(RESULT).parquet(*[f"{path}/block={block}" for block in range(blocks)])


def _mine(coded: DataFrame, anchors: Coded, width: int, positives: int, negatives: int, share: tuple[int, int]) -> DataFrame:
    every = np.arange(len(anchors.id))
    open_range = np.full(len(every), UNBOUNDED)
    best = _search(coded, anchors, Wanted(every, -open_range, open_range, positives, True), width).toPandas()
    best = best.sort_values(["wanted", "rank"])
    score = best["score"].to_numpy(np.int64)
    low, high = -(-share[0] * score // 100), share[1] * score // 100
    wanted = Wanted(best["wanted"].to_numpy(np.int64), low, high, negatives, False)
    found = _search(coded, anchors, wanted, width)
    pairs = coded.sparkSession.createDataFrame(
        list(zip(range(len(best)), best["id"].tolist(), score.tolist())), "wanted BIGINT, positive_id BIGINT, positive_score BIGINT"
    )
    return found.join(F.broadcast(pairs), "wanted").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
