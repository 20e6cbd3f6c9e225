"""Hard negatives and vector codes against plain versions over all pairs."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicflow.llm import hard_negatives
from civicflow.llm.hard_negatives import mine_hard_negatives
from civicflow.llm.nearest_entries import nearest_entries
from civicflow.llm.one_bit_codes import Queries, encode
from civicflow.llm.vector_codes import compress_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, vector int, score int"


def made_up(width: int) -> list[tuple]:
    """Invented vectors: copies, ties, zeros, nulls, values that are not finite, and short ones."""
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(width)], rng.choice([1, 1, 2, 3]), "x", 0, 0) for i in range(1, 150)]
    same = [rng.gauss(0, 0.2) for _ in range(width)]
    rows += [(i, same, 1 + i % 2, "x", 0, 0) for i in range(150, 200)]
    rows += [(200, None, 1, None, 0, 0), (201, [math.nan] * width, 1, None, 0, 0), (202, [math.inf] + [0.0] * (width - 1), 1, None, 0, 0),
             (203, [None] + [0.1] * (width - 1), 1, None, 0, 0), (204, [0.1] * width, None, None, 0, 0), (205, [0.0] * width, 2, None, 0, 0),
             (210, [0.3] * (width - 3), 1, None, 0, 0), (220, [], 3, None, 0, 0), (230, [0.1] * width, 99, None, 0, 0)]
    return rows


def usable(rows: list[tuple], scale: int, width: int) -> list[tuple[int, np.ndarray, int | None]]:
    good = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    whole = [np.floor(np.array(r[1] + [0.0] * (width - len(r[1])), np.float32).astype(float) * scale).astype(int) for r in good]
    return [(r[0], v, r[2]) for r, v in zip(good, whole)]


def plain_negatives(rows: list[tuple], width: int) -> set[tuple]:
    found, rows = set(), [r for r in usable(rows, 256, width) if r[2] is not None]
    for anchor, vector, label in rows:
        if anchor % 10:
            continue
        ranked = sorted((-int(vector @ v), i, other) for i, v, other in rows if i != anchor)
        for positive, p, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [(i, -n) for n, i, other in ranked if other != label and 50 * -positive <= 100 * -n <= 95 * -positive]
            found |= {(anchor, p, rank, i, -positive, n) for rank, (i, n) in enumerate(fits[:3], 1)}
    return found


@pytest.mark.parametrize("width, at_once", [(12, 20_000), (80, 7)])
def test_hard_negatives(spark, monkeypatch, width, at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
    rows = made_up(width)
    table = spark.createDataFrame(rows + rows[:20], SCHEMA).repartition(3)  # some rows twice
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(found) > 100
    assert sorted(map(tuple, found)) == sorted(plain_negatives(rows, width))


def test_intervals_hold_the_score_and_rule_out_most_pairs():
    vectors = np.random.RandomState(1).normal(0, 60, (400, 64)).astype(int)
    low, high = Queries(vectors[:50]).intervals(np.arange(50), encode(vectors))
    scores = vectors[:50] @ vectors.T
    assert ((low <= scores) & (scores <= high)).all()
    best = np.sort(scores, axis=1)[:, -5:-4]
    assert (high >= best).mean() < 0.5


def test_nearest_entries_with_ties():
    rng = np.random.RandomState(2)
    for entries, size in [(1, 3), (16, 8), (64, 1), (40, 2)]:
        book, vectors = rng.randint(-9, 9, (entries, size)), rng.randint(-12, 12, (500, size))
        distance = ((vectors[:, None] - book) ** 2).sum(-1)
        nearest, error = nearest_entries(vectors, book)
        assert (nearest == distance.argmin(1)).all() and (error == distance.min(1)).all()


@pytest.mark.parametrize("width", [16, 21])
def test_vector_codes(spark, width):
    rows = made_up(width)
    full = -(-width // 8) * 8
    good = usable(rows, 4096, full)
    parts = np.array([v for _, v, _ in good]).reshape(len(good), 8, -1)
    books = parts[:16].transpose(1, 0, 2).copy()
    for last in [False] * 6 + [True]:
        distance = ((parts[:, :, None] - books) ** 2).sum(-1)
        codes, error = distance.argmin(-1), distance.min(-1).sum(1)
        for p, e in np.ndindex(books.shape[:2]):
            members = parts[codes[:, p] == e, p]
            if len(members) and not last:
                books[p, e] = members.sum(0) // len(members)
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    by_label = {label: int(sum(e for e, r in zip(error, good) if r[2] == label)) for label in {r[2] for r in good}}
    expected = {(r[0], bytes(c.astype(np.uint8)).hex(), int(e), by_label[r[2]], digest) for r, c, e in zip(good, codes, error)}
    found = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_tables_without_usable_rows(spark):
    for rows in ([], [(1, None, 1, None, 0, 0)]):
        table = spark.createDataFrame(rows, SCHEMA)
        assert not mine_hard_negatives(table, F.lit(True)).collect()
        assert not compress_vectors(table).collect()
