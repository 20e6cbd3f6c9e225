"""Cleaning jobs against the plain-Python rules, on generated and made-up odd rows."""

from __future__ import annotations

import datetime as dt
import math

from civicflow.jobs import cleaning
from civicflow.operators import clean
from civicflow.schema import REQUEST_FIELDS

import brute


def _raw_dicts(spark, folder):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/raw_requests.parquet").collect()]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b))
    return a == b


def _check_clean(got_rows, expect):
    got = {r["unique_key"]: tuple(r[c] for c in REQUEST_FIELDS) for r in got_rows}
    assert got.keys() == expect.keys()
    for k, row in expect.items():
        assert all(_same(x, y) for x, y in zip(got[k], row)), (k, got[k], row)


def test_clean_requests_matches_python_rules(spark, small):
    got = cleaning.clean_requests(spark, small).collect()
    _check_clean(got, brute.clean(_raw_dicts(spark, small)))


def test_clean_requests_on_odd_rows(spark, data_root):
    odd = f"{data_root}/odd"
    got = cleaning.clean_requests(spark, odd).collect()
    _check_clean(got, brute.clean(_raw_dicts(spark, odd)))


def test_clean_ignores_partitioning(spark, small):
    raw = spark.read.parquet(f"{small}/raw_requests.parquet")
    a = clean.clean_requests(raw).collect()
    b = clean.clean_requests(raw.repartition(7, "_seq")).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_last_arrival_wins_even_when_older(spark):
    # Made-up arrivals of one key: the second is older, the third has a bad date.
    rows = [
        (1, 0, "feed", "5", "2026-03-02T00:00:00", "a"),
        (1, 1, "feed", "5", "2026-03-01T00:00:00", "b"),
        (1, 2, "feed", "5", "not a date", "c"),
    ]
    df = spark.createDataFrame(rows, "run_id BIGINT, _seq BIGINT, feed STRING, unique_key STRING, created_date STRING, status STRING")
    got = clean.clean_requests(df).collect()
    assert len(got) == 1 and got[0]["status"] == "b" and got[0]["created_date"] == dt.datetime(2026, 3, 1)
    assert got[0]["descriptor"] is None


def test_rejects_account_for_every_row(spark, small):
    raw = spark.read.parquet(f"{small}/raw_requests.parquet")
    distinct = raw.dropDuplicates(["run_id", "_seq"]).count()
    rejects = cleaning.cleaning_rejects(spark, small)
    kept = cleaning.clean_requests(spark, small).count()
    assert rejects.count() + kept == distinct
    reasons = {r["reason"] for r in rejects.collect()}
    assert reasons <= {"null_key", "null_created", "superseded"}


def test_repeat_arrivals(spark, small):
    rows = _raw_dicts(spark, small)
    seen: dict = {}
    for r in {(r["run_id"], r["_seq"]): r for r in rows}.values():
        k = brute.key(r["unique_key"])
        if k is not None:
            seen.setdefault(k, []).append(r["run_id"])
    expect = {k: (len(v), len(set(v)), min(v), max(v)) for k, v in seen.items() if len(v) > 1}
    got = {r[0]: tuple(r[1:]) for r in cleaning.repeat_arrivals(spark, small).collect()}
    assert got == expect


def test_conform_schema_keeps_every_row_and_order(spark, small):
    df = cleaning.conform_schema(spark, small)
    assert df.columns == ["run_id", "_seq"] + REQUEST_FIELDS
    assert df.count() == spark.read.parquet(f"{small}/raw_requests.parquet").count()
    empty = clean.conform_schema(spark.createDataFrame([], "run_id BIGINT, _seq BIGINT, channel STRING"))
    assert empty.columns == ["run_id", "_seq"] + REQUEST_FIELDS and empty.count() == 0
