"""Edge cases of the reports and the raw layer, and the shape of the plans."""

from __future__ import annotations

import datetime as dt

from civicflow.operators import analytics, clean
from civicflow.schema import STORED_SCHEMA
from civicflow.session import work_dir
from civicflow.sources.raw_layer import read_raw_layer, write_raw_layer
from civicflow.tables import RequestTable


def _stored(spark, rows):
    """Made-up stored rows from (key, day, status, complaint, agency_name, borough)."""
    full = []
    for key, day, status, complaint, agency, borough in rows:
        created = dt.datetime.combine(day, dt.time(9))
        full.append((key, created, None, "A", agency, complaint, None, status, borough, None, None, None,
                     created, day))
    return spark.createDataFrame(full, STORED_SCHEMA)


def test_null_and_lowercase_status(spark):
    day = dt.date(2026, 1, 1)
    df = _stored(spark, [(1, day, "Closed", "x", "a", None), (2, day, "closed", "x", "a", None),
                         (3, day, "Pending", "x", "a", None), (4, day, None, "x", "a", None)])
    assert [tuple(r) for r in analytics.daily_metrics(df).collect()] == [(day, 4, 1, 2)]


def test_sparse_dates_and_null_agencies(spark):
    days = [dt.date(2026, 1, 1), dt.date(2026, 1, 5), dt.date(2026, 1, 20)]
    df = _stored(spark, [(i, d, "Open", "x", None, "BRONX") for i, d in enumerate(days)])
    assert [r[0] for r in analytics.daily_metrics(df).collect()] == list(reversed(days))
    assert {r[0] for r in analytics.borough_trends(df).collect()} == {days[-1]}
    assert {r[0] for r in analytics.status_trends(df).collect()} == {days[-1]}
    assert analytics.top_agencies(df).count() == 0
    empty = spark.createDataFrame([], STORED_SCHEMA)
    assert analytics.daily_metrics(empty).count() == 0 and analytics.latest_day(empty).count() == 0


def test_ties_break_by_label_with_null_first(spark):
    day = dt.date(2026, 1, 1)
    labels = [None] + [f"type {c}" for c in "kjihgfedcb"]
    df = _stored(spark, [(i, day, "Open", label, "a", None) for i, label in enumerate(labels)])
    top = [r[0] for r in analytics.top_complaints(df).collect()]
    assert top == [None] + [f"type {c}" for c in "bcdefghij"]


def test_borough_values_after_stripping(spark):
    # Made-up raw rows: padded BRONX passes, blank becomes '' and fails, Bronx fails, null passes.
    rows = [(1, i, str(i + 1), "2026-01-01T00:00:00", b) for i, b in
            enumerate(["\tBRONX\n", "  ", "Bronx", None])]
    raw = spark.createDataFrame(rows, "run_id BIGINT, _seq BIGINT, unique_key STRING, created_date STRING, borough STRING")
    got = {r["unique_key"]: r["borough"] for r in clean.clean_requests(raw).collect()}
    assert got == {1: "BRONX", 2: "", 3: "Bronx", 4: None}


def test_same_day_rerun_replaces_only_that_day(spark):
    path = work_dir(spark, "raw") + "/raw"
    schema = "run_id BIGINT, feed STRING, run_date DATE, _seq BIGINT, unique_key STRING"
    d1, d2 = dt.date(2026, 3, 19), dt.date(2026, 3, 20)
    first = spark.createDataFrame([(1, "f", d1, 0, "a"), (2, "f", d2, 0, "b")], schema)
    write_raw_layer(first, first.select("run_id", "feed", "run_date").distinct(), path)
    rerun = spark.createDataFrame([(3, "f", d2)], "run_id BIGINT, feed STRING, run_date DATE")
    write_raw_layer(spark.createDataFrame([], schema), rerun, path)
    assert read_raw_layer(spark, path, run_date=d2).count() == 0
    assert [r["unique_key"] for r in read_raw_layer(spark, path, run_date=d1).collect()] == ["a"]


def test_plans_prune_dates_and_avoid_python(spark, small, capsys):
    table = RequestTable(spark, work_dir(spark, "t")).load_snapshot(
        spark.read.parquet(f"{small}/stored_requests.parquet"))
    capsys.readouterr()
    analytics.top_complaints(table.read()).explain("formatted")
    text = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(request_date" in text and "Subquery" in text
    assert "ReadSchema: struct<complaint_type:string>" in text and "TakeOrderedAndProject" in text
    clean.clean_requests(spark.read.parquet(f"{small}/raw_requests.parquet")).explain("formatted")
    cplan = capsys.readouterr().out
    assert "EvalPython" not in cplan and "partial_max_by" in cplan


def test_raw_layer_lands_copies_once_in_compressed_files(spark, tmp_path):
    # Made-up records: the second comes twice, the last one has its position in another run.
    schema = "run_id BIGINT, _seq BIGINT, feed STRING, run_date DATE, unique_key STRING"
    day = dt.date(2026, 3, 1)
    rows = [(1, 0, "a", day, "7"), (1, 1, "a", day, "8"), (1, 1, "a", day, "8"), (2, 1, "b", day, "8")]
    records = spark.createDataFrame(rows, schema)
    write_raw_layer(records, records.select("run_id", "feed", "run_date"), str(tmp_path / "raw"), distinct=True)
    landed = read_raw_layer(spark, str(tmp_path / "raw")).select("run_id", "_seq", "feed", "run_date", "unique_key")
    assert sorted(map(tuple, landed.collect())) == sorted(set(rows))
    assert {p.suffix for p in (tmp_path / "raw").glob("*/*/part-*")} == {".gz"}
