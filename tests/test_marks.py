"""High-water marks: defaults, the strict filter, advancing and failing on bad text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicflow.jobs import marks as jobs
from civicflow.operators import marks


def test_default_mark_is_run_time_minus_a_day():
    run = dt.datetime(2026, 3, 19, 11, 0, 0, 500000, tzinfo=dt.timezone.utc)
    assert marks.default_mark(run) == dt.datetime(2026, 3, 18, 11, 0, tzinfo=dt.timezone.utc)


def test_strict_filter_at_the_mark(spark):
    # Made-up mark and rows around it.
    current = spark.createDataFrame([("f", dt.datetime(2026, 1, 1, 12))], "feed STRING, watermark TIMESTAMP")
    rows = spark.createDataFrame(
        [(1, 0, "f", 1, dt.datetime(2026, 1, 1, 11, 59, 59)), (1, 1, "f", 2, dt.datetime(2026, 1, 1, 12)),
         (1, 2, "f", 3, dt.datetime(2026, 1, 1, 12, 0, 0, 500000)), (1, 3, "f", 4, None)],
        "run_id BIGINT, _seq BIGINT, feed STRING, unique_key BIGINT, created_date TIMESTAMP",
    )
    assert [r["unique_key"] for r in marks.incremental_filter(rows, current).collect()] == [3]
    assert sorted(r["unique_key"] for r in marks.late_rows(rows, current).collect()) == [1, 2]
    batch = marks.batch_marks(marks.incremental_filter(rows, current))
    new = marks.advance_marks(current.withColumn("defaulted", F.lit(False)), batch).collect()
    assert new[0]["watermark"] == dt.datetime(2026, 1, 1, 12) and not new[0]["advanced"]


def test_marks_never_move_back_and_missing_stays_missing(spark):
    # Made-up marks and batch.
    current = spark.createDataFrame(
        [("a", dt.datetime(2026, 1, 5), False), ("b", dt.datetime(2026, 1, 4), True)],
        "feed STRING, watermark TIMESTAMP, defaulted BOOLEAN")
    batch = spark.createDataFrame([("a", dt.datetime(2026, 1, 3))], "feed STRING, batch_mark TIMESTAMP")
    got = {r["feed"]: r for r in marks.advance_marks(current, batch).collect()}
    assert set(got) == {"a"} and got["a"]["watermark"] == dt.datetime(2026, 1, 5)


def test_bad_mark_text_fails(spark):
    # Made-up state row with unparseable text.
    state = spark.createDataFrame([("f", "not a time", dt.datetime(2026, 1, 1))],
                                  "feed STRING, watermark STRING, updated_at TIMESTAMP")
    with pytest.raises(Exception):
        marks.normalize_watermark(state).collect()


def test_read_watermark_covers_every_feed(spark, small):
    got = jobs.read_watermark(spark, small).collect()
    feeds = {r[0] for r in spark.read.parquet(f"{small}/raw_requests.parquet").select("feed").distinct().collect()}
    assert {r["feed"] for r in got} >= feeds
    for r in got:
        if r["defaulted"]:
            assert r["watermark"] == dt.datetime(2026, 3, 18, 11)
