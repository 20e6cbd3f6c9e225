"""Service jobs against SQL and the report job; repaired parsing and page rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicflow.functions import parse_integral_long, parse_iso_timestamp
from civicflow.jobs import quality, reports, runs, service
from civicflow.operators import service as service_rules
from civicflow.sources.pages import parse_pages
from expected import duck, rows_of


@pytest.mark.parametrize("job, sql", [
    (service.agency_backlog, service.AGENCY_BACKLOG_SQL), (service.closing_times, service.CLOSING_TIMES_SQL),
    (service.complaint_surges, service.COMPLAINT_SURGES_SQL), (service.repair_boroughs, service.REPAIR_BOROUGHS_SQL),
    (service.incident_groups, service.INCIDENT_GROUPS_SQL),
])
@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_against_sql(spark, data_root, name, job, sql):
    folder = f"{data_root}/{name}"
    assert sorted(map(repr, rows_of(job(spark, folder)))) == sorted(map(repr, duck(folder, sql)))


def test_reports_by_sql(spark, small):
    got, want = service.reports_by_sql(spark, small), reports.daily_report(spark, small)
    assert got.columns == want.columns
    assert sorted(map(repr, rows_of(got))) == sorted(map(repr, rows_of(want)))


def test_feed_freshness(spark, small):
    marks = {r.feed: r for r in service.feed_freshness(spark, small).collect()}
    stored = {r.feed for r in spark.read.parquet(f"{small}/load_state.parquet").collect()}
    for feed, row in marks.items():
        assert (row.hours is None) == (row.watermark is None) == (feed not in stored)
        if row.hours is not None:
            assert row.stalled == (row.hours > 48)


def test_key_and_offset_text(spark):
    rows = [("12\x01", "2026-03-01T00:00:00+19:00"), (" +12 ", "2026-03-01T00:00:00-04:00")]  # made up
    got = spark.createDataFrame(rows, "k STRING, t STRING").select(
        parse_integral_long("k"), F.date_format(parse_iso_timestamp("t"), "yyyy-MM-dd HH:mm")
    )
    assert rows_of(got) == [(None, "2026-02-28 05:00"), (12, "2026-03-01 04:00")]


def test_text_behind_a_page_body(spark):
    # Made-up bodies: only the first and the last are valid JSON.
    bodies = ['[{"a": 1}]', '[{"a": 1}] junk', '[{"a": 1}][{"a": 2}]', '[{"a": 1}]]', "", ' {"rows": []} ']
    pages = spark.createDataFrame(
        [(1, "f", i, 5, dt.datetime(2026, 4, 2), b) for i, b in enumerate(bodies)],
        "run_id BIGINT, feed STRING, page INT, page_size INT, fetched_at TIMESTAMP, payload STRING",
    )
    assert [r.malformed for r in parse_pages(pages).orderBy("page").collect()] == [False, True, True, True, True, False]


def test_runs_without_clean_rows(spark, tmp_path, small):
    raw = spark.read.parquet(f"{small}/raw_requests.parquet").limit(1)
    raw.withColumn("unique_key", F.lit("n/a")).write.parquet(f"{tmp_path}/raw_requests.parquet")
    for job in (quality.dq_unique, quality.dq_accepted_values):
        assert [(r.violations, r.passed, r.message) for r in job(spark, str(tmp_path)).collect()] == [(0, True, None)]
    assert runs.run_counts(spark, str(tmp_path)).dtypes[0] == ("run_id", "bigint")


def test_a_mark_that_does_not_parse_fails_the_freshness_report(spark):
    state = spark.createDataFrame([("a", "2026-03-19T00:00:00Z"), ("b", "yesterday")], "feed string, watermark string")
    with pytest.raises(Exception, match="unparseable mark"):
        service_rules.feed_freshness(state, state, dt.datetime(2026, 3, 20)).collect()


def test_surges_at_the_limit(spark):
    # Made-up counts: 28 days with one or three requests have mean 2 and deviation 1, so 5 is no surge and 6 is.
    start = dt.date(2026, 1, 1)
    counts = {day: 1 + day % 2 * 2 for day in range(28)}
    for last, surges in ((5, 0), (6, 1)):
        rows = [(start + dt.timedelta(days=d), None, "BRONX", n) for d, n in (counts | {28: last}).items()]
        summary = spark.createDataFrame(rows, "request_date date, complaint_type string, borough string, requests bigint")
        found = service_rules.complaint_surges(summary).collect()
        assert [(r["count"], r["mean"], r["stddev"]) for r in found] == [(6, 2.0, 1.0)] * surges
    quiet = [(start, "x", None, 1), (start + dt.timedelta(days=40), "x", None, 1)]
    summary = spark.createDataFrame(quiet, "request_date date, complaint_type string, borough string, requests bigint")
    assert [(r["count"], r["mean"], r["stddev"]) for r in service_rules.complaint_surges(summary).collect()] == [(1, 0.0, 0.0)]
