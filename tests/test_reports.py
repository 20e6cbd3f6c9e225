"""Reports against the SQL that states them, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from civicflow.jobs import reports
from civicflow.operators import analytics

from expected import duck, rows_of

CASES = [
    ("latest_day_filter", analytics.LATEST_DAY_SQL),
    ("trailing_days_filter", analytics.TRAILING_DAYS_SQL),
    ("daily_metrics", analytics.DAILY_METRICS_SQL),
    ("daily_volume_history", analytics.DAILY_VOLUME_HISTORY_SQL),
    ("top_complaints", analytics.TOP_COMPLAINTS_SQL),
    ("top_agencies", analytics.TOP_AGENCIES_SQL),
    ("borough_trends", analytics.BOROUGH_TRENDS_SQL),
    ("status_trends", analytics.STATUS_TRENDS_SQL),
    ("unexpected_boroughs", analytics.UNEXPECTED_BOROUGHS_SQL),
    ("daily_report", analytics.DAILY_REPORT_SQL),
]


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple(v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v for v in r))
    return sorted(out, key=repr)


@pytest.mark.parametrize("name,sql", CASES)
def test_report_matches_sql(spark, medium, name, sql):
    got = rows_of(getattr(reports, name)(spark, medium))
    assert _norm(got) == _norm(duck(medium, sql))


def test_ordered_reports_keep_order(spark, medium):
    got = rows_of(reports.daily_metrics(spark, medium))
    assert [r[0] for r in got] == sorted((r[0] for r in got), reverse=True)
    top = rows_of(reports.top_complaints(spark, medium))
    assert top == duck(medium, analytics.TOP_COMPLAINTS_SQL)


def test_chart_series_is_borough_trends_grouped(spark, medium):
    series = {r["borough"]: [(p["request_date"], p["count"]) for p in r["series"]]
              for r in reports.chart_series(spark, medium).collect()}
    expect: dict = {}
    for day, borough, count in duck(medium, analytics.BOROUGH_TRENDS_SQL):
        expect.setdefault(borough, []).append((day, count))
    assert series == expect


def test_ordered_page_matches_a_full_sort(spark, medium):
    got = reports.ordered_page(spark, medium).select("page", "position", "unique_key").collect()
    expect = duck(medium, "SELECT unique_key FROM stored_requests ORDER BY created_date, unique_key LIMIT 250000")
    assert [r["unique_key"] for r in sorted(got, key=lambda r: r["position"])] == [r[0] for r in expect]
    assert {r["page"] for r in got} == {0}


def test_ordered_page_ranks_across_partitions(spark):
    import datetime as dt

    from civicflow.operators.paging import ordered_page

    # Made-up rows: 40 keys over 4 dates, ties on created_date broken by key.
    rows = [(k, dt.datetime(2026, 1, 1 + k % 4, 10), dt.date(2026, 1, 1 + k % 4)) for k in range(40)]
    df = spark.createDataFrame(rows, "unique_key BIGINT, created_date TIMESTAMP, request_date DATE")
    got = ordered_page(df, page_size=7, max_pages=3).orderBy("position").collect()
    expect = sorted(rows, key=lambda r: (r[1], r[0]))[:21]
    assert [r["unique_key"] for r in got] == [r[0] for r in expect]
    assert [r["page"] for r in got] == [i // 7 for i in range(21)]


def test_metrics_csv_round_trip(spark, medium):
    got = rows_of(reports.metrics_csv(spark, medium))
    expect = duck(medium, analytics.DAILY_METRICS_SQL)
    assert got == [(d.isoformat(), str(t), str(c), str(o)) for d, t, c, o in expect]


def test_daily_report_long_form(spark, medium):
    long = reports.daily_report(spark, medium)
    by_report = {}
    for r in long.collect():
        by_report.setdefault(r["report"], []).append(r)
    assert len(by_report["daily_metrics"]) == 3 * 7
    assert len(by_report["top_complaints"]) == len(duck(medium, analytics.TOP_COMPLAINTS_SQL))
    assert len(by_report["status_trends"]) == len(duck(medium, analytics.STATUS_TRENDS_SQL))


def test_status_pivot_reshapes_status_trends(spark, medium):
    pivot = reports.status_pivot(spark, medium)
    trends = duck(medium, analytics.STATUS_TRENDS_SQL)
    statuses = sorted({s for _, s, _ in trends if s is not None})
    assert pivot.columns == ["request_date"] + statuses
    counts = {(d, s): n for d, s, n in trends}
    for row in pivot.collect():
        for s in statuses:
            assert row[s] == counts.get((row["request_date"], s), 0)
    assert [r["request_date"] for r in pivot.collect()] == sorted({d for d, _, _ in trends})


def test_status_pivot_tells_statuses_apart_by_case(spark, tmp_path):
    import datetime as dt

    # Made-up statuses: some differ only in case, one is named like the date column, one holds a dot.
    first, second = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    rows = [(first, s) for s in ("Closed", "Closed", "closed", "CLOSED", None)] + [(second, s) for s in ("closed", "Request_Date", "on hold.")]
    pivot = analytics.status_pivot(spark.createDataFrame(rows, "request_date DATE, status STRING"))
    pivot.write.parquet(str(tmp_path / "pivot"))
    assert pivot.columns == ["request_date", "CLOSED", "Closed (2)", "Request_Date (2)", "closed (3)", "on hold."]
    assert [tuple(r) for r in pivot.collect()] == [(first, 1, 2, 0, 1, 0), (second, 0, 0, 1, 1, 1)]
    assert analytics.status_pivot(spark.createDataFrame([(first, None)], "request_date DATE, status STRING")).count() == 0
