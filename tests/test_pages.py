"""Page log: envelopes, the paging stop rule, records and landing."""

from __future__ import annotations

import datetime as dt

from civicflow.sources import pages as page_log

T = dt.datetime(2026, 4, 2, 11, 0)


def _pages(spark, rows):
    return spark.createDataFrame(
        [(run, "f", page, size, T + dt.timedelta(seconds=page), body) for run, page, size, body in rows],
        "run_id BIGINT, feed STRING, page INT, page_size INT, fetched_at TIMESTAMP, payload STRING",
    )


def test_envelope_shapes(spark):
    # Made-up bodies covering each envelope rule.
    rows = [
        (1, 1, 10, '{"results":[],"data":[{"a":2}]}'),
        (2, 1, 10, '{"results":"no","data":[{"a":3}]}'),
        (3, 1, 10, '[{"a":1},2,null,[4]]'),
        (4, 1, 10, "5"),
        (5, 1, 10, '{"results": [{"a": 1}'),
    ]
    counts = {r["run_id"]: r["object_rows"] for r in page_log.paged_api_scan(_pages(spark, rows)).collect()}
    assert counts == {1: 0, 2: 1, 3: 1, 4: 0, 5: 0}
    bad = {r["run_id"]: r["reason"] for r in page_log.bad_pages(_pages(spark, rows)).collect()}
    assert bad == {4: "no_row_array", 5: "malformed"}


def test_stop_rule_and_cap(spark):
    # Made-up pulls: short page, gap, cap, duplicate log entry and a malformed body.
    full = '[{"k":"1"},{"k":"2"}]'
    short = '[{"k":"3"}]'
    rows = [(1, 1, 2, full), (1, 2, 2, short), (1, 3, 2, full),        # stops after short page 2
            (2, 1, 2, full), (2, 3, 2, full),                          # gap at page 2
            (3, 1, 2, full), (3, 2, 2, full), (3, 3, 2, full), (3, 4, 2, full), (3, 5, 2, full), (3, 6, 2, full),
            (4, 1, 2, full), (4, 1, 2, full), (4, 2, 2, "{bad")]      # duplicate log entry, malformed
    got = sorted((r["run_id"], r["page"]) for r in page_log.paged_api_scan(_pages(spark, rows)).collect())
    assert got == [(1, 1), (1, 2), (2, 1), (3, 1), (3, 2), (3, 3), (3, 4), (3, 5), (4, 1), (4, 2)]
    audit = {r["run_id"]: r for r in page_log.api_page_audit(_pages(spark, rows)).collect()}
    assert audit[3]["capped"] and not audit[1]["capped"]
    assert audit[4]["aborted"] and audit[4]["records"] == 0 and audit[4]["pages_logged"] == 2
    assert audit[1]["records"] == 3 and audit[1]["ignored_pages"] == 1


def test_record_fields_and_sequence(spark):
    # Made-up bodies with padding, an extra member and a nested value.
    rows = [(1, 1, 2, '{"rows":[{"unique_key":"7","status":" Open\\t","channel":"web"},'
                      '{"unique_key":null,"borough":{"x":1}}]}'),
            (1, 2, 2, '[{"unique_key":"9"}]')]
    recs = page_log.raw_record_scan(_pages(spark, rows)).orderBy("_seq").collect()
    assert [(r["_seq"], r["unique_key"]) for r in recs] == [(0, "7"), (1, None), (2, "9")]
    assert recs[0]["status"] == " Open\t" and recs[1]["borough"] == '{"x":1}'
    assert recs[0]["descriptor"] is None


def test_landing_keeps_latest_run_of_day_and_skips_aborted(spark):
    # Made-up same-day runs of one feed.
    rows = [(1, 1, 5, '[{"unique_key":"1"}]'), (2, 1, 5, '[{"unique_key":"2"}]'),
            (3, 1, 5, '[{"unique_key":"3"}]')]
    pages = _pages(spark, rows)
    records, runs = page_log.landed_records(pages)
    assert [r["unique_key"] for r in records.collect()] == ["3"]
    assert [r["run_id"] for r in runs.collect()] == [3]


def test_numbers_keep_their_text(spark):
    # Made-up records: numbers beside strings that look like them, and inside nested values.
    body = (
        r'[{"unique_key": 30012345.0, "latitude":40.50,"longitude":-1e2, "agency":"a \" 1.50, \\", "status":"7.0"},'
        r'{"borough":{"x":1.5},"descriptor":[1,2],"agency":true,"status":null,"unique_key":12345678901234567890123}]'
    )
    rows = page_log.raw_record_scan(_pages(spark, [(1, 1, 10, body), (2, 1, 10, '[{"unique_key":"1.0"}]')]))
    first, second, third = rows.orderBy("run_id", "_seq").collect()
    assert (first.unique_key, first.latitude, first.longitude) == ("30012345.0", "40.50", "-1e2")
    assert (first.agency, first.status) == ('a " 1.50, \\', "7.0")
    assert (second.borough, second.descriptor, second.agency, second.status) == ('{"x":1.5}', "[1,2]", "true", None)
    assert (second.unique_key, third.unique_key) == ("12345678901234567890123", "1.0")


def test_page_numbers_are_taken_without_moving_bodies(spark):
    page = '[{"unique_key":"1"}]'
    for job in (page_log.paged_api_scan, page_log.api_page_audit, page_log.bad_pages):
        plan = job(_pages(spark, [(1, 1, 10, page)]))._jdf.queryExecution().optimizedPlan().toString()
        assert "payload" not in plan[: plan.rindex("Aggregate [")]


def test_landing_parses_only_bodies_of_accepted_pages(spark, small):
    records, _ = page_log.landed_records(spark.read.parquet(f"{small}/api_pages.parquet"))
    plan = records._jdf.queryExecution().optimizedPlan().toString().splitlines()
    parsing = [line.lstrip(" :+-") for line in plan if "parseJson" in line]
    # A filter that parses would run where the log is read, before its pages are chosen.
    assert parsing and not [step for step in parsing if step.startswith("Filter")]
