"""Cleaning, quality, mark and page-log jobs against the SQL that states them (DuckDB)."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from civicflow.jobs import cleaning, history, marks, pages, quality, reports, runs, tables
from civicflow.sources import pages as page_log

from expected import duck

CASES = [
    (cleaning.conform_schema, cleaning.CONFORM_SCHEMA_SQL),
    (cleaning.coerce_key, cleaning.COERCE_KEY_SQL),
    (cleaning.coerce_timestamps, cleaning.COERCE_TIMESTAMPS_SQL),
    (cleaning.strip_strings, cleaning.STRIP_STRINGS_SQL),
    (cleaning.coerce_coordinates, cleaning.COERCE_COORDINATES_SQL),
    (cleaning.drop_incomplete, cleaning.DROP_INCOMPLETE_SQL),
    (cleaning.dedup_keep_last, cleaning.DEDUP_KEEP_LAST_SQL),
    (cleaning.clean_requests, cleaning.CLEAN_REQUESTS_SQL),
    (cleaning.cleaning_rejects, cleaning.CLEANING_REJECTS_SQL),
    (cleaning.repeat_arrivals, cleaning.REPEAT_ARRIVALS_SQL),
    (quality.dq_report, quality.DQ_REPORT_SQL),
    (quality.dq_report_before_clean, quality.DQ_REPORT_BEFORE_CLEAN_SQL),
    (quality.dq_not_empty, quality.DQ_NOT_EMPTY_SQL),
    (quality.dq_not_null, quality.DQ_NOT_NULL_SQL),
    (quality.dq_unique, quality.DQ_UNIQUE_SQL),
    (quality.dq_accepted_values, quality.DQ_ACCEPTED_VALUES_SQL),
    (marks.normalize_watermark, marks.NORMALIZE_WATERMARK_SQL),
    (marks.read_watermark, marks.READ_WATERMARK_SQL),
    (marks.incremental_filter, marks.INCREMENTAL_FILTER_SQL),
    (marks.late_rows_missed, marks.LATE_ROWS_MISSED_SQL),
    (marks.advance_watermark, marks.ADVANCE_WATERMARK_SQL),
    (pages.paged_api_scan, page_log.PAGED_API_SCAN_SQL),
    (pages.bad_pages, page_log.BAD_PAGES_SQL),
    (pages.api_page_audit, page_log.API_PAGE_AUDIT_SQL),
    (pages.raw_record_scan, page_log.RAW_RECORD_SCAN_SQL),
]

# Jobs that write tables or compose whole runs: checked on the smallest tables only.
WHOLE_RUN_CASES = [
    (tables.upsert, tables.UPSERT_SQL),
    (tables.create_table, tables.CREATE_TABLE_SQL),
    (tables.upsert_changes, tables.UPSERT_CHANGES_SQL),
    (tables.upsert_touched_dates, tables.UPSERT_TOUCHED_DATES_SQL),
    (tables.overlapping_merges, tables.OVERLAPPING_MERGES_SQL),
    (tables.refreshed_daily_metrics, tables.REFRESHED_DAILY_METRICS_SQL),
    (tables.refreshed_top_complaints, tables.REFRESHED_TOP_COMPLAINTS_SQL),
    (tables.rebuild_from_raw, tables.REBUILD_FROM_RAW_SQL),
    (tables.raw_landing, tables.RAW_LANDING_SQL),
    (reports.encode_for_storage, reports.ENCODE_FOR_STORAGE_SQL),
    (reports.metrics_csv, reports.METRICS_CSV_SQL),
    (reports.ordered_page, reports.ORDERED_PAGE_SQL),
    (pages.land_api_pages, pages.LAND_API_PAGES_SQL),
    (pages.clean_api_records, pages.CLEAN_API_RECORDS_SQL),
    (tables.load_raw_run_date, tables.LOAD_RAW_RUN_DATE_SQL),
    (runs.run_counts, runs.RUN_COUNTS_SQL),
    (runs.incremental_run, runs.INCREMENTAL_RUN_SQL),
    (history.history_backfill, history.HISTORY_BACKFILL_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, scale, job, sql):
    folder = f"{data_root}/{scale}"
    assert _rows(job(spark, folder).collect()) == _rows(duck(folder, sql))


@pytest.mark.parametrize("job,sql", WHOLE_RUN_CASES, ids=[c[0].__name__ for c in WHOLE_RUN_CASES])
def test_whole_run_matches_sql(spark, small, job, sql):
    assert _rows(job(spark, small).collect()) == _rows(duck(small, sql))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_unwrap_envelope_matches_sql_as_parsed_json(spark, data_root, scale):
    import json

    folder = f"{data_root}/{scale}"
    sql = (
        "SELECT run_id, page, CAST(position AS INTEGER) AS position, CAST(rec AS VARCHAR) AS record FROM ("
        "SELECT run_id, page, unnest(objects) AS rec, unnest(range(len(objects))) AS position "
        f"FROM ({page_log._PARSED_SQL}))"
    )
    want = sorted((r, p, i, json.dumps(json.loads(t), sort_keys=True)) for r, p, i, t in duck(folder, sql))
    got = sorted((r["run_id"], r["page"], r["position"], json.dumps(json.loads(r["record"]), sort_keys=True))
                 for r in pages.unwrap_envelope(spark, folder).collect())
    assert got == want
