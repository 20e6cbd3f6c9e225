"""Jobs over what merges leave behind: request versions, skipped updates and ordered pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from civicflow.jobs.marks import FIRST_RAW_DAY, run_time
from civicflow.operators import history, marks, paging
from civicflow.plans.backfill import load_history
from civicflow.schema import REQUEST_FIELDS
from civicflow.session import prepare, table, work_dir
from civicflow.sources.pages import RAW_RECORD_SCAN_SQL
from civicflow.tables import RequestTable

HISTORY_RUN_TS = dt.datetime(2026, 4, 9, 12, tzinfo=dt.timezone.utc)


def request_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version that each request has had."""
    prepare(spark)
    return history.request_history(table(spark, folder, "stored_requests"), table(spark, folder, "raw_requests"))


def late_update_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What the arrivals skipped by the marks would have changed in the stored rows."""
    prepare(spark)
    raw = table(spark, folder, "raw_requests")
    current = marks.read_watermark(table(spark, folder, "load_state"), raw.select("feed"), run_time(FIRST_RAW_DAY))
    return history.late_update_audit(table(spark, folder, "stored_requests"), raw, current)


def ordered_page_from(spark: SparkSession, folder: str, page: int | None = None) -> DataFrame:
    """One page of the stored rows in creation order, or all pages when no number is given."""
    stored = table(prepare(spark), folder, "stored_requests")
    return paging.all_pages(stored) if page is None else paging.one_page(stored, page)


def history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table after loading the one-time pull of older requests."""
    prepare(spark)
    root = work_dir(spark, "history_backfill")
    target = RequestTable(spark, f"{root}/service_requests").load_snapshot(table(spark, folder, "stored_requests"))
    load_history(table(spark, folder, "history_pages"), target, root, HISTORY_RUN_TS)
    return target.read()


def _sql() -> tuple[str, str]:
    from civicflow.jobs.cleaning import _COERCED_FIELDS
    from civicflow.jobs.marks import READ_WATERMARK_SQL
    from civicflow.schema import NON_KEY_FIELDS

    fields = ", ".join(NON_KEY_FIELDS)
    arrived = f"SELECT run_id, _seq, feed, run_date, {_COERCED_FIELDS} FROM (SELECT DISTINCT * FROM raw_requests)"
    complete = "unique_key IS NOT NULL AND created_date IS NOT NULL"
    versions = (
        "WITH states AS (SELECT unique_key, NULL AS run_id, NULL AS _seq, NULL AS run_date, "
        f"{fields} FROM stored_requests UNION ALL "
        f"SELECT unique_key, run_id, _seq, run_date, {fields} FROM ({arrived}) WHERE {complete}), "
        f"steps AS (SELECT *, row_number() OVER w AS place, row({fields}) AS state, lag(row({fields})) OVER w AS before "
        "FROM states WINDOW w AS (PARTITION BY unique_key ORDER BY run_id NULLS FIRST, _seq)), "
        "starts AS (SELECT * FROM steps WHERE place = 1 OR state IS DISTINCT FROM before) "
        "SELECT unique_key, CAST(row_number() OVER w AS INTEGER) AS version, run_id, _seq, run_date, "
        f"lead(place) OVER w IS NULL AS current, {fields} FROM starts "
        "WINDOW w AS (PARTITION BY unique_key ORDER BY place)"
    )
    differs = ", ".join(f"CASE WHEN s.{c} IS DISTINCT FROM a.{c} THEN '{c}' END" for c in NON_KEY_FIELDS)
    pairs = ", ".join(f"s.{c} AS old_{c}, a.{c} AS new_{c}" for c in NON_KEY_FIELDS)
    skipped = (
        f"SELECT a.unique_key, a.run_id, a._seq, list_filter([{differs}], lambda x: x IS NOT NULL) AS changed, {pairs} "
        f"FROM (SELECT r.* FROM ({arrived}) r JOIN ({READ_WATERMARK_SQL}) m ON r.feed = m.feed "
        f"WHERE r.created_date <= m.watermark AND {complete} "
        "QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY run_id DESC, _seq DESC) = 1) a "
        "JOIN stored_requests s ON a.unique_key = s.unique_key"
    )
    return versions, skipped


# SQL (DuckDB dialect, over the tables' views) stating the jobs' results.
REQUEST_HISTORY_SQL, LATE_UPDATE_AUDIT_SQL = _sql()

ORDERED_PAGE_FROM_SQL = (
    "SELECT CAST(position // 50000 AS INTEGER) AS page, * FROM (SELECT row_number() OVER "
    "(ORDER BY created_date, unique_key) - 1 AS position, * FROM stored_requests)"
)


def _backfill_sql() -> str:
    from civicflow.jobs.pages import _clean_of

    # DuckDB shortens numbers such as 40.50, so they are put in quotes as written.
    written = r"""regexp_replace(payload, '("[a-z_]+"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '\1"\2"', 'g')"""
    pages = f"(SELECT * REPLACE ({written} AS payload) FROM history_pages)"
    batch = _clean_of(RAW_RECORD_SCAN_SQL.replace("api_pages", pages))
    fields = ", ".join(REQUEST_FIELDS)
    return (
        f"WITH batch AS ({batch}) SELECT {fields}, loaded_at, request_date FROM stored_requests "
        "WHERE unique_key NOT IN (SELECT unique_key FROM batch) UNION ALL "
        f"SELECT {', '.join(f'b.{c}' for c in REQUEST_FIELDS)}, coalesce(s.loaded_at, TIMESTAMPTZ '2026-04-09 12:00:00+00:00'), "
        "CAST(timezone('UTC', b.created_date) AS DATE) FROM batch b LEFT JOIN stored_requests s ON b.unique_key = s.unique_key"
    )


HISTORY_BACKFILL_SQL = _backfill_sql()
