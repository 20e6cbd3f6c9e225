"""Jobs that create, merge into, reload and rebuild the request table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.jobs.marks import FIRST_RAW_DAY, run_time
from civicflow.operators import analytics, clean, merge
from civicflow.plans.daily import load_raw_day, merge_raw_day, rebuild
from civicflow.plans.reporting import write_reports
from civicflow.schema import RAW_LAYER_SCHEMA, REQUEST_FIELDS
from civicflow.session import prepare, table, work_dir
from civicflow.sources.raw_layer import latest_run_per_day, read_raw_layer, write_raw_layer
from civicflow.tables import Merge, RequestTable, snapshot_table

# Run time of the one-off merge, backfill and reload jobs.
MERGE_RUN_TS = dt.datetime(2026, 4, 2, 11, 0, tzinfo=dt.timezone.utc)
# The overlapping loads: one takes the raw days until the first of these dates, the other the rest.
FIRST_LOAD_UNTIL, LAST_RAW_DAY = dt.date(2026, 3, 25), dt.date(2026, 4, 1)


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return table(spark, folder, "stored_requests"), table(spark, folder, "raw_requests")


def create_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create the table over the stored snapshot's location (it exists, so nothing changes)
    and create it again; both leave rows and schema as they were."""
    stored, _ = _inputs(spark, folder)
    target = snapshot_table(spark, stored, "create_table")
    RequestTable(spark, target.path).create().create()
    return target.read()


def upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the cleaned raw layer into a copy of the stored table and read it back."""
    stored, raw = _inputs(spark, folder)
    target = snapshot_table(spark, stored, "upsert")
    target.upsert(clean.clean_requests(raw), MERGE_RUN_TS)
    return target.read()


def upsert_changes(spark: SparkSession, folder: str) -> DataFrame:
    stored, raw = _inputs(spark, folder)
    return merge.upsert_changes(stored, clean.clean_requests(raw))


def upsert_touched_dates(spark: SparkSession, folder: str) -> DataFrame:
    stored, raw = _inputs(spark, folder)
    return merge.touched_date_counts(stored, clean.clean_requests(raw))


def _merged(spark: SparkSession, folder: str) -> DataFrame:
    stored, raw = _inputs(spark, folder)
    target = snapshot_table(spark, stored, "refresh")
    target.upsert(clean.clean_requests(raw), MERGE_RUN_TS)
    return target.read()


def refreshed_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_metrics(_merged(spark, folder))


def refreshed_top_complaints(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_complaints(_merged(spark, folder))


def rebuild_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the table from the raw layer alone; readers move over after the write."""
    stored, raw = _inputs(spark, folder)
    return rebuild(raw, snapshot_table(spark, stored, "rebuild"), MERGE_RUN_TS).read()


def raw_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw records into a raw layer by feed and run date and read it back."""
    _, raw = _inputs(spark, folder)
    path = work_dir(spark, "raw_layer") + "/raw"
    kept = latest_run_per_day(raw)
    write_raw_layer(kept, kept.select("run_id", "feed", "run_date").distinct(), path, distinct=True)
    return read_raw_layer(spark, path).select(
        "run_id", "feed", "run_date", "_seq",
        *[f.name for f in RAW_LAYER_SCHEMA.fields if f.name not in {"run_id", "feed", "run_date", "_seq"}],
    )


def load_raw_run_date(spark: SparkSession, folder: str) -> DataFrame:
    """Load the first run date of the raw layer into a copy of the stored table."""
    stored, raw = _inputs(spark, folder)
    root = work_dir(spark, "load_raw_day")
    day = raw.where(F.col("run_date") == F.lit(FIRST_RAW_DAY))
    write_raw_layer(day, day.select("run_id", "feed", "run_date").distinct(), f"{root}/raw", distinct=True)
    target = RequestTable(spark, f"{root}/service_requests").load_snapshot(stored)
    load_raw_day(spark, f"{root}/raw", target, FIRST_RAW_DAY, run_time(FIRST_RAW_DAY),
                 f"{root}/quality", f"{root}/run_counts")
    return target.read()


def overlapping_merges(spark: SparkSession, folder: str) -> DataFrame:
    """Merge two loads that both start from the stored table; the later one takes in the earlier.

    The first load has the raw days of the first week, the second load all later ones.
    """
    stored, raw = _inputs(spark, folder)
    target = snapshot_table(spark, stored, "overlapping_merges")
    until = F.lit(FIRST_LOAD_UNTIL)
    first = Merge(target, clean.clean_requests(raw.where(F.col("run_date") <= until)), run_time(FIRST_LOAD_UNTIL))
    second = Merge(target, clean.clean_requests(raw.where(F.col("run_date") > until)), run_time(LAST_RAW_DAY))
    first.publish()
    second.publish()
    return target.read()


def report_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw layer day by day; return the counts that the loads keep up to date for the reports."""
    stored, raw = _inputs(spark, folder)
    root = work_dir(spark, "report_summaries")
    write_raw_layer(raw, raw.select("run_id", "feed", "run_date").distinct(), f"{root}/raw", distinct=True)
    target = RequestTable(spark, f"{root}/service_requests").load_snapshot(stored)
    for day in sorted(r[0] for r in raw.select("run_date").distinct().collect()):
        merge_raw_day(spark, f"{root}/raw", target, day, run_time(day), f"{root}/quality")
    write_reports(target.summary(), f"{root}/reports", None)
    return target.summary()


__all__ = [
    "create_table", "upsert", "upsert_changes", "upsert_touched_dates", "refreshed_daily_metrics",
    "refreshed_top_complaints", "rebuild_from_raw", "raw_landing", "load_raw_run_date", "overlapping_merges",
    "report_summaries",
]


# SQL (DuckDB dialect, over views stored_requests and raw_requests) stating what the table
# jobs return, with the merge run time 2026-04-02T11:00:00Z.
def _merge_sql() -> tuple[str, str]:
    from civicflow.jobs.cleaning import CLEAN_REQUESTS_SQL

    run_ts = "TIMESTAMPTZ '2026-04-02 11:00:00+00:00'"
    cols = ("unique_key, created_date, closed_date, agency, agency_name, complaint_type, descriptor, "
            "status, borough, incident_zip, latitude, longitude")
    merged = (
        f"SELECT {cols}, loaded_at, request_date FROM stored_requests "
        f"WHERE unique_key NOT IN (SELECT unique_key FROM ({CLEAN_REQUESTS_SQL})) UNION ALL "
        + "SELECT " + ", ".join(f"b.{c.strip()}" for c in cols.split(","))
        + f", coalesce(s.loaded_at, {run_ts}) AS loaded_at, "
        f"CAST(timezone('UTC', b.created_date) AS DATE) AS request_date FROM ({CLEAN_REQUESTS_SQL}) b "
        "LEFT JOIN stored_requests s ON b.unique_key = s.unique_key"
    )
    return merged, CLEAN_REQUESTS_SQL


_MERGED_SQL, _BATCH_SQL = _merge_sql()

UPSERT_SQL = _MERGED_SQL

CREATE_TABLE_SQL = "SELECT * FROM stored_requests"

UPSERT_CHANGES_SQL = (
    "SELECT b.unique_key, CASE WHEN s.unique_key IS NULL THEN 'insert' ELSE 'update' END AS action, "
    "s.request_date AS old_date, CAST(timezone('UTC', b.created_date) AS DATE) AS new_date, "
    "coalesce(s.request_date <> CAST(timezone('UTC', b.created_date) AS DATE), false) AS moved "
    f"FROM ({_BATCH_SQL}) b LEFT JOIN stored_requests s ON b.unique_key = s.unique_key"
)

UPSERT_TOUCHED_DATES_SQL = (
    "WITH touched AS (SELECT CAST(timezone('UTC', created_date) AS DATE) AS request_date "
    f"FROM ({_BATCH_SQL}) UNION SELECT s.request_date FROM stored_requests s "
    f"WHERE s.unique_key IN (SELECT unique_key FROM ({_BATCH_SQL}))), "
    "before AS (SELECT request_date, count(*) AS n FROM stored_requests GROUP BY request_date), "
    f"after AS (SELECT request_date, count(*) AS n FROM ({_MERGED_SQL}) GROUP BY request_date) "
    "SELECT t.request_date, coalesce(b.n, 0) AS rows_before, coalesce(a.n, 0) AS rows_after, "
    "coalesce(a.n, 0) = 0 AS empty_after FROM touched t "
    "LEFT JOIN before b ON t.request_date = b.request_date LEFT JOIN after a ON t.request_date = a.request_date"
)

REFRESHED_DAILY_METRICS_SQL = (
    "SELECT request_date, count(*) AS total_requests, count(*) FILTER (WHERE status = 'Closed') "
    "AS closed_requests, count(*) FILTER (WHERE status <> 'Closed') AS open_requests "
    f"FROM ({_MERGED_SQL}) GROUP BY request_date ORDER BY request_date DESC LIMIT 7"
)

REFRESHED_TOP_COMPLAINTS_SQL = (
    f"SELECT complaint_type, count(*) AS count FROM ({_MERGED_SQL}) "
    f"WHERE request_date = (SELECT max(request_date) FROM ({_MERGED_SQL})) GROUP BY complaint_type "
    "ORDER BY count DESC, complaint_type ASC NULLS FIRST LIMIT 10"
)

REBUILD_FROM_RAW_SQL = (
    "SELECT *, TIMESTAMPTZ '2026-04-02 11:00:00+00:00' AS loaded_at, "
    f"CAST(timezone('UTC', created_date) AS DATE) AS request_date FROM ({_BATCH_SQL})"
)

RAW_LANDING_SQL = (
    "SELECT DISTINCT run_id, feed, run_date, _seq, unique_key, created_date, closed_date, agency, "
    "agency_name, complaint_type, descriptor, status, borough, incident_zip, latitude, longitude, "
    "resolution_description FROM raw_requests "
    "WHERE (feed, run_date, run_id) IN (SELECT feed, run_date, max(run_id) FROM raw_requests GROUP BY feed, run_date)"
)

def _load_day_sql() -> str:
    from civicflow.jobs.pages import _clean_of

    batch = _clean_of("SELECT * FROM raw_requests WHERE run_date = DATE '2026-03-19'")
    return (
        "SELECT unique_key, created_date, closed_date, agency, agency_name, complaint_type, descriptor, "
        "status, borough, incident_zip, latitude, longitude, loaded_at, request_date FROM stored_requests "
        f"WHERE unique_key NOT IN (SELECT unique_key FROM ({batch})) UNION ALL "
        "SELECT b.unique_key, b.created_date, b.closed_date, b.agency, b.agency_name, b.complaint_type, "
        "b.descriptor, b.status, b.borough, b.incident_zip, b.latitude, b.longitude, "
        "coalesce(s.loaded_at, TIMESTAMPTZ '2026-03-19 11:00:00+00:00') AS loaded_at, "
        f"CAST(timezone('UTC', b.created_date) AS DATE) AS request_date FROM ({batch}) b "
        "LEFT JOIN stored_requests s ON b.unique_key = s.unique_key"
    )


LOAD_RAW_RUN_DATE_SQL = _load_day_sql()


def _overlapping_sql() -> str:
    from civicflow.jobs.pages import _clean_of

    first = _clean_of("SELECT * FROM raw_requests WHERE run_date <= DATE '2026-03-25'")
    second = _clean_of("SELECT * FROM raw_requests WHERE run_date > DATE '2026-03-25'")
    fields = ", ".join(REQUEST_FIELDS)
    return (
        f"WITH first AS ({first}), second AS ({second}), "
        f"newest AS (SELECT {fields} FROM second UNION ALL SELECT {fields} FROM first WHERE unique_key NOT IN (SELECT unique_key FROM second)) "
        f"SELECT {fields}, loaded_at, request_date FROM stored_requests WHERE unique_key NOT IN (SELECT unique_key FROM newest) UNION ALL "
        f"SELECT {', '.join(f'n.{c}' for c in REQUEST_FIELDS)}, coalesce(s.loaded_at, "
        "CASE WHEN n.unique_key IN (SELECT unique_key FROM first) THEN TIMESTAMPTZ '2026-03-25 11:00:00+00:00' "
        "ELSE TIMESTAMPTZ '2026-04-01 11:00:00+00:00' END), CAST(timezone('UTC', n.created_date) AS DATE) "
        "FROM newest n LEFT JOIN stored_requests s ON n.unique_key = s.unique_key"
    )


OVERLAPPING_MERGES_SQL = _overlapping_sql()


def _summaries_sql() -> str:
    """A key's last valid arrival by run date, then run and position, is what day-by-day loads leave."""
    from civicflow.jobs.cleaning import _COERCED_FIELDS

    columns = "request_date, status, complaint_type, agency_name, borough"
    return (
        f"WITH arrivals AS (SELECT run_date, run_id, _seq, {_COERCED_FIELDS} FROM (SELECT DISTINCT * FROM raw_requests)), "
        "loaded AS (SELECT *, CAST(timezone('UTC', created_date) AS DATE) AS request_date FROM arrivals "
        "WHERE unique_key IS NOT NULL AND created_date IS NOT NULL "
        "QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY run_date DESC, run_id DESC, _seq DESC) = 1) "
        f"SELECT {columns}, count(*) AS requests FROM (SELECT {columns} FROM loaded UNION ALL "
        f"SELECT {columns} FROM stored_requests WHERE unique_key NOT IN (SELECT unique_key FROM loaded)) GROUP BY ALL"
    )


REPORT_SUMMARIES_SQL = _summaries_sql()
