"""Daily-run jobs: the incremental run, its resumption, the week's catch-up and run audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.jobs.marks import run_time
from civicflow.operators import clean, quality
from civicflow.plans.daily import (
    RunPaths,
    StopBeforeMarks,
    catch_up,
    incremental_run as run_day,
    marks_history,
    run_dates,
    write_run_counts,
)
from civicflow.plans.state import MarkStore, version_of
from civicflow.session import prepare, table, work_dir
from civicflow.tables import RequestTable

# The first logged pull date of the page log.
FIRST_PULL_DAY = dt.date(2026, 4, 2)


def _setup(spark: SparkSession, folder: str, name: str, first_day: dt.date) -> tuple[DataFrame, RunPaths]:
    """Start a run folder from the folder's table snapshot and state text."""
    prepare(spark)
    paths = RunPaths(work_dir(spark, name))
    RequestTable(spark, paths.table).load_snapshot(table(spark, folder, "stored_requests"))
    seed_ts = run_time(first_day) - dt.timedelta(days=1)
    MarkStore(spark, paths.marks).seed(table(spark, folder, "load_state"), seed_ts)
    return table(spark, folder, "api_pages"), paths


def incremental_run(spark: SparkSession, folder: str) -> DataFrame:
    pages, paths = _setup(spark, folder, "incremental_run", FIRST_PULL_DAY)
    return run_day(spark, pages, paths, FIRST_PULL_DAY, run_time(FIRST_PULL_DAY)).read()


def resume_after_failure(spark: SparkSession, folder: str) -> DataFrame:
    """A run stopped after merging but before saving marks, then rerun to completion."""
    pages, paths = _setup(spark, folder, "resume_after_failure", FIRST_PULL_DAY)
    try:
        run_day(spark, pages, paths, FIRST_PULL_DAY, run_time(FIRST_PULL_DAY), stop_before_marks=True)
    except StopBeforeMarks:
        pass
    return run_day(spark, pages, paths, FIRST_PULL_DAY, run_time(FIRST_PULL_DAY)).read()


def _catch_up(spark: SparkSession, folder: str, name: str) -> tuple[RequestTable, RunPaths, list]:
    pages, paths = _setup(spark, folder, name, FIRST_PULL_DAY)
    days = [d for d in run_dates(pages) if d >= FIRST_PULL_DAY]
    return catch_up(spark, pages, paths, days, run_time), paths, days


def catch_up_runs(spark: SparkSession, folder: str) -> DataFrame:
    table_after, _, _ = _catch_up(spark, folder, "catch_up_runs")
    return table_after.read()


def catch_up_marks(spark: SparkSession, folder: str) -> DataFrame:
    _, paths, _ = _catch_up(spark, folder, "catch_up_marks")
    seed_version = version_of(run_time(FIRST_PULL_DAY) - dt.timedelta(days=1))
    return marks_history(MarkStore(spark, paths.marks), since_version=seed_version)


def run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed's daily pulls from page log to saved mark, as the week's runs recorded them."""
    _, paths, _ = _catch_up(spark, folder, "run_audit")
    return spark.read.parquet(paths.run_counts).select(
        "run_id", "feed", "run_date", "capped", "aborted", "pulled", "skipped", "upserted", "verdict", "mark_before", "mark_after"
    )


def run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """One audit row per landed run: rows pulled, rows merged and the quality verdict."""
    prepare(spark)
    raw = table(spark, folder, "raw_requests")
    per_run = clean.clean_requests(raw, keep=["run_id"])
    report = quality.quality_report(per_run, ["run_id"], raw.select("run_id"))
    counts = (
        clean.distinct_arrivals(raw)
        .groupBy("run_id")
        .agg(F.first("feed").alias("feed"), F.first("run_date").alias("run_date"),
             F.count(F.lit(1)).alias("pulled"))
        .join(per_run.groupBy("run_id").agg(F.count(F.lit(1)).alias("upserted")), "run_id", "left")
        .join(quality.verdicts(report, ["run_id"]), "run_id", "left")
        .select("run_id", "feed", "run_date", "pulled",
                F.coalesce("upserted", F.lit(0)).cast("bigint").alias("upserted"), "verdict")
    )
    path = work_dir(spark, "run_counts") + "/run_counts"
    write_run_counts(counts, path)
    return spark.read.parquet(path).select(
        F.col("run_id").cast("bigint"), "feed", "run_date", "pulled", "upserted", "verdict"
    )


# SQL (DuckDB dialect, over views api_pages, load_state, stored_requests and raw_requests)
# stating the results of the first daily run (2026-04-02 at 11:00 UTC) and the run audit.
def _daily_run_sql() -> str:
    from civicflow.jobs.cleaning import _COERCED_FIELDS
    from civicflow.jobs.marks import NORMALIZE_WATERMARK_SQL
    from civicflow.jobs.pages import landed_sql

    landed = landed_sql("l.run_date = DATE '2026-04-02'")
    coerced = f"SELECT run_id, _seq, feed, {_COERCED_FIELDS} FROM ({landed})"
    marked = (
        f"SELECT c.* FROM ({coerced}) c LEFT JOIN ({NORMALIZE_WATERMARK_SQL}) m ON c.feed = m.feed "
        "WHERE c.created_date > coalesce(m.watermark, TIMESTAMPTZ '2026-04-01 11:00:00+00:00')"
    )
    cols = ("unique_key, created_date, closed_date, agency, agency_name, complaint_type, descriptor, "
            "status, borough, incident_zip, latitude, longitude")
    batch = (
        f"SELECT {cols} FROM ({marked}) WHERE unique_key IS NOT NULL "
        "QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY run_id DESC, _seq DESC) = 1"
    )
    return (
        f"SELECT {cols}, loaded_at, request_date FROM stored_requests "
        f"WHERE unique_key NOT IN (SELECT unique_key FROM ({batch})) UNION ALL "
        + "SELECT " + ", ".join(f"b.{c.strip()}" for c in cols.split(","))
        + ", coalesce(s.loaded_at, TIMESTAMPTZ '2026-04-02 11:00:00+00:00') AS loaded_at, "
        f"CAST(timezone('UTC', b.created_date) AS DATE) AS request_date FROM ({batch}) b "
        "LEFT JOIN stored_requests s ON b.unique_key = s.unique_key"
    )


INCREMENTAL_RUN_SQL = _daily_run_sql()

RESUME_AFTER_FAILURE_SQL = INCREMENTAL_RUN_SQL


def _run_counts_sql() -> str:
    from civicflow.jobs.quality import DQ_REPORT_SQL, _RUN_BATCHES

    return (
        "SELECT r.run_id, r.feed, r.run_date, r.pulled, coalesce(u.upserted, 0) AS upserted, "
        "CASE WHEN v.ok THEN 'PASS' ELSE 'FAIL' END AS verdict FROM ("
        "SELECT run_id, any_value(feed) AS feed, any_value(run_date) AS run_date, count(*) AS pulled "
        "FROM (SELECT DISTINCT * FROM raw_requests) GROUP BY run_id) r "
        f"LEFT JOIN (SELECT run_id, count(*) AS upserted FROM ({_RUN_BATCHES}) GROUP BY run_id) u "
        "ON r.run_id = u.run_id "
        f"LEFT JOIN (SELECT run_id, bool_and(passed) AS ok FROM ({DQ_REPORT_SQL}) GROUP BY run_id) v "
        "ON r.run_id = v.run_id"
    )


RUN_COUNTS_SQL = _run_counts_sql()
