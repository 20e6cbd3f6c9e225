"""Report jobs over the stored request table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.operators import analytics, quality
from civicflow.operators.paging import ordered_page as ordered_page_of
from civicflow.session import prepare, table
from civicflow.tables import write_metrics_csv


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return table(prepare(spark), folder, "stored_requests")


def latest_day_filter(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.latest_day(_stored(spark, folder))


def trailing_days_filter(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.trailing_days(_stored(spark, folder))


def daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_metrics(_stored(spark, folder))


def daily_volume_history(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_volume_history(_stored(spark, folder))


def top_complaints(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_complaints(_stored(spark, folder))


def top_agencies(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.top_agencies(_stored(spark, folder))


def borough_trends(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.borough_trends(_stored(spark, folder))


def status_trends(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.status_trends(_stored(spark, folder))


def chart_series(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.chart_series(_stored(spark, folder))


def status_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.status_pivot(_stored(spark, folder))


def unexpected_boroughs(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.unexpected_boroughs(_stored(spark, folder))


def ordered_page(spark: SparkSession, folder: str) -> DataFrame:
    return ordered_page_of(_stored(spark, folder))


def encode_for_storage(spark: SparkSession, folder: str) -> DataFrame:
    from civicflow.operators.export import encode_for_storage as encode

    return encode(_stored(spark, folder))


def metrics_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily metrics CSV into a fresh folder and read it back as text."""
    from civicflow.session import work_dir

    path = work_dir(spark, "metrics_csv") + "/latest_metrics"
    stored = _stored(spark, folder)
    write_metrics_csv(analytics.daily_metrics(stored), path)
    return spark.read.option("header", True).schema(
        "request_date STRING, total_requests STRING, closed_requests STRING, open_requests STRING"
    ).csv(path)


def daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the day's report set; return the five reports as one long table."""
    from civicflow.plans.reporting import write_reports
    from civicflow.session import work_dir

    stored = _stored(spark, folder)
    out = work_dir(spark, "daily_report")
    # The verdict is on the newest load, the rows that the latest run brought in.
    newest = stored.agg(F.max("loaded_at").alias("loaded_at"))
    load = stored.join(newest, "loaded_at", "left_semi")
    verdict = quality.verdicts(quality.quality_report(load, []), []).first()["verdict"]
    write_reports(stored, out, verdict)
    return spark.read.parquet(f"{out}/report_long").select(
        "report", "request_date", "label", "measure", F.col("value").cast("bigint")
    )


# SQL (DuckDB dialect, over a view named stored_requests) stating the export and CSV jobs.
def _iso_sql(c: str) -> str:
    utc = f"timezone('UTC', {c})"
    return (
        f"strftime({utc}, '%Y-%m-%dT%H:%M:%S') || CASE WHEN epoch_us({c}) % 1000000 <> 0 "
        f"THEN '.' || strftime({utc}, '%f') ELSE '' END || '+00:00'"
    )


ENCODE_FOR_STORAGE_SQL = (
    f"SELECT unique_key, {_iso_sql('created_date')} AS created_date, {_iso_sql('closed_date')} AS closed_date, "
    "agency, agency_name, complaint_type, descriptor, status, borough, incident_zip, "
    "CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude, "
    "CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude, "
    f"{_iso_sql('loaded_at')} AS loaded_at, strftime(request_date, '%Y-%m-%d') AS request_date "
    "FROM stored_requests"
)

METRICS_CSV_SQL = (
    "SELECT strftime(request_date, '%Y-%m-%d') AS request_date, CAST(count(*) AS VARCHAR) AS total_requests, "
    "CAST(count(*) FILTER (WHERE status = 'Closed') AS VARCHAR) AS closed_requests, "
    "CAST(count(*) FILTER (WHERE status <> 'Closed') AS VARCHAR) AS open_requests "
    "FROM stored_requests GROUP BY request_date ORDER BY request_date DESC LIMIT 7"
)

ORDERED_PAGE_SQL = (
    "SELECT CAST(floor(position / 50000) AS INTEGER) AS page, position, unique_key, created_date, "
    "closed_date, agency, agency_name, complaint_type, descriptor, status, borough, incident_zip, latitude, "
    "longitude, loaded_at, request_date FROM (SELECT row_number() OVER (ORDER BY created_date, unique_key) - 1 "
    "AS position, * FROM stored_requests) WHERE position < 250000"
)
