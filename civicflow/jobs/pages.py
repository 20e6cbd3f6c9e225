"""Jobs over the API page log (``api_pages``) and the raw layer it lands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.operators import clean
from civicflow.session import prepare, table, work_dir
from civicflow.sources import pages as page_log
from civicflow.sources.raw_layer import read_raw_layer, write_raw_layer


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    return table(prepare(spark), folder, "api_pages")


def paged_api_scan(spark: SparkSession, folder: str) -> DataFrame:
    return page_log.paged_api_scan(_pages(spark, folder))


def unwrap_envelope(spark: SparkSession, folder: str) -> DataFrame:
    return page_log.unwrap_envelope(_pages(spark, folder))


def raw_record_scan(spark: SparkSession, folder: str) -> DataFrame:
    return page_log.raw_record_scan(_pages(spark, folder))


def api_page_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Write one audit row per pull and read the audit back."""
    path = work_dir(spark, "page_audit") + "/api_page_audit"
    page_log.api_page_audit(_pages(spark, folder)).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def api_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Which fields each pull's records had, and where their values were null or not text."""
    return page_log.api_field_drift(_pages(spark, folder))


def bad_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantined pages to a side table and read it back."""
    path = work_dir(spark, "quarantine") + "/bad_pages"
    page_log.bad_pages(_pages(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def _land(spark: SparkSession, folder: str) -> tuple[str, DataFrame]:
    records, runs = page_log.landed_records(_pages(spark, folder), copies=True)
    path = work_dir(spark, "raw_layer") + "/raw"
    write_raw_layer(records, runs, path, distinct=True)
    return path, read_raw_layer(spark, path)


def land_api_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Land every pull's accepted records in a raw layer and read the layer back."""
    _, landed = _land(spark, folder)
    return landed.select(
        "run_id", "feed", "run_date", "_seq",
        *[c for c in landed.columns if c not in {"run_id", "feed", "run_date", "_seq", "resolution_description"}],
    )


def clean_api_records(spark: SparkSession, folder: str) -> DataFrame:
    _, landed = _land(spark, folder)
    return clean.clean_requests(landed)


# SQL (DuckDB dialect, over a view named api_pages) stating the landing jobs' results.
_RUNS_SQL = (
    "SELECT run_id, any_value(feed) AS feed, CAST(timezone('UTC', min(fetched_at)) AS DATE) AS run_date, "
    f"coalesce(bool_or(accepted AND malformed), false) AS aborted FROM ({page_log._ACCEPTED_SQL}) GROUP BY run_id"
)

_LATEST_RUNS_SQL = (
    f"SELECT * FROM ({_RUNS_SQL}) WHERE (feed, run_date, run_id) IN "
    f"(SELECT feed, run_date, max(run_id) FROM ({_RUNS_SQL}) GROUP BY feed, run_date)"
)


def landed_sql(runs_filter: str = "true") -> str:
    """Records landed by the latest, non-aborted run of each feed and date (``runs_filter``
    narrows the runs, e.g. to one run date)."""
    fields = ", ".join(f"json_extract_string(rec, '$.{c}') AS {c}" for c in page_log.REQUEST_FIELDS)
    accepted = (
        "SELECT a.run_id, a.page, a.objects, coalesce(sum(len(a.objects)) OVER (PARTITION BY a.run_id "
        "ORDER BY a.page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS page_offset "
        f"FROM ({page_log._ACCEPTED_SQL}) a JOIN ({_LATEST_RUNS_SQL}) l ON a.run_id = l.run_id "
        f"WHERE a.accepted AND NOT l.aborted AND {runs_filter}"
    )
    exploded = (
        "SELECT run_id, page, page_offset, unnest(objects) AS rec, unnest(range(len(objects))) AS position "
        f"FROM ({accepted})"
    )
    return (
        "SELECT p.run_id, l.feed, l.run_date, CAST(p.page_offset + p.position AS BIGINT) AS _seq, "
        f"{fields} FROM ({exploded}) p JOIN ({_LATEST_RUNS_SQL}) l ON p.run_id = l.run_id"
    )


LAND_API_PAGES_SQL = landed_sql()


def _clean_of(source: str) -> str:
    from civicflow.jobs.cleaning import _COERCED_FIELDS

    return (
        "SELECT unique_key, created_date, closed_date, agency, agency_name, complaint_type, descriptor, "
        f"status, borough, incident_zip, latitude, longitude FROM (SELECT run_id, _seq, {_COERCED_FIELDS} "
        f"FROM ({source})) WHERE unique_key IS NOT NULL AND created_date IS NOT NULL "
        "QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY run_id DESC, _seq DESC) = 1"
    )


CLEAN_API_RECORDS_SQL = _clean_of(LAND_API_PAGES_SQL)
