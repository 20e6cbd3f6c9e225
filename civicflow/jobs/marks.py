"""High-water mark jobs over ``load_state`` and the raw layer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.operators import marks
from civicflow.session import prepare, table, work_dir

# Run dates and run times of the daily jobs (runs happen at 11:00 UTC).
FIRST_RAW_DAY = dt.date(2026, 3, 19)
RUN_HOUR = dt.time(11, 0, tzinfo=dt.timezone.utc)


def run_time(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day, RUN_HOUR)


def normalize_watermark(spark: SparkSession, folder: str) -> DataFrame:
    return marks.normalize_watermark(table(prepare(spark), folder, "load_state"))


def read_watermark(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    state = table(spark, folder, "load_state")
    raw = table(spark, folder, "raw_requests")
    return marks.read_watermark(state, raw.select("feed"), run_time(FIRST_RAW_DAY))


def _marked_rows(spark: SparkSession, folder: str):
    prepare(spark)
    state = table(spark, folder, "load_state")
    raw = table(spark, folder, "raw_requests")
    current = marks.read_watermark(state, raw.select("feed"), run_time(FIRST_RAW_DAY))
    return marks.coerced_arrivals(raw), current


def incremental_filter(spark: SparkSession, folder: str) -> DataFrame:
    rows, current = _marked_rows(spark, folder)
    return marks.incremental_filter(rows, current)


def late_rows_missed(spark: SparkSession, folder: str) -> DataFrame:
    rows, current = _marked_rows(spark, folder)
    return marks.late_rows(rows, current)


def advance_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Marks after the first raw day, saved as one row per feed and read back."""
    prepare(spark)
    state = table(spark, folder, "load_state")
    raw = table(spark, folder, "raw_requests")
    new = marks.advance_watermark(state, raw, FIRST_RAW_DAY, run_time(FIRST_RAW_DAY))
    path = work_dir(spark, "marks") + "/load_state"
    new.write.parquet(path)
    return spark.read.parquet(path).select("feed", "watermark", F.col("advanced"))


# SQL (DuckDB dialect, over views load_state and raw_requests) stating the mark jobs' results
# at the first raw run time, 2026-03-19T11:00:00Z.
def _mark_sql() -> str:
    from civicflow.jobs.cleaning import _WS

    text = f"trim(regexp_replace(trim(watermark, {_WS}), '^' || chr(65279), ''), {_WS})"
    pattern = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
    zone = f"regexp_extract({text}, '{pattern}', 4)"
    canonical = (
        f"regexp_extract({text}, '{pattern}', 1) || ' ' || regexp_extract({text}, '{pattern}', 2) || "
        f"CASE WHEN {zone} IN ('', 'Z') THEN '+00:00' ELSE {zone} END"
    )
    return f"CASE WHEN regexp_matches({text}, '{pattern}') THEN TRY_CAST({canonical} AS TIMESTAMPTZ) END"


NORMALIZE_WATERMARK_SQL = (
    f"SELECT feed, {_mark_sql()} AS watermark, "
    f"strftime({_mark_sql()} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS literal FROM load_state"
)

_DEFAULT_MARK = "TIMESTAMPTZ '2026-03-18 11:00:00+00:00'"

READ_WATERMARK_SQL = (
    f"SELECT f.feed, coalesce(m.watermark, {_DEFAULT_MARK}) AS watermark, m.watermark IS NULL AS defaulted "
    "FROM (SELECT feed FROM raw_requests UNION SELECT feed FROM load_state) f "
    f"LEFT JOIN ({NORMALIZE_WATERMARK_SQL}) m ON f.feed = m.feed"
)


def _keyed_sql() -> str:
    from civicflow.jobs.cleaning import _key_sql, _stamp_sql

    return (
        f"SELECT run_id, _seq, feed, {_key_sql('unique_key')} AS unique_key, "
        f"{_stamp_sql('created_date')} AS created_date FROM (SELECT DISTINCT * FROM raw_requests)"
    )


INCREMENTAL_FILTER_SQL = (
    f"SELECT r.run_id, r._seq, r.feed, r.unique_key, r.created_date FROM ({_keyed_sql()}) r "
    f"JOIN ({READ_WATERMARK_SQL}) m ON r.feed = m.feed WHERE r.created_date > m.watermark"
)

LATE_ROWS_MISSED_SQL = (
    f"SELECT r.run_id, r._seq, r.feed, r.unique_key, r.created_date, m.watermark FROM ({_keyed_sql()}) r "
    f"JOIN ({READ_WATERMARK_SQL}) m ON r.feed = m.feed WHERE r.created_date <= m.watermark"
)

ADVANCE_WATERMARK_SQL = (
    "WITH batch AS ("
    f"SELECT feed, unique_key, created_date FROM ({_keyed_sql()}) WHERE unique_key IS NOT NULL "
    "AND created_date IS NOT NULL AND run_id IN (SELECT run_id FROM raw_requests WHERE run_date = DATE '2026-03-19') "
    "QUALIFY row_number() OVER (PARTITION BY feed, unique_key ORDER BY run_id DESC, _seq DESC) = 1), "
    "bm AS (SELECT feed, date_trunc('second', max(created_date)) AS batch_mark FROM batch GROUP BY feed), "
    f"cur AS ({READ_WATERMARK_SQL}), "
    "nxt AS (SELECT cur.feed, CASE WHEN bm.batch_mark IS NULL THEN CASE WHEN cur.defaulted THEN NULL "
    "ELSE cur.watermark END ELSE greatest(cur.watermark, bm.batch_mark) END AS watermark, "
    "CASE WHEN cur.defaulted THEN NULL ELSE cur.watermark END AS stored FROM cur LEFT JOIN bm ON cur.feed = bm.feed) "
    "SELECT feed, watermark, stored IS NULL OR watermark > stored AS advanced FROM nxt WHERE watermark IS NOT NULL"
)
