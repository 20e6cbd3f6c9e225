"""Cleaning jobs over the landed raw layer (``raw_requests``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions import (
    WHITE_SPACE,
    parse_decimal_double,
    parse_integral_long,
    parse_iso_timestamp,
    strip_white_space,
)
from civicflow.operators import clean
from civicflow.schema import ARRIVAL, KEY, TEXT_ATTRIBUTES
from civicflow.session import prepare, table, work_dir


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return table(prepare(spark), folder, "raw_requests")


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    return clean.conform_schema(_raw(spark, folder))


def coerce_key(spark: SparkSession, folder: str) -> DataFrame:
    rows = clean.distinct_arrivals(_raw(spark, folder))
    return rows.select(*ARRIVAL, F.col(KEY).alias("raw"), parse_integral_long(KEY).alias(KEY))


def coerce_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    rows = clean.distinct_arrivals(_raw(spark, folder))
    return rows.select(
        *ARRIVAL,
        parse_iso_timestamp("created_date").alias("created_date"),
        parse_iso_timestamp("closed_date").alias("closed_date"),
    )


def strip_strings(spark: SparkSession, folder: str) -> DataFrame:
    rows = clean.distinct_arrivals(_raw(spark, folder))
    return rows.select(*ARRIVAL, *[strip_white_space(c).alias(c) for c in TEXT_ATTRIBUTES])


def coerce_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    rows = clean.distinct_arrivals(_raw(spark, folder))
    return rows.select(
        *ARRIVAL,
        parse_decimal_double("latitude").alias("latitude"),
        parse_decimal_double("longitude").alias("longitude"),
    )


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    rows = clean.distinct_arrivals(_raw(spark, folder)).select(
        *ARRIVAL,
        parse_integral_long(KEY).alias(KEY),
        parse_iso_timestamp("created_date").alias("created_date"),
    )
    return clean.drop_incomplete(rows)


def dedup_keep_last(spark: SparkSession, folder: str) -> DataFrame:
    rows = clean.drop_incomplete(
        _raw(spark, folder).select(
            *ARRIVAL,
            parse_integral_long(KEY).alias(KEY),
            parse_iso_timestamp("created_date").alias("created_date"),
        )
    )
    return clean.keep_last_arrival(rows).select(KEY, *ARRIVAL, "created_date")


def clean_requests(spark: SparkSession, folder: str) -> DataFrame:
    return clean.clean_requests(_raw(spark, folder))


def cleaning_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rejected raw rows to a quarantine table and read it back."""
    path = work_dir(spark, "quarantine") + "/cleaning_rejects"
    clean.cleaning_rejects(_raw(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def repeat_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return clean.repeat_arrivals(_raw(spark, folder))



# SQL (DuckDB dialect, over a view named raw_requests) stating what the cleaning jobs return.
# The expressions spell out the same text rules as the Spark parsers.
_WS = "||".join(f"chr({ord(c)})" for c in WHITE_SPACE)
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_STAMP = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])"
    r"(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)


def _strip_sql(c: str) -> str:
    return f"trim({c}, {_WS})"


def _key_sql(c: str) -> str:
    s = _strip_sql(c)
    d = f"TRY_CAST({s} AS DECIMAL(38,18))"
    return f"CASE WHEN regexp_full_match({s}, '{_NUMBER}') AND {d} = trunc({d}) THEN TRY_CAST({d} AS BIGINT) END"


def _stamp_sql(c: str) -> str:
    s = _strip_sql(c)

    def g(i: int) -> str:
        return f"regexp_extract({s}, '{_STAMP}', {i})"

    text = (
        f"{g(1)} || ' ' || {g(2)} || ':' || {g(3)} || ':' || {g(4)} || left({g(5)}, 7) || "
        f"CASE WHEN {g(6)} IN ('', 'Z') THEN '+00:00' ELSE {g(6)} END"
    )
    return f"CASE WHEN regexp_matches({s}, '{_STAMP}') THEN TRY_CAST({text} AS TIMESTAMPTZ) END"


def _double_sql(c: str) -> str:
    s = _strip_sql(c)
    d = f"TRY_CAST({s} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({s}, '{_NUMBER}') AND NOT isinf({d}) THEN {d} END"


_TEXT = ("agency", "agency_name", "complaint_type", "descriptor", "status", "borough", "incident_zip")
_ARRIVALS = "(SELECT DISTINCT * FROM raw_requests)"
_COERCED_FIELDS = ", ".join(
    [f"{_key_sql('unique_key')} AS unique_key", f"{_stamp_sql('created_date')} AS created_date",
     f"{_stamp_sql('closed_date')} AS closed_date"]
    + [f"{_strip_sql(c)} AS {c}" for c in _TEXT]
    + [f"{_double_sql('latitude')} AS latitude", f"{_double_sql('longitude')} AS longitude"]
)

CONFORM_SCHEMA_SQL = (
    "SELECT run_id, _seq, unique_key, created_date, closed_date, agency, agency_name, complaint_type, "
    "descriptor, status, borough, incident_zip, latitude, longitude FROM raw_requests"
)

COERCE_KEY_SQL = f"SELECT run_id, _seq, unique_key AS raw, {_key_sql('unique_key')} AS unique_key FROM {_ARRIVALS}"

COERCE_TIMESTAMPS_SQL = (
    f"SELECT run_id, _seq, {_stamp_sql('created_date')} AS created_date, "
    f"{_stamp_sql('closed_date')} AS closed_date FROM {_ARRIVALS}"
)

STRIP_STRINGS_SQL = "SELECT run_id, _seq, " + ", ".join(f"{_strip_sql(c)} AS {c}" for c in _TEXT) + f" FROM {_ARRIVALS}"

COERCE_COORDINATES_SQL = (
    f"SELECT run_id, _seq, {_double_sql('latitude')} AS latitude, "
    f"{_double_sql('longitude')} AS longitude FROM {_ARRIVALS}"
)

_KEYED = (
    f"(SELECT run_id, _seq, feed, {_key_sql('unique_key')} AS unique_key, "
    f"{_stamp_sql('created_date')} AS created_date FROM {_ARRIVALS})"
)

DROP_INCOMPLETE_SQL = (
    f"SELECT run_id, _seq, unique_key, created_date FROM {_KEYED} "
    "WHERE unique_key IS NOT NULL AND created_date IS NOT NULL"
)

DEDUP_KEEP_LAST_SQL = (
    f"SELECT unique_key, run_id, _seq, created_date FROM {_KEYED} "
    "WHERE unique_key IS NOT NULL AND created_date IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY run_id DESC, _seq DESC) = 1"
)

CLEAN_REQUESTS_SQL = (
    "SELECT unique_key, created_date, closed_date, agency, agency_name, complaint_type, descriptor, "
    f"status, borough, incident_zip, latitude, longitude FROM (SELECT run_id, _seq, {_COERCED_FIELDS} "
    f"FROM {_ARRIVALS}) WHERE unique_key IS NOT NULL AND created_date IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY run_id DESC, _seq DESC) = 1"
)

REPEAT_ARRIVALS_SQL = (
    "SELECT unique_key, count(*) AS arrivals, count(DISTINCT run_id) AS runs, min(run_id) AS first_run, "
    f"max(run_id) AS last_run FROM {_KEYED} WHERE unique_key IS NOT NULL GROUP BY unique_key HAVING count(*) >= 2"
)

CLEANING_REJECTS_SQL = (
    "SELECT run_id, _seq, feed, raw_key, CASE WHEN unique_key IS NULL THEN 'null_key' "
    "WHEN created_date IS NULL THEN 'null_created' ELSE 'superseded' END AS reason FROM ("
    f"SELECT run_id, _seq, feed, unique_key AS raw_key, {_key_sql('unique_key')} AS unique_key, "
    f"{_stamp_sql('created_date')} AS created_date FROM {_ARRIVALS}) "
    "QUALIFY unique_key IS NULL OR created_date IS NULL OR row_number() OVER ("
    "PARTITION BY unique_key, (created_date IS NOT NULL) ORDER BY run_id DESC, _seq DESC) > 1"
)
