"""Quality jobs: the five rules on each run's batch of the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions import parse_integral_long, parse_iso_timestamp, strip_white_space
from civicflow.operators import clean, quality
from civicflow.session import prepare, table, work_dir

RUN = ["run_id"]


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return table(prepare(spark), folder, "raw_requests")


def run_batches_report(raw: DataFrame) -> DataFrame:
    """The ordered report per run, each run's batch cleaned alone."""
    return quality.quality_report(clean.clean_requests(raw, keep=RUN), RUN, raw.select(*RUN))


def dq_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the per-run report rows and read them back."""
    path = work_dir(spark, "quality") + "/dq_report"
    run_batches_report(_raw(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def dq_report_before_clean(spark: SparkSession, folder: str) -> DataFrame:
    raw = _raw(spark, folder)
    coerced = raw.select(
        *RUN,
        parse_integral_long("unique_key").alias("unique_key"),
        parse_iso_timestamp("created_date").alias("created_date"),
        strip_white_space("borough").alias("borough"),
    )
    return quality.quality_report(coerced, RUN, raw.select(*RUN))


def _one_rule(spark: SparkSession, folder: str, count: str, failure: str) -> DataFrame:
    """One rule's verdict for every run; an empty batch has no violations of it."""
    raw = _raw(spark, folder)
    counts = quality.rule_counts(clean.clean_requests(raw, keep=RUN), RUN)
    runs = raw.select(*RUN).distinct().join(counts, RUN, "left")
    violations = F.coalesce(count, F.lit(0)).cast("bigint")
    return runs.select(
        *RUN, violations.alias("violations"), (violations == 0).alias("passed"),
        F.when(violations > 0, F.lit(failure)).alias("message"),
    )


def dq_not_empty(spark: SparkSession, folder: str) -> DataFrame:
    report = run_batches_report(_raw(spark, folder))
    return report.where(F.col("rule") == "not_empty").select("run_id", "violations", "passed", "message")


def dq_unique(spark: SparkSession, folder: str) -> DataFrame:
    return _one_rule(spark, folder, "duplicate_keys", "unique_key contains duplicates.")


def dq_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return _one_rule(spark, folder, "bad_boroughs", "borough contains unexpected values.")


def dq_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Two rows per run: null keys and null creation times (an empty batch passes both)."""
    raw = _raw(spark, folder)
    counts = quality.rule_counts(clean.clean_requests(raw, keep=RUN), RUN)
    runs = raw.select(*RUN).distinct().join(counts, RUN, "left").na.fill(0)
    pairs = F.array(
        F.struct(F.lit("unique_key").alias("column"), F.col("null_keys").alias("violations"),
                 F.lit("unique_key contains null values.").alias("failure")),
        F.struct(F.lit("created_date").alias("column"), F.col("null_created").alias("violations"),
                 F.lit("created_date contains null values.").alias("failure")),
    )
    rows = runs.select(*RUN, F.inline(pairs)).withColumn("passed", F.col("violations") == 0)
    return rows.select(
        *RUN, "column", F.col("violations").cast("bigint"), "passed",
        F.when(~F.col("passed"), F.col("failure")).alias("message"),
    )


# SQL (DuckDB dialect, over a view named raw_requests) stating the per-run quality reports.
def _report_sql(batch: str) -> str:
    """The ordered five-rule report per run over ``batch`` (run_id, unique_key, created_date,
    borough), with every run of raw_requests reported."""
    accepted = "('BROOKLYN', 'BRONX', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND')"
    stats = (
        "SELECT run_id, count(*) AS n, count(*) FILTER (WHERE unique_key IS NULL) AS nk, "
        "count(*) - count(DISTINCT unique_key) - CASE WHEN count(*) FILTER (WHERE unique_key IS NULL) > 0 "
        "THEN 1 ELSE 0 END AS dup, count(*) FILTER (WHERE created_date IS NULL) AS nc, "
        f"count(*) FILTER (WHERE borough IS NOT NULL AND borough NOT IN {accepted}) AS bb "
        f"FROM ({batch}) GROUP BY run_id"
    )
    c = (
        "SELECT r.run_id, coalesce(n, 0) AS n, coalesce(nk, 0) AS nk, coalesce(dup, 0) AS dup, "
        f"coalesce(nc, 0) AS nc, coalesce(bb, 0) AS bb FROM (SELECT DISTINCT run_id FROM raw_requests) r "
        f"LEFT JOIN ({stats}) s ON r.run_id = s.run_id"
    )
    rules = [
        (1, "not_empty", "CASE WHEN n = 0 THEN 1 ELSE 0 END", "No rows returned from incremental API pull."),
        (2, "unique_key_not_null", "nk", "unique_key contains null values."),
        (3, "unique_key_unique", "dup", "unique_key contains duplicates."),
        (4, "created_date_not_null", "nc", "created_date contains null values."),
        (5, "borough_accepted_values", "bb", "borough contains unexpected values."),
    ]
    union = " UNION ALL ".join(
        f"SELECT run_id, {o} AS ordinal, '{r}' AS rule, CAST({v} AS BIGINT) AS violations, '{m}' AS msg, n FROM c"
        for o, r, v, m in rules
    )
    return (
        f"WITH c AS ({c}) SELECT run_id, CAST(ordinal AS INTEGER) AS ordinal, rule, violations, "
        "violations = 0 AS passed, CASE WHEN violations > 0 THEN msg END AS message "
        f"FROM ({union}) WHERE n > 0 OR ordinal = 1"
    )


def _coerced(source: str) -> str:
    from civicflow.jobs.cleaning import _key_sql, _stamp_sql, _strip_sql

    return (
        f"SELECT run_id, _seq, {_key_sql('unique_key')} AS unique_key, "
        f"{_stamp_sql('created_date')} AS created_date, {_strip_sql('borough')} AS borough FROM {source}"
    )


_RUN_BATCHES = (
    f"SELECT run_id, unique_key, created_date, borough FROM ({_coerced('(SELECT DISTINCT * FROM raw_requests)')}) "
    "WHERE unique_key IS NOT NULL AND created_date IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY run_id, unique_key ORDER BY _seq DESC) = 1"
)

DQ_REPORT_SQL = _report_sql(_RUN_BATCHES)

DQ_REPORT_BEFORE_CLEAN_SQL = _report_sql(
    f"SELECT run_id, unique_key, created_date, borough FROM ({_coerced('raw_requests')})"
)

DQ_NOT_EMPTY_SQL = (
    f"SELECT run_id, violations, passed, message FROM ({DQ_REPORT_SQL}) WHERE rule = 'not_empty'"
)

_RUN_COUNTS = (
    "SELECT DISTINCT r.run_id, coalesce(n.violations, 0) AS violations FROM raw_requests r "
    f"LEFT JOIN (SELECT run_id, violations FROM ({DQ_REPORT_SQL}) WHERE rule = '{{rule}}') n ON r.run_id = n.run_id"
)


def _one_rule_sql(rule: str, failure: str) -> str:
    return (
        "SELECT run_id, violations, violations = 0 AS passed, "
        f"CASE WHEN violations > 0 THEN '{failure}' END AS message FROM ({_RUN_COUNTS.replace('{rule}', rule)})"
    )


DQ_UNIQUE_SQL = _one_rule_sql("unique_key_unique", "unique_key contains duplicates.")

DQ_ACCEPTED_VALUES_SQL = _one_rule_sql("borough_accepted_values", "borough contains unexpected values.")

_NULL_COUNTS = (
    "SELECT r.run_id, coalesce(s.nk, 0) AS nk, coalesce(s.nc, 0) AS nc "
    "FROM (SELECT DISTINCT run_id FROM raw_requests) r "
    "LEFT JOIN (SELECT run_id, count(*) FILTER (WHERE unique_key IS NULL) AS nk, "
    f"count(*) FILTER (WHERE created_date IS NULL) AS nc FROM ({_RUN_BATCHES}) GROUP BY run_id) s "
    "ON r.run_id = s.run_id"
)

DQ_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT run_id, '{name}' AS \"column\", CAST({v} AS BIGINT) AS violations, {v} = 0 AS passed, "
    f"CASE WHEN {v} > 0 THEN '{name} contains null values.' END AS message FROM ({_NULL_COUNTS})"
    for name, v in (("unique_key", "nk"), ("created_date", "nc"))
)
