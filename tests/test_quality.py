"""Quality rules: the two-row sample, a bad borough, empty batches and rule order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from civicflow.jobs import quality as jobs
from civicflow.operators import quality
from civicflow.schema import CLEAN_SCHEMA

# Made-up sample requests.
SAMPLE = [
    (77, dt.datetime(2025, 1, 31, 23, 59), dt.datetime(2025, 2, 1), "PRK", "Parks Office",
     "Fallen Tree", "Across path", "Closed", "QUEENS", "00501", 40.5, -73.75),
    (78, dt.datetime(2025, 2, 2, 6, 30), None, "WTR", "Water Office",
     "Leaking Hydrant", "Corner", "Pending", "BRONX", "00502", 40.25, -73.5),
]


def _report(spark, rows, schema=CLEAN_SCHEMA):
    df = spark.createDataFrame(rows, schema)
    batches = spark.createDataFrame([(1,)], "batch INT")
    return quality.quality_report(df.withColumn("batch", F.lit(1)), ["batch"], batches).orderBy("ordinal").collect()


def test_sample_passes(spark):
    report = _report(spark, SAMPLE)
    assert [r["rule"] for r in report] == [
        "not_empty", "unique_key_not_null", "unique_key_unique", "created_date_not_null", "borough_accepted_values"]
    assert all(r["passed"] and r["message"] is None for r in report)


def test_unknown_borough_fails(spark):
    rows = [SAMPLE[0][:8] + ("Riverside",) + SAMPLE[0][9:], SAMPLE[1]]
    report = {r["rule"]: r for r in _report(spark, rows)}
    assert report["borough_accepted_values"]["message"] == "borough contains unexpected values."
    assert report["borough_accepted_values"]["violations"] == 1
    assert sum(not r["passed"] for r in report.values()) == 1


def test_empty_batch_reports_only_first_rule(spark):
    report = _report(spark, [])
    assert len(report) == 1
    assert report[0]["message"] == "No rows returned from incremental API pull."


def test_null_keys_are_duplicates_before_cleaning(spark):
    schema = "unique_key BIGINT, created_date TIMESTAMP, borough STRING"
    rows = [(None, dt.datetime(2026, 1, 1), "BRONX"), (None, None, "Bronx")]
    report = {r["rule"]: r for r in _report(spark, rows, schema)}
    assert report["unique_key_not_null"]["violations"] == 2
    assert report["unique_key_unique"]["violations"] == 1
    assert report["created_date_not_null"]["violations"] == 1
    assert report["borough_accepted_values"]["violations"] == 1


def test_per_run_report_covers_every_run(spark, small):
    runs = {r[0] for r in spark.read.parquet(f"{small}/raw_requests.parquet").select("run_id").distinct().collect()}
    report = jobs.dq_report(spark, small).collect()
    assert {r["run_id"] for r in report} == runs
    not_null = jobs.dq_not_null(spark, small).collect()
    assert len(not_null) == 2 * len(runs) and all(r["passed"] for r in not_null)
    assert all(r["violations"] == 0 for r in jobs.dq_unique(spark, small).collect())
