"""The landed raw layer: uncleaned records as JSON lines, partitioned by feed and run date.

A run's landing replaces its (feed, run_date) partition through a dynamic-partition
overwrite, so a same-day rerun replaces the day and other feeds and dates stay untouched.
Every landed run also writes one marker row (null ``_seq``), so a rerun that pulled nothing
still replaces the day's earlier records. Records keep explicit nulls, and the layer is read
back with a declared all-string schema, so no type is ever inferred from the data. The files are
compressed, as the field names alone make up most of a record.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.schema import RAW_LAYER_SCHEMA, REQUEST_FIELDS

PARTITIONS = ["feed", "run_date"]
ROWS_PER_FILE = 500_000
RECORD_COLUMNS = ["run_id", "_seq"] + REQUEST_FIELDS + ["resolution_description"]


def _records(df: DataFrame) -> DataFrame:
    """Records as lines of JSON with the columns that place them. As text they take half the room in a shuffle."""
    cols = [
        F.col(c) if c in df.columns else F.lit(None).cast(RAW_LAYER_SCHEMA[c].dataType).alias(c)
        for c in RECORD_COLUMNS
    ]
    line = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    return df.select(*PARTITIONS, "run_id", "_seq", line.alias("line"))


def write_raw_layer(records: DataFrame, runs: DataFrame, path: str, distinct: bool = False) -> None:
    """Land ``records`` (run_id, feed, run_date, _seq, fields) for the ``runs`` given
    (run_id, feed, run_date), replacing each run's feed and date.

    With ``distinct``, exact copies of a record (same run and position) are landed once. They meet in
    the task that writes them, so this moves no record a second time.
    """
    markers = runs.select("run_id", "feed", "run_date", F.lit(None).cast("bigint").alias("_seq"))
    rows = _records(records).unionByName(_records(markers))
    # Each file takes one stretch of a pull, so the number of files follows the data, not the tasks.
    stretch = F.floor(F.coalesce("_seq", F.lit(0)) / ROWS_PER_FILE)
    placed = rows.withColumn("_stretch", stretch).repartition(*PARTITIONS, "_stretch")
    if distinct:
        placed = placed.dropDuplicates([*PARTITIONS, "_stretch", "run_id", "_seq"])
    (
        placed.select("line", *PARTITIONS).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "gzip")
        .partitionBy(*PARTITIONS)
        .text(path)
    )


def read_raw_layer(
    spark: SparkSession, path: str, run_date: dt.date | None = None, feeds: list[str] | None = None
) -> DataFrame:
    """Landed records (markers excluded); filters on run date and feed prune partitions."""
    df = spark.read.schema(RAW_LAYER_SCHEMA).json(path)
    if run_date is not None:
        df = df.where(F.col("run_date") == F.lit(run_date))
    if feeds is not None:
        df = df.where(F.col("feed").isin(feeds))
    return df.where(F.col("_seq").isNotNull())


def read_landed_runs(spark: SparkSession, path: str) -> DataFrame:
    """The runs whose landing is current: (run_id, feed, run_date), from the marker rows."""
    df = spark.read.schema(RAW_LAYER_SCHEMA).json(path)
    return df.where(F.col("_seq").isNull()).select("run_id", "feed", "run_date")


def latest_run_per_day(raw: DataFrame) -> DataFrame:
    """Raw rows of the highest run of each feed and run date (a same-day rerun wins)."""
    latest = raw.groupBy(*PARTITIONS).agg(F.max("run_id").alias("run_id"))
    return raw.join(latest, PARTITIONS + ["run_id"], "left_semi")
