"""Durable per-feed marks: one row per feed per saved version, newest version current.

Each save writes a new ``version`` partition (the run time in microseconds), so saving is a
single partition commit and a rerun with the same run time replaces its own version. Old
versions stay as history; readers take the newest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.operators.marks import normalize_watermark, utc
from civicflow.tables import path_has_files

VERSION = "version"


def version_of(run_ts: dt.datetime) -> int:
    return int(utc(run_ts).timestamp() * 1_000_000)


class MarkStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def save(self, marks: DataFrame, run_ts: dt.datetime) -> None:
        """Save (feed, watermark) rows as the version of ``run_ts``."""
        rows = marks.select(
            "feed",
            "watermark",
            F.lit(utc(run_ts)).alias("updated_at"),
            F.lit(version_of(run_ts)).cast("bigint").alias(VERSION),
        )
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            VERSION
        ).parquet(self.path)

    def seed(self, state_text: DataFrame, run_ts: dt.datetime) -> "MarkStore":
        """Start the store from a text state table (feed, watermark text)."""
        self.save(normalize_watermark(state_text), run_ts)
        return self

    def history(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def read(self) -> DataFrame:
        """The current marks (feed, watermark); empty when nothing was saved yet."""
        if not path_has_files(self.spark, self.path):
            return self.spark.createDataFrame([], "feed STRING, watermark TIMESTAMP")
        hist = self.history()
        return hist.where(F.col(VERSION) == hist.agg(F.max(VERSION)).scalar()).select(
            "feed", "watermark"
        )
