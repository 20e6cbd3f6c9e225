"""How raw records and the steps between jobs are moved and stored."""

from __future__ import annotations

import datetime as dt

from civicflow.session import prepare
from civicflow.sources.raw_layer import _records


def test_raw_records_move_as_lines_of_text(spark):
    row = spark.createDataFrame([("north", dt.date(2026, 4, 2), 7, 0, "1")], "feed STRING, run_date DATE, run_id BIGINT, _seq BIGINT, unique_key STRING")
    assert _records(row).columns == ["feed", "run_date", "run_id", "_seq", "line"]


def test_steps_between_jobs_are_written_compactly(spark):
    assert prepare(spark).conf.get("spark.sql.parquet.compression.codec") == "zstd"
