"""Streaming jobs: the raw layer merged into the request table micro-batch by micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.schema import STORED_COLUMNS
from civicflow.session import prepare, table, work_dir
from civicflow.sources.raw_layer import write_raw_layer
from civicflow.streaming.raw_stream import StopStream, StreamPaths, merge_raw_stream
from civicflow.tables import RequestTable

# Splits the raw layer into several micro-batches, so that a stop can fall between them.
FILES_PER_BATCH = 8


def _setup(spark: SparkSession, folder: str, name: str) -> tuple[str, RequestTable, StreamPaths]:
    """Land the folder's raw records as a raw layer and start a table from its snapshot."""
    prepare(spark)
    root = work_dir(spark, name)
    raw = table(spark, folder, "raw_requests")
    write_raw_layer(raw, raw.select("run_id", "feed", "run_date").distinct(), f"{root}/raw")
    target = RequestTable(spark, f"{root}/service_requests").load_snapshot(
        table(spark, folder, "stored_requests")
    )
    return f"{root}/raw", target, StreamPaths(f"{root}/stream")


def incremental_stream(spark: SparkSession, folder: str) -> DataFrame:
    raw_dir, target, paths = _setup(spark, folder, "incremental_stream")
    merge_raw_stream(spark, raw_dir, target, paths)
    return target.read().select(*STORED_COLUMNS)


def stream_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the stream inside its second micro-batch, then restart it from the checkpoint.

    The restart first repeats the stopped micro-batch, then takes all files that are left in one, so the
    number of merges does not grow with the raw layer.
    """
    raw_dir, target, paths = _setup(spark, folder, "stream_restart")
    try:
        merge_raw_stream(spark, raw_dir, target, paths, FILES_PER_BATCH, stop_in_batch=1)
    except StopStream:
        pass
    merge_raw_stream(spark, raw_dir, target, paths)
    return target.read().select(*STORED_COLUMNS)


def stream_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The daily metrics report the stream rewrites after every micro-batch, once caught up."""
    raw_dir, target, paths = _setup(spark, folder, "stream_daily_metrics")
    merge_raw_stream(spark, raw_dir, target, paths)
    return spark.read.parquet(paths.metrics)
