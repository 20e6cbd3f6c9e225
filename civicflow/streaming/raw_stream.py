"""The raw layer as a Structured Streaming source, merged into the request table per batch.

``readStream`` lists new files of the raw layer; ``trigger(availableNow=True)`` processes
everything not yet seen and stops. Progress lives in the checkpoint folder, so a restart
resumes where the last committed micro-batch ended.

Each micro-batch runs in ``foreachBatch``: clean (last arrival per key), check quality
(advisory), merge, write the metrics report and an audit row keyed by the batch id.
Micro-batches may bring runs in any order, and a stopped one comes again, since ``foreachBatch`` is
at-least-once. The table keeps the arrival (run_id, _seq) of each row with the row, and merges only
later ones. The state of the stream thus has one entry for each key, and changes together with it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException

from civicflow.operators import analytics, clean, quality
from civicflow.schema import ARRIVAL, RAW_LAYER_SCHEMA, REQUEST_FIELDS
from civicflow.tables import Merge, RequestTable


class StopStream(RuntimeError):
    """Raised inside a micro-batch to stop the stream part-way (used to test restarts)."""


@dataclass
class StreamPaths:
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def run_counts(self) -> str:
        return f"{self.root}/run_counts"

    @property
    def quality(self) -> str:
        return f"{self.root}/quality"

    @property
    def metrics(self) -> str:
        return f"{self.root}/daily_metrics"


def _partitioned_overwrite(df: DataFrame, path: str, column: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def apply_batch(
    spark: SparkSession,
    rows: DataFrame,
    batch_id: int,
    table: RequestTable,
    paths: StreamPaths,
    batch_ts: dt.datetime,
    crash_after_merge: bool = False,
) -> None:
    """Clean, check and merge one micro-batch of raw-layer rows.

    ``crash_after_merge`` stops the batch right after the table merge, before the report and the
    audit are written, as a lost driver would.
    """
    rows = rows.where(F.col("_seq").isNotNull())
    coerced = clean.coerce_fields(clean.conform_schema(rows, keep=ARRIVAL))
    last = clean.keep_last_arrival(coerced, valid=clean.is_complete()).select(*ARRIVAL, *REQUEST_FIELDS)
    merge = Merge(table, last, batch_ts)
    # The merge has written the batch down, so the report and the counts need not clean it again.
    report = quality.quality_report(merge.placed.withColumn("batch_id", F.lit(batch_id)), ["batch_id"],
                                    spark.createDataFrame([(batch_id,)], "batch_id BIGINT"))
    _partitioned_overwrite(report, paths.quality, "batch_id")
    verdict = quality.verdicts(report, ["batch_id"]).first()["verdict"]
    upserted = merge.placed.count()

    merge.publish()
    if crash_after_merge:
        raise StopStream(f"stopped in micro-batch {batch_id}")
    analytics.daily_metrics(table.summary()).coalesce(1).write.mode("overwrite").parquet(paths.metrics)
    pulled = rows.dropDuplicates(ARRIVAL).count()
    counts = spark.createDataFrame(
        [(batch_id, pulled, upserted, verdict)],
        "batch_id BIGINT, pulled BIGINT, upserted BIGINT, verdict STRING",
    )
    _partitioned_overwrite(counts, paths.run_counts, "batch_id")


def merge_raw_stream(
    spark: SparkSession,
    raw_dir: str,
    table: RequestTable,
    paths: StreamPaths,
    files_per_batch: int | None = None,
    stop_in_batch: int | None = None,
    clock=lambda: dt.datetime.now(dt.timezone.utc),
    newest_first: bool = False,
) -> None:
    """Process every raw-layer file not yet seen, then stop.

    All these files make one micro-batch, unless ``files_per_batch`` splits them.
    ``stop_in_batch`` makes that micro-batch stop after merging into the table and before
    writing its report, as a crash would; the stream then ends with ``StopStream``.
    ``newest_first`` takes the newest files first, so later runs can be merged before
    earlier ones; the stored arrivals keep the result the same.
    """
    table.create()
    reader = spark.readStream.schema(RAW_LAYER_SCHEMA).option("latestFirst", str(newest_first).lower())
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = reader.json(raw_dir)

    def each_batch(rows: DataFrame, batch_id: int) -> None:
        crash = stop_in_batch is not None and batch_id == stop_in_batch
        apply_batch(spark, rows, batch_id, table, paths, clock(), crash_after_merge=crash)

    query = (
        source.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException as err:
        if stop_in_batch is None or "stopped in micro-batch" not in str(err):
            raise
        raise StopStream(str(err)) from None
