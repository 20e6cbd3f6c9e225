"""The daily incremental run and the runs composed from it (catch-up, raw-day load, backfill).

One run, for run date D and run time T (both arguments; no clock is read):

1. read each feed's mark (a feed without one defaults to T minus 24 h);
2. take each feed's pull of D from the page log and land its accepted records in the raw
   layer under the feed and D (an aborted pull lands nothing);
3. coerce the day's landed records and keep those created strictly after their feed's mark;
4. clean all feeds together (last arrival by run, then position, wins);
5. report quality per feed batch (advisory: failures never block the load);
6. merge into the date-partitioned table;
7. write the five reports, the metrics CSV and the chart series;
8. save the marks, last, never moving them back, and append an audit row per feed: what was pulled,
   skipped and merged, and whether the page cap cut the pull short.

Because the marks are saved only after the table and reports, a run that fails earlier is
simply rerun: it reads the same marks, takes the same pages, replaces the same raw landing,
and the idempotent merge reaches the same table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.operators import clean, marks, quality
from civicflow.plans.reporting import write_reports
from civicflow.plans.state import MarkStore
from civicflow.schema import ARRIVAL, REQUEST_FIELDS
from civicflow.session import prepare, staged
from civicflow.sources import pages as page_log
from civicflow.sources.raw_layer import read_raw_layer, write_raw_layer
from civicflow.tables import Merge, RequestTable


class StopBeforeMarks(RuntimeError):
    """Raised by a run asked to stop after merging and before saving its marks."""


@dataclass
class RunPaths:
    """Where a run keeps its durable outputs (all under one shared folder)."""

    root: str

    @property
    def table(self) -> str:
        return f"{self.root}/service_requests"

    @property
    def marks(self) -> str:
        return f"{self.root}/load_state"

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def reports(self) -> str:
        return f"{self.root}/reports"

    @property
    def quality(self) -> str:
        return f"{self.root}/quality"

    @property
    def run_counts(self) -> str:
        return f"{self.root}/run_counts"

    @property
    def staging(self) -> str:
        return f"{self.root}/staging"


def run_dates(pages: DataFrame) -> list[dt.date]:
    """The UTC dates of the logged pulls (each run's earliest fetch), in order."""
    per_run = pages.groupBy("run_id").agg(F.to_date(F.min("fetched_at")).alias("run_date"))
    return [r[0] for r in per_run.select("run_date").distinct().orderBy("run_date").collect()]


def pulls_of_day(pages: DataFrame, run_date: dt.date) -> DataFrame:
    """Logged pages of the runs whose earliest fetch falls on ``run_date``."""
    per_run = pages.groupBy("run_id").agg(F.to_date(F.min("fetched_at")).alias("run_date"))
    # The runs are staged, so that Spark knows how few they are and does not shuffle the bodies to find theirs.
    day_runs = staged(per_run.where(F.col("run_date") == F.lit(run_date)).select("run_id"), "day-runs")
    # All pages of these runs are fetched on the day or later, so earlier bodies are not read. A
    # page without a fetch time still belongs to its run.
    fetched = F.col("fetched_at")
    possible = fetched.isNull() | (fetched >= F.lit(run_date).cast("timestamp"))
    return pages.where(possible).join(day_runs, "run_id", "left_semi")


def write_run_counts(counts: DataFrame, path: str) -> None:
    """Append audit rows; a rerun of a day replaces the rows of that day."""
    counts.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "run_date"
    ).parquet(path)


def incremental_run(
    spark: SparkSession,
    pages: DataFrame,
    paths: RunPaths,
    run_date: dt.date,
    run_ts: dt.datetime,
    stop_before_marks: bool = False,
    page_cap: int | None = page_log.PAGE_CAP,
) -> RequestTable:
    """One daily run over all feeds; returns the request table after the run."""
    prepare(spark)
    table = RequestTable(spark, paths.table).create()
    store = MarkStore(spark, paths.marks)

    day_pages = pulls_of_day(pages, run_date)
    records, runs = page_log.landed_records(day_pages, page_cap, copies=True)
    runs = runs.where(F.col("run_date") == F.lit(run_date))
    write_raw_layer(records, runs, paths.raw, distinct=True)
    feeds = runs.select("feed")
    current = marks.with_defaults(store.read(), feeds, run_ts)

    landed = read_raw_layer(spark, paths.raw, run_date=run_date).join(
        runs.select("run_id"), "run_id", "left_semi"
    )
    coerced = clean.coerce_fields(clean.conform_schema(landed, keep=["run_id", "_seq", "feed"]))
    # The day's records feed the quality report, the merge, the marks and the audit; staging them
    # once cuts the lineage so none of those recomputes parsing.
    staging = f"{paths.staging}/{run_date.isoformat()}"
    coerced.write.mode("overwrite").parquet(f"{staging}/records")
    coerced = spark.read.parquet(f"{staging}/records")
    fresh = marks.incremental_filter(clean.drop_incomplete(coerced), current)
    per_feed = clean.keep_last_arrival(fresh, key=["feed", "unique_key"]).select("feed", *ARRIVAL, *REQUEST_FIELDS)
    per_feed.write.mode("overwrite").parquet(f"{staging}/per_feed")
    per_feed = spark.read.parquet(f"{staging}/per_feed")
    report = quality.quality_report(per_feed, ["feed"], feeds)
    report.withColumn("run_date", F.lit(run_date)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("run_date").parquet(paths.quality)
    verdicts = quality.verdicts(report, ["feed"])

    # The last arrival of a key is the last of its feeds' last arrivals.
    batch = clean.keep_last_arrival(per_feed.drop("feed")).select(*REQUEST_FIELDS)
    table.upsert(batch, run_ts)

    overall = "PASS" if verdicts.where(F.col("verdict") == "FAIL").isEmpty() else "FAIL"
    # All reports read the summary, most of them more than once.
    write_reports(staged(table.summary(), "summary"), f"{paths.reports}/{run_date.isoformat()}", overall, run_ts)

    if stop_before_marks:
        raise StopBeforeMarks(f"run of {run_date} stopped before saving marks")

    new_marks = marks.advance_marks(current, marks.batch_marks(per_feed))
    store.save(new_marks.select("feed", "watermark"), run_ts)

    before = current.select("feed", F.col("watermark").alias("mark_before"))
    late = F.col("created_date") <= F.col("mark_before")
    pulled = coerced.join(before, "feed").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pulled"), F.count_if(late).alias("skipped")
    )
    upserted = per_feed.groupBy("feed").agg(F.count(F.lit(1)).alias("upserted"))
    after = new_marks.select("feed", F.col("watermark").alias("mark_after"))
    audit = runs.join(pulled, "run_id", "left").join(before, "feed")
    for found in (upserted, verdicts, after):
        audit = audit.join(found, "feed", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("pulled", "skipped", "upserted")]
    audit = audit.select(
        "run_id", "feed", "run_date", "capped", "aborted", *counts, F.coalesce("verdict", F.lit("FAIL")).alias("verdict"),
        "mark_before", "mark_after",
    )
    write_run_counts(audit, paths.run_counts)
    return table


def catch_up(
    spark: SparkSession,
    pages: DataFrame,
    paths: RunPaths,
    days: list[dt.date],
    run_time,
) -> RequestTable:
    """Apply the daily runs of ``days`` in order; each day sees the marks the last one saved.

    Table and marks are saved after every day, so a stop between days resumes from there.
    """
    table = RequestTable(spark, paths.table).create()
    for day in days:
        table = incremental_run(spark, pages, paths, day, run_time(day))
    return table


def marks_history(store: MarkStore, since_version: int | None = None) -> DataFrame:
    """Per feed: the newest mark and the number of saved versions on which it moved."""
    hist = store.history()
    w = Window.partitionBy("feed").orderBy("version")
    moved = hist.withColumn("_prev", F.lag("watermark").over(w)).withColumn(
        "_moved",
        F.when(F.col("_prev").isNull(), F.lit(True)).otherwise(F.col("watermark") > F.col("_prev")),
    )
    if since_version is not None:
        first = F.col("version") == F.lit(since_version)
        moved = moved.withColumn("_moved", F.col("_moved") & ~first)
    last = moved.groupBy("feed").agg(
        F.max_by("watermark", "version").alias("watermark"),
        F.count_if("_moved").cast("int").alias("days_advanced"),
    )
    return last


def merge_raw_day(
    spark: SparkSession, raw_dir: str, table: RequestTable, run_date: dt.date, run_ts: dt.datetime, quality_dir: str
) -> DataFrame:
    """Clean one run date of the raw layer (all feeds together), check it and merge it.

    Returns the landed records of that date.
    """
    day = read_raw_layer(spark, raw_dir, run_date=run_date)
    merge = Merge(table, clean.clean_requests(day), run_ts)
    # The merge has written the batch down, so the report need not clean it again.
    report = quality.quality_report(merge.placed.withColumn("run_date", F.lit(run_date)), ["run_date"],
                                    spark.createDataFrame([(run_date,)], "run_date DATE"))
    report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "run_date"
    ).parquet(quality_dir)
    merge.publish()
    return day


def load_raw_day(
    spark: SparkSession,
    raw_dir: str,
    table: RequestTable,
    run_date: dt.date,
    run_ts: dt.datetime,
    quality_dir: str,
    run_counts_dir: str,
) -> RequestTable:
    """Clean, check and merge one run date of the raw layer, and write its run counts."""
    day = merge_raw_day(spark, raw_dir, table, run_date, run_ts, quality_dir)
    per_run = clean.clean_requests(day, keep=["run_id"])
    run_report = quality.quality_report(per_run, ["run_id"], day.select("run_id"))
    counts = (
        day.select("run_id", "feed", "run_date").distinct()
        .join(clean.distinct_arrivals(day).groupBy("run_id").agg(F.count(F.lit(1)).alias("pulled")), "run_id")
        .join(per_run.groupBy("run_id").agg(F.count(F.lit(1)).alias("upserted")), "run_id", "left")
        .join(quality.verdicts(run_report, ["run_id"]), "run_id", "left")
        .select("run_id", "feed", "run_date", "pulled",
                F.coalesce("upserted", F.lit(0)).cast("bigint").alias("upserted"), "verdict")
    )
    write_run_counts(counts, run_counts_dir)
    return table


def rebuild(raw: DataFrame, table: RequestTable, run_ts: dt.datetime) -> RequestTable:
    """Backfill: replace the table's content with the requests of the whole raw layer.

    Readers keep seeing the old version until the new one is fully written.
    """
    rows = clean.clean_requests(raw).withColumns(
        {"loaded_at": F.lit(marks.utc(run_ts)), "request_date": F.to_date("created_date")}
    )
    return table.load_snapshot(rows)
