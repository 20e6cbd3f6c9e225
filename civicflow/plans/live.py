"""The daily run against the live service: pull every feed from its mark, then load the pulls."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.operators import marks
from civicflow.plans.daily import RunPaths, incremental_run
from civicflow.plans.state import MarkStore
from civicflow.session import prepare
from civicflow.sources.api_source import DEFAULT_PAGE_SIZE, pull_all
from civicflow.tables import RequestTable

FEEDS_PER_SECOND = 1_000_000
log = logging.getLogger(__name__)

# Given a feed and its mark, the source options of the feed, such as ``endpoint`` and ``app_token``.
FeedOptions = Callable[[str, str], dict[str, str]]


def pull_feeds(
    spark: SparkSession, paths: RunPaths, feeds: list[str], run_ts: dt.datetime, options: FeedOptions, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Request each feed's records after its saved or default mark; return the page log of this run.

    All feeds are pulled in one Spark job, and their pages are written below the run's folder, so
    no request is repeated later. A feed whose requests fail is logged and left out, which leaves its
    mark as it is.
    """
    named = spark.createDataFrame([(f,) for f in feeds], "feed STRING")
    current = marks.with_defaults(MarkStore(spark, paths.marks).read(), named, run_ts)
    literals = dict(current.select("feed", F.date_format("watermark", marks.LITERAL_FORMAT)).collect())
    # Pulls are numbered by time and then by feed name, which is their arrival order.
    first = int(marks.utc(run_ts).timestamp()) * FEEDS_PER_SECOND
    pulls = [
        {"run_id": first + number, "feed": feed, "mark": literals[feed], **options(feed, literals[feed])}
        for number, feed in enumerate(sorted(set(feeds)))
    ]
    path = f"{paths.root}/page_log/{first}"
    pull_all(spark, pulls, page_size).write.mode("overwrite").parquet(path)
    answered = spark.read.parquet(path)
    failed = answered.where(F.col("error").isNotNull()).select("feed", "error").collect()
    for feed, error in failed:
        log.error("feed %s could not be pulled: %s", feed, error)
    pages = answered.where(~F.col("feed").isin([feed for feed, _ in failed]))
    return pages.select("run_id", "feed", "page", "page_size", F.lit(marks.utc(run_ts)).alias("fetched_at"), "payload")


def live_run(
    spark: SparkSession, paths: RunPaths, feeds: list[str], run_ts: dt.datetime, options: FeedOptions, page_size: int = DEFAULT_PAGE_SIZE
) -> RequestTable:
    """Pull all feeds and apply the daily run to all that they answered, however many pages."""
    pages = pull_feeds(prepare(spark), paths, feeds, run_ts, options, page_size)
    return incremental_run(spark, pages, paths, marks.utc(run_ts).date(), run_ts, page_cap=None)
