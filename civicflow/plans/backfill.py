"""Loading requests from before the daily runs, from one complete pull of each feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.operators import clean, quality
from civicflow.sources import pages as page_log
from civicflow.sources.raw_layer import read_raw_layer, write_raw_layer
from civicflow.tables import MergeOutcome, RequestTable


def load_history(pages: DataFrame, table: RequestTable, root: str, run_ts: dt.datetime) -> MergeOutcome:
    """Land, clean, check and merge every record of ``pages``; the feeds' marks stay as they are.

    Unlike a daily pull, a history pull has no last page and no page cap: all pages count, and a
    malformed one is set aside below ``root`` while the rest of its run is loaded. Values keep their
    text as written, so a zip code sent as the number 11201.0 is stored as such. Running it again
    changes nothing.
    """
    spark = pages.sparkSession
    page_log.bad_pages(pages).write.mode("overwrite").parquet(f"{root}/bad_pages")
    runs = pages.groupBy("run_id").agg(F.first("feed").alias("feed"), F.to_date(F.min("fetched_at")).alias("run_date"))
    write_raw_layer(page_log.raw_record_scan(pages).join(runs, "run_id"), runs, f"{root}/raw")
    batch = clean.clean_requests(read_raw_layer(spark, f"{root}/raw"))
    outcome = table.upsert(batch, run_ts)
    quality.quality_report(batch, []).write.mode("overwrite").parquet(f"{root}/quality")
    return outcome
