"""Per-feed high-water marks: read, normalise, default, filter by, and advance.

A mark is the newest creation time a feed has loaded. Pulls ask only for records strictly
newer than it; after a run it moves to the run's newest cleaned creation time, truncated to
seconds, and never backwards. The state has one row per feed; Spark picks the join with
the records from its size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.functions import parse_integral_long, parse_iso_timestamp, parse_mark
from civicflow.operators.clean import clean_requests, distinct_arrivals

FIRST_RUN_LOOKBACK = dt.timedelta(hours=24)
LITERAL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def utc(ts: dt.datetime) -> dt.datetime:
    """A run time as an aware UTC datetime (naive input is taken as UTC)."""
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts.astimezone(dt.timezone.utc)


def default_mark(run_ts: dt.datetime) -> dt.datetime:
    """The mark of a feed without one: run time minus 24 hours, whole seconds."""
    return (utc(run_ts) - FIRST_RUN_LOOKBACK).replace(microsecond=0)


def normalize_watermark(state: DataFrame) -> DataFrame:
    """State text -> (feed, watermark instant at whole seconds, zoneless filter literal).

    Text that does not parse fails the query rather than yielding a row.
    """
    mark = parse_mark("watermark")
    checked = F.when(mark.isNull(), F.raise_error(F.concat(F.lit("unparseable mark for feed "), F.col("feed")))).otherwise(mark)
    out = state.select("feed", checked.alias("watermark"))
    return out.withColumn("literal", F.date_format("watermark", LITERAL_FORMAT))


def read_watermark(state: DataFrame, feeds: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Each feed's mark, or run time minus 24 h when it has none (``defaulted`` is true)."""
    return with_defaults(normalize_watermark(state), feeds, run_ts)


def with_defaults(stored: DataFrame, feeds: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Parsed marks (feed, watermark) completed with the default mark for ``feeds`` that have
    none; ``defaulted`` flags those."""
    stored = stored.select("feed", "watermark")
    every = feeds.select("feed").unionByName(stored.select("feed")).distinct()
    return every.join(stored, "feed", "left").select(
        "feed",
        F.coalesce("watermark", F.lit(default_mark(run_ts))).alias("watermark"),
        F.col("watermark").isNull().alias("defaulted"),
    )


def coerced_arrivals(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with key and creation time coerced (nothing dropped)."""
    return distinct_arrivals(raw).select(
        "run_id",
        "_seq",
        "feed",
        parse_integral_long("unique_key").alias("unique_key"),
        parse_iso_timestamp("created_date").alias("created_date"),
    )


def incremental_filter(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """Rows created strictly after their feed's mark; a null creation time is left out."""
    joined = rows.join(marks.select("feed", "watermark"), "feed", "inner")
    kept = joined.where(F.col("created_date") > F.col("watermark"))
    return kept.select(*rows.columns)


def late_rows(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """Rows a strict filter never picks up: created at or before their feed's mark."""
    joined = rows.join(marks.select("feed", "watermark"), "feed", "inner")
    return joined.where(F.col("created_date") <= F.col("watermark")).select(*rows.columns, "watermark")


def batch_marks(clean: DataFrame) -> DataFrame:
    """Per feed, the newest cleaned creation time truncated to whole seconds."""
    return clean.groupBy("feed").agg(F.date_trunc("second", F.max("created_date")).alias("batch_mark"))


def advance_marks(current: DataFrame, batch: DataFrame) -> DataFrame:
    """New marks: the later of the current mark and the batch mark, never moving back.

    ``current`` has (feed, watermark, defaulted); ``batch`` has (feed, batch_mark). A feed with
    no stored mark and no batch keeps no mark. ``advanced`` is true when the new mark is later
    than the stored one, or the feed had none.
    """
    joined = current.join(batch, "feed", "full")
    stored = F.when(~F.coalesce(F.col("defaulted"), F.lit(True)), F.col("watermark"))
    new = F.greatest(F.col("watermark"), F.col("batch_mark"))
    out = joined.select(
        "feed",
        F.when(F.col("batch_mark").isNull(), stored).otherwise(new).alias("watermark"),
        stored.alias("_stored"),
    )
    return out.where(F.col("watermark").isNotNull()).select(
        "feed",
        "watermark",
        (F.col("_stored").isNull() | (F.col("watermark") > F.col("_stored"))).alias("advanced"),
    )


def advance_watermark(state: DataFrame, raw: DataFrame, run_date: dt.date, run_ts: dt.datetime) -> DataFrame:
    """Marks after loading each feed's raw rows of ``run_date`` (each feed cleaned alone)."""
    day = raw.where(F.col("run_date") == F.lit(run_date))
    current = read_watermark(state, raw.select("feed"), run_ts)
    clean = clean_requests(day, keep=["feed"])
    return advance_marks(current, batch_marks(clean))
