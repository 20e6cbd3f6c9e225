"""How well requests are served: backlog, closing times and feeds that stand still."""

from __future__ import annotations

import datetime as dt
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions import strip_white_space
from civicflow.operators.analytics import requests_in
from civicflow.operators.marks import normalize_watermark, utc
from civicflow.schema import ACCEPTED_BOROUGHS


def agency_backlog(stored: DataFrame) -> DataFrame:
    """Requests opened, closed and still open at the end of each day, for each agency.

    Every agency has a row for each day from the table's first to its last creation date. A
    closing time before the creation time counts as the creation time.
    """
    opened, closed = F.to_date("created_date"), F.to_date(F.greatest("created_date", "closed_date"))
    events = F.array(
        F.struct(opened.alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.when(F.col("closed_date").isNotNull(), closed).alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    )
    daily = (
        stored.select("agency", F.inline(events)).where("day IS NOT NULL")
        .groupBy("agency", "day").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    everyone = Window.partitionBy(F.lit(0))  # one row for each agency
    spans = stored.groupBy("agency").agg(F.min(opened).alias("first"), F.max(opened).alias("last")).select(
        "agency", F.min("first").over(everyone).alias("first"), F.max("last").over(everyone).alias("last")
    ).select("agency", F.explode(F.sequence("first", "last")).alias("day"))
    same = F.col("s.agency").eqNullSafe(F.col("d.agency")) & (F.col("s.day") == F.col("d.day"))
    filled = spans.alias("s").join(daily.alias("d"), same, "left").select(
        "s.agency", "s.day", F.coalesce("opened", F.lit(0)).alias("opened"), F.coalesce("closed", F.lit(0)).alias("closed")
    )
    until = Window.partitionBy("agency").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return filled.withColumn("backlog", F.sum(F.col("opened") - F.col("closed")).over(until))


def closing_times(stored: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of the hours to close, per agency and complaint type.

    Rows that close before they were created are left out.
    """
    hours = (F.unix_micros("closed_date") - F.unix_micros("created_date")) / 3.6e9
    return (
        stored.where("closed_date >= created_date").withColumn("hours", hours)
        .groupBy("agency", "complaint_type")
        .agg(
            F.count("*").alias("requests"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY hours)").alias("median_hours"),
            F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY hours)").alias("p90_hours"),
        )
    )


def feed_freshness(state: DataFrame, raw: DataFrame, run_ts: dt.datetime, limit_hours: float = 48) -> DataFrame:
    """Hours from each feed's saved mark to the run time; ``stalled`` above the limit.

    A feed that never completed a run has no mark, and nulls in all columns but its name. A mark that
    does not parse fails the query.
    """
    feeds = state.select("feed").union(raw.select("feed")).distinct()
    marks = normalize_watermark(state).select("feed", "watermark")
    hours = (F.unix_micros(F.lit(utc(run_ts))) - F.unix_micros("watermark")) / 3.6e9
    return feeds.join(marks, "feed", "left").withColumn("hours", hours).withColumn("stalled", F.col("hours") > limit_hours)


SURGE_DAYS = 28
SURGE_DEVIATIONS = 3


def complaint_surges(stored: DataFrame, days: int = SURGE_DAYS, deviations: int = SURGE_DEVIATIONS) -> DataFrame:
    """Days on which a complaint type in a borough was reported far more often than in the ``days`` before.

    A surge is a count above the mean of the days before plus ``deviations`` standard deviations. Days
    without requests count as zero, and null is a type and a borough of its own. Days with fewer than
    ``days`` days before them in the table are not judged. The input may be a summary of the table.

    Only days with requests can be surges, and sums over the days before need no rows for empty days.
    Both sides of the comparison are whole numbers, so rounding does not decide.
    """
    series = ["complaint_type", "borough"]
    counts = stored.groupBy("request_date", *series).agg(requests_in(stored).alias("count"))
    before = Window.partitionBy(*series).orderBy(F.unix_date("request_date")).rangeBetween(-days, -1)
    n = F.col("count").cast("decimal(18,0)")
    total, squares = F.coalesce(F.sum(n).over(before), F.lit(0)), F.coalesce(F.sum(n * n).over(before), F.lit(0))
    summed = counts.select("*", total.cast("decimal(18,0)").alias("total"), squares.cast("decimal(36,0)").alias("squares"))
    first = F.date_add(stored.agg(F.min("request_date")).scalar(), days)
    above, spread = F.col("count") * days - F.col("total"), F.col("squares") * days - F.col("total") * F.col("total")
    return summed.where((F.col("request_date") >= first) & (above > 0) & (above * above > spread * deviations**2)).select(
        "request_date", *series, "count", (F.col("total").cast("double") / days).alias("mean"),
        (F.sqrt(spread.cast("double")) / days).alias("stddev"),
    )


def repair_boroughs(stored: DataFrame) -> DataFrame:
    """A valid borough for each request that has none or an unexpected one.

    ``source`` tells where it comes from: the borough's own spelling, apart from case and surrounding
    white space, or else the valid borough that most requests with the same zip code have (ties go to the
    first in the alphabet). Without either, ``repaired`` and ``source`` are null.
    """
    borough = F.col("borough")
    spelled = F.translate(strip_white_space("borough"), ascii_lowercase, ascii_uppercase)
    wrong = stored.where(borough.isNull() | ~borough.isin(ACCEPTED_BOROUGHS)).select(
        "unique_key", "borough", "incident_zip", F.when(spelled.isin(ACCEPTED_BOROUGHS), spelled).alias("spelled")
    )
    usual = (
        stored.where(borough.isin(ACCEPTED_BOROUGHS) & F.col("incident_zip").isNotNull())
        .groupBy("incident_zip", "borough").agg((-F.count(F.lit(1))).alias("n"))
        .groupBy("incident_zip").agg(F.min(F.struct("n", "borough"))["borough"].alias("by_zip"))
    )
    source = F.when(F.col("spelled").isNotNull(), "spelling").when(F.col("by_zip").isNotNull(), "zip")
    return wrong.join(usual, "incident_zip", "left").select(
        "unique_key", "borough", F.coalesce("spelled", "by_zip").alias("repaired"), source.alias("source")
    )
