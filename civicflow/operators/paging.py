"""Reading a table in pages of a total order, as one paged pull reads it.

Ranking the first ``page_size * max_pages`` rows needs a global order. Instead of a single-task
window or a top-k that gathers every task's candidates in one place, the rows are ranked in a
distributed way:

1. per-date counts (a tiny aggregate) find the last date the pages can reach, so only dates up
   to it are read (partition pruning on a date-partitioned table);
2. those rows are range-partitioned and sorted by the order, and each row takes
   ``monotonically_increasing_id()``, which encodes (partition, position in partition);
3. per-partition row counts (one row per partition) give each partition's starting rank.

The sorted rows are checkpointed so that the ids and the counts come from the same run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.session import checkpoint_root

PAGE_SIZE = 50_000
MAX_PAGES = 5
ORDER = ("created_date", "unique_key")
_POSITION_BITS = 33


def _last_needed_date(df: DataFrame, date_col: str, limit: int):
    """The first date at which the running row count reaches ``limit`` (None: all dates)."""
    daily = df.groupBy(date_col).agg(F.count(F.lit(1)).alias("_n"))
    running = daily.withColumn(
        "_cum", F.sum("_n").over(Window.orderBy(date_col).rowsBetween(Window.unboundedPreceding, 0))
    )
    row = running.where(F.col("_cum") >= limit).agg(F.min(date_col)).first()
    return row[0] if row else None


def rank_in_order(df: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """Adds ``position``, the 0-based rank of each row in the total ``order``."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint()
    )
    part = F.shiftright("_id", _POSITION_BITS)
    within = F.col("_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.withColumn(
        "_start",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_start")
    ranked = sorted_rows.withColumn("_part", part).join(starts, "_part")
    return ranked.withColumn("position", F.col("_start") + within).drop("_id", "_part", "_start")


def ordered_page(
    stored: DataFrame,
    page_size: int = PAGE_SIZE,
    max_pages: int = MAX_PAGES,
    order: tuple[str, ...] = ORDER,
    date_col: str = "request_date",
) -> DataFrame:
    """The first ``max_pages`` pages of ``stored`` in ``order`` (the last page may be short).

    Output: page, position and the table's columns.
    """
    limit = page_size * max_pages
    cutoff = _last_needed_date(stored, date_col, limit)
    rows = stored if cutoff is None else stored.where(F.col(date_col) <= F.lit(cutoff))
    ranked = rank_in_order(rows, list(order)).where(F.col("position") < limit)
    page = F.floor(F.col("position") / page_size).cast("int").alias("page")
    return ranked.select(page, "position", *stored.columns)


def all_pages(stored: DataFrame, page_size: int = PAGE_SIZE, order: tuple[str, ...] = ORDER) -> DataFrame:
    """Every row of ``stored`` with its page and position in ``order``."""
    page = F.floor(F.col("position") / page_size).cast("int").alias("page")
    return rank_in_order(stored, list(order)).select(page, "position", *stored.columns)


def one_page(
    stored: DataFrame,
    number: int,
    page_size: int = PAGE_SIZE,
    order: tuple[str, ...] = ORDER,
    date_col: str = "request_date",
) -> DataFrame:
    """Page ``number`` (from 0) of ``stored``; empty past the end. Reads only the dates it covers."""
    daily = stored.groupBy(date_col).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy(date_col).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("_n").over(earlier), F.lit(0))
    covered = daily.withColumn("_start", start).where(
        (F.col("_start") < (number + 1) * page_size) & (F.col("_start") + F.col("_n") > number * page_size)
    )
    first, last, skipped = covered.agg(F.min(date_col), F.max(date_col), F.min("_start")).first()
    rows = stored.where(F.col(date_col).between(F.lit(first), F.lit(last)))
    ranked = rank_in_order(rows, list(order)).withColumn("position", F.col("position") + F.lit(skipped or 0))
    page = F.floor(F.col("position") / page_size).cast("int")
    return ranked.select(page.alias("page"), "position", *stored.columns).where(F.col("page") == number)
