"""Keyed merge of a clean batch into the stored rows.

A key only in the target keeps its row. A key in the batch takes every non-key column from
the batch (a null overwrites, and the creation time may change, moving the key to another
date); ``loaded_at`` keeps the first load time. Spark chooses each join's strategy from the
sizes it sees at run time.

A batch may carry its arrivals (``run_id``, ``_seq``). Where the target has arrivals too, a row is
merged only when it arrived after the stored one, so such batches may come in any order, and again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.operators.marks import utc
from civicflow.schema import ARRIVAL, KEY, REQUEST_FIELDS, STORED_COLUMNS

DATE = "request_date"


def _arrivals(df: DataFrame) -> list[str]:
    return [c for c in ARRIVAL if c in df.columns]


def with_stored(batch: DataFrame, target: DataFrame) -> DataFrame:
    """The batch rows with ``old_date``, ``old_loaded`` and, if the target has it, ``old_arrival`` of
    their stored row, null for new keys."""
    stored = target.select(
        KEY, F.col(DATE).alias("old_date"), F.col("loaded_at").alias("old_loaded"),
        *([F.struct(*ARRIVAL).alias("old_arrival")] if _arrivals(target) else []),
    )
    return batch.select(*REQUEST_FIELDS, *_arrivals(batch)).join(stored, KEY, "left")


def later_arrivals(placed: DataFrame) -> DataFrame:
    """The rows from ``with_stored`` that arrived after their stored row, or have no arrival."""
    if not _arrivals(placed):
        return placed
    old = F.col("old_arrival")
    return placed.where(old["run_id"].isNull() | (F.struct(*ARRIVAL) > old))


def upsert_changes(target: DataFrame, batch: DataFrame) -> DataFrame:
    """One row per batch key: insert or update, old and new request dates, moved flag."""
    stored = target.select(KEY, F.col(DATE).alias("old_date"))
    keys = batch.select(KEY, F.to_date("created_date").alias("new_date"))
    return keys.join(stored, KEY, "left").select(
        KEY,
        F.when(F.col("old_date").isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("action"),
        "old_date",
        "new_date",
        (F.col("old_date").isNotNull() & (F.col("old_date") != F.col("new_date"))).alias("moved"),
    )


def touched_dates(placed: DataFrame) -> DataFrame:
    """Dates a merge must rewrite: the new and the old date of each row from ``with_stored``."""
    dates = F.array_compact(F.array(F.to_date("created_date"), "old_date"))
    return placed.select(F.explode(dates).alias(DATE)).distinct()


def by_date(rows: DataFrame) -> DataFrame:
    """Rows range-partitioned by (date, key) before a date-partitioned write.

    Each task then holds a contiguous range of dates, so a date is written as a few files
    rather than one per task, and a date holding a large share of the rows is still split
    across tasks by key.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(n, DATE, KEY)


def merge_rows(old_rows: DataFrame, placed: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """``old_rows`` (the stored rows of the touched dates, or all) after the merge of the rows
    from ``with_stored``, laid out as by ``by_date``. Stored arrivals stay where the batch has none.

    A merged row meets the stored one on its date, and a row that moved leaves a mark on its old
    date. Stored rows thus move once, to the task that writes them.
    """
    arrivals = _arrivals(old_rows)
    new_date = F.to_date("created_date")
    updated = placed.select(
        *REQUEST_FIELDS,
        F.coalesce("old_loaded", F.lit(utc(run_ts))).alias("loaded_at"),
        new_date.alias(DATE),
        *[c if c in placed.columns else F.col("old_arrival")[c].alias(c) for c in arrivals],
        F.lit(True).alias("_merged"),
    )
    left = placed.where(F.col("old_date") != new_date).select(KEY, F.col("old_date").alias(DATE), F.lit(False).alias("_merged"))
    stored = old_rows.select(*STORED_COLUMNS, *arrivals, F.lit(None).cast("boolean").alias("_merged"))
    rows = by_date(stored.unionByName(updated).unionByName(left, allowMissingColumns=True))
    changes = F.count("_merged").over(Window.partitionBy(DATE, KEY))
    untouched = F.col("_merged").isNull() & ((F.col("_changes") == 0) | F.col(KEY).isNull())
    return rows.withColumn("_changes", changes).where(F.col("_merged") | untouched).drop("_merged", "_changes")


def merge_requests(target: DataFrame, batch: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """The whole table after the merge, as a lazy DataFrame."""
    return merge_rows(target, with_stored(batch, target), run_ts)


def touched_date_counts(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Per touched date: rows before and after the merge, and whether it is left empty.

    No merge is needed: each batch row arrives on its new date and leaves its old one, if stored.
    """
    moves = F.array(
        F.struct(F.col("new_date").alias(DATE), F.lit(1).alias("change")),
        F.struct(F.col("old_date").alias(DATE), F.lit(-1).alias("change")),
    )
    changes = (
        upsert_changes(target, batch).select(F.inline(moves)).where(F.col(DATE).isNotNull())
        .groupBy(DATE).agg(F.sum("change").alias("change"))
    )
    before = target.groupBy(DATE).agg(F.count(F.lit(1)).alias("rows_before"))
    return (
        changes.join(before, DATE, "left")
        .select(DATE, F.coalesce("rows_before", F.lit(0)).alias("rows_before"), "change")
        .select(DATE, "rows_before", (F.col("rows_before") + F.col("change")).alias("rows_after"))
        .withColumn("empty_after", F.col("rows_after") == 0)
    )
