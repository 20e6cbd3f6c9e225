"""What the merge hides: earlier versions of a request, and updates that the marks skipped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.operators.clean import (
    coerce_fields,
    conform_schema,
    distinct_arrivals,
    is_complete,
    keep_last_arrival,
)
from civicflow.operators.marks import late_rows
from civicflow.schema import ARRIVAL, KEY, NON_KEY_FIELDS
from civicflow.session import staged

_BEFORE_ALL_RUNS = -1


def request_history(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """One row per key and version: the stored row first, then every valid arrival in order.

    A version starts where any column differs from the state just before it. Arrivals are
    compared inside each pull of a key; between pulls only each pull's last state and its number of
    versions count, so a key with very many arrivals is not sorted in one task.
    """
    state = F.struct(*NON_KEY_FIELDS).alias("state")
    arrived = coerce_fields(conform_schema(distinct_arrivals(raw), keep=[*ARRIVAL, "run_date"]))
    states = arrived.where(is_complete()).select(KEY, "run_id", "_seq", "run_date", state).unionByName(
        stored.select(
            KEY, F.lit(_BEFORE_ALL_RUNS).cast("bigint").alias("run_id"), F.lit(None).cast("bigint").alias("_seq"),
            F.lit(None).cast("date").alias("run_date"), state,
        )
    )
    # Several steps read the states and the versions' starts; written once, they are parsed and compared once.
    states = staged(states, "request-states")
    pull = [KEY, "run_id"]
    in_pull = Window.partitionBy(*pull).orderBy("_seq")
    pulls = Window.partitionBy(KEY).orderBy("run_id")
    last = states.groupBy(*pull).agg(F.max_by("state", F.coalesce("_seq", F.lit(0))).alias("last"))
    before = last.select(*pull, F.lag("last").over(pulls).alias("before_pull"))
    starts = (
        states.withColumn("before", F.lag("state").over(in_pull))
        .join(before, pull)
        .where(~F.col("state").eqNullSafe(F.coalesce("before", "before_pull")))
        .drop("before", "before_pull")
    )
    starts = staged(starts, "request-versions")
    counts = starts.groupBy(*pull).agg(F.count(F.lit(1)).alias("n"))
    earlier = pulls.rowsBetween(Window.unboundedPreceding, -1)
    numbers = counts.select(
        *pull,
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"),
        F.sum("n").over(Window.partitionBy(KEY)).alias("versions"),
    )
    version = (F.col("first") + F.row_number().over(in_pull)).cast("int")
    return starts.join(numbers, pull).withColumn("version", version).select(
        KEY, "version", F.nullif("run_id", F.lit(_BEFORE_ALL_RUNS)).alias("run_id"), "_seq", "run_date",
        (F.col("version") == F.col("versions")).alias("current"), "state.*",
    )


def late_update_audit(stored: DataFrame, raw: DataFrame, marks: DataFrame) -> DataFrame:
    """Per stored key, its last arrival that the mark filter skipped, and what it would change.

    ``changed`` names the differing columns; ``old_`` and ``new_`` columns hold both values.
    """
    coerced = coerce_fields(conform_schema(distinct_arrivals(raw), keep=[*ARRIVAL, "feed"]))
    skipped = late_rows(coerced, marks).drop("feed", "watermark")
    last = keep_last_arrival(skipped, valid=is_complete())
    new = last.select(KEY, *ARRIVAL, *(F.col(c).alias(f"new_{c}") for c in NON_KEY_FIELDS))
    old = stored.select(KEY, *(F.col(c).alias(f"old_{c}") for c in NON_KEY_FIELDS))
    differs = [F.when(~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")), F.lit(c)) for c in NON_KEY_FIELDS]
    return new.join(old, KEY).select(
        KEY, *ARRIVAL, F.array_compact(F.array(*differs)).alias("changed"),
        *(f"{side}_{c}" for c in NON_KEY_FIELDS for side in ("old", "new")),
    )
