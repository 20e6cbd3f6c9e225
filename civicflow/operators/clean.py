"""Cleaning of landed raw records into typed, one-row-per-key requests.

The steps are conform -> coerce -> keep the last complete arrival per key. All are
built-in expressions; the only shuffle is the per-key aggregation that keeps the last
arrival, and it combines map-side, so a key holding a large share of rows is collapsed in
each task before the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.functions import (
    parse_decimal_double,
    parse_integral_long,
    parse_iso_timestamp,
    strip_white_space,
)
from civicflow.schema import ARRIVAL, KEY, REQUEST_FIELDS, TEXT_ATTRIBUTES


def conform_schema(
    raw: DataFrame,
    keep: Sequence[str] = ARRIVAL,
    fields: Sequence[str] = REQUEST_FIELDS,
) -> DataFrame:
    """Project records onto ``keep`` columns plus the request fields in their fixed order.

    A field absent from the input becomes an all-null text column; extra fields are dropped.
    """
    present = set(raw.columns)
    cols: list[Column] = [F.col(c) for c in keep if c in present]
    cols += [
        (F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
        for c in fields
    ]
    return raw.select(*cols)


def coerce_key(raw: DataFrame, column: str = KEY) -> DataFrame:
    return raw.withColumn(column, parse_integral_long(column))


def coerce_timestamps(
    raw: DataFrame, columns: Sequence[str] = ("created_date", "closed_date")
) -> DataFrame:
    return raw.withColumns({c: parse_iso_timestamp(c) for c in columns})


def strip_strings(raw: DataFrame, columns: Sequence[str] = TEXT_ATTRIBUTES) -> DataFrame:
    return raw.withColumns({c: strip_white_space(c) for c in columns})


def coerce_coordinates(
    raw: DataFrame, columns: Sequence[str] = ("latitude", "longitude")
) -> DataFrame:
    return raw.withColumns({c: parse_decimal_double(c) for c in columns})


def coerce_fields(raw: DataFrame) -> DataFrame:
    """All four coercions in one projection (key, dates, text attributes, coordinates)."""
    return raw.withColumns(
        {
            KEY: parse_integral_long(KEY),
            "created_date": parse_iso_timestamp("created_date"),
            "closed_date": parse_iso_timestamp("closed_date"),
            **{c: strip_white_space(c) for c in TEXT_ATTRIBUTES},
            "latitude": parse_decimal_double("latitude"),
            "longitude": parse_decimal_double("longitude"),
        }
    )


def drop_incomplete(df: DataFrame, required: Sequence[str] = (KEY, "created_date")) -> DataFrame:
    """Drop rows where any required column is null."""
    return df.na.drop(subset=list(required))


def keep_last_arrival(
    df: DataFrame,
    key: Sequence[str] = (KEY,),
    order: Sequence[str] = ARRIVAL,
    valid: Column | None = None,
) -> DataFrame:
    """One row per key: the row whose ``order`` columns are largest (the last arrival).

    ``max_by`` of the whole row by the arrival struct picks every value from one arrival and
    combines map-side. Rows failing ``valid`` get a null ordering, which ``max_by`` skips, so
    they can never displace a valid row; a key with no valid row gives no output row. Keeping
    the check inside the aggregate (rather than a filter before it) also stops the optimizer
    from copying the parsing expressions into a scan filter and evaluating them twice.
    """
    key = list(key)
    rest = [c for c in df.columns if c not in key]
    ordering = F.struct(*[F.col(c) for c in order])
    if valid is not None:
        ordering = F.when(valid, ordering)
    last = F.max_by(F.struct(*[F.col(c) for c in rest]), ordering).alias("_last")
    out = df.groupBy(*key).agg(last).where(F.col("_last").isNotNull())
    return out.select(*key, *[F.col(f"_last.{c}").alias(c) for c in rest])


def is_complete(required: Sequence[str] = (KEY, "created_date")) -> Column:
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return cond


def clean_requests(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw records -> one typed row per key with the twelve request fields.

    ``keep`` names extra grouping columns (such as ``run_id`` to clean each run alone); they
    are kept in front of the twelve fields.
    """
    keep = list(keep)
    arrival = [c for c in ARRIVAL if c not in keep]
    conformed = conform_schema(raw, keep=keep + arrival)
    coerced = coerce_fields(conformed)
    last = keep_last_arrival(coerced, key=keep + [KEY], order=arrival, valid=is_complete())
    return last.select(*keep, *REQUEST_FIELDS)


def distinct_arrivals(raw: DataFrame) -> DataFrame:
    """Raw rows with exact copies (same run and position) kept once."""
    return raw.dropDuplicates(ARRIVAL)


def cleaning_rejects(raw: DataFrame) -> DataFrame:
    """Every distinct raw row that cleaning discards, with the reason.

    ``null_key`` and ``null_created`` come from the coercions and need no join, so rows without a
    key never meet in one task. ``superseded`` marks a valid row whose key has a later valid
    arrival: the survivor of each key comes from the same map-side-combining aggregate as
    cleaning and is joined back on the key, where adaptive skew handling splits a hot key.
    """
    rows = distinct_arrivals(raw).select(
        "run_id",
        "_seq",
        "feed",
        F.col(KEY).alias("raw_key"),
        parse_integral_long(KEY).alias(KEY),
        parse_iso_timestamp("created_date").alias("created_date"),
    )
    columns = ["run_id", "_seq", "feed", "raw_key"]
    missing = F.when(F.col(KEY).isNull(), F.lit("null_key")).otherwise(F.lit("null_created"))
    incomplete = rows.where(~is_complete()).select(*columns, missing.alias("reason"))
    complete = rows.where(is_complete())
    arrival = F.struct("run_id", "_seq")
    survivors = complete.groupBy(KEY).agg(F.max(arrival).alias("_last"))
    superseded = complete.join(survivors, KEY).where(arrival != F.col("_last"))
    return incomplete.unionByName(superseded.select(*columns, F.lit("superseded").alias("reason")))


def repeat_arrivals(raw: DataFrame) -> DataFrame:
    """Keys that arrived more than once: arrivals, distinct runs, first and last run."""
    rows = distinct_arrivals(raw).select("run_id", "_seq", parse_integral_long(KEY).alias(KEY))
    return (
        rows.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("arrivals"),
            F.count_distinct("run_id").alias("runs"),
            F.min("run_id").alias("first_run"),
            F.max("run_id").alias("last_run"),
        )
        .where(F.col("arrivals") >= 2)
    )
