"""Advisory data-quality rules on a batch of requests.

All five rules are computed in one aggregation per batch (one scan). The report has one row
per rule in a fixed order; an empty batch reports only the first rule, since the others are
skipped. Failures are reported, never raised: loading proceeds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.schema import ACCEPTED_BOROUGHS, KEY

# Rule ordinal, rule name and the message reported when the rule fails, in report order.
RULES = [
    (1, "not_empty", "No rows returned from incremental API pull."),
    (2, "unique_key_not_null", "unique_key contains null values."),
    (3, "unique_key_unique", "unique_key contains duplicates."),
    (4, "created_date_not_null", "created_date contains null values."),
    (5, "borough_accepted_values", "borough contains unexpected values."),
]


def rule_counts(batch: DataFrame, group: Sequence[str]) -> DataFrame:
    """Violation counts of every rule per group, in one aggregate.

    Duplicates are rows minus distinct keys, with null counted as one value (a struct around
    the key makes null a value for ``count(DISTINCT ...)``).
    """
    borough = F.col("borough")
    return batch.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(KEY).isNull()).alias("null_keys"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(KEY))).alias("duplicate_keys"),
        F.count_if(F.col("created_date").isNull()).alias("null_created"),
        F.count_if(borough.isNotNull() & ~borough.isin(*ACCEPTED_BOROUGHS)).alias(
            "bad_boroughs"
        ),
    )


def quality_report(
    batch: DataFrame, group: Sequence[str], batches: DataFrame | None = None
) -> DataFrame:
    """Ordered rule rows per group: group columns, ordinal, rule, violations, passed, message.

    ``batches`` lists every group that must be reported (its columns are ``group``), so a
    batch that lost all its rows in cleaning still reports an empty-batch failure.
    """
    group = list(group)
    counts = rule_counts(batch, group)
    if batches is not None:
        counts = batches.select(*group).distinct().join(counts, group, "left")
    counts = counts.na.fill(0, ["rows", "null_keys", "duplicate_keys", "null_created", "bad_boroughs"])
    violations = {
        "not_empty": F.when(F.col("rows") == 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint"),
        "unique_key_not_null": F.col("null_keys"),
        "unique_key_unique": F.col("duplicate_keys"),
        "created_date_not_null": F.col("null_created"),
        "borough_accepted_values": F.col("bad_boroughs"),
    }
    rows = F.array(
        *[
            F.struct(
                F.lit(ordinal).alias("ordinal"),
                F.lit(rule).alias("rule"),
                violations[rule].cast("bigint").alias("violations"),
                F.lit(message).alias("failure"),
            )
            for ordinal, rule, message in RULES
        ]
    )
    report = (
        counts.select(*group, "rows", F.inline(rows))
        .where((F.col("rows") > 0) | (F.col("ordinal") == 1))
        .withColumn("passed", F.col("violations") == 0)
        .withColumn("message", F.when(~F.col("passed"), F.col("failure")))
    )
    return report.select(*group, "ordinal", "rule", "violations", "passed", "message")


def verdicts(report: DataFrame, group: Sequence[str]) -> DataFrame:
    """PASS when every rule of the group passed, else FAIL."""
    return report.groupBy(*group).agg(
        F.when(F.bool_and("passed"), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("verdict")
    )
