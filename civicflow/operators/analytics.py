"""Daily reports over the stored request table.

Each report reads the whole table. The anchor (the newest creation date) is a scalar
subquery, so on a table partitioned by ``request_date`` the date filters prune partitions
instead of scanning every date. Groupings are partial-then-final hash aggregates and the
top-k reports use ``TakeOrderedAndProject``, never a global sort.

Instead of the table, the five daily reports also take a summary of it: rows with a column
``requests``, each of which stands for that many requests.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.schema import ACCEPTED_BOROUGHS, CLOSED_STATUS

DATE = "request_date"
REPORT_DAYS = 7
TOP_K = 10


def anchor_date(stored: DataFrame) -> Column:
    """The newest creation date of the whole table, as a lazy scalar subquery."""
    return stored.agg(F.max(DATE)).scalar()


def latest_day(stored: DataFrame) -> DataFrame:
    """Rows created on the anchor date; an empty table gives no rows."""
    return stored.where(F.col(DATE) == anchor_date(stored))


def trailing_days(stored: DataFrame, days: int = REPORT_DAYS) -> DataFrame:
    """Rows of the ``days`` calendar days ending on the anchor date, inclusive."""
    anchor = anchor_date(stored)
    return stored.where((F.col(DATE) >= F.date_sub(anchor, days - 1)) & (F.col(DATE) <= anchor))


def requests_in(df: DataFrame, condition: Column | None = None) -> Column:
    """The number of requests, or of those that meet a condition, in rows or in a summary."""
    if "requests" not in df.columns:
        return F.count(F.lit(1)) if condition is None else F.count_if(condition)
    requests = F.col("requests") if condition is None else F.when(condition, F.col("requests"))
    return F.coalesce(F.sum(requests), F.lit(0).cast("bigint"))


def status_counts(df: DataFrame) -> list[Column]:
    """total, closed (status exactly 'Closed') and open (any other non-null status)."""
    status = F.col("status")
    return [
        requests_in(df).alias("total_requests"),
        requests_in(df, status == CLOSED_STATUS).alias("closed_requests"),
        requests_in(df, status != CLOSED_STATUS).alias("open_requests"),
    ]


def daily_volume_history(stored: DataFrame) -> DataFrame:
    """Total, closed and open counts for every creation date, oldest first."""
    return stored.groupBy(DATE).agg(*status_counts(stored)).orderBy(DATE)


def daily_metrics(stored: DataFrame, days: int = REPORT_DAYS, newest=None) -> DataFrame:
    """Total, closed and open counts for the ``days`` newest dates that have data.

    ``newest``, when known (for instance from a partitioned table's metadata), lists a superset
    of those dates, so only their partitions are read instead of every date.
    """
    rows = stored if newest is None else stored.where(F.col(DATE).isin(list(newest)))
    return rows.groupBy(DATE).agg(*status_counts(rows)).orderBy(F.desc(DATE)).limit(days)


def top_labels(
    stored: DataFrame, label: str, include_null: bool, k: int = TOP_K
) -> DataFrame:
    """The ``k`` most frequent values of ``label`` on the latest day.

    Ties are broken by the label in code point order, null first, so the result is unique.
    """
    rows = latest_day(stored)
    if not include_null:
        rows = rows.where(F.col(label).isNotNull())
    return (
        rows.groupBy(label)
        .agg(requests_in(rows).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_first(label))
        .limit(k)
    )


def top_complaints(stored: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_labels(stored, "complaint_type", include_null=True, k=k)


def top_agencies(stored: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_labels(stored, "agency_name", include_null=False, k=k)


def trend(stored: DataFrame, label: str, include_null: bool, days: int = REPORT_DAYS) -> DataFrame:
    """Per date and ``label`` value, the row count over the trailing window, oldest first."""
    rows = trailing_days(stored, days)
    if not include_null:
        rows = rows.where(F.col(label).isNotNull())
    return (
        rows.groupBy(DATE, label)
        .agg(requests_in(rows).alias("count"))
        .orderBy(DATE, F.asc_nulls_first(label))
    )


def borough_trends(stored: DataFrame, days: int = REPORT_DAYS) -> DataFrame:
    return trend(stored, "borough", include_null=False, days=days)


def status_trends(stored: DataFrame, days: int = REPORT_DAYS) -> DataFrame:
    return trend(stored, "status", include_null=True, days=days)


def chart_series(stored: DataFrame, days: int = REPORT_DAYS) -> DataFrame:
    """Per borough, its (request_date, count) pairs over the window, sorted by date.

    Each list holds at most ``days`` entries, so the collect is bounded.
    """
    return (
        borough_trends(stored, days)
        .groupBy("borough")
        .agg(F.sort_array(F.collect_list(F.struct(DATE, "count"))).alias("series"))
        .orderBy("borough")
    )


def status_pivot(stored: DataFrame, days: int = REPORT_DAYS) -> DataFrame:
    """Status trends as a date x status matrix with zeros for gaps; null status dropped.

    Statuses that differ only in case are counted apart. Column names may not differ in case alone, so
    from the second on (in code point order) such a status has its number behind it: ``closed (2)``.
    """
    trends = status_trends(stored, days).where(F.col("status").isNotNull())
    statuses = [r[0] for r in trends.select("status").distinct().orderBy("status").collect()]
    names = [DATE]
    for status in statuses:
        taken = {name.lower() for name in names}
        numbered = (f"{status} ({n})" for n in itertools.count(2))
        names.append(next(name for name in itertools.chain([status], numbered) if name.lower() not in taken))
    return trends.groupBy(DATE).pivot("status", statuses).sum("count").toDF(*names).na.fill(0).orderBy(DATE)


def unexpected_boroughs(stored: DataFrame) -> DataFrame:
    """Borough values that fail the accepted-values rule, with their row counts."""
    borough = F.col("borough")
    return (
        stored.where(borough.isNotNull() & ~borough.isin(*ACCEPTED_BOROUGHS))
        .groupBy("borough")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def daily_report(stored: DataFrame, days: int = REPORT_DAYS, k: int = TOP_K) -> DataFrame:
    """The five reports as one long table (report, request_date, label, measure, value)."""
    reports = {
        "daily_metrics": daily_metrics(stored, days),
        "top_complaints": top_complaints(stored, k),
        "top_agencies": top_agencies(stored, k),
        "borough_trends": borough_trends(stored, days),
        "status_trends": status_trends(stored, days),
    }
    return long_report(reports, anchor_date(stored))


def long_report(reports: dict[str, DataFrame], anchor: Column) -> DataFrame:
    """Stack the five report results (computed or read back) into the long form."""
    metrics = reports["daily_metrics"].select(
        DATE,
        F.expr(
            "stack(3, 'total_requests', total_requests, 'closed_requests', closed_requests,"
            " 'open_requests', open_requests) AS (measure, value)"
        ),
    )
    parts = [
        metrics.select(
            F.lit("daily_metrics").alias("report"),
            DATE,
            F.lit(None).cast("string").alias("label"),
            "measure",
            "value",
        ),
        reports["top_complaints"].select(
            F.lit("top_complaints").alias("report"),
            anchor.alias(DATE),
            F.col("complaint_type").alias("label"),
            F.lit("count").alias("measure"),
            F.col("count").alias("value"),
        ),
        reports["top_agencies"].select(
            F.lit("top_agencies").alias("report"),
            anchor.alias(DATE),
            F.col("agency_name").alias("label"),
            F.lit("count").alias("measure"),
            F.col("count").alias("value"),
        ),
        reports["borough_trends"].select(
            F.lit("borough_trends").alias("report"),
            DATE,
            F.col("borough").alias("label"),
            F.lit("count").alias("measure"),
            F.col("count").alias("value"),
        ),
        reports["status_trends"].select(
            F.lit("status_trends").alias("report"),
            DATE,
            F.col("status").alias("label"),
            F.lit("count").alias("measure"),
            F.col("count").alias("value"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# SQL (DuckDB dialect, over a view named stored_requests) stating what the reports
# return; the tests compare each report with it.
_ANCHOR = "(SELECT max(request_date) FROM stored_requests)"

LATEST_DAY_SQL = f"SELECT * FROM stored_requests WHERE request_date = {_ANCHOR}"

TRAILING_DAYS_SQL = (
    f"SELECT * FROM stored_requests WHERE request_date BETWEEN {_ANCHOR} - 6 AND {_ANCHOR}"
)

_STATUS_COUNTS = (
    "count(*) AS total_requests, "
    "count(*) FILTER (WHERE status = 'Closed') AS closed_requests, "
    "count(*) FILTER (WHERE status <> 'Closed') AS open_requests"
)

DAILY_METRICS_SQL = (
    f"SELECT request_date, {_STATUS_COUNTS} FROM stored_requests "
    "GROUP BY request_date ORDER BY request_date DESC LIMIT 7"
)

DAILY_VOLUME_HISTORY_SQL = (
    f"SELECT request_date, {_STATUS_COUNTS} FROM stored_requests "
    "GROUP BY request_date ORDER BY request_date"
)

TOP_COMPLAINTS_SQL = (
    "SELECT complaint_type, count(*) AS count FROM stored_requests "
    f"WHERE request_date = {_ANCHOR} GROUP BY complaint_type "
    "ORDER BY count DESC, complaint_type ASC NULLS FIRST LIMIT 10"
)

TOP_AGENCIES_SQL = (
    "SELECT agency_name, count(*) AS count FROM stored_requests "
    f"WHERE request_date = {_ANCHOR} AND agency_name IS NOT NULL GROUP BY agency_name "
    "ORDER BY count DESC, agency_name ASC LIMIT 10"
)

BOROUGH_TRENDS_SQL = (
    "SELECT request_date, borough, count(*) AS count FROM stored_requests "
    f"WHERE request_date BETWEEN {_ANCHOR} - 6 AND {_ANCHOR} AND borough IS NOT NULL "
    "GROUP BY request_date, borough ORDER BY request_date, borough"
)

STATUS_TRENDS_SQL = (
    "SELECT request_date, status, count(*) AS count FROM stored_requests "
    f"WHERE request_date BETWEEN {_ANCHOR} - 6 AND {_ANCHOR} "
    "GROUP BY request_date, status ORDER BY request_date, status NULLS FIRST"
)

UNEXPECTED_BOROUGHS_SQL = (
    "SELECT borough, count(*) AS count FROM stored_requests WHERE borough IS NOT NULL AND "
    "borough NOT IN ('BROOKLYN', 'BRONX', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND') GROUP BY borough"
)

DAILY_REPORT_SQL = " UNION ALL ".join(
    [
        f"SELECT 'daily_metrics' AS report, request_date, CAST(NULL AS VARCHAR) AS label, '{m}' AS measure, "
        f"{m} AS value FROM ({DAILY_METRICS_SQL})"
        for m in ("total_requests", "closed_requests", "open_requests")
    ]
    + [
        f"SELECT '{name}' AS report, {_ANCHOR} AS request_date, {label} AS label, 'count' AS measure, "
        f"count AS value FROM ({sql})"
        for name, label, sql in (
            ("top_complaints", "complaint_type", TOP_COMPLAINTS_SQL),
            ("top_agencies", "agency_name", TOP_AGENCIES_SQL),
        )
    ]
    + [
        f"SELECT '{name}' AS report, request_date, {label} AS label, 'count' AS measure, count AS value "
        f"FROM ({sql})"
        for name, label, sql in (
            ("borough_trends", "borough", BOROUGH_TRENDS_SQL),
            ("status_trends", "status", STATUS_TRENDS_SQL),
        )
    ]
)
