"""Service jobs: backlog, closing times, stalled feeds, and SQL over the stored requests."""

from __future__ import annotations

import datetime as dt
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from civicflow.jobs.cleaning import _strip_sql
from civicflow.operators import incidents, service
from civicflow.session import prepare, table

FRESHNESS_TIME = dt.datetime(2026, 3, 20, 8, 45, tzinfo=dt.timezone.utc)


def report_statements() -> list[str]:
    """The statements of ``daily_reports.sql``, which can also be run in any Spark SQL client."""
    script = files("civicflow.jobs").joinpath("daily_reports.sql").read_text(encoding="utf-8")
    return [statement.strip() for statement in script.split(";") if statement.strip()]


def query_requests(spark: SparkSession, folder: str, statement: str) -> DataFrame:
    """Run any SELECT over the stored requests, which it names ``service_requests``."""
    table(prepare(spark), folder, "stored_requests").createOrReplaceTempView("service_requests")
    return spark.sql(statement)


def reports_by_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The five daily reports in one long table, each from its SQL statement."""
    return query_requests(spark, folder, " UNION ALL ".join(f"(\n{s}\n)" for s in report_statements()))


def agency_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Opened, closed and open requests per agency and day."""
    return service.agency_backlog(table(prepare(spark), folder, "stored_requests"))


def closing_times(spark: SparkSession, folder: str) -> DataFrame:
    """How long requests take to close, per agency and complaint type."""
    return service.closing_times(table(prepare(spark), folder, "stored_requests"))


def feed_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Feeds whose mark stands still, as of the morning after the first landed day."""
    prepare(spark)
    return service.feed_freshness(table(spark, folder, "load_state"), table(spark, folder, "raw_requests"), FRESHNESS_TIME)


def complaint_surges(spark: SparkSession, folder: str) -> DataFrame:
    """Unusually many complaints of one type in a borough, against the four weeks before."""
    return service.complaint_surges(table(prepare(spark), folder, "stored_requests"))


def repair_boroughs(spark: SparkSession, folder: str) -> DataFrame:
    """Proposals for all boroughs that fail the quality rule or are missing."""
    return service.repair_boroughs(table(prepare(spark), folder, "stored_requests"))


def incident_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Requests grouped by the incident that they report."""
    return incidents.incident_groups(table(prepare(spark), folder, "stored_requests"))


# SQL (DuckDB dialect, over views stored_requests, load_state and raw_requests).
AGENCY_BACKLOG_SQL = """
WITH r AS (SELECT agency, CAST(timezone('UTC', created_date) AS DATE) AS o,
                  CAST(timezone('UTC', CASE WHEN closed_date IS NOT NULL THEN greatest(created_date, closed_date) END) AS DATE) AS c
           FROM stored_requests),
d AS (SELECT unnest(generate_series((SELECT min(o) FROM r), (SELECT max(o) FROM r), INTERVAL 1 DAY))::DATE AS day)
SELECT a.agency, d.day, count(*) FILTER (WHERE r.o = d.day) AS opened, count(*) FILTER (WHERE r.c = d.day) AS closed,
       count(*) FILTER (WHERE r.o <= d.day AND (r.c IS NULL OR r.c > d.day)) AS backlog
FROM (SELECT DISTINCT agency FROM r) a CROSS JOIN d LEFT JOIN r ON r.agency IS NOT DISTINCT FROM a.agency
GROUP BY a.agency, d.day
"""

CLOSING_TIMES_SQL = """
SELECT agency, complaint_type, count(*) AS requests, quantile_disc(h, 0.5) AS median_hours, quantile_disc(h, 0.9) AS p90_hours
FROM (SELECT *, (epoch_us(closed_date) - epoch_us(created_date)) / 3.6e9 AS h FROM stored_requests WHERE closed_date >= created_date)
GROUP BY agency, complaint_type
"""

COMPLAINT_SURGES_SQL = """
WITH counts AS (SELECT request_date, complaint_type, borough, count(*) AS n FROM stored_requests GROUP BY ALL),
days AS (SELECT unnest(generate_series((SELECT min(request_date) FROM counts), (SELECT max(request_date) FROM counts), INTERVAL 1 DAY))::DATE AS day),
filled AS (SELECT d.day, s.complaint_type, s.borough, coalesce(c.n, 0)::HUGEINT AS n
           FROM (SELECT DISTINCT complaint_type, borough FROM counts) s CROSS JOIN days d LEFT JOIN counts c
           ON c.request_date = d.day AND c.complaint_type IS NOT DISTINCT FROM s.complaint_type AND c.borough IS NOT DISTINCT FROM s.borough),
summed AS (SELECT *, sum(n) OVER w AS total, sum(n * n) OVER w AS squares, count(*) OVER w AS before FROM filled
           WINDOW w AS (PARTITION BY complaint_type, borough ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT day AS request_date, complaint_type, borough, n::BIGINT AS count, total::DOUBLE / 28 AS mean,
       sqrt((28 * squares - total * total)::DOUBLE) / 28 AS stddev
FROM summed WHERE before = 28 AND 28 * n > total AND (28 * n - total) * (28 * n - total) > 9 * (28 * squares - total * total)
"""

REPAIR_BOROUGHS_SQL = f"""
WITH valid AS (SELECT unnest(['BROOKLYN', 'BRONX', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND']) AS name),
usual AS (SELECT incident_zip, borough, count(*) AS n FROM stored_requests
          WHERE borough IN (SELECT name FROM valid) AND incident_zip IS NOT NULL GROUP BY incident_zip, borough
          QUALIFY row_number() OVER (PARTITION BY incident_zip ORDER BY n DESC, borough) = 1)
SELECT s.unique_key, s.borough, coalesce(v.name, u.borough) AS repaired,
       CASE WHEN v.name IS NOT NULL THEN 'spelling' WHEN u.borough IS NOT NULL THEN 'zip' END AS source
FROM stored_requests s LEFT JOIN valid v ON upper({_strip_sql('s.borough')}) = v.name
LEFT JOIN usual u ON s.incident_zip = u.incident_zip
WHERE s.borough IS NULL OR s.borough NOT IN (SELECT name FROM valid)
"""

INCIDENT_GROUPS_SQL = """
WITH RECURSIVE r AS (SELECT unique_key AS k, complaint_type, epoch_us(created_date) AS t, radians(latitude) AS la, radians(longitude) AS lo
                     FROM stored_requests WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
links AS MATERIALIZED (
    SELECT a.k AS a, b.k AS b FROM r a JOIN r b ON a.complaint_type = b.complaint_type AND a.k <> b.k AND abs(a.t - b.t) <= 86400000000
    WHERE 2 * 6371000 * asin(least(1, sqrt(sin((b.la - a.la) / 2) ** 2 + cos(a.la) * cos(b.la) * sin((b.lo - a.lo) / 2) ** 2))) <= 150),
reached AS (SELECT unique_key AS k, unique_key AS other FROM stored_requests
            UNION SELECT reached.k, links.b FROM reached JOIN links ON reached.other = links.a)
SELECT k AS unique_key, min(other) AS incident_id, count(*) AS reports FROM reached GROUP BY k
"""
