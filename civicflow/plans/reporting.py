"""Writing the day's report set from the stored table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from civicflow.operators import analytics
from civicflow.tables import write_metrics_csv

def spark_read(like: DataFrame, path: str) -> DataFrame:
    return like.sparkSession.read.parquet(path)


PARALLEL_WRITES = 4

REPORTS = {
    "daily_metrics": analytics.daily_metrics,
    "top_complaints": analytics.top_complaints,
    "top_agencies": analytics.top_agencies,
    "borough_trends": analytics.borough_trends,
    "status_trends": analytics.status_trends,
}


def write_reports(stored: DataFrame, out: str, verdict: str | None, run_ts=None) -> None:
    """Write the five report tables, the metrics CSV, the per-borough chart series, the long
    report table and (when given) the run's PASS/FAIL verdict under ``out``. ``stored`` holds the
    stored requests or their summary.

    Every report is a small result (at most a few hundred rows), so each is written as one
    file. The independent writes are submitted from a few threads so that their Spark jobs
    run side by side; each reads only the dates it needs (partition pruning on the date).
    """
    writes = [
        lambda name=name, report=report: report(stored).coalesce(1).write.mode("overwrite").parquet(
            f"{out}/{name}"
        )
        for name, report in REPORTS.items()
    ]
    writes.append(
        lambda: write_metrics_csv(
            analytics.daily_metrics(stored), f"{out}/latest_metrics_csv"
        )
    )
    writes.append(
        lambda: analytics.chart_series(stored).coalesce(1).write.mode("overwrite").parquet(
            f"{out}/chart_series"
        )
    )
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        for done in [pool.submit(w) for w in writes]:
            done.result()
    written = {name: spark_read(stored, f"{out}/{name}") for name in REPORTS}
    analytics.long_report(written, analytics.anchor_date(stored)).coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{out}/report_long")
    if verdict is not None:
        spark = stored.sparkSession
        spark.createDataFrame([(verdict, run_ts)], "verdict STRING, run_ts TIMESTAMP").coalesce(
            1
        ).write.mode("overwrite").parquet(f"{out}/verdict")
