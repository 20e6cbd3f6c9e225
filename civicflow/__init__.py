"""civicflow: incremental ingestion, cleaning, quality checks, keyed upsert and daily
reporting for keyed, timestamped service-request records, written as Spark DataFrame jobs.

Layout:

- ``functions``: column expressions (white-space stripping, exact number and timestamp parsing).
- ``operators``: DataFrame -> DataFrame building blocks (cleaning, quality rules, analytics,
  merge, high-water marks).
- ``sources``: the API page log (envelopes, paging rule, records) and the landed raw layer.
- ``tables``: the date-partitioned request table and its upsert.
- ``plans``: composed daily runs (incremental run, catch-up, backfill, reports).
- ``streaming``: the raw layer processed as a Structured Streaming query.
- ``jobs``: entry points taking ``(spark, folder)`` that read the folder's tables and run one job.
"""

__version__ = "0.1.0"
