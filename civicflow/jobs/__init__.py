"""Entry points: each takes ``(spark, folder)``, reads the folder's Parquet tables
(``stored_requests``, ``raw_requests``, ``api_pages``, ``load_state``) and returns the result
of one job as a DataFrame. Jobs that write (tables, raw layer, reports, marks) write under a
fresh folder below the session's ``spark.checkpoint.dir`` and return what they read back.
"""
