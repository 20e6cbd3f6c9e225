"""Landing logged pages in the raw layer."""

from __future__ import annotations

import datetime as dt

from civicflow.session import work_dir
from civicflow.sources.pages import landed_records
from civicflow.sources.raw_layer import read_raw_layer, write_raw_layer


def test_page_bodies_stay_where_they_are_read_and_land_once(spark):
    body = '[{"unique_key": "1", "status": "two\\nlines"}, {"unique_key": "2", "agency": null}]'
    page = (7, "north", 1, 500, dt.datetime(2026, 4, 2, 11), body)
    pages = spark.createDataFrame(
        [page, page], "run_id BIGINT, feed STRING, page INT, page_size INT, fetched_at TIMESTAMP, payload STRING"
    )
    records, runs = landed_records(pages, copies=True)
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    assert "payload" in plan and not [line for line in plan.splitlines() if "Aggregate" in line and "payload" in line]
    path = work_dir(spark, "landed-once")
    write_raw_layer(records, runs, path, distinct=True)
    landed = read_raw_layer(spark, path).select("run_id", "_seq", "unique_key", "status", "agency")
    assert sorted(map(tuple, landed.collect())) == [(7, 0, "1", "two\nlines", None), (7, 1, "2", None, None)]
