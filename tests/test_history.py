"""Request versions, skipped updates, ordered pages and field drift, against SQL and made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from civicflow.jobs import history, pages
from civicflow.operators import paging
from civicflow.sources import pages as page_log
from expected import duck, rows_of


def _text(rows):
    return sorted(repr([v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r]) for r in rows)


@pytest.mark.parametrize("job, sql", [
    (history.request_history, history.REQUEST_HISTORY_SQL),
    (history.late_update_audit, history.LATE_UPDATE_AUDIT_SQL),
    (history.ordered_page_from, history.ORDERED_PAGE_FROM_SQL),
    (pages.api_field_drift, page_log.API_FIELD_DRIFT_SQL),
])
@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_against_sql(spark, data_root, name, job, sql):
    folder = f"{data_root}/{name}"
    assert _text(rows_of(job(spark, folder))) == _text(duck(folder, sql))


def test_single_pages_make_up_all_pages(spark, small):
    stored = spark.read.parquet(f"{small}/stored_requests.parquet")
    size = stored.count() // 3 + 1
    single = [_text(rows_of(paging.one_page(stored, n, size))) for n in range(4)]
    assert [len(p) for p in single] == [size, size, stored.count() - 2 * size, 0]
    assert sorted(sum(single, [])) == _text(rows_of(paging.all_pages(stored, size)))


def test_field_drift_counts_types(spark):
    # Made-up page body: a renamed field, a number, a nested object and a null.
    body = '[{"unique_key": 7, "Status": "x"}, {"unique_key": null, "agency": {"status": 1}}, {"agency": ""}]'
    log = spark.createDataFrame(
        [(1, "f", 1, 5, dt.datetime(2026, 4, 2), body)],
        "run_id BIGINT, feed STRING, page INT, page_size INT, fetched_at TIMESTAMP, payload STRING",
    )
    got = {r.field: (r.requested, r.records, r.present, r.nulls, r.non_text) for r in page_log.api_field_drift(log).collect()}
    assert len(got) == 13
    assert got["unique_key"] == (True, 3, 2, 1, 1) and got["agency"] == (True, 3, 2, 0, 1)
    assert got["Status"] == (False, 3, 1, 0, 0) and got["status"] == (True, 3, 0, 0, 0)


def test_history_parses_the_raw_records_once(spark, small):
    from civicflow.jobs.history import request_history

    # What is returned reads the states written down on the way, not the raw records again.
    assert not [f for f in request_history(spark, small).inputFiles() if "raw_requests" in f]
