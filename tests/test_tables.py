"""The request table: create, upsert semantics, replay, moved keys and emptied dates."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from civicflow.operators import analytics, merge
from civicflow.schema import REQUEST_FIELDS, STORED_COLUMNS, STORED_SCHEMA
from civicflow.session import work_dir
from civicflow.tables import SUMMARY_COLUMNS, Merge, RequestTable, VersionTaken

RUN1 = dt.datetime(2026, 4, 1, 11, tzinfo=dt.timezone.utc)
RUN2 = dt.datetime(2026, 4, 2, 11, tzinfo=dt.timezone.utc)


def _row(key, created, status, closed=None):
    """A made-up request row for the tests."""
    return (key, created, closed, "A", "Agency", "Noise", "d", status, "BRONX", "10001", 40.0, -73.0)


def _batch(spark, rows):
    from civicflow.schema import CLEAN_SCHEMA

    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def _state(table):
    return {r["unique_key"]: r for r in table.read().collect()}


def test_create_empty_then_again(spark):
    t = RequestTable(spark, work_dir(spark, "t"))
    t.create().create()
    df = t.read()
    assert df.columns == STORED_COLUMNS and df.count() == 0


def test_upsert_insert_update_move_and_drop_empty_date(spark):
    t = RequestTable(spark, work_dir(spark, "t")).create()
    d1, d2, d3 = dt.datetime(2026, 3, 1, 9), dt.datetime(2026, 3, 2, 9), dt.datetime(2026, 3, 3, 9)
    out = t.upsert(_batch(spark, [_row(1, d1, "Open", d2), _row(2, d2, "Open")]), RUN1)
    assert out.submitted == 2
    # Key 1 moves from day 1 to day 3 with a null closing time; day 1 is left empty.
    out = t.upsert(_batch(spark, [_row(1, d3, "Closed"), _row(3, d2, "Open")]), RUN2)
    state = _state(t)
    assert set(state) == {1, 2, 3}
    assert state[1]["request_date"] == dt.date(2026, 3, 3) and state[1]["closed_date"] is None
    assert state[1]["loaded_at"] == RUN1.replace(tzinfo=None)
    assert state[3]["loaded_at"] == RUN2.replace(tzinfo=None)
    assert out.dropped == [dt.date(2026, 3, 1)]
    assert {r["request_date"] for r in t.read().select("request_date").distinct().collect()} == {
        dt.date(2026, 3, 2), dt.date(2026, 3, 3)}


def test_replay_and_empty_batch_change_nothing(spark):
    t = RequestTable(spark, work_dir(spark, "t")).create()
    batch = _batch(spark, [_row(5, dt.datetime(2026, 3, 5, 1), "Open")])
    t.upsert(batch, RUN1)
    before = sorted(map(tuple, t.read().collect()))
    t.upsert(batch, RUN2)
    assert sorted(map(tuple, t.read().collect())) == before
    assert t.upsert(_batch(spark, []), RUN2).submitted == 0
    assert sorted(map(tuple, t.read().collect())) == before


def test_split_batches_equal_one_batch(spark):
    rows = [_row(k, dt.datetime(2026, 3, 1 + k % 3, k), "Open") for k in range(12)]
    one = RequestTable(spark, work_dir(spark, "t")).create()
    one.upsert(_batch(spark, rows), RUN1)
    two = RequestTable(spark, work_dir(spark, "t")).create()
    two.upsert(_batch(spark, rows[:5]), RUN1)
    two.upsert(_batch(spark, rows[5:]), RUN1)
    assert sorted(map(tuple, one.read().collect())) == sorted(map(tuple, two.read().collect()))


def test_merge_frames_agree_with_table(spark, small):
    from civicflow.operators import clean

    stored = spark.read.parquet(f"{small}/stored_requests.parquet")
    batch = clean.clean_requests(spark.read.parquet(f"{small}/raw_requests.parquet"))
    expect = sorted(map(tuple, merge.merge_requests(stored, batch, RUN2).select(*STORED_COLUMNS).collect()))
    t = RequestTable(spark, work_dir(spark, "t")).load_snapshot(stored)
    t.upsert(batch, RUN2)
    assert sorted(map(tuple, t.read().collect())) == expect
    changes = merge.upsert_changes(stored, batch).collect()
    assert len(changes) == batch.count()
    stored_keys = {r[0] for r in stored.select("unique_key").collect()}
    assert all((r["action"] == "update") == (r["unique_key"] in stored_keys) for r in changes)


def test_table_schema_is_declared():
    assert [f.name for f in STORED_SCHEMA.fields] == STORED_COLUMNS
    assert STORED_COLUMNS[: len(REQUEST_FIELDS)] == REQUEST_FIELDS


def test_newest_dates_come_from_partitions(spark):
    t = RequestTable(spark, work_dir(spark, "t")).create()
    rows = [_row(k, dt.datetime(2026, 3, 1 + k, 9), "Open") for k in range(9)]
    t.upsert(_batch(spark, rows), RUN1)
    assert t.newest_dates(7) == [dt.date(2026, 3, d) for d in range(3, 10)]
    # Moving the only row of the newest date away drops that date from the partitions.
    t.upsert(_batch(spark, [_row(8, dt.datetime(2026, 3, 1, 9), "Open")]), RUN2)
    assert t.newest_dates(2) == [dt.date(2026, 3, 7), dt.date(2026, 3, 8)]
    from civicflow.operators import analytics

    pruned = analytics.daily_metrics(t.read(), newest=t.newest_dates(7)).collect()
    assert pruned == analytics.daily_metrics(t.read()).collect()


def test_table_as_sql_view(spark):
    t = RequestTable(spark, work_dir(spark, "t")).create()
    t.upsert(_batch(spark, [_row(1, dt.datetime(2026, 3, 1, 9), "Open")]), RUN1)
    name = t.as_view("service_requests_test")
    assert spark.sql(f"SELECT count(*) FROM {name} WHERE request_date = DATE'2026-03-01'").first()[0] == 1


def test_rebuild_equals_loading_runs_one_by_one(spark, small):
    from civicflow.jobs import tables as table_jobs
    from civicflow.operators import clean

    raw = spark.read.parquet(f"{small}/raw_requests.parquet")
    rebuilt = table_jobs.rebuild_from_raw(spark, small)
    one_by_one = RequestTable(spark, work_dir(spark, "t")).create()
    for run in sorted(r[0] for r in raw.select("run_id").distinct().collect()):
        one_by_one.upsert(clean.clean_requests(raw.where(raw.run_id == run)), RUN2)
    cols = [c for c in STORED_COLUMNS if c != "loaded_at"]
    assert sorted(map(tuple, rebuilt.select(*cols).collect()), key=repr) == sorted(
        map(tuple, one_by_one.read().select(*cols).collect()), key=repr)


def test_merge_stopped_at_any_step_shows_the_old_table(spark, monkeypatch):
    t = RequestTable(spark, work_dir(spark, "t")).create()
    days = [dt.datetime(2026, 3, d, 9) for d in (1, 2, 3)]
    t.upsert(_batch(spark, [_row(1, days[0], "Open"), _row(2, days[1], "Open")]), RUN1)
    before = sorted(map(tuple, t.read().collect()))
    batch = _batch(spark, [_row(1, days[2], "Closed")])

    def stop(*_):
        raise RuntimeError("stopped")

    for step in ("_write", "_publish"):
        with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
            patch.setattr(RequestTable, step, stop)
            t.upsert(batch, RUN2)
        assert sorted(map(tuple, RequestTable(spark, t.path).read().collect())) == before
    for _ in range(2):
        t.upsert(batch, RUN2)
        assert {k: r["request_date"].day for k, r in _state(t).items()} == {1: 3, 2: 2}
        assert t.read().count() == 2
    # The stopped load and the replayed one; the first load still holds 2 March.
    assert len(t.unused_loads()) == 2


def test_overlapping_merges_lose_no_key(spark):
    t = RequestTable(spark, work_dir(spark, "t")).create()
    day = dt.datetime(2026, 3, 1, 9)
    t.upsert(_batch(spark, [_row(1, day, "Open")]), RUN1)
    first = Merge(t, _batch(spark, [_row(2, day, "Open"), _row(4, day, "Open")]), RUN1)
    second = Merge(t, _batch(spark, [_row(3, day, "Open"), _row(4, day, "Closed")]), RUN2)
    assert set(_state(t)) == {1}  # nothing is visible before it is published
    first.publish()
    assert set(_state(t)) == {1, 2, 4}
    assert second.publish().submitted == 2
    state = _state(t)
    assert {k: r["status"] for k, r in state.items()} == {1: "Open", 2: "Open", 3: "Open", 4: "Closed"}
    assert state[4]["loaded_at"] == RUN1.replace(tzinfo=None) and state[3]["loaded_at"] == RUN2.replace(tzinfo=None)


def test_merge_that_cannot_be_published_fails(spark, monkeypatch):
    t = RequestTable(spark, work_dir(spark, "t")).create()
    day = dt.datetime(2026, 3, 1, 9)
    late = Merge(t, _batch(spark, [_row(2, day, "Open")]), RUN1)
    t.upsert(_batch(spark, [_row(1, day, "Open")]), RUN1)
    monkeypatch.setattr("civicflow.tables.MERGE_ATTEMPTS", 1)
    with pytest.raises(VersionTaken):
        late.publish()
    assert set(_state(t)) == {1}


def test_batches_with_arrivals_may_come_in_any_order(spark):
    day = dt.datetime(2026, 3, 1, 9)
    batches = [(run, [_row(k, day + dt.timedelta(days=run % 3), f"run {run}") for k in range(run, run + 4)]) for run in (5, 2, 7, 2, 4, 7)]
    t = RequestTable(spark, work_dir(spark, "t")).create()
    for run, rows in batches:
        t.upsert(_batch(spark, rows).withColumns({"run_id": F.lit(run).cast("long"), "_seq": F.col("unique_key")}), RUN1)
    last = {k: max(run for run, rows in batches if k in {r[0] for r in rows}) for k in range(2, 11)}
    assert {k: r["status"] for k, r in _state(t).items()} == {k: f"run {run}" for k, run in last.items()}
    t.upsert(_batch(spark, [_row(7, day, "plain")]), RUN2)  # a batch without arrivals always counts as newer
    t.upsert(_batch(spark, [_row(7, day, "old")]).withColumns({"run_id": F.lit(6).cast("long"), "_seq": F.lit(1).cast("long")}), RUN2)
    assert _state(t)[7]["status"] == "plain"


def test_summary_follows_each_load(spark):
    t = RequestTable(spark, work_dir(spark, "t")).create()
    assert t.summary().count() == 0
    days = [dt.datetime(2026, 3, d, 9) for d in range(1, 10)]
    for rows in ([_row(k, d, "Open") for k, d in enumerate(days)], [_row(3, days[8], "Closed"), _row(20, days[0], None)], [_row(0, days[5], "x")]):
        t.upsert(_batch(spark, rows), RUN1)
        counted = t.read().groupBy(*SUMMARY_COLUMNS).count()
        assert sorted(map(tuple, t.summary().collect()), key=repr) == sorted(map(tuple, counted.collect()), key=repr)
        for report in (analytics.daily_report, analytics.chart_series):
            assert sorted(map(tuple, report(t.summary()).collect()), key=repr) == sorted(map(tuple, report(t.read()).collect()), key=repr)


def test_merge_moves_stored_rows_once(spark, capsys):
    # Made-up rows: one is updated on its date, one moves to another, one stays.
    days = [dt.datetime(2026, 3, d, 9) for d in (1, 2, 3)]
    t = RequestTable(spark, work_dir(spark, "t")).create()
    t.upsert(_batch(spark, [_row(k, d, "Open") for k, d in enumerate(days)]), RUN1)
    placed = merge.with_stored(_batch(spark, [_row(0, days[0], "Closed"), _row(1, days[2], "Closed")]), t.read())
    merged = merge.merge_rows(t.read(), placed, RUN2)
    capsys.readouterr()
    merged.explain()
    plan = capsys.readouterr().out
    assert "LeftAnti" not in plan and plan.count("Exchange rangepartitioning(request_date") == 1 and "hashpartitioning(request_date" not in plan
    assert sorted((r["unique_key"], r["request_date"].day, r["status"]) for r in merged.collect()) == [(0, 1, "Closed"), (1, 3, "Closed"), (2, 3, "Open")]
