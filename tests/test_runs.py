"""End-to-end runs: the daily run, its resumption, the raw stream and its restart."""

from __future__ import annotations

import datetime as dt

from civicflow.jobs import runs, stream
from civicflow.operators import clean, merge
from civicflow.plans.daily import pulls_of_day
from civicflow.schema import STORED_COLUMNS

import brute

NO_LOADED_AT = [c for c in STORED_COLUMNS if c != "loaded_at"]


def _rows(df, cols=STORED_COLUMNS):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_daily_run_and_resume_reach_the_same_table(spark, small):
    first = runs.incremental_run(spark, small)
    again = runs.resume_after_failure(spark, small)
    assert _rows(first) == _rows(again)
    keys = [r[0] for r in first.select("unique_key").collect()]
    assert len(keys) == len(set(keys))


def test_daily_run_applies_only_records_after_the_marks(spark, small):
    from civicflow.operators.marks import normalize_watermark
    from civicflow.sources import pages as page_log

    pages = spark.read.parquet(f"{small}/api_pages.parquet")
    records, landed_runs = page_log.landed_records(pages)
    day = dt.date(2026, 4, 2)
    records = records.where(records.run_date == day).collect()
    stored_marks = {r["feed"]: r["watermark"] for r in normalize_watermark(
        spark.read.parquet(f"{small}/load_state.parquet")).collect()}
    default = dt.datetime(2026, 4, 1, 11)
    fresh = [r.asDict() for r in records
             if brute.stamp(r["created_date"]) is not None
             and brute.stamp(r["created_date"]) > stored_marks.get(r["feed"], default)]
    expect = brute.clean(fresh)
    stored = {r["unique_key"]: r for r in spark.read.parquet(f"{small}/stored_requests.parquet").collect()}
    after = {r["unique_key"]: r for r in runs.incremental_run(spark, small).collect()}
    assert after.keys() == stored.keys() | expect.keys()
    for k, row in expect.items():
        assert after[k]["created_date"] == row[1] and after[k]["status"] == row[7]
        if k in stored:
            assert after[k]["loaded_at"] == stored[k]["loaded_at"]
        else:
            assert after[k]["loaded_at"] == dt.datetime(2026, 4, 2, 11)


def test_pages_without_a_fetch_time_stay_in_their_run(spark):
    day = dt.datetime(2026, 3, 2, 9)
    rows = [("a", 1, day), ("a", 2, None), ("a", 3, day), ("b", 1, day - dt.timedelta(days=1)), ("b", 2, None), ("c", 1, None)]
    log = spark.createDataFrame(rows, "run_id string, page int, fetched_at timestamp")
    assert sorted((r.run_id, r.page) for r in pulls_of_day(log, day.date()).collect()) == [("a", 1), ("a", 2), ("a", 3)]


def test_stream_equals_one_merge_and_survives_a_restart(spark, small):
    stored = spark.read.parquet(f"{small}/stored_requests.parquet")
    raw = spark.read.parquet(f"{small}/raw_requests.parquet")
    expect = merge.merge_requests(stored, clean.clean_requests(raw), dt.datetime(2026, 4, 2, 11))
    once = stream.incremental_stream(spark, small)
    assert _rows(once, NO_LOADED_AT) == _rows(expect, NO_LOADED_AT)
    restarted = stream.stream_restart(spark, small)
    assert _rows(restarted, NO_LOADED_AT) == _rows(expect, NO_LOADED_AT)
    old = {r["unique_key"]: r["loaded_at"] for r in stored.collect()}
    assert all(r["loaded_at"] == old[r["unique_key"]] for r in restarted.collect() if r["unique_key"] in old)


def test_a_restarted_stream_takes_all_files_left_at_once(spark, tmp_path, monkeypatch):
    from civicflow.schema import RAW_LAYER_SCHEMA, STORED_SCHEMA

    # Made-up requests: 30 feeds with one record each, so the raw layer has 30 files.
    day = dt.date(2026, 3, 1)
    raw = [{"run_id": n, "_seq": 0, "unique_key": str(n), "created_date": "2026-03-01T10:00:00", "feed": f"f{n:02d}", "run_date": day} for n in range(30)]
    spark.createDataFrame(raw, RAW_LAYER_SCHEMA).write.parquet(f"{tmp_path}/raw_requests.parquet")
    spark.createDataFrame([], STORED_SCHEMA).write.parquet(f"{tmp_path}/stored_requests.parquet")
    monkeypatch.setattr(stream, "work_dir", lambda spark, name: f"{tmp_path}/work")
    assert {r["unique_key"] for r in stream.stream_restart(spark, str(tmp_path)).collect()} == set(range(30))
    audit = {r["batch_id"]: r["pulled"] for r in spark.read.parquet(f"{tmp_path}/work/stream/run_counts").collect()}
    assert audit == {0: 8, 1: 8, 2: 14}


def test_stream_result_does_not_depend_on_file_order(spark, small):
    from civicflow.session import table, work_dir
    from civicflow.sources.raw_layer import write_raw_layer
    from civicflow.streaming.raw_stream import StreamPaths, merge_raw_stream
    from civicflow.tables import RequestTable

    stored = spark.read.parquet(f"{small}/stored_requests.parquet")
    raw = table(spark, small, "raw_requests")
    root = work_dir(spark, "stream-order")
    # One file per run, landed in run order, then read newest first in small micro-batches.
    for run in sorted(r[0] for r in raw.select("run_id").distinct().collect()):
        part = raw.where(raw.run_id == run).coalesce(1)
        write_raw_layer(part, part.select("run_id", "feed", "run_date").distinct(), f"{root}/raw")
    target = RequestTable(spark, f"{root}/t").load_snapshot(stored)
    merge_raw_stream(spark, f"{root}/raw", target, StreamPaths(f"{root}/s"), files_per_batch=5,
                     newest_first=True)
    expect = merge.merge_requests(stored, clean.clean_requests(raw), dt.datetime(2026, 4, 2, 11))
    assert _rows(target.read(), NO_LOADED_AT) == _rows(expect, NO_LOADED_AT)


def test_catch_up_marks_match_a_day_by_day_simulation(spark, small):
    from civicflow.operators.marks import normalize_watermark
    from civicflow.sources import pages as page_log

    pages = spark.read.parquet(f"{small}/api_pages.parquet")
    records, _ = page_log.landed_records(pages)
    by_day: dict = {}
    for r in records.collect():
        by_day.setdefault(r["run_date"], []).append(r.asDict())
    marks = {r["feed"]: r["watermark"] for r in normalize_watermark(
        spark.read.parquet(f"{small}/load_state.parquet")).collect()}
    moved = {f: 0 for f in marks}
    for day in sorted(d for d in by_day if d >= dt.date(2026, 4, 2)):
        default = dt.datetime.combine(day, dt.time(11)) - dt.timedelta(days=1)
        feeds = {r["feed"] for r in by_day[day]}
        for feed in sorted(feeds):
            mark = marks.get(feed, default)
            fresh = [r for r in by_day[day] if r["feed"] == feed
                     and brute.stamp(r["created_date"]) is not None and brute.stamp(r["created_date"]) > mark]
            cleaned = brute.clean(fresh)
            if cleaned:
                new = max(v[1] for v in cleaned.values()).replace(microsecond=0)
                if feed not in marks or new > marks[feed]:
                    moved[feed] = moved.get(feed, 0) + 1
                marks[feed] = max(mark, new) if feed in marks else max(default, new)
    got = {r["feed"]: (r["watermark"], r["days_advanced"]) for r in runs.catch_up_marks(spark, small).collect()}
    assert got == {f: (m, moved.get(f, 0)) for f, m in marks.items()}


def test_run_audit_matches_a_day_by_day_simulation(spark, small):
    from civicflow.operators.marks import normalize_watermark
    from civicflow.schema import ACCEPTED_BOROUGHS
    from civicflow.sources import pages as page_log

    pages = spark.read.parquet(f"{small}/api_pages.parquet")
    records, landed = page_log.landed_records(pages)
    by_run: dict = {}
    for r in records.collect():
        by_run.setdefault(r["run_id"], []).append(r.asDict())
    flags = {r["run_id"]: (r["capped"], r["aborted"]) for r in page_log.api_page_audit(pages).collect()}
    saved = {r["feed"]: r["watermark"] for r in normalize_watermark(spark.read.parquet(f"{small}/load_state.parquet")).collect()}
    expect = {}
    for run in sorted(landed.collect(), key=lambda r: r["run_date"]):
        before = saved.get(run["feed"], dt.datetime.combine(run["run_date"], dt.time(11)) - dt.timedelta(days=1))
        rows = by_run.get(run["run_id"], [])
        created = [brute.stamp(r["created_date"]) for r in rows]
        kept = brute.clean([r for r, c in zip(rows, created) if c is not None and c > before])
        good = bool(kept) and all(v[8] is None or v[8] in ACCEPTED_BOROUGHS for v in kept.values())
        if kept:
            saved[run["feed"]] = max(before, max(v[1] for v in kept.values()).replace(microsecond=0))
        expect[run["run_id"]] = (
            run["feed"], run["run_date"], *flags[run["run_id"]], len(rows), sum(c is not None and c <= before for c in created),
            len(kept), "PASS" if good else "FAIL", before, saved.get(run["feed"]),
        )
    got = runs.run_audit(spark, small).collect()
    assert len(got) == len(expect) and {r["run_id"]: tuple(r)[1:] for r in got} == expect


def test_catch_up_table_matches_a_day_by_day_simulation(spark, small):
    from civicflow.operators.marks import normalize_watermark
    from civicflow.sources import pages as page_log

    pages = spark.read.parquet(f"{small}/api_pages.parquet")
    records, _ = page_log.landed_records(pages)
    by_day: dict = {}
    for r in records.collect():
        by_day.setdefault(r["run_date"], []).append(r.asDict())
    marks = {r["feed"]: r["watermark"] for r in normalize_watermark(
        spark.read.parquet(f"{small}/load_state.parquet")).collect()}
    table = {r["unique_key"]: (r["created_date"], r["status"], r["loaded_at"])
             for r in spark.read.parquet(f"{small}/stored_requests.parquet").collect()}
    for day in sorted(d for d in by_day if d >= dt.date(2026, 4, 2)):
        run_ts = dt.datetime.combine(day, dt.time(11))
        default = run_ts - dt.timedelta(days=1)
        fresh = [r for r in by_day[day] if brute.stamp(r["created_date"]) is not None
                 and brute.stamp(r["created_date"]) > marks.get(r["feed"], default)]
        for key, row in brute.clean(fresh).items():
            loaded = table[key][2] if key in table else run_ts
            table[key] = (row[1], row[7], loaded)
        for feed in {r["feed"] for r in fresh}:
            cleaned = brute.clean([r for r in fresh if r["feed"] == feed])
            if cleaned:
                new = max(v[1] for v in cleaned.values()).replace(microsecond=0)
                marks[feed] = max(marks.get(feed, default), new)
    got = {r["unique_key"]: (r["created_date"], r["status"], r["loaded_at"])
           for r in runs.catch_up_runs(spark, small).collect()}
    assert got == table


def test_a_key_of_two_feeds_keeps_its_last_arrival_and_reports_read_a_stored_summary(spark, tmp_path, monkeypatch):
    from civicflow.plans import daily

    # Made-up pulls: both feeds send request 1, the second one later.
    ts = dt.datetime(2026, 4, 2, 11)
    body = '[{"unique_key":"1","created_date":"2026-04-02T0%d:00:00","status":"%s"}]'
    log = spark.createDataFrame(
        [(7, "a", 1, 5, ts, body % (9, "Open")), (8, "b", 1, 5, ts, body % (8, "Closed"))],
        "run_id BIGINT, feed STRING, page INT, page_size INT, fetched_at TIMESTAMP, payload STRING",
    )
    read, write = [], daily.write_reports
    monkeypatch.setattr(daily, "write_reports", lambda stored, *rest: (read.append(stored), write(stored, *rest)))
    table = daily.incremental_run(spark, log, daily.RunPaths(f"{tmp_path}/run"), ts.date(), ts)
    assert [(r["unique_key"], r["status"]) for r in table.read().collect()] == [(1, "Closed")]
    audit = spark.read.parquet(f"{tmp_path}/run/run_counts").collect()
    assert {r["feed"]: r["upserted"] for r in audit} == {"a": 1, "b": 1}
    assert "Join" not in read[0]._jdf.queryExecution().optimizedPlan().toString()
