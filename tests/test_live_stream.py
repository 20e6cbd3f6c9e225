"""The stream from the live service, with recorded answers."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from civicflow.plans.state import MarkStore
from civicflow.session import work_dir
from civicflow.streaming.live_stream import LiveStream
from civicflow.streaming.raw_stream import StopStream
from civicflow.tables import RequestTable

RUN = dt.datetime(2026, 4, 2, 11, tzinfo=dt.timezone.utc)
FIRST_MARK = "2026-04-01T110000"


def record(folder, pages):
    """Made-up answers, one list of (key, minute, status) for each page."""
    folder.mkdir(parents=True, exist_ok=True)
    for number, rows in enumerate(pages, 1):
        body = [{"unique_key": str(k), "created_date": f"2026-04-02T09:{m:02}:00", "status": s} for k, m, s in rows]
        (folder / f"page-{number}.json").write_text(json.dumps(body))


def stream_of(spark, tmp_path, feeds):
    root = work_dir(spark, "live-stream")
    sources = {f: {"transport": "files", "folder": f"{tmp_path}/{f}/{{mark}}", "attempts": "1"} for f in feeds}
    table, store = RequestTable(spark, f"{root}/table"), MarkStore(spark, f"{root}/marks")
    return LiveStream(spark, f"{root}/stream", table, store, sources, page_size=2, pages_per_batch=1)


def content(table):
    return {r.unique_key: r.status for r in table.read().collect()}


def asked(spark, stream):
    pages = spark.read.parquet(f"{stream.root}/page_log").where("error IS NULL")
    return sorted((r.feed, r.run_id % 10, r.page) for r in pages.select("feed", "run_id", "page").collect())


def test_stop_restart_failure_and_new_records(spark, tmp_path):
    # Key 1 comes from both feeds: the later feed name wins, though its page is merged in an earlier micro-batch.
    record(tmp_path / "north" / FIRST_MARK, [[(2, 1, "Open"), (3, 2, "Open")], [(2, 3, "Closed"), (4, 3, "Open")], [(1, 5, "north")]])
    record(tmp_path / "south" / FIRST_MARK, [[(1, 4, "south")]])
    stream = stream_of(spark, tmp_path, ["south", "north", "west"])
    with pytest.raises(StopStream):
        stream.run(RUN, stop_in_batch=1)
    assert content(stream.table) == {1: "south", 2: "Closed", 3: "Open", 4: "Open"}
    want = {1: "south", 2: "Closed", 3: "Open", 4: "Open"}
    assert content(stream.run(RUN)) == want
    # The stopped micro-batch replaced its own answers; no page was asked for in two finished ones.
    assert asked(spark, stream) == [("north", 0, 1), ("north", 0, 2), ("north", 0, 3), ("south", 1, 1)]
    marks = dict(stream.store.read().collect())
    assert marks == {"north": dt.datetime(2026, 4, 2, 9, 5), "south": dt.datetime(2026, 4, 2, 9, 4)}

    # The next day: the service of "west" is back, at its first mark; the others have newer records or none.
    record(tmp_path / "west" / FIRST_MARK, [[(5, 6, "Open")]])
    record(tmp_path / "north" / "2026-04-02T090500", [[(3, 7, "Closed"), (6, 8, "Open")], []])
    record(tmp_path / "south" / "2026-04-02T090400", [[]])
    assert content(stream.run(RUN + dt.timedelta(days=1))) == want | {3: "Closed", 5: "Open", 6: "Open"}
    marks = dict(stream.store.read().collect())
    assert marks == {"north": dt.datetime(2026, 4, 2, 9, 8), "south": dt.datetime(2026, 4, 2, 9, 4), "west": dt.datetime(2026, 4, 2, 9, 6)}


def test_an_answer_that_is_no_json_leaves_the_feed_where_it_was(spark, tmp_path):
    record(tmp_path / "north" / FIRST_MARK, [[(1, 1, "Open"), (2, 2, "Open")]])
    (tmp_path / "north" / FIRST_MARK / "page-2.json").write_text("<html>busy</html>")  # made up
    stream = stream_of(spark, tmp_path, ["north"])
    assert content(stream.run(RUN)) == {1: "Open", 2: "Open"}
    assert stream.store.read().isEmpty()
    record(tmp_path / "north" / FIRST_MARK, [[], [(3, 3, "Open")]])  # page 1 is not asked for again
    assert content(stream.run(RUN)) == {1: "Open", 2: "Open", 3: "Open"}
