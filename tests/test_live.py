"""The live daily run with recorded answers."""

from __future__ import annotations

import datetime as dt
import json

from civicflow.plans.daily import RunPaths
from civicflow.plans.live import live_run
from civicflow.plans.state import MarkStore
from civicflow.session import work_dir


def test_feeds_with_and_without_marks_and_a_failing_feed(spark, tmp_path):
    # Made-up answers of two feeds; the third has no service behind it.
    answers = {
        "north": [{"unique_key": "1", "created_date": "2026-04-02T08:00:00", "status": "Open"}],
        "south": [{"unique_key": "2", "created_date": "2026-04-02T09:30:00", "status": "Closed"}],
    }
    answers["south"] += [
        {"unique_key": str(k), "created_date": f"2026-04-02T09:{30 + k}:00", "status": "Open"} for k in range(3, 9)
    ]
    for feed, rows in answers.items():
        (tmp_path / feed).mkdir()
        for page, row in enumerate(rows, 1):  # more pages than are requested at once
            (tmp_path / feed / f"page-{page}.json").write_text(json.dumps([row]))
    paths, run_ts = RunPaths(work_dir(spark, "live")), dt.datetime(2026, 4, 2, 11, tzinfo=dt.timezone.utc)
    old = dt.datetime(2026, 4, 1, 12)
    saved = spark.createDataFrame([("north", old), ("west", old)], "feed STRING, watermark TIMESTAMP")
    MarkStore(spark, paths.marks).save(saved, run_ts - dt.timedelta(days=1))

    def options(feed: str, mark: str) -> dict[str, str]:
        assert mark == ("2026-04-01T11:00:00" if feed == "south" else "2026-04-01T12:00:00")
        if feed == "west":
            return {"transport": "none"}
        return {"transport": "files", "folder": str(tmp_path / feed)}

    table = live_run(spark, paths, ["south", "north", "west"], run_ts, options, page_size=1)
    assert sorted((r.unique_key, r.status) for r in table.read().collect()) == [
        (1, "Open"), (2, "Closed"), *((k, "Open") for k in range(3, 9))
    ]
    marks = dict(MarkStore(spark, paths.marks).read().collect())
    assert marks == {"north": dt.datetime(2026, 4, 2, 8), "south": dt.datetime(2026, 4, 2, 9, 38), "west": old}
