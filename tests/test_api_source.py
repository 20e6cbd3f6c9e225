"""The paged API source: request shape, and a replayed pull through the stop rule."""

from __future__ import annotations

import json

from civicflow.sources import pages as page_log
from civicflow.sources.api_source import page_request, pull_pages


def test_request_shape():
    # Made-up token and mark.
    req = page_request({"mark": "2025-11-30T06:15:00", "page_size": "100", "app_token": "k-made-up-7"}, 1)
    assert req["params"] == {"pageNumber": 1, "pageSize": 100, "app_token": "k-made-up-7"}
    assert req["headers"]["X-App-Token"] == "k-made-up-7"
    query = req["body"]["query"]
    assert "created_date > '2025-11-30T06:15:00'" in query and query.endswith("LIMIT 100 OFFSET 0")
    assert "OFFSET 200" in page_request({"mark": "x", "page_size": "100"}, 3)["body"]["query"]
    assert "X-App-Token" not in page_request({"mark": "x"}, 1)["headers"]


def test_replayed_pull_stops_after_short_page(spark, tmp_path):
    # Made-up responses: pages of 2, 1 and 2 rows at page size 2, in different envelopes.
    bodies = {
        1: [{"unique_key": "1"}, {"unique_key": "2"}],
        2: {"results": [{"unique_key": "3"}]},
        3: {"data": [{"unique_key": "4"}, {"unique_key": "5"}]},
    }
    for page, body in bodies.items():
        (tmp_path / f"page-{page}.json").write_text(json.dumps(body))
    pages = pull_pages(spark, "feed-a", 7, "2025-11-30T06:15:00", page_size=2, max_pages=5,
                       transport="files", folder=str(tmp_path))
    assert sorted(r["page"] for r in pages.collect()) == [1, 2, 3]
    records, runs = page_log.landed_records(pages)
    assert sorted(r["unique_key"] for r in records.collect()) == ["1", "2", "3"]
    assert [r["feed"] for r in runs.collect()] == ["feed-a"]


def test_empty_pull_lands_nothing(spark, tmp_path):
    (tmp_path / "page-1.json").write_text("[]")
    pages = pull_pages(spark, "feed-b", 8, "2025-11-30T06:15:00", page_size=100,
                       transport="files", folder=str(tmp_path))
    records, runs = page_log.landed_records(pages)
    assert records.count() == 0 and runs.count() == 1
