"""Golden check: rows rebuilt from published daily counts give back the published reports."""

from __future__ import annotations

import datetime as dt

from civicflow.operators import analytics
from civicflow.schema import STORED_SCHEMA

# Published status counts per day (2026-05-13 to 2026-05-19) and the totals they add up to.
DAYS = [dt.date(2026, 5, d) for d in range(13, 20)]
STATUS_COUNTS = {
    "Assigned": [48, 53, 22, 8, 8, 41, 0],
    "Closed": [6344, 5061, 5512, 6490, 6498, 4958, 159],
    "In Progress": [1652, 2205, 2653, 2548, 2955, 3294, 261],
    "Open": [2503, 2743, 2690, 1662, 1741, 2884, 19],
    "Pending": [3, 3, 0, 0, 0, 11, 0],
    "Started": [60, 45, 15, 2, 1, 14, 0],
    "Unspecified": [0, 0, 1, 0, 1, 3, 0],
}
TOTALS = [10610, 10110, 10893, 10710, 11204, 11205, 439]
CLOSED = [6344, 5061, 5512, 6490, 6498, 4958, 159]
OPEN = [4266, 5049, 5381, 4220, 4706, 6247, 280]
# Published top complaint types of 2026-05-19 (ties listed by name).
TOP_LAST_DAY = [
    ("Noise - Residential", 95), ("Illegal Parking", 73), ("Noise - Street/Sidewalk", 71),
    ("Noise - Vehicle", 32), ("Blocked Driveway", 27), ("Drug Activity", 16),
    ("Noise - Commercial", 16), ("Street Condition", 16), ("Noise - House of Worship", 15),
    ("Non-Emergency Police Matter", 8),
]


def _rows():
    key = 0
    rows = []
    for i, day in enumerate(DAYS):
        complaints = []
        if day == DAYS[-1]:
            for label, n in TOP_LAST_DAY:
                complaints += [label] * n
            complaints += ["Other - " + str(j) for j in range(TOTALS[i] - len(complaints))]
        for status, counts in STATUS_COUNTS.items():
            for _ in range(counts[i]):
                key += 1
                created = dt.datetime.combine(day, dt.time(12, 0))
                complaint = complaints.pop() if complaints else "Other"
                rows.append((key, created, None, "A", "Agency", complaint, None, status, "QUEENS",
                             "11101", None, None, created, day))
    return rows


def test_published_daily_metrics_and_top_complaints(spark):
    stored = spark.createDataFrame(_rows(), STORED_SCHEMA)
    got = [tuple(r) for r in analytics.daily_metrics(stored).collect()]
    assert got == list(zip(reversed(DAYS), reversed(TOTALS), reversed(CLOSED), reversed(OPEN)))
    assert [tuple(r) for r in analytics.top_complaints(stored).collect()] == TOP_LAST_DAY
