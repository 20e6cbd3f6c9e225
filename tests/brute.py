"""Plain-Python versions of the cleaning rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import datetime as dt
import math
import re
from decimal import Decimal, InvalidOperation

NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
STAMP = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?", re.ASCII
)
FIELDS = ["unique_key", "created_date", "closed_date", "agency", "agency_name", "complaint_type",
          "descriptor", "status", "borough", "incident_zip", "latitude", "longitude"]
TEXT = ["agency", "agency_name", "complaint_type", "descriptor", "status", "borough", "incident_zip"]


def key(text):
    if text is None:
        return None
    s = text.strip()
    if not NUMBER.fullmatch(s):
        return None
    try:
        d = Decimal(s)
    except InvalidOperation:
        return None
    if d != d.to_integral_value():
        return None
    v = int(d)
    return v if -(2**63) <= v < 2**63 else None


def stamp(text):
    if text is None:
        return None
    m = STAMP.fullmatch(text.strip())
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "0")[:6].ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def coordinate(text):
    if text is None:
        return None
    s = text.strip()
    if not NUMBER.fullmatch(s):
        return None
    v = float(s)
    return None if math.isinf(v) else v


def strip(text):
    return None if text is None else text.strip()


def coerce(row: dict) -> dict:
    out = dict(row)
    out["unique_key"] = key(row.get("unique_key"))
    out["created_date"] = stamp(row.get("created_date"))
    out["closed_date"] = stamp(row.get("closed_date"))
    for c in TEXT:
        out[c] = strip(row.get(c))
    out["latitude"] = coordinate(row.get("latitude"))
    out["longitude"] = coordinate(row.get("longitude"))
    return out


def clean(rows: list[dict]) -> dict:
    """unique_key -> the twelve clean fields of its last valid arrival."""
    best: dict = {}
    for row in rows:
        c = coerce(row)
        if c["unique_key"] is None or c["created_date"] is None:
            continue
        order = (row["run_id"], row["_seq"])
        k = c["unique_key"]
        if k not in best or order > best[k][0]:
            best[k] = (order, tuple(c[f] for f in FIELDS))
    return {k: v[1] for k, v in best.items()}
