"""Export of stored rows as text, for stores that keep ISO strings rather than timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.schema import STORED_COLUMNS

TIMESTAMP_COLUMNS = ["created_date", "closed_date", "loaded_at"]
COORDINATES = ["latitude", "longitude"]


def iso_utc(ts: Column) -> Column:
    """YYYY-MM-DDTHH:MM:SS+00:00 in UTC, with .ffffff only when the microseconds are not zero.

    The caller's session must use the UTC time zone (see ``civicflow.session.prepare``).
    """
    micros = F.unix_micros(ts) % 1_000_000
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(micros != 0, F.concat(F.lit("."), F.date_format(ts, "SSSSSS"))).otherwise(F.lit("")),
        F.lit("+00:00"),
    )


def encode_for_storage(stored: DataFrame) -> DataFrame:
    """Timestamps and the date as text; NaN coordinates as null; column order kept."""
    cols = []
    for c in STORED_COLUMNS:
        if c in TIMESTAMP_COLUMNS:
            cols.append(iso_utc(F.col(c)).alias(c))
        elif c == "request_date":
            cols.append(F.date_format(c, "yyyy-MM-dd").alias(c))
        elif c in COORDINATES:
            cols.append(F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c))
        else:
            cols.append(F.col(c))
    return stored.select(*cols)
