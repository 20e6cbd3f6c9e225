"""Lenient-but-exact parsers for text landed from the API.

Every parser strips Unicode white space first, accepts only a documented text shape
(checked with a regular expression, so Spark's own lenient casts never see junk), and
returns null for anything else. All of them are plain Catalyst expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicflow.functions.text import BYTE_ORDER_MARK, WHITE_SPACE, strip_white_space

# A decimal number: optional sign, digits with an optional fraction (or a fraction alone),
# optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The same shape split into sign, integer digits, fraction digits and exponent.
DECIMAL_PARTS = r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$"

# ISO date and time: YYYY-MM-DD, T or one space, HH:MM:SS, an optional fraction of 1 to 9
# digits and an optional zone (Z or a sign with HH:MM).
ISO_TIMESTAMP = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})"
    r"(?:\.([0-9]{1,9}))?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)

# A stored high-water mark: ISO date-time with T, any fraction, optional Z or offset.
MARK_TEXT = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})"
    r"(?:\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)

LONG_DIGITS = 19


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integral_long(c: Column | str) -> Column:
    """Text to BIGINT when it is an integral decimal number within 64 bits, else null.

    The value is computed exactly from the digits, so ``30012345.0`` and ``3.0012345e7``
    give 30012345 and ids above 2^53 keep every digit; fractions, overflow and junk give
    null. The decimal point is moved by the exponent on the digit string itself.
    """
    s = strip_white_space(_col(c))
    sign = F.regexp_extract(s, DECIMAL_PARTS, 1)
    int_digits = F.regexp_extract(s, DECIMAL_PARTS, 2)
    frac_digits = F.regexp_extract(s, DECIMAL_PARTS, 3)
    exp_text = F.regexp_extract(s, DECIMAL_PARTS, 4)
    exponent = F.when(exp_text == "", F.lit(0).cast("bigint")).otherwise(
        exp_text.try_cast("int").cast("bigint")
    )
    digits = F.concat(int_digits, frac_digits)
    significant = F.regexp_replace(digits, "^0+", "")
    leading_zeros = (F.length(digits) - F.length(significant)).cast("bigint")
    # Number of significant digits that sit before the decimal point.
    point = F.length(int_digits).cast("bigint") + exponent - leading_zeros
    n_sig = F.length(significant).cast("bigint")
    padded = F.concat(significant, F.repeat(F.lit("0"), (point - n_sig).cast("int")))
    integer_text = (
        F.when(significant == "", F.lit("0"))
        .when(exponent.isNull(), F.lit(None).cast("string"))
        .when(point <= 0, F.lit(None).cast("string"))
        .when(point > LONG_DIGITS, F.lit(None).cast("string"))
        .when(point >= n_sig, padded)
        .when(
            F.substr(significant, (point + 1).cast("int")).rlike("^0*$"),
            F.substr(significant, F.lit(1), point.cast("int")),
        )
    )
    valid = s.rlike(DECIMAL_TEXT)
    exact = F.when(valid, F.concat(sign, integer_text).try_cast("bigint"))
    # Plain integer text (the common case) casts exactly; only other text takes the digit path.
    # The shape is checked first, since a cast also accepts control characters around the digits.
    return F.coalesce(F.when(s.rlike("^[+-]?[0-9]+$"), s.try_cast("bigint")), exact)


def parse_decimal_double(c: Column | str) -> Column:
    """Text to the nearest DOUBLE for a plain decimal number; NaN, infinity, suffixes such as
    ``1d``, words and blanks give null, so the result never holds NaN."""
    s = strip_white_space(_col(c))
    d = s.try_cast("double")
    return F.when(s.rlike(DECIMAL_TEXT) & (F.abs(d) != F.lit(float("inf"))), d)


def parse_iso_timestamp(c: Column | str) -> Column:
    """ISO text to a UTC TIMESTAMP: zoneless text is UTC, offsets are converted, digits beyond
    microseconds are truncated; impossible dates, time-only and other shapes give null."""
    s = strip_white_space(_col(c))
    date = F.regexp_extract(s, ISO_TIMESTAMP, 1)
    time = F.regexp_extract(s, ISO_TIMESTAMP, 2)
    frac = F.regexp_extract(s, ISO_TIMESTAMP, 3)
    zone = F.regexp_extract(s, ISO_TIMESTAMP, 4)
    canonical = F.concat(
        date,
        F.lit("T"),
        time,
        F.when(frac != "", F.concat(F.lit("."), F.substring(frac, 1, 6))).otherwise(F.lit("")),
        F.lit("Z"),
    )
    # The offset is taken off by arithmetic: a cast would refuse offsets beyond 18 hours.
    offset = F.substring(zone, 2, 2).try_cast("int") * 60 + F.substring(zone, 5, 2).try_cast("int")
    minutes = F.when(zone.startswith("+"), -offset).when(zone.startswith("-"), offset).otherwise(0)
    return F.when(s.rlike(ISO_TIMESTAMP), F.timestamp_add("MINUTE", minutes, canonical.try_cast("timestamp")))


def parse_mark(c: Column | str) -> Column:
    """A stored high-water mark to a UTC TIMESTAMP truncated to whole seconds, or null.

    Surrounding white space and a leading byte-order mark are removed; Z means +00:00, no
    offset means UTC. Dropping the fraction before conversion equals truncating after it,
    since offsets are whole minutes.
    """
    s = F.btrim(_col(c).cast("string"), F.lit(WHITE_SPACE))
    s = F.btrim(F.regexp_replace(s, "^" + BYTE_ORDER_MARK, ""), F.lit(WHITE_SPACE))
    base = F.regexp_extract(s, MARK_TEXT, 1)
    zone = F.regexp_extract(s, MARK_TEXT, 2)
    canonical = F.concat(base, F.when(zone == "", F.lit("Z")).otherwise(zone))
    return F.when(s.rlike(MARK_TEXT), canonical.try_cast("timestamp"))
