"""Column expressions built only from Spark built-ins, so they stay inside whole-stage codegen."""

from civicflow.functions.parse import (
    parse_decimal_double,
    parse_integral_long,
    parse_iso_timestamp,
    parse_mark,
)
from civicflow.functions.text import WHITE_SPACE, strip_white_space

__all__ = [
    "WHITE_SPACE",
    "parse_decimal_double",
    "parse_integral_long",
    "parse_iso_timestamp",
    "parse_mark",
    "strip_white_space",
]
