"""White-space handling that matches Unicode's definition, not Spark's ASCII-only ``trim``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.isspace accepts: the 25 Unicode White_Space characters
# plus the four information separators U+001C to U+001F, in code point order.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f"
    "\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

BYTE_ORDER_MARK = "\ufeff"


def strip_white_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; '' stays '', null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col.cast("string"), F.lit(WHITE_SPACE))
