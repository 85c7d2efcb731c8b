"""Text helpers for comparing ids loosely."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, plus the ASCII separators U+001C..U+001F that
# Python also treats as white space.
_EDGE_SPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def normalized_id(c: Column) -> Column:
    """An id with edge white space removed, then lower-cased."""
    return F.lower(strip_space(c))
