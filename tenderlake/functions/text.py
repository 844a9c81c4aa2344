"""Text helpers shared by the XML and JSON readers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as str.isspace() sees it: Java's (?U)\s plus the
# information separators U+001C..U+001F, which Java does not count.
WHITESPACE_CLASS = r"(?U)[\s\x{1c}-\x{1f}]"
_EDGE_WHITESPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def ustrip(col: Column) -> Column:
    """Strip leading and trailing Unicode white space (like str.strip())."""
    return F.regexp_replace(col, _EDGE_WHITESPACE, "")


def remove_whitespace(col: Column) -> Column:
    """Remove every Unicode white-space character."""
    return F.regexp_replace(col, WHITESPACE_CLASS, "")


def element_text(col: Column) -> Column:
    """Text of one parsed XML element.

    An absent or empty element is null, a blank one is '' and surrounding
    white space is stripped.
    """
    return ustrip(F.nullif(col, F.lit("")))


def normalize_name(col: Column) -> Column:
    """Lower-case, collapse runs of white space to one space and trim."""
    collapsed = F.regexp_replace(F.lower(col), r"(?U)[\s\x{1c}-\x{1f}]+", " ")
    return ustrip(collapsed)
