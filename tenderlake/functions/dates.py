"""Reading the text dates and timestamps stored in state."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(col: Column) -> Column:
    """First ten characters read as a date; any offset is ignored, never converted."""
    head = F.substring(col, 1, 10)
    return F.when(F.length(head) == 10, F.try_to_date(head, "yyyy-MM-dd"))


def iso_utc(ts: Column) -> Column:
    """Timestamp as ISO-8601 UTC text with a +00:00 offset.

    Microseconds are written only when non-zero, as datetime.isoformat() does.
    """
    utc = F.to_utc_timestamp(ts, F.current_timezone())
    whole = F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss'+00:00'")
    fractional = F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
    return F.when(ts.isNull(), F.lit(None)).when(F.date_format(utc, "SSSSSS") == "000000", whole).otherwise(fractional)


def parse_iso(col: Column) -> Column:
    """ISO-8601 text with an offset read as a timestamp; null when unreadable."""
    return F.coalesce(
        F.try_to_timestamp(col, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX")),
        F.try_to_timestamp(col, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]")),
    )
