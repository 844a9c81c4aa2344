"""Search semantics over the landed hits table.

The search service filters, sorts and pages hits remotely; these are the same
questions asked of the hits already landed (``land_search_hits``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import day_of
from .ranking import global_rank

SORT_ORDERS = ("publication_date_desc", "publication_date_asc", "deadline", "relevance", "amount_asc", "amount_desc")


def filter_issue_date(hits: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Inclusive range on the issue date (first ten characters of issueDate)."""
    day = day_of(F.col("issue_date"))
    cond = F.lit(True)
    if start is not None:
        cond = cond & (day >= F.lit(start))
    if end is not None:
        cond = cond & (day <= F.lit(end))
    return hits.where(F.coalesce(cond, F.lit(False)))


def filter_type(hits: DataFrame, types: Sequence[str]) -> DataFrame:
    """Hits whose all_types shares an element with ``types`` (exact match)."""
    wanted = list(types)
    if not wanted:
        return hits.where(F.lit(False))
    return hits.where(F.coalesce(F.exists("all_types", lambda t: t.isin(wanted)), F.lit(False)))


def filter_status(hits: DataFrame, status: str | Sequence[str]) -> DataFrame:
    wanted = [status] if isinstance(status, str) else list(status)
    return hits.where(F.col("status").isin(wanted))


def _haystack() -> Column:
    return F.lower(F.concat(F.coalesce("heading", F.lit("")), F.lit(" "), F.coalesce("description", F.lit(""))))


def search_terms(text: str | None) -> list[str]:
    return [t.lower() for t in (text or "").split()]


def filter_text(hits: DataFrame, text: str | None) -> DataFrame:
    """Every white-space separated term must occur, ignoring case, in heading
    and description joined by one space."""
    cond = F.lit(True)
    hay = _haystack()
    for term in search_terms(text):
        cond = cond & F.contains(hay, F.lit(term))
    return hits.where(cond)


def filter_cpv(hits: DataFrame, code: str) -> DataFrame:
    return hits.where(F.coalesce(F.array_contains("cpv_codes", F.lit(code)), F.lit(False)))


def filter_location(hits: DataFrame, nuts: str) -> DataFrame:
    return hits.where(F.coalesce(F.array_contains("location_ids", F.lit(nuts)), F.lit(False)))


def filter_value(hits: DataFrame, low: float | None = None, high: float | None = None) -> DataFrame:
    cond = F.col("amount").isNotNull()
    if low is not None:
        cond = cond & (F.col("amount") >= F.lit(float(low)))
    if high is not None:
        cond = cond & (F.col("amount") <= F.lit(float(high)))
    return hits.where(cond)


def relevance(text: str | None) -> Column:
    """Total count of case-insensitive occurrences of the terms."""
    hay = _haystack()
    total = F.lit(0)
    for term in search_terms(text):
        total = total + F.regexp_count(hay, F.lit("\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E"))
    return total.cast("long")


def sort_order(sort_by: str = "publication_date_desc", text: str | None = None) -> list[Column]:
    """The total order of one of the six sorts: nulls last, ties by notice id."""
    if sort_by not in SORT_ORDERS:
        raise ValueError(f"unknown sort {sort_by!r}; expected one of {SORT_ORDERS}")
    key = {
        "publication_date_desc": F.col("publication_date").desc_nulls_last(),
        "publication_date_asc": F.col("publication_date").asc_nulls_last(),
        "deadline": F.col("deadline").asc_nulls_last(),
        "relevance": relevance(text).desc_nulls_last(),
        "amount_asc": F.col("amount").asc_nulls_last(),
        "amount_desc": F.col("amount").desc_nulls_last(),
    }[sort_by]
    return [key, F.col("notice_id").asc_nulls_last()]


def sort_hits(hits: DataFrame, sort_by: str = "publication_date_desc", text: str | None = None) -> DataFrame:
    """Hits with a 1-based rank in the chosen order."""
    return global_rank(hits, sort_order(sort_by, text))


def page_hits(
    hits: DataFrame, page: int, size: int = 15, cap: int = 1000,
    sort_by: str = "publication_date_desc", text: str | None = None,
) -> DataFrame:
    """One 1-based page of sorted hits with the total and accessible counts.

    Only the first ``min(page * size, cap)`` hits are ever ranked (a top-k),
    so the page costs a bounded sort however many hits there are.
    """
    if page < 1:
        raise ValueError("page numbers start at 1")
    top = min(page * size, cap)
    low = (page - 1) * size
    order = sort_order(sort_by, text)
    # The total is an uncorrelated scalar subquery: computed once, no join.
    total = hits.agg(F.count(F.lit(1))).scalar()
    if low >= top:
        ranked = hits.select("notice_id", F.lit(None).cast("long").alias("rank")).where(F.lit(False))
    else:
        # The ranked set is at most `cap` rows, so one task may number it.
        ranked = hits.orderBy(*order).limit(top).withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
        ranked = ranked.where(F.col("rank") > low).select("notice_id", "rank")
    return ranked.select(
        "notice_id", "rank",
        total.alias("num_hits_total"),
        F.least(total, F.lit(cap).cast("long")).alias("num_hits_accessible"),
    )


def merge_windows(hits: DataFrame, windows: Sequence[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Union by id of the hits of several windows; the window with the earliest
    window_from (then window_to) wins, then the first row in hit order.
    ``windows=None`` merges every landed window."""
    if windows is not None:
        spark = hits.sparkSession
        wanted = spark.createDataFrame([tuple(w) for w in windows], "window_from date, window_to date")
        # The window list comes from the caller, so its size is known here.
        hits = hits.join(F.broadcast(wanted), ["window_from", "window_to"], "left_semi")
    payload = F.struct("window_from", "window_to", "fetch_id", "pos")
    order = F.struct("window_from", "window_to", "fetched_at", "fetch_id", "pos")
    return (
        hits.where(F.col("notice_id").isNotNull())
        .groupBy("notice_id")
        .agg(F.min_by(payload, order).alias("_w"))
        .select("notice_id", "_w.window_from", "_w.window_to", "_w.fetch_id", "_w.pos")
    )


def facet_counts(landed: DataFrame) -> DataFrame:
    """Distinct notices per type (a notice counts under each of its types) and per status."""
    types = (
        landed.select("notice_id", F.explode(F.array_distinct("all_types")).alias("value"))
        .where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count_distinct("notice_id").alias("notices"))
        .select(F.lit("type").alias("facet"), "value", "notices")
    )
    status = (
        landed.where(F.col("status").isNotNull())
        .groupBy(F.col("status").alias("value"))
        .agg(F.count_distinct("notice_id").alias("notices"))
        .select(F.lit("status").alias("facet"), "value", "notices")
    )
    return types.unionByName(status)


def page_overlap(hits: DataFrame) -> DataFrame:
    """Per window, the ids seen on two or more distinct (fetch_id, page) pairs."""
    per_id = (
        hits.where(F.col("notice_id").isNotNull())
        .groupBy("window_from", "window_to", "notice_id")
        .agg(F.count_distinct("fetch_id", "page").alias("_pages"))
    )
    return (
        per_id.groupBy("window_from", "window_to")
        .agg(
            F.count(F.lit(1)).alias("distinct_ids"),
            F.count_if(F.col("_pages") >= 2).alias("repeated_ids"),
        )
        .withColumn("share", F.col("repeated_ids") / F.col("distinct_ids"))
    )


def _half_point(start: Column, end: Column) -> Column:
    return F.date_add(start, F.floor(F.datediff(end, start) / 2).cast("int"))


def truncated_windows(pages: DataFrame, hits: DataFrame, cap: int = 1000) -> DataFrame:
    """Windows whose greatest reported total exceeds ``cap`` and the halves that
    must be searched to cover them.  A one-day window cannot be split."""
    reported = pages.groupBy("window_from", "window_to").agg(F.max("num_hits_total").alias("n_reported"))
    captured = (
        hits.where(F.col("notice_id").isNotNull())
        .groupBy("window_from", "window_to")
        .agg(F.count_distinct("notice_id").alias("n_captured"))
    )
    over = reported.where(F.col("n_reported") > cap)
    unsplittable = F.col("window_from") >= F.col("window_to")
    mid = _half_point(F.col("window_from"), F.col("window_to"))
    return (
        over.join(captured, ["window_from", "window_to"], "left")
        .select(
            "window_from", "window_to", "n_reported",
            F.coalesce("n_captured", F.lit(0)).cast("long").alias("n_captured"),
            F.when(~unsplittable, mid).alias("first_to"),
            F.when(~unsplittable, F.date_add(mid, 1)).alias("second_from"),
            unsplittable.alias("unsplittable"),
        )
    )


def chunk_windows(spark, start: dt.date, end: dt.date, days: int = 14) -> DataFrame:
    """Consecutive ``days``-day windows from ``start``, the last cut at ``end``.
    No rows when start is after end."""
    if start > end:
        return spark.createDataFrame([], "window_from date, window_to date")
    bounds = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr(f"INTERVAL {days} DAYS"))).alias("window_from")
    )
    return bounds.select(
        "window_from", F.least(F.date_add("window_from", days - 1), F.lit(end)).alias("window_to")
    )


def halvings(days: int) -> list[tuple[int, int, int | None, int | None]]:
    """All windows that halving one of so many days can give, each as the places of its
    first and last day and those of the window that it halves (None for the first)."""
    found = [(0, days - 1, None, None)]
    for low, high, *_ in found:
        if low < high:
            middle = low + (high - low) // 2
            found += [(low, middle, low, high), (middle + 1, high, low, high)]
    return found


def plan_search_windows(
    landed: DataFrame, start: dt.date, end: dt.date, cap: int = 1000, days: int = 14
) -> DataFrame:
    """Split [start, end] into windows of at most ``cap`` hits by repeated halving,
    as the recursive search does.  A one-day window over cap is flagged.

    Which windows halving can give follows from the number of days alone.  Hits are
    counted once per day; of all these windows the ones stay that need no further
    halving while the window above does.
    """
    spark = landed.sparkSession
    place = F.datediff(day_of(F.col("issue_date")), F.lit(start))
    inside = landed.select(place.alias("place")).where(F.col("place").between(0, (end - start).days))
    per_day = inside.groupBy(F.floor(F.col("place") / days).alias("chunk"), (F.col("place") % days).alias("day")).count()
    # At most ``days`` counts per chunk.
    counts = per_day.groupBy("chunk").agg(F.map_from_entries(F.collect_list(F.struct("day", "count"))).alias("counts"))
    chunks = chunk_windows(spark, start, end, days).select(
        F.floor(F.datediff("window_from", F.lit(start)) / days).alias("chunk"), F.col("window_from").alias("first"),
        (F.datediff("window_to", "window_from") + 1).alias("days"),
    )
    lengths = {days, (end - start).days % days + 1}
    windows = spark.createDataFrame(
        [(n, *window) for n in sorted(lengths) for window in halvings(n)], "days int, low int, high int, above_low int, above_high int"
    )

    def hits(low: str, high: str) -> Column:
        held = F.map_filter("counts", lambda day, _: day.between(F.col(low), F.col(high)))
        return F.coalesce(F.aggregate(F.map_values(held), F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0))

    planned = chunks.join(counts, "chunk", "left").join(windows, "days").withColumn("hits", hits("low", "high").cast("long"))
    over, one_day = F.col("hits") > cap, F.col("low") == F.col("high")
    final = planned.where((~over | one_day) & (F.col("above_low").isNull() | (hits("above_low", "above_high") > cap)))
    return final.select(
        F.date_add("first", F.col("low")).alias("window_from"), F.date_add("first", F.col("high")).alias("window_to"), "hits", over.alias("unsplittable")
    )
