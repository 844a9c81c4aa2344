"""Landed search responses (``search_pages``) as hit rows.

A page body is the JSON the search service returned:
``{numHitsTotal, numHitsAccessible, hits: [...]}``.  Strings may hold raw
newlines and tabs, so the JSON reader allows unquoted control characters.
A body without ``hits`` (an error response) contributes no hit rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import HIT_OUTCOME_DDL, HIT_PARTIES_DDL, SEARCH_BODY_DDL

JSON_OPTIONS = {"allowUnquotedControlChars": "true", "mode": "PERMISSIVE"}

HIT_ORDER = ["fetched_at", "fetch_id", "pos"]
LONG_TEXTS = ["heading", "description"]


def parse_pages(pages: DataFrame) -> DataFrame:
    """One row per fetched page with its parsed body (``num_hits_total`` and ``hits``)."""
    body = F.from_json("body", SEARCH_BODY_DDL, JSON_OPTIONS)
    return pages.select(
        "fetch_id", "window_from", "window_to", "page", "fetched_at", body.alias("_b")
    ).select(
        "fetch_id", "window_from", "window_to", "page", "fetched_at",
        F.col("_b.numHitsTotal").alias("num_hits_total"),
        F.col("_b.hits").alias("hits"),
    )


def hit_rows(pages: DataFrame) -> DataFrame:
    """Every hit of every page with its page context and 0-based position.
    Repeated ids are all kept."""
    parsed = parse_pages(pages)
    return parsed.select(
        "fetch_id", "window_from", "window_to", "page", "fetched_at", "num_hits_total",
        F.posexplode("hits").alias("pos", "h"),
    ).select(
        "fetch_id", "window_from", "window_to", "page", "fetched_at", "num_hits_total",
        F.col("pos").cast("int").alias("pos"),
        F.col("h.id").alias("notice_id"),
        F.col("h.issueDate").alias("issue_date"),
        F.col("h.publicationDate").alias("publication_date"),
        F.col("h.type").alias("type"),
        F.col("h.allTypes").alias("all_types"),
        F.col("h.status").alias("status"),
        F.col("h.heading").alias("heading"),
        F.col("h.description").alias("description"),
        F.col("h.deadline").alias("deadline"),
        F.col("h.estimatedValue.amount").alias("amount"),
        F.col("h.estimatedValue.currencyCode").alias("currency"),
        F.col("h.cpvCodes").alias("cpv_codes"),
        F.col("h.locationId").alias("location_ids"),
        F.get(F.col("h.buyer"), 0)["organizationId"].alias("buyer_orgnr"),
    )


SCAN_COLUMNS = [
    "fetch_id", "window_from", "window_to", "page", "pos", "notice_id",
    "issue_date", "publication_date", "type", "status", "num_hits_total",
]


def scan_search_pages(pages: DataFrame) -> DataFrame:
    """One row per hit with its window, page and position."""
    return hit_rows(pages).select(*SCAN_COLUMNS)


def first_occurrence(hits: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Keep the first row of each notice id in hit order (fetched_at, fetch_id,
    pos by default).

    ``min_by`` is combined map-side, so an id repeated across many pages is
    reduced to one row per task before the shuffle.  Long texts are picked apart
    from the rest, so that Spark leaves them out where a job doesn't read them.
    """
    earliest = F.struct(*(order or HIT_ORDER))
    texts = [c for c in LONG_TEXTS if c in hits.columns]
    payload = [c for c in hits.columns if c != "notice_id" and c not in texts]
    return (
        hits.where(F.col("notice_id").isNotNull())
        .groupBy("notice_id")
        .agg(F.min_by(F.struct(*payload), earliest).alias("_h"), *[F.min_by(c, earliest).alias(c) for c in texts])
        .select("notice_id", "_h.*", *texts)
    )


def dedup_hits(pages: DataFrame) -> DataFrame:
    """First occurrence of each id across pages and fetches."""
    return first_occurrence(hit_rows(pages).select("notice_id", "fetch_id", "page", "pos", "fetched_at")).select(
        "notice_id", "fetch_id", "page", "pos"
    )


LANDED_HIT_COLUMNS = [
    "notice_id", "fetch_id", "window_from", "window_to", "page", "pos", "issue_date",
    "publication_date", "type", "all_types", "status", "heading", "description", "amount",
    "currency", "cpv_codes", "location_ids", "buyer_orgnr",
]


def land_search_hits(pages: DataFrame) -> DataFrame:
    """One deduplicated, typed row per distinct hit id (first occurrence wins).
    ``deadline`` is kept as an extra trailing column for sorting."""
    return first_occurrence(hit_rows(pages)).select(*LANDED_HIT_COLUMNS, "deadline")


def hit_dates(pages: DataFrame) -> DataFrame:
    """Issue and publication date of every distinct hit id (first occurrence wins)."""
    hits = hit_rows(pages).select("notice_id", *HIT_ORDER, "issue_date", "publication_date")
    return first_occurrence(hits).select("notice_id", "issue_date", "publication_date")


def named_parties(pages: DataFrame) -> DataFrame:
    """Every buyer and lot winner that search hits name, from each id's first occurrence.

    Positions are those in the hit's own arrays, from 0; null elements give no row.
    """
    hits = pages.select("fetched_at", "fetch_id", F.posexplode(F.from_json("body", HIT_PARTIES_DDL, JSON_OPTIONS)["hits"]).alias("pos", "h"))
    first = first_occurrence(hits.select(F.col("h.id").alias("notice_id"), "fetched_at", "fetch_id", "pos", "h.buyer", "h.lots"))
    columns = ["notice_id", "role", "lot_pos", "pos", "lot_heading", "party"]
    nothing = F.lit(None)
    buyers = first.select("notice_id", F.posexplode("buyer").alias("pos", "party")).select(
        "notice_id", F.lit("buyer").alias("role"), nothing.cast("int").alias("lot_pos"), "pos", nothing.cast("string").alias("lot_heading"), "party"
    )
    lots = first.select("notice_id", F.posexplode("lots").alias("lot_pos", "lot"))
    winners = lots.select(
        "notice_id", F.lit("winner").alias("role"), "lot_pos", F.col("lot.heading").alias("lot_heading"), F.posexplode("lot.winner").alias("pos", "party")
    )
    named = buyers.unionByName(winners.select(*columns)).where(F.col("party").isNotNull())
    return named.select(*columns[:-1], "party.organizationId", "party.name")


def award_outcomes(pages: DataFrame) -> DataFrame:
    """What each id's first hit says of the outcome: tenders received, the total of its
    first list entry for tenders, and the raw organisation ids of its lots' winners."""
    hits = pages.select("fetched_at", "fetch_id", F.posexplode(F.from_json("body", HIT_OUTCOME_DDL, JSON_OPTIONS)["hits"]).alias("pos", "h"))
    listed = F.get(F.filter("h.allReceivedTenders", lambda t: t["type"] == "tenders"), F.lit(0))["total"]
    winners = F.flatten(F.transform(F.filter("h.lots", lambda lot: lot["winner"].isNotNull()), lambda lot: lot["winner"]["organizationId"]))
    return first_occurrence(hits.select(
        F.col("h.id").alias("notice_id"), "fetched_at", "fetch_id", "pos",
        F.col("h.receivedTenders").alias("received"), listed.alias("listed"), winners.alias("winner_ids"),
    )).select("notice_id", "received", "listed", "winner_ids")
