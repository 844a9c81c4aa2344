"""Jobs over the landed search pages: hits, deduplication, search semantics
and window audits.  Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import content_hash
from ..functions.orgnr import normalize_orgnr
from ..operators import search as ops
from ..session import scratch_path
from ..sources import search as src_search
from .common import Sources

HIT_COLUMNS = src_search.LANDED_HIT_COLUMNS


def scan_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hit with its window, page and position."""
    return src_search.scan_search_pages(Sources(spark, data_dir).pages)


def dedup_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return src_search.dedup_hits(Sources(spark, data_dir).pages)


def land_search_hits(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the deduplicated hits table and return it as read back."""
    path = out_path or scratch_path(spark, "hits")
    Sources(spark, data_dir).landed_hits.select(*HIT_COLUMNS, "deadline").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*HIT_COLUMNS)


def merge_windows(spark: SparkSession, data_dir: str, windows: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    return ops.merge_windows(Sources(spark, data_dir).hits, windows)


def new_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed hits whose id is not yet in state (exact, case-sensitive)."""
    s = Sources(spark, data_dir)
    return s.landed_hits.join(s.notices.select("notice_id"), "notice_id", "left_anti").select(
        "notice_id", "fetch_id", "pos", "issue_date", "publication_date"
    )


def latest_landed(raw: DataFrame) -> DataFrame:
    """Per id, the landed copy with the greatest arrival_seq (malformed or not),
    found from the hash alone: no payload crosses the shuffle."""
    return (
        raw.select("notice_id", "arrival_seq", "ingest_date", content_hash(F.col("content")).alias("content_hash"))
        .groupBy("notice_id")
        .agg(F.max_by(F.struct("arrival_seq", "ingest_date", "content_hash"), F.col("arrival_seq")).alias("_c"))
        .select("notice_id", "_c.*")
    )


def hit_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """All buyers and lot winners that search hits name, and whether the notice also has a
    well-formed payload; the others' parties are known from here only."""
    s = Sources(spark, data_dir)
    parsed = s.current_of("root_type").select("notice_id", F.lit(True).alias("_parsed"))
    named = src_search.named_parties(s.pages).withColumn("orgnr", normalize_orgnr(F.col("organizationId")))
    return named.join(parsed, "notice_id", "left").select(
        "notice_id", "role", "lot_pos", "pos", "lot_heading", "orgnr", "name", F.col("_parsed").isNotNull().alias("has_payload")
    )


def attach_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed hit with its latest landed copy, flagged when it has none."""
    s = Sources(spark, data_dir)
    latest = latest_landed(s.table("notice_xml"))
    return s.landed_hits.select("notice_id").join(latest, "notice_id", "left").select(
        "notice_id", "arrival_seq", "ingest_date", "content_hash", F.col("arrival_seq").isNull().alias("missing")
    )


def filter_issue_date(
    spark: SparkSession, data_dir: str, start: dt.date | None = dt.date(2026, 1, 1), end: dt.date | None = dt.date(2026, 6, 30)
) -> DataFrame:
    return ops.filter_issue_date(Sources(spark, data_dir).landed_hits, start, end).select("notice_id", "issue_date")


def filter_type(spark: SparkSession, data_dir: str, types: list[str] | None = None) -> DataFrame:
    wanted = ["RESULT"] if types is None else types
    return ops.filter_type(Sources(spark, data_dir).landed_hits, wanted).select("notice_id", "type")


def filter_status(spark: SparkSession, data_dir: str, status: str | list[str] = "ACTIVE") -> DataFrame:
    return ops.filter_status(Sources(spark, data_dir).landed_hits, status).select("notice_id", "status")


def filter_text(spark: SparkSession, data_dir: str, text: str = "Rammeavtale rådgivning") -> DataFrame:
    return ops.filter_text(Sources(spark, data_dir).landed_hits, text).select("notice_id", "heading")


def filter_cpv(spark: SparkSession, data_dir: str, code: str = "33100000") -> DataFrame:
    return ops.filter_cpv(Sources(spark, data_dir).landed_hits, code).select("notice_id")


def filter_location(spark: SparkSession, data_dir: str, nuts: str = "NO081") -> DataFrame:
    return ops.filter_location(Sources(spark, data_dir).landed_hits, nuts).select("notice_id")


def filter_value(spark: SparkSession, data_dir: str, low: float | None = 1_000_000.0, high: float | None = 50_000_000.0) -> DataFrame:
    return ops.filter_value(Sources(spark, data_dir).landed_hits, low, high).select("notice_id", "amount")


def sort_hits(spark: SparkSession, data_dir: str, sort_by: str = "publication_date_desc", text: str | None = None) -> DataFrame:
    return ops.sort_hits(Sources(spark, data_dir).landed_hits, sort_by, text).select("notice_id", "rank")


def page_hits(
    spark: SparkSession, data_dir: str, page: int = 2, size: int = 15, cap: int = 1000,
    sort_by: str = "publication_date_desc", text: str | None = None,
) -> DataFrame:
    return ops.page_hits(Sources(spark, data_dir).landed_hits, page, size, cap, sort_by, text)


def facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.facet_counts(Sources(spark, data_dir).landed_hits)


def page_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.page_overlap(Sources(spark, data_dir).hits)


def truncated_windows(spark: SparkSession, data_dir: str, cap: int = 1000) -> DataFrame:
    s = Sources(spark, data_dir)
    return ops.truncated_windows(s.parsed_pages, s.hits, cap)


def plan_search_windows(
    spark: SparkSession, data_dir: str, start: dt.date = dt.date(2017, 1, 2), end: dt.date = dt.date(2026, 6, 30), cap: int = 1000
) -> DataFrame:
    return ops.plan_search_windows(Sources(spark, data_dir).landed_hits, start, end, cap)


# ---------------------------------------------------------------------------
# Reference SQL over ``search_pages``, used by the tests.  Raw newlines, tabs
# and carriage returns inside JSON strings are escaped before parsing (the
# bodies are single-line JSON, so these only occur inside strings).

SEARCH_HITS_CTE = """
WITH pages AS (
    SELECT fetch_id, window_from, window_to, page, fetched_at,
           replace(replace(replace(body, chr(13), '\\r'), chr(10), '\\n'), chr(9), '\\t') AS b
    FROM search_pages
),
positions AS (
    SELECT p.*, unnest(range(CAST(coalesce(json_array_length(p.b, '$.hits'), 0) AS BIGINT))) AS pos FROM pages p
),
scan AS (
    SELECT fetch_id, window_from, window_to, page, fetched_at, CAST(pos AS INTEGER) AS pos,
           CAST(json_extract(b, '$.numHitsTotal') AS BIGINT) AS num_hits_total,
           json_extract(b, '$.hits[' || pos || ']') AS h
    FROM positions
),
hits AS (
    SELECT fetch_id, window_from, window_to, page, fetched_at, pos, num_hits_total,
           json_extract_string(h, '$.id') AS notice_id,
           json_extract_string(h, '$.issueDate') AS issue_date,
           json_extract_string(h, '$.publicationDate') AS publication_date,
           json_extract_string(h, '$.type') AS type,
           json_extract_string(h, '$.status') AS status,
           json_extract_string(h, '$.heading') AS heading,
           json_extract_string(h, '$.description') AS description,
           TRY_CAST(json_extract(h, '$.estimatedValue.amount') AS DOUBLE) AS amount,
           from_json(json_extract(h, '$.allTypes'), '["VARCHAR"]') AS all_types,
           from_json(json_extract(h, '$.cpvCodes'), '["VARCHAR"]') AS cpv_codes,
           from_json(json_extract(h, '$.locationId'), '["VARCHAR"]') AS location_ids
    FROM scan
),
landed AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY notice_id ORDER BY fetched_at, fetch_id, pos) AS rn
        FROM hits WHERE notice_id IS NOT NULL)
    WHERE rn = 1
)
"""

SCAN_SEARCH_PAGES_SQL = SEARCH_HITS_CTE + """
SELECT fetch_id, window_from, window_to, page, pos, notice_id, issue_date, publication_date, type, status,
       num_hits_total
FROM hits
"""

DEDUP_HITS_SQL = SEARCH_HITS_CTE + "SELECT notice_id, fetch_id, page, pos FROM landed"

NEW_HITS_SQL = SEARCH_HITS_CTE + """
SELECT notice_id, fetch_id, pos, issue_date, publication_date FROM landed
WHERE notice_id NOT IN (SELECT notice_id FROM notice_state)
"""

FILTER_ISSUE_DATE_SQL = SEARCH_HITS_CTE + """
SELECT notice_id, issue_date FROM landed
WHERE TRY_CAST(substr(issue_date, 1, 10) AS DATE) BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'
"""

FILTER_TYPE_SQL = SEARCH_HITS_CTE + "SELECT notice_id, type FROM landed WHERE list_contains(all_types, 'RESULT')"

FILTER_STATUS_SQL = SEARCH_HITS_CTE + "SELECT notice_id, status FROM landed WHERE status = 'ACTIVE'"

FILTER_TEXT_SQL = SEARCH_HITS_CTE + """
SELECT notice_id, heading FROM landed
WHERE contains(lower(coalesce(heading, '') || ' ' || coalesce(description, '')), 'rammeavtale')
  AND contains(lower(coalesce(heading, '') || ' ' || coalesce(description, '')), 'rådgivning')
"""

FILTER_CPV_SQL = SEARCH_HITS_CTE + "SELECT notice_id FROM landed WHERE list_contains(cpv_codes, '33100000')"

FILTER_LOCATION_SQL = SEARCH_HITS_CTE + "SELECT notice_id FROM landed WHERE list_contains(location_ids, 'NO081')"

FILTER_VALUE_SQL = SEARCH_HITS_CTE + """
SELECT notice_id, amount FROM landed WHERE amount IS NOT NULL AND amount BETWEEN 1000000 AND 50000000
"""

SORT_HITS_SQL = SEARCH_HITS_CTE + """
SELECT notice_id, row_number() OVER (ORDER BY publication_date DESC NULLS LAST, notice_id) AS rank FROM landed
"""

PAGE_HITS_SQL = SEARCH_HITS_CTE + """
SELECT notice_id, rank, (SELECT count(*) FROM landed) AS num_hits_total,
       least((SELECT count(*) FROM landed), 1000) AS num_hits_accessible
FROM (SELECT notice_id, row_number() OVER (ORDER BY publication_date DESC NULLS LAST, notice_id) AS rank FROM landed)
WHERE rank > 15 AND rank <= 30 AND rank <= 1000
"""

FACET_COUNTS_SQL = SEARCH_HITS_CTE + """
SELECT 'type' AS facet, t AS value, count(DISTINCT notice_id) AS notices
FROM (SELECT notice_id, unnest(all_types) AS t FROM landed) WHERE t IS NOT NULL GROUP BY t
UNION ALL
SELECT 'status', status, count(DISTINCT notice_id) FROM landed WHERE status IS NOT NULL GROUP BY status
"""

PAGE_OVERLAP_SQL = SEARCH_HITS_CTE + """
SELECT window_from, window_to, count(*) AS distinct_ids,
       count(*) FILTER (WHERE n_pages >= 2) AS repeated_ids,
       count(*) FILTER (WHERE n_pages >= 2) / count(*) AS share
FROM (SELECT window_from, window_to, notice_id, count(DISTINCT (fetch_id, page)) AS n_pages
      FROM hits WHERE notice_id IS NOT NULL GROUP BY 1, 2, 3)
GROUP BY window_from, window_to
"""
