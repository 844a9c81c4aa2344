"""Jobs over the landed payloads: shredding, role resolution and the supplier
report.  Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.orgnr import normalize_orgnr as normalize_orgnr_col
from ..functions.orgnr import orgnr_format_class
from ..operators import cdc, roles
from ..operators.fields import DEFAULT_PATHS, extract_fields as extract_fields_op
from ..operators.money import supplier_values
from ..operators.shred import current_copies
from ..sinks.store import quarantine
from ..session import scratch_path
from ..sources.raw import scan_raw_xml as scan_raw_xml_op
from .common import DEFAULT_RUN_TS, Sources

# Shredded columns the header table and the stored notice rows are built from.
HEADER_COLUMNS = [
    "root_type", "xml_id", "issue_date", "issue_time", "notice_type_code", "customization_id", "procedure_id",
]
NOTICE_ROW_SOURCES = [
    "root_type", "notice_type_code", "issue_date", "procedure_id", "customization_id", "content_hash", "xml_size",
]


def resolve_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """All party rows of each notice's current copy, in document order."""
    return roles.resolve_roles(Sources(spark, data_dir).current_of("parties"))


def resolve_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return roles.resolve_buyers(Sources(spark, data_dir).current_of("parties"))


def resolve_bidders(spark: SparkSession, data_dir: str) -> DataFrame:
    return roles.resolve_bidders(Sources(spark, data_dir).current_of("parties"))


def resolve_subcontractors(spark: SparkSession, data_dir: str) -> DataFrame:
    return roles.resolve_subcontractors(Sources(spark, data_dir).current_of("parties"))


def primary_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    return roles.primary_buyer(Sources(spark, data_dir).current_of("parties"))


def notice_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return roles.notice_headers(Sources(spark, data_dir).current_of(*HEADER_COLUMNS))


def organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    return roles.organizations(Sources(spark, data_dir).current_of("orgs"))


def buyer_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    return roles.buyer_refs(Sources(spark, data_dir).current_of("buyer_refs"))


def tendering_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    return roles.tendering_parties(Sources(spark, data_dir).current_of("tps"))


def lot_tenders(spark: SparkSession, data_dir: str) -> DataFrame:
    return roles.lot_tenders(Sources(spark, data_dir).current_of("lts"))


def settled_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return roles.settled_contracts(Sources(spark, data_dir).current_of("scs"))


def lot_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return roles.lot_results(Sources(spark, data_dir).current_of("lrs"))


def mark_winning_tenders(spark: SparkSession, data_dir: str) -> DataFrame:
    return roles.mark_winning_tenders(Sources(spark, data_dir).current_of("lts"))


def assign_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    return roles.assign_lots(Sources(spark, data_dir).current_of("lts"))


def party_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return roles.party_rows(roles.resolve_roles(Sources(spark, data_dir).current_of("parties")))


def normalize_orgnr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw organisation id of the pools with its cleaned form."""
    orgs = roles.organizations(Sources(spark, data_dir).current_of("orgs"))
    return orgs.select("orgnr_raw").distinct().select("orgnr_raw", normalize_orgnr_col(F.col("orgnr_raw")).alias("orgnr"))


def orgnr_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    orgs = roles.organizations(Sources(spark, data_dir).current_of("orgs"))
    return orgs.groupBy(orgnr_format_class(F.col("orgnr_raw")).alias("format_class")).agg(
        F.count(F.lit(1)).alias("n")
    )


def fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content hash and byte size of every distinct landed copy (no parsing)."""
    from ..functions.hashing import byte_size, content_hash

    # Hashed before duplicates go, so that no payload is shuffled.
    raw = Sources(spark, data_dir).table("notice_xml")
    return raw.select(
        "notice_id", "arrival_seq",
        content_hash(F.col("content")).alias("content_hash"),
        byte_size(F.col("content")).alias("xml_size"),
    ).dropDuplicates(["notice_id", "arrival_seq"])


def scan_raw_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_raw_xml_op(Sources(spark, data_dir).table("notice_xml"))


def extract_fields(spark: SparkSession, data_dir: str, paths: dict[str, str] | None = None) -> DataFrame:
    """Named paths of every notice's current copy (first match, stripped text)."""
    return extract_fields_op(Sources(spark, data_dir).raw, paths or DEFAULT_PATHS)


PARSE_COLUMNS = [
    "notice_id", "arrival_seq", "well_formed", "root_type", "xml_id", "issue_date",
    "notice_type_code", "customization_id", "procedure_id", "n_organizations",
    "n_buyer_refs", "n_lot_tenders",
]


def parse_notices(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Parse every distinct landed copy once into header and counts.

    The parse is materialised once into a table under ``out_root``; malformed
    copies go with their bytes to ``<out_root>/rejects``.  The returned frame
    reads the written table.
    """
    src = Sources(spark, data_dir)
    root = out_root or scratch_path(spark, "parse_notices")
    wf = F.col("well_formed")
    parsed = src.shredded.select(
        "notice_id", "arrival_seq", "well_formed",
        *[F.when(wf, F.col(c)).alias(c) for c in ["root_type", "xml_id", "issue_date", "notice_type_code", "customization_id", "procedure_id"]],
        F.when(wf, F.size("orgs")).cast("int").alias("n_organizations"),
        F.when(wf, F.size("buyer_refs")).cast("int").alias("n_buyer_refs"),
        F.when(wf, F.size("lts")).cast("int").alias("n_lot_tenders"),
        "rejected_content",
    ).dropDuplicates(["notice_id", "arrival_seq"])
    parsed.write.mode("overwrite").parquet(f"{root}/parsed")
    table = spark.read.parquet(f"{root}/parsed")
    rejects = table.where(~F.col("well_formed")).select("notice_id", "arrival_seq", F.col("rejected_content").alias("content"))
    quarantine(rejects, root, "parse")
    return table.select(*PARSE_COLUMNS)


def notice_rows(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Stored notice row of each current copy with its search hit."""
    src = Sources(spark, data_dir)
    # The pool and party lists are needed only for their sizes: count them
    # before the current-copy shuffle so that only the counts travel.
    counted = src.shredded.select(
        "notice_id", "arrival_seq", "well_formed", *NOTICE_ROW_SOURCES,
        F.size("orgs").alias("n_organizations"), F.size("parties").alias("n_parties"),
    )
    return cdc.notice_rows(current_copies(counted, extra=["n_organizations", "n_parties"]), src.landed_hits, run_ts)


def supplier_wins_and_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value won and lost per supplier and currency, straight from the payloads."""
    return supplier_values(roles.resolve_roles(Sources(spark, data_dir).current_of("parties")))
