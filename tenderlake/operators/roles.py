"""Flat tables derived from shredded current copies.

All functions take the output of :func:`shred.current_copies` (one row per
notice with its nested arrays) and explode one array.  They are narrow: no
shuffle, the per-notice lookups having been done inside the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import PARTY_COLUMNS, PARTY_DETAIL_COLUMNS


def notice_headers(current: DataFrame) -> DataFrame:
    return current.select(
        "notice_id", "root_type", "xml_id", "issue_date", "issue_time",
        "notice_type_code", "customization_id", "procedure_id",
    )


def organizations(current: DataFrame) -> DataFrame:
    """One row per pooled company, org_pos being its 0-based pool position."""
    return current.select("notice_id", F.posexplode("orgs").alias("org_pos", "o")).select(
        "notice_id", F.col("org_pos").cast("int").alias("org_pos"), "o.*"
    )


def buyer_refs(current: DataFrame) -> DataFrame:
    return current.select("notice_id", F.posexplode("buyer_refs").alias("buyer_pos", "org_id")).select(
        "notice_id", F.col("buyer_pos").cast("int").alias("buyer_pos"), "org_id"
    )


def tendering_parties(current: DataFrame) -> DataFrame:
    """Members and subcontractors of each tendering party, in document order."""
    rows = F.flatten(
        F.transform(
            "tps",
            lambda tp: F.concat(
                F.transform(
                    tp["tenderers"],
                    lambda m, i: F.struct(
                        tp["tp_id"].alias("tp_id"), F.lit("tenderer").alias("kind"), i.alias("member_pos"),
                        m["org_id"].alias("org_id"), m["is_leader"].alias("is_leader"),
                    ),
                ),
                F.transform(
                    tp["subcontractors"],
                    lambda s, i: F.struct(
                        tp["tp_id"].alias("tp_id"), F.lit("subcontractor").alias("kind"), i.alias("member_pos"),
                        s.alias("org_id"), F.lit(False).alias("is_leader"),
                    ),
                ),
            ),
        )
    )
    return current.select("notice_id", F.explode(rows).alias("r")).select(
        "notice_id", "r.tp_id", "r.kind", F.col("r.member_pos").cast("int").alias("member_pos"), "r.org_id", "r.is_leader"
    )


def _tenders(current: DataFrame) -> DataFrame:
    return current.select("notice_id", F.posexplode("lts").alias("tender_pos", "t")).select(
        "notice_id", F.col("tender_pos").cast("int").alias("tender_pos"), "t.*"
    )


def lot_tenders(current: DataFrame) -> DataFrame:
    return _tenders(current).select("notice_id", "tender_pos", "lt_id", "tp_id", "value", "currency")


def mark_winning_tenders(current: DataFrame) -> DataFrame:
    return _tenders(current).select("notice_id", "lt_id", "is_winning")


def assign_lots(current: DataFrame) -> DataFrame:
    return _tenders(current).select("notice_id", "lt_id", "lot_id")


def settled_contracts(current: DataFrame) -> DataFrame:
    return current.select("notice_id", F.explode("scs").alias("s")).select("notice_id", "s.sc_id", "s.winning_tender_id")


def lot_results(current: DataFrame) -> DataFrame:
    return current.select("notice_id", F.posexplode("lrs").alias("result_pos", "r")).select(
        "notice_id", F.col("result_pos").cast("int").alias("result_pos"),
        "r.lr_id", "r.settled_contract_id", "r.all_tender_ids", "r.result_code", "r.lot_id",
    )


def resolve_roles(current: DataFrame) -> DataFrame:
    """All party rows of each notice in order: buyers, then for each lot tender
    its members followed by its subcontractors.  No deduplication."""
    return current.select("notice_id", F.posexplode("parties").alias("party_pos", "p")).select(
        "notice_id", F.col("party_pos").cast("int").alias("party_pos"), "p.*"
    ).select(*PARTY_DETAIL_COLUMNS)


def resolve_buyers(current: DataFrame) -> DataFrame:
    return resolve_roles(current).where(F.col("role") == "buyer")


def resolve_bidders(current: DataFrame) -> DataFrame:
    return resolve_roles(current).where(F.col("role").isin("winner", "tenderer"))


def resolve_subcontractors(current: DataFrame) -> DataFrame:
    return resolve_roles(current).where(F.col("role") == "subcontractor")


def party_rows(party_detail: DataFrame) -> DataFrame:
    """The nine stored party columns."""
    return party_detail.select(*PARTY_COLUMNS)


def primary_buyer_columns(parties_col: str = "parties"):
    """First buyer's orgnr and name from the ordered party array (buyers come first)."""
    first = F.get(F.col(parties_col), 0)
    is_buyer = first["role"] == "buyer"
    return (
        F.when(is_buyer, first["orgnr"]).alias("buyer_orgnr"),
        F.when(is_buyer, first["name"]).alias("buyer_name"),
    )


def primary_buyer(current: DataFrame) -> DataFrame:
    return current.select("notice_id", *primary_buyer_columns())
