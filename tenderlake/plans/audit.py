"""Checks of stored state against the landed payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.orgnr import normalize_orgnr
from ..operators.shred import current_copies
from ..schemas import PARTY_COLUMNS
from ..session import scratch_path
from ..sources.search import award_outcomes
from .common import Sources
from .shredding import NOTICE_ROW_SOURCES
from .state import materialize

COMPARED = [
    "root_type", "notice_type_code", "issue_date", "procedure_id", "customization_id", "xml_size", "n_organizations", "n_parties",
]


def party_differences(stored: DataFrame, archived: DataFrame) -> DataFrame:
    """(notice_id, stored, archived): party rows that only one side has, repeats counted.

    Equal rows cancel out in one count per distinct row, which adds up before the shuffle;
    neither side is sorted or collected per notice.
    """
    signed = stored.select(*PARTY_COLUMNS, F.lit(1).alias("n")).unionByName(archived.select(*PARTY_COLUMNS, F.lit(-1).alias("n")))
    left = signed.groupBy(*PARTY_COLUMNS).agg(F.sum("n").alias("n")).where("n <> 0")
    return left.groupBy("notice_id").agg(
        F.sum(F.greatest("n", F.lit(0))).alias("stored"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("archived")
    )


def audit(notices: DataFrame, parties: DataFrame, archive: DataFrame) -> DataFrame:
    """One row per notice and finding.

    ``archive`` has the current copies with the columns compared and their ``parties``.
    Values are compared only where the content hashes agree: a stale notice differs anyway.
    """
    columns = ["content_hash", *COMPARED]
    stored = notices.select("notice_id", F.struct(*columns).alias("s"))
    both = stored.join(archive.select("notice_id", F.struct(*columns).alias("a")), "notice_id", "full_outer")
    old, new = F.col("s.content_hash"), F.col("a.content_hash")

    def finding(name: str, stored, archived):
        return F.struct(F.lit(name).alias("finding"), stored.cast("string").alias("stored"), archived.cast("string").alias("archived"))

    differing = [F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"a.{c}")), finding(c, F.col(f"s.{c}"), F.col(f"a.{c}"))) for c in COMPARED]
    found = (
        F.when(F.col("s").isNull(), F.array(finding("not_stored", old, new)))
        .when(F.col("a").isNull(), F.array(finding("no_payload", old, new)))
        .when(~old.eqNullSafe(new), F.array(finding("stale", old, new)))
        .otherwise(F.array_compact(F.array(*differing)))
    )
    values = both.select("notice_id", F.explode(found).alias("f")).select("notice_id", "f.*")
    agreeing = notices.join(archive, ["notice_id", "content_hash"], "left_semi").select("notice_id")
    archived = archive.select("notice_id", F.explode("parties").alias("p")).select("notice_id", *[f"p.{c}" for c in PARTY_COLUMNS[1:]])
    bags = party_differences(parties.join(agreeing, "notice_id", "left_semi"), archived.join(agreeing, "notice_id", "left_semi"))
    return values.unionByName(
        bags.select("notice_id", F.lit("parties").alias("finding"), F.col("stored").cast("string"), F.col("archived").cast("string"))
    )


def archived_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current copy of every notice as state would hold it, parsed once and written."""
    copies = Sources(spark, data_dir).shredded.select(
        "notice_id", "arrival_seq", "well_formed", *NOTICE_ROW_SOURCES, "parties",
        F.size("orgs").alias("n_organizations"), F.size("parties").alias("n_parties"),
    )
    current = current_copies(copies, extra=["n_organizations", "n_parties"])
    return materialize(current, scratch_path(spark, "audit"), "archive")


def audit_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each notice that the stored state lacks, holds in an older version, without a
    payload, or with other values or parties than its current copy gives."""
    s = Sources(spark, data_dir)
    return audit(s.notices, s.parties, archived_notices(spark, data_dir))


def award_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed award notice against what its search hit says: tenders received, and
    winners of lots that the payload doesn't name as winners.

    A bidder on two lots counts twice on both sides.  Winners that only the payload
    names are no fault.
    """
    s = Sources(spark, data_dir)
    winners = F.transform(F.filter("parties", lambda p: (p["role"] == "winner") & p["orgnr"].isNotNull()), lambda p: p["orgnr"])
    counted = s.shredded.select(
        "notice_id", "arrival_seq", "well_formed", "root_type", F.size("lts").cast("bigint").alias("parsed"), F.array_distinct(winners).alias("winners")
    )
    notices = current_copies(counted, extra=["parsed", "winners"]).where(F.col("root_type") == "ContractAwardNotice")
    named = F.array_distinct(F.filter(F.transform("winner_ids", normalize_orgnr), lambda orgnr: orgnr.isNotNull()))
    outcomes = award_outcomes(s.pages).withColumn("named", F.coalesce(named, F.array().cast("array<string>")))
    return notices.join(outcomes, "notice_id").select(
        "notice_id", "received", "listed", F.coalesce("parsed", F.lit(0)).alias("parsed"),
        (F.col("received") == F.coalesce("parsed", F.lit(0))).alias("tenders_agree"),
        F.size("named").cast("bigint").alias("hit_winners"),
        F.size(F.array_except("named", F.coalesce("winners", F.array().cast("array<string>")))).cast("bigint").alias("missing_winners"),
    )
