"""Tables for others to build on: how party rows change with each version of a notice,
and a directory of organisations.  Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import day_of
from ..functions.text import normalize_name
from ..operators.ranking import global_rank
from ..schemas import PARTY_COLUMNS
from ..session import scratch_path
from .common import Sources
from .state import materialize

DETAILS = ["name", "size_code", "street", "postal_code", "city", "country", "nuts", "email", "website"]


def bag_changes(copies: DataFrame) -> DataFrame:
    """What each copy's ``parties`` add and remove against the copy before.

    ``copies`` has each (notice_id, arrival_seq) once.  Every party row counts for its own
    copy and against the next one, so that equal rows cancel out in one sum: no copy is
    joined with another, and a notice with many copies spreads over tasks.
    """
    ranked = global_rank(copies.select("notice_id", "arrival_seq"), [F.col("notice_id"), F.col("arrival_seq")], name="_rank")
    after = ranked.select((F.col("_rank") - 1).alias("_rank"), F.col("notice_id").alias("_id"), F.col("arrival_seq").alias("_next"))
    following = ranked.join(after, "_rank", "left").select(
        "notice_id", "arrival_seq", F.when(F.col("_id") == F.col("notice_id"), F.col("_next")).alias("_next")
    )
    row = PARTY_COLUMNS[1:]
    held = copies.join(following, ["notice_id", "arrival_seq"]).select("notice_id", "arrival_seq", "_next", F.explode("parties").alias("p"))
    signed = F.explode(F.array(F.struct(F.col("arrival_seq").alias("at"), F.lit(1).alias("n")), F.struct(F.col("_next").alias("at"), F.lit(-1).alias("n"))))
    counted = (
        held.select("notice_id", signed.alias("s"), *[f"p.{c}" for c in row])
        .where(F.col("s.at").isNotNull())
        .groupBy("notice_id", F.col("s.at").alias("arrival_seq"), *row)
        .agg(F.sum("s.n").alias("n"))
        .where("n <> 0")
    )
    change = F.when(F.col("n") > 0, "added").otherwise("removed")
    return counted.select("notice_id", "arrival_seq", change.alias("change"), *row, F.abs("n").alias("n_rows"))


def party_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The party rows that each landed version of a notice adds or removes.

    Malformed copies are passed over.  Applied in arrival order to nothing, a notice's
    changes give the party rows of its current copy.
    """
    parsed = Sources(spark, data_dir).shredded.select("notice_id", "arrival_seq", "well_formed", "parties")
    written = materialize(parsed, scratch_path(spark, "party-changes"), "copies")
    return bag_changes(written.where("well_formed").dropDuplicates(["notice_id", "arrival_seq"]))


def organization_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per organisation number: the details of its latest notice, all names
    used for it, and whether the company register's name is among them.

    Details are never mixed from two notices.  Names that differ only in case or white
    space are one.  Rows are reduced per notice first, so that a company named in a great
    many notices spreads over tasks.
    """
    s = Sources(spark, data_dir)
    current = s.current_of("issue_date", "orgs")
    pooled = current.select("notice_id", day_of(F.col("issue_date")).alias("day"), F.posexplode("orgs").alias("org_pos", "o"))
    pooled = pooled.where(F.col("o.orgnr").isNotNull()).select("notice_id", "day", "org_pos", "o.orgnr", *[f"o.{c}" for c in DETAILS])
    details = F.struct(*DETAILS)
    per_notice = pooled.groupBy("orgnr", "notice_id").agg(
        F.max("day").alias("day"), F.max_by(details, "org_pos").alias("latest"), F.collect_set(normalize_name(F.col("name"))).alias("names")
    )
    # A null day sorts below all others.
    known = per_notice.groupBy("orgnr").agg(
        F.count(F.lit(1)).alias("notices"), F.max_by("latest", F.struct("day", "notice_id")).alias("latest")
    )
    names = per_notice.select("orgnr", F.explode("names").alias("name")).distinct().groupBy("orgnr").agg(F.sort_array(F.collect_list("name")).alias("names"))
    register = s.table("registry").select("orgnr", F.col("name").alias("register_name"))
    return (
        known.join(names, "orgnr", "left").join(register, "orgnr", "left")
        .select("orgnr", "latest.*", "notices", F.coalesce("names", F.array().cast("array<string>")).alias("names"), "register_name")
        .withColumn("name_known", F.array_contains("names", normalize_name(F.col("register_name"))))
    )
