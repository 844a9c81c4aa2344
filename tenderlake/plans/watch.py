"""The daily report on watched organisations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cdc
from ..operators.shred import shred_notices
from ..session import scratch_path
from .analytics import _clean_orgnr, _watched_only
from .common import Sources
from .state import fingerprints, materialize


def portfolio_alerts(
    spark: SparkSession, data_dir: str, from_date: dt.date = dt.date(2026, 5, 1), to_date: dt.date = dt.date(2026, 6, 30)
) -> DataFrame:
    """Every new or changed notice, lien change and corporate event of a period that
    involves a watched organisation, each once.

    A notice's roles are those of the very copy that landed in the period, so that a
    company dropped by a later copy still shows for the earlier one.  Whether a copy is
    new or changed follows from all copies before it, not only from the period's.
    """
    s = Sources(spark, data_dir)

    def in_period(column: str):
        return F.col(column).between(F.lit(from_date), F.lit(to_date))

    classes = cdc.classify_changes(fingerprints(s.table("notice_xml")), s.notices).where(F.col("change_type").isin("new", "modified"))
    # Written first: Spark would parse again for a filter on what the parse gives.  A malformed copy has no parties.
    parsed = shred_notices(s.raw.where(in_period("ingest_date"))).select("notice_id", "arrival_seq", "ingest_date", "parties")
    copies = materialize(parsed, scratch_path(spark, "alerts"), "copies")
    # Only watched parties go on to meet the classes.
    held = copies.select("notice_id", "arrival_seq", "ingest_date", F.explode("parties").alias("p")).select(
        "notice_id", "arrival_seq", "ingest_date", "p.role", "p.orgnr"
    )
    held = _watched_only(held.where(F.col("orgnr").isNotNull()), s.watched()).join(classes, ["notice_id", "arrival_seq"])
    notices = held.select(
        "orgnr", F.lit("notice").alias("source"), F.col("notice_id").alias("ref_id"), F.col("change_type").alias("change"),
        F.col("role").alias("detail"), F.col("ingest_date").alias("day"),
    )
    liens = s.table("lien_changes").where(in_period("change_date")).select(
        _clean_orgnr().alias("orgnr"), F.lit("lien").alias("source"), F.col("lien_id").alias("ref_id"),
        F.col("change_type").alias("change"), F.col("lien_type").alias("detail"), F.col("change_date").alias("day"),
    )
    events = s.table("corp_events").where(in_period("announced")).select(
        _clean_orgnr().alias("orgnr"), F.lit("event").alias("source"), F.col("event_id").alias("ref_id"),
        F.lit("new").alias("change"), F.lower("event_type").alias("detail"), F.col("announced").alias("day"),
    )
    others = liens.unionByName(events).where(F.col("orgnr").isNotNull())
    return notices.unionByName(_watched_only(others, s.watched()).select(notices.columns)).distinct()
