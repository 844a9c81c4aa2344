"""Portfolio monitoring, data-quality profiles and company signals.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  Organisation
numbers from side sources (portfolio, liens, corporate events) are compared
with all white space removed; null numbers never match.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import day_of
from ..functions.orgnr import is_valid_orgnr
from ..functions.text import normalize_name, remove_whitespace
from ..operators import cdc, roles
from ..operators.money import bid_values as bid_values_op
from ..operators.money import decimal_value
from ..operators.shred import current_copies
from .common import DEFAULT_RUN_TS, Sources
from ..session import scratch_path
from .state import _merge_all_copies, materialize

# Corporate event types as announced (lower-cased) and what they mean.
MERGER = "fusjon"
DEMERGER = "fisjon"
BANKRUPTCY = "konkursåpning"
FORCED_DISSOLUTION = "tvangsoppløsning"


def _clean_orgnr(col: str = "orgnr") -> Column:
    return F.nullif(remove_whitespace(F.col(col)), F.lit(""))


def _watched_only(df: DataFrame, watched: DataFrame, col: str = "orgnr") -> DataFrame:
    """Rows whose ``col`` is watched."""
    return df.join(watched.withColumnRenamed("orgnr", col), col, "left_semi")


def portfolio_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Party row count per watched organisation and role."""
    s = Sources(spark, data_dir)
    rows = _watched_only(s.parties.where(F.col("orgnr").isNotNull()), s.watched())
    return rows.groupBy("orgnr", "role").agg(F.count(F.lit(1)).alias("n_notices"))


def portfolio_liens(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    liens = s.table("liens").select(_clean_orgnr().alias("orgnr"), "lien_id", "status").where(
        F.col("orgnr").isNotNull() & (F.col("status") == "active")
    )
    return _watched_only(liens, s.watched()).groupBy("orgnr").agg(F.count_distinct("lien_id").alias("active_liens"))


def portfolio_events(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    events = s.table("corp_events").select(
        _clean_orgnr().alias("orgnr"), F.lower("event_type").alias("event_type"), "event_id"
    ).where(F.col("orgnr").isNotNull())
    return _watched_only(events, s.watched()).groupBy("orgnr", "event_type").agg(
        F.count_distinct("event_id").alias("n_events")
    )


def portfolio_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each watched organisation's list of (notice, role, lot, value), ordered
    by notice id then party position.  The list is the report itself, so it
    holds every matching row of the organisation."""
    s = Sources(spark, data_dir)
    rows = _watched_only(roles.resolve_roles(s.current_of("parties")).where(F.col("orgnr").isNotNull()), s.watched())
    entry = F.struct("notice_id", "party_pos", "role", "lot_id", "tender_value")
    return rows.groupBy("orgnr").agg(F.array_sort(F.collect_list(entry)).alias("_e")).select(
        "orgnr",
        F.transform(
            "_e",
            lambda e: F.struct(
                e["notice_id"].alias("notice_id"), e["role"].alias("role"),
                e["lot_id"].alias("lot_id"), e["tender_value"].alias("tender_value"),
            ),
        ).alias("entries"),
    )


def win_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    rows = _watched_only(s.parties.where(F.col("orgnr").isNotNull()), s.watched())
    return rows.groupBy("orgnr").agg(
        F.count_if(F.col("role") == "winner").alias("wins"),
        F.count_if(F.col("role") == "tenderer").alias("losses"),
    )


def portfolio_changes(spark: SparkSession, data_dir: str, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Change events (all landed copies against state) whose first buyer is watched."""
    s = Sources(spark, data_dir)
    changelog = _merge_all_copies(spark, data_dir, run_ts, "recheck", scratch_path(spark, "portfolio_changes"))[2]
    events = changelog.where(F.col("buyer_orgnr").isNotNull())
    return _watched_only(events, s.watched(), "buyer_orgnr").select("notice_id", "arrival_seq", "change_type", "buyer_orgnr")


def bid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return bid_values_op(Sources(spark, data_dir).parties)


def subcontractor_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prime-to-subcontractor pairs on the same tender.

    A tender's bidders and subcontractors live in one notice, so the pairs are
    formed inside each current copy's row (no self-join, one parse); only the
    per-pair counts shuffle, keyed by the pair.
    """
    current = Sources(spark, data_dir).current_of("parties")
    primes = F.filter("parties", lambda p: p["role"].isin("winner", "tenderer") & p["orgnr"].isNotNull())
    subs = F.filter("parties", lambda p: (p["role"] == "subcontractor") & p["orgnr"].isNotNull())
    pairs = F.flatten(
        F.transform(
            primes,
            lambda b: F.transform(
                F.filter(subs, lambda c: c["tender_id"] == b["tender_id"]),
                lambda c: F.struct(
                    b["orgnr"].alias("prime_orgnr"), c["orgnr"].alias("sub_orgnr"),
                    b["tender_id"].alias("tender_id"), b["is_winner"].alias("_won"),
                ),
            ),
        )
    )
    rows = current.select("notice_id", F.explode(pairs).alias("p")).select("notice_id", "p.*")
    return rows.groupBy("prime_orgnr", "sub_orgnr").agg(
        F.count_distinct("notice_id", "tender_id").alias("tenders"),
        F.count_distinct(F.when(F.col("_won"), F.struct("notice_id", "tender_id"))).alias("tenders_won"),
    )


def engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    dates = s.notices.select("notice_id", day_of(F.col("publication_date")).alias("day"))
    rows = s.parties.where(F.col("orgnr").isNotNull()).select("orgnr", "notice_id").join(dates, "notice_id", "left")
    return rows.groupBy("orgnr").agg(
        F.count_distinct("notice_id").alias("notices"),
        F.count_distinct("day").alias("dates"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )


def buyer_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Sources(spark, data_dir).parties.where(F.col("orgnr").isNotNull())
    winners = p.where(F.col("role") == "winner").select("notice_id", F.col("orgnr").alias("supplier_orgnr")).distinct()
    buyers = p.where(F.col("role") == "buyer").select("notice_id", F.col("orgnr").alias("buyer_orgnr")).distinct()
    pairs = winners.join(buyers, "notice_id").groupBy("supplier_orgnr", "buyer_orgnr").agg(
        F.count_distinct("notice_id").alias("notices_won")
    )
    # Per-supplier totals as an aggregate joined back (it combines map-side and
    # the join can be split by skew handling; a window would hold a busy
    # supplier's pairs in one task).
    totals = pairs.groupBy("supplier_orgnr").agg(F.sum("notices_won").alias("_total"))
    return pairs.join(totals, "supplier_orgnr").select(
        "supplier_orgnr", "buyer_orgnr", "notices_won", (F.col("notices_won") / F.col("_total")).alias("share")
    )


def company_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per organisation across procurement, liens and corporate events;
    each source is aggregated to one row per orgnr before the outer joins."""
    s = Sources(spark, data_dir)
    parties = s.parties.select(_clean_orgnr().alias("orgnr"), "role").where(F.col("orgnr").isNotNull())
    p = parties.groupBy("orgnr").agg(
        F.count(F.lit(1)).alias("party_rows"), F.count_if(F.col("role") == "winner").alias("wins")
    )
    liens = s.table("liens").select(_clean_orgnr().alias("orgnr"), "lien_id", "status").where(F.col("orgnr").isNotNull())
    li = liens.groupBy("orgnr").agg(F.count_distinct(F.when(F.col("status") == "active", F.col("lien_id"))).alias("active_liens"))
    ev = (
        s.table("corp_events").select(_clean_orgnr().alias("orgnr"), "event_id").where(F.col("orgnr").isNotNull())
        .groupBy("orgnr").agg(F.count_distinct("event_id").alias("events"))
    )
    joined = p.join(li, "orgnr", "full_outer").join(ev, "orgnr", "full_outer")
    return joined.select(
        "orgnr", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["party_rows", "wins", "active_liens", "events"]]
    )


def party_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Sources(spark, data_dir).parties
    metrics = [
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("orgnr").alias("distinct_orgnr"),
        F.count_if(F.col("orgnr").isNull()).alias("null_orgnr"),
        F.count_if(F.col("orgnr").isNotNull() & ~is_valid_orgnr(F.col("orgnr"))).alias("bad_format"),
    ]
    per_role = p.groupBy("role").agg(*metrics).select("role", F.lit(False).alias("is_total"), "rows", "distinct_orgnr", "null_orgnr", "bad_format")
    total = p.agg(*metrics).select(F.lit(None).cast("string").alias("role"), F.lit(True).alias("is_total"), "rows", "distinct_orgnr", "null_orgnr", "bad_format")
    return per_role.unionByName(total)


def notice_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    n = Sources(spark, data_dir).notices
    profile = F.when(F.coalesce(F.col("customization_id").contains("national"), F.lit(False)), F.lit("national")).otherwise(F.lit("eu"))
    stats = [F.count(F.lit(1)).alias("notices")]
    for src, tag in [("xml_size", "size"), ("n_organizations", "orgs"), ("n_parties", "parties")]:
        stats += [
            F.min(src).cast("int").alias(f"min_{tag}"),
            F.avg(src).cast("double").alias(f"avg_{tag}"),
            F.max(src).cast("int").alias(f"max_{tag}"),
        ]
    by_root = n.groupBy(F.col("root_type").alias("value")).agg(*stats).withColumn("grouping", F.lit("root_type"))
    by_profile = n.groupBy(profile.alias("value")).agg(*stats).withColumn("grouping", F.lit("profile"))
    overall = n.agg(*stats).withColumn("value", F.lit(None).cast("string")).withColumn("grouping", F.lit("all"))
    cols = ["grouping", "value", "notices"] + [f"{k}_{t}" for t in ["size", "orgs", "parties"] for k in ["min", "avg", "max"]]
    return by_root.select(*cols).unionByName(by_profile.select(*cols)).unionByName(overall.select(*cols))


_GRAIN_WIDTH = {"year": 4, "month": 7, "day": 10}


def corpus_volume(spark: SparkSession, data_dir: str, grain: str = "month") -> DataFrame:
    if grain not in _GRAIN_WIDTH:
        raise ValueError(f"grain must be one of {sorted(_GRAIN_WIDTH)}")
    width = _GRAIN_WIDTH[grain]
    n = Sources(spark, data_dir).notices
    period = F.when(F.length("publication_date") >= width, F.substring("publication_date", 1, width))
    per = n.groupBy(period.alias("period")).agg(F.count(F.lit(1)).alias("notices")).select(
        "period", F.lit(False).alias("is_total"), "notices"
    )
    total = n.agg(F.count(F.lit(1)).alias("notices")).select(
        F.lit(None).cast("string").alias("period"), F.lit(True).alias("is_total"), "notices"
    )
    return per.unionByName(total)


def null_orgnr_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Sources(spark, data_dir)
    years = s.notices.select("notice_id", F.nullif(F.substring("publication_date", 1, 4), F.lit("")).alias("year"))
    rows = s.parties.select("notice_id", "role", "orgnr").join(years, "notice_id", "left")
    return rows.groupBy("role", "year").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("orgnr").isNull()).alias("null_orgnr")
    ).withColumn("null_share", F.col("null_orgnr") / F.col("rows"))


def quality_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of breaches of the documented invariants, one row per check."""
    s = Sources(spark, data_dir)
    n, p = s.notices, s.parties
    party_checks = p.agg(
        F.count_if(F.col("lot_id") == "MISSING").alias("missing_lot"),
        F.count_if(F.col("name").isNull()).alias("null_name"),
        F.count_if(F.col("is_winner") != (F.coalesce(F.col("role") == "winner", F.lit(False)))).alias("winner_flag_mismatch"),
    )
    notice_checks = n.agg(F.count_if(F.col("procedure_id").isNull() | (F.col("procedure_id") == "")).alias("null_procedure"))
    dup = (
        p.groupBy("notice_id", "orgnr", "role", "lot_id").agg(F.count(F.lit(1)).alias("c"))
        .agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("duplicate_party_key"))
    )
    orphan = p.join(n.select("notice_id"), "notice_id", "left_anti").agg(F.count(F.lit(1)).alias("orphan_party"))
    counts = p.groupBy("notice_id").agg(F.count(F.lit(1)).alias("_rows"))
    mismatch = n.join(counts, "notice_id", "left").agg(
        F.count_if(F.col("n_parties") != F.coalesce(F.col("_rows"), F.lit(0))).alias("n_parties_mismatch")
    )
    checks = ["missing_lot", "null_procedure", "duplicate_party_key", "null_name", "winner_flag_mismatch", "orphan_party", "n_parties_mismatch"]
    frames = {"missing_lot": party_checks, "null_name": party_checks, "winner_flag_mismatch": party_checks,
              "null_procedure": notice_checks, "duplicate_party_key": dup, "orphan_party": orphan, "n_parties_mismatch": mismatch}
    out = None
    for c in checks:
        row = frames[c].select(F.lit(c).alias("check"), F.col(c).cast("long").alias("n"))
        out = row if out is None else out.unionByName(row)
    return out


def bid_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per notice, bidder and lot: the winning bid, else the first."""
    rows = roles.resolve_roles(Sources(spark, data_dir).current_of("parties")).where(F.col("role").isin("winner", "tenderer"))
    pick = F.struct("orgnr", "name", "role", "tender_value", "currency")
    order = F.struct(F.col("is_winner"), (-F.col("party_pos")).alias("_p"))
    return rows.groupBy("notice_id", "org_id", "lot_id").agg(F.max_by(pick, order).alias("_b")).select(
        "notice_id", "org_id", "lot_id", "_b.orgnr", "_b.name", "_b.role", "_b.tender_value", "_b.currency"
    )


def _dated_party_rows(s: Sources, root: str) -> DataFrame:
    """Party rows (with a known orgnr) of every current copy, each carrying its
    notice's publication day.  Resolved from one parse and written once under
    ``root``, since several branches of a job read them."""
    # Each copy is reduced to the fields of its parties with an orgnr before
    # the current copy is chosen, so only those travel through that shuffle.
    known = F.transform(
        F.filter("parties", lambda p: p["orgnr"].isNotNull()),
        lambda p: F.struct(*[p[c].alias(c) for c in ["role", "orgnr", "tender_id", "tender_value", "currency"]]),
    )
    per_copy = s.shredded.select("notice_id", "arrival_seq", "well_formed", "issue_date", known.alias("_known"))
    dated = cdc.with_hits(current_copies(per_copy, extra=["_known"]), s.landed_hits).select(
        "notice_id",
        day_of(cdc.publication_date(F.col("issue_date"), F.col("_has_hit"), F.col("_hit_publication"))).alias("_day"),
        F.explode("_known").alias("p"),
    )
    return materialize(dated.select("notice_id", "_day", "p.*"), root, "dated_parties")


def lien_signals(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.date = dt.date(2026, 6, 30),
    large: float = 100000,
    recent_days: int = 30,
    accumulating: int = 2,
    frequent: int = 5,
    run_ts=DEFAULT_RUN_TS,
) -> DataFrame:
    """Five lien signals per organisation (one row per raised signal)."""
    s = Sources(spark, data_dir)
    start = as_of - dt.timedelta(days=recent_days)

    def in_window(c: Column) -> Column:
        return c.between(F.lit(start), F.lit(as_of))

    rows = _dated_party_rows(s, scratch_path(spark, "lien_signals"))
    recent_win = (F.col("role") == "winner") & F.coalesce(in_window(F.col("_day")), F.lit(False))
    large_win = recent_win & (F.col("currency") == "NOK") & (decimal_value(F.col("tender_value")) >= F.lit(large))
    per_org = rows.groupBy("orgnr").agg(
        F.max(recent_win).alias("recent_win"),
        F.max(F.coalesce(large_win, F.lit(False))).alias("large_win"),
        F.count_if(F.col("role") == "tenderer").alias("tenderer_rows"),
        F.count_if(F.col("role") == "winner").alias("winner_rows"),
    )
    changes = s.table("lien_changes").select(_clean_orgnr().alias("orgnr"), "change_type", "lien_type", "change_date").where(
        F.col("orgnr").isNotNull() & in_window(F.col("change_date"))
    )
    per_lien = changes.groupBy("orgnr").agg(
        F.max((F.col("change_type") == "new") & (F.col("lien_type") == "floating_charge")).alias("new_floating"),
        F.max(F.col("change_type") == "discharged").alias("discharged"),
        F.count_if(F.col("change_type") == "new").alias("n_new"),
    )
    both = per_org.join(per_lien, "orgnr", "full_outer")
    false = F.lit(False)
    flags = {
        "large_win_new_floating": F.coalesce(F.col("large_win"), false) & F.coalesce(F.col("new_floating"), false),
        "large_win_discharge": F.coalesce(F.col("large_win"), false) & F.coalesce(F.col("discharged"), false),
        "liens_no_win": ~F.coalesce(F.col("recent_win"), false) & (F.coalesce(F.col("n_new"), F.lit(0)) >= accumulating),
        "bids_no_win": (F.coalesce(F.col("tenderer_rows"), F.lit(0)) >= frequent) & (F.coalesce(F.col("winner_rows"), F.lit(0)) == 0),
    }
    signals = both.select(
        "orgnr", F.explode(F.array(*[F.when(cond, F.lit(name)) for name, cond in flags.items()])).alias("signal")
    ).where(F.col("signal").isNotNull())
    new_changers = changes.where(F.col("change_type") == "new").select(F.col("orgnr").alias("sub_orgnr")).distinct()
    winners = rows.where(recent_win).select("notice_id", "tender_id", "orgnr")
    subs = rows.where(F.col("role") == "subcontractor").select("notice_id", "tender_id", F.col("orgnr").alias("sub_orgnr"))
    sub_signal = (
        winners.join(subs.join(new_changers, "sub_orgnr", "left_semi"), ["notice_id", "tender_id"], "left_semi")
        .select("orgnr", F.lit("sub_new_liens").alias("signal"))
    )
    return signals.unionByName(sub_signal).distinct()


def event_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four corporate-event signals per organisation (one row per raised signal)."""
    s = Sources(spark, data_dir)
    p = s.parties.where(F.col("orgnr").isNotNull())
    events = s.table("corp_events").select(_clean_orgnr().alias("orgnr"), F.lower("event_type").alias("event_type")).where(
        F.col("orgnr").isNotNull()
    )

    def with_event(kind: str) -> DataFrame:
        return events.where(F.col("event_type") == kind).select("orgnr").distinct()

    winners = p.where(F.col("role") == "winner").select("notice_id", "orgnr")
    out = [
        winners.join(with_event(MERGER), "orgnr", "left_semi").select("orgnr", F.lit("winner_merger").alias("signal")),
        winners.join(with_event(DEMERGER), "orgnr", "left_semi").select("orgnr", F.lit("winner_demerger").alias("signal")),
        p.where(F.col("role") == "buyer")
        .join(winners.join(with_event(BANKRUPTCY), "orgnr", "left_semi").select("notice_id"), "notice_id", "left_semi")
        .select("orgnr", F.lit("buyer_winner_bankrupt").alias("signal")),
        p.join(with_event(FORCED_DISSOLUTION), "orgnr", "left_semi").select("orgnr", F.lit("forced_dissolution").alias("signal")),
    ]
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result.distinct()


def link_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    n = Sources(spark, data_dir).notices
    awards = n.where(F.col("root_type") == "ContractAwardNotice").select(F.col("notice_id").alias("award_id"), "procedure_id")
    comps = n.where((F.col("root_type") == "ContractNotice") & F.col("procedure_id").isNotNull() & (F.col("procedure_id") != "")).select(
        F.col("notice_id").alias("competition_id"), F.col("procedure_id").alias("_pid")
    )
    # Awards without a procedure id link nothing; they skip the join rather
    # than all hashing to the task of the null key.
    linkable = F.col("procedure_id").isNotNull() & (F.col("procedure_id") != "")
    unlinked = awards.where(~linkable | F.col("procedure_id").isNull()).select(
        "award_id", "procedure_id", F.lit(None).cast("string").alias("competition_id")
    )
    linked = awards.where(linkable).join(comps, F.col("procedure_id") == F.col("_pid"), "left").select(
        "award_id", "procedure_id", "competition_id"
    )
    return linked.unionByName(unlinked)


def recover_orgnr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a missing orgnr by name when the normalised name matches exactly
    one registry company; rows with an orgnr are never changed."""
    s = Sources(spark, data_dir)
    unique = (
        s.table("registry").select(normalize_name(F.col("name")).alias("_norm"), "orgnr")
        .groupBy("_norm").agg(F.count(F.lit(1)).alias("_n"), F.first("orgnr").alias("_orgnr"))
        .where(F.col("_n") == 1).select("_norm", "_orgnr")
    )
    # Only rows missing an orgnr but carrying a name take part in the join;
    # the rest pass through.  (Joining every row would give most of them a
    # null key, and all null keys hash to one task.)
    p = s.parties.withColumn("_norm", F.when(F.col("orgnr").isNull(), normalize_name(F.col("name"))))
    kept = p.where(F.col("_norm").isNull()).select(
        "notice_id", "role", "name", "lot_id", "orgnr", F.lit(False).alias("recovered")
    )
    looked_up = p.where(F.col("_norm").isNotNull()).join(unique, "_norm", "left").select(
        "notice_id", "role", "name", "lot_id",
        F.coalesce(F.col("orgnr"), F.col("_orgnr")).alias("orgnr"),
        F.col("_orgnr").isNotNull().alias("recovered"),
    )
    return kept.unionByName(looked_up)


# ---------------------------------------------------------------------------
# Reference SQL over the stored tables (views named as the tables), used by
# the tests to check the jobs above with an independent engine.

_WATCHED_CTE = """
WITH watched AS (
    SELECT DISTINCT regexp_replace(orgnr, '\\s', '', 'g') AS orgnr
    FROM portfolio
    WHERE orgnr IS NOT NULL AND regexp_replace(orgnr, '\\s', '', 'g') <> ''
)
"""

PORTFOLIO_ROLES_SQL = _WATCHED_CTE + """
SELECT p.orgnr, p.role, count(*) AS n_notices
FROM party_state p JOIN watched w ON p.orgnr = w.orgnr
GROUP BY p.orgnr, p.role
"""

PORTFOLIO_LIENS_SQL = _WATCHED_CTE + """
SELECT l.orgnr, count(DISTINCT l.lien_id) AS active_liens
FROM (SELECT regexp_replace(orgnr, '\\s', '', 'g') AS orgnr, lien_id FROM liens
      WHERE orgnr IS NOT NULL AND status = 'active') l
JOIN watched w ON l.orgnr = w.orgnr
GROUP BY l.orgnr
"""

PORTFOLIO_EVENTS_SQL = _WATCHED_CTE + """
SELECT e.orgnr, e.event_type, count(DISTINCT e.event_id) AS n_events
FROM (SELECT regexp_replace(orgnr, '\\s', '', 'g') AS orgnr, lower(event_type) AS event_type, event_id
      FROM corp_events WHERE orgnr IS NOT NULL) e
JOIN watched w ON e.orgnr = w.orgnr
GROUP BY e.orgnr, e.event_type
"""

WIN_LOSS_SQL = _WATCHED_CTE + """
SELECT p.orgnr,
       count(*) FILTER (WHERE p.role = 'winner') AS wins,
       count(*) FILTER (WHERE p.role = 'tenderer') AS losses
FROM party_state p JOIN watched w ON p.orgnr = w.orgnr
GROUP BY p.orgnr
"""

BID_VALUES_SQL = """
SELECT orgnr, currency,
       CAST(sum(v) FILTER (WHERE role = 'winner') AS DECIMAL(38,4)) AS won_value,
       CAST(sum(v) FILTER (WHERE role = 'tenderer') AS DECIMAL(38,4)) AS lost_value,
       count(*) FILTER (WHERE v = 0) AS zero_bids
FROM (SELECT orgnr, currency, role, TRY_CAST(tender_value AS DECIMAL(24,4)) AS v
      FROM party_state WHERE orgnr IS NOT NULL AND role IN ('winner', 'tenderer'))
GROUP BY orgnr, currency
"""

ENGAGEMENT_SQL = """
SELECT p.orgnr,
       count(DISTINCT p.notice_id) AS notices,
       count(DISTINCT n.d) AS dates,
       min(n.d) AS first_date,
       max(n.d) AS last_date
FROM party_state p
LEFT JOIN (SELECT notice_id, TRY_CAST(substr(publication_date, 1, 10) AS DATE) AS d FROM notice_state) n
  ON p.notice_id = n.notice_id
WHERE p.orgnr IS NOT NULL
GROUP BY p.orgnr
"""

BUYER_DEPENDENCY_SQL = """
WITH w AS (SELECT DISTINCT notice_id, orgnr AS supplier_orgnr FROM party_state
           WHERE role = 'winner' AND orgnr IS NOT NULL),
     b AS (SELECT DISTINCT notice_id, orgnr AS buyer_orgnr FROM party_state
           WHERE role = 'buyer' AND orgnr IS NOT NULL),
     pairs AS (SELECT supplier_orgnr, buyer_orgnr, count(DISTINCT notice_id) AS notices_won
               FROM w JOIN b USING (notice_id) GROUP BY supplier_orgnr, buyer_orgnr)
SELECT supplier_orgnr, buyer_orgnr, notices_won,
       notices_won / sum(notices_won) OVER (PARTITION BY supplier_orgnr) AS share
FROM pairs
"""

COMPANY_OVERVIEW_SQL = """
WITH p AS (SELECT o, count(*) AS party_rows, count(*) FILTER (WHERE role = 'winner') AS wins
           FROM (SELECT nullif(regexp_replace(orgnr, '\\s', '', 'g'), '') AS o, role FROM party_state)
           WHERE o IS NOT NULL GROUP BY o),
     l AS (SELECT o, count(DISTINCT lien_id) FILTER (WHERE status = 'active') AS active_liens
           FROM (SELECT nullif(regexp_replace(orgnr, '\\s', '', 'g'), '') AS o, lien_id, status FROM liens)
           WHERE o IS NOT NULL GROUP BY o),
     e AS (SELECT o, count(DISTINCT event_id) AS events
           FROM (SELECT nullif(regexp_replace(orgnr, '\\s', '', 'g'), '') AS o, event_id FROM corp_events)
           WHERE o IS NOT NULL GROUP BY o),
     ids AS (SELECT o FROM p UNION SELECT o FROM l UNION SELECT o FROM e)
SELECT ids.o AS orgnr,
       coalesce(p.party_rows, 0) AS party_rows, coalesce(p.wins, 0) AS wins,
       coalesce(l.active_liens, 0) AS active_liens, coalesce(e.events, 0) AS events
FROM ids LEFT JOIN p ON ids.o = p.o LEFT JOIN l ON ids.o = l.o LEFT JOIN e ON ids.o = e.o
"""

PARTY_PROFILE_SQL = """
SELECT role, false AS is_total, count(*) AS rows, count(DISTINCT orgnr) AS distinct_orgnr,
       count(*) FILTER (WHERE orgnr IS NULL) AS null_orgnr,
       count(*) FILTER (WHERE orgnr IS NOT NULL AND NOT regexp_full_match(orgnr, '[0-9]{9}')) AS bad_format
FROM party_state GROUP BY role
UNION ALL
SELECT NULL, true, count(*), count(DISTINCT orgnr),
       count(*) FILTER (WHERE orgnr IS NULL),
       count(*) FILTER (WHERE orgnr IS NOT NULL AND NOT regexp_full_match(orgnr, '[0-9]{9}'))
FROM party_state
"""

_PROFILE_STATS = """count(*) AS notices,
       CAST(min(xml_size) AS INTEGER) AS min_size, avg(xml_size) AS avg_size, CAST(max(xml_size) AS INTEGER) AS max_size,
       CAST(min(n_organizations) AS INTEGER) AS min_orgs, avg(n_organizations) AS avg_orgs,
       CAST(max(n_organizations) AS INTEGER) AS max_orgs,
       CAST(min(n_parties) AS INTEGER) AS min_parties, avg(n_parties) AS avg_parties,
       CAST(max(n_parties) AS INTEGER) AS max_parties"""

NOTICE_PROFILE_SQL = f"""
SELECT 'root_type' AS grouping, root_type AS value, {_PROFILE_STATS} FROM notice_state GROUP BY root_type
UNION ALL
SELECT 'profile', CASE WHEN coalesce(contains(customization_id, 'national'), false) THEN 'national' ELSE 'eu' END,
       {_PROFILE_STATS}
FROM notice_state
GROUP BY CASE WHEN coalesce(contains(customization_id, 'national'), false) THEN 'national' ELSE 'eu' END
UNION ALL
SELECT 'all', NULL, {_PROFILE_STATS} FROM notice_state
"""

CORPUS_VOLUME_BY_MONTH_SQL = """
SELECT CASE WHEN length(publication_date) >= 7 THEN substr(publication_date, 1, 7) END AS period,
       false AS is_total, count(*) AS notices
FROM notice_state GROUP BY 1
UNION ALL
SELECT NULL, true, count(*) FROM notice_state
"""

NULL_ORGNR_RATES_SQL = """
SELECT p.role, nullif(substr(n.publication_date, 1, 4), '') AS year, count(*) AS rows,
       count(*) FILTER (WHERE p.orgnr IS NULL) AS null_orgnr,
       count(*) FILTER (WHERE p.orgnr IS NULL) / count(*) AS null_share
FROM party_state p LEFT JOIN notice_state n ON p.notice_id = n.notice_id
GROUP BY 1, 2
"""

QUALITY_GAPS_SQL = """
SELECT 'missing_lot' AS "check", count(*) FILTER (WHERE lot_id = 'MISSING') AS n FROM party_state
UNION ALL
SELECT 'null_procedure', count(*) FILTER (WHERE procedure_id IS NULL OR procedure_id = '') FROM notice_state
UNION ALL
SELECT 'duplicate_party_key', CAST(coalesce(sum(c - 1), 0) AS BIGINT)
FROM (SELECT count(*) AS c FROM party_state GROUP BY notice_id, orgnr, role, lot_id)
UNION ALL
SELECT 'null_name', count(*) FILTER (WHERE name IS NULL) FROM party_state
UNION ALL
SELECT 'winner_flag_mismatch', count(*) FILTER (WHERE is_winner <> coalesce(role = 'winner', false)) FROM party_state
UNION ALL
SELECT 'orphan_party', count(*) FROM party_state p
WHERE NOT EXISTS (SELECT 1 FROM notice_state n WHERE n.notice_id = p.notice_id)
UNION ALL
SELECT 'n_parties_mismatch', count(*)
FROM notice_state n LEFT JOIN (SELECT notice_id, count(*) AS r FROM party_state GROUP BY notice_id) c
  ON n.notice_id = c.notice_id
WHERE n.n_parties <> coalesce(c.r, 0)
"""

EVENT_SIGNALS_SQL = """
WITH e AS (SELECT DISTINCT regexp_replace(orgnr, '\\s', '', 'g') AS o, lower(event_type) AS t
           FROM corp_events WHERE orgnr IS NOT NULL),
     p AS (SELECT * FROM party_state WHERE orgnr IS NOT NULL),
     w AS (SELECT notice_id, orgnr FROM p WHERE role = 'winner')
SELECT orgnr, 'winner_merger' AS signal FROM w WHERE orgnr IN (SELECT o FROM e WHERE t = 'fusjon')
UNION
SELECT orgnr, 'winner_demerger' FROM w WHERE orgnr IN (SELECT o FROM e WHERE t = 'fisjon')
UNION
SELECT orgnr, 'buyer_winner_bankrupt' FROM p
WHERE role = 'buyer'
  AND notice_id IN (SELECT notice_id FROM w WHERE orgnr IN (SELECT o FROM e WHERE t = 'konkursåpning'))
UNION
SELECT orgnr, 'forced_dissolution' FROM p WHERE orgnr IN (SELECT o FROM e WHERE t = 'tvangsoppløsning')
"""

LINK_PROCEDURES_SQL = """
SELECT a.notice_id AS award_id, a.procedure_id, c.notice_id AS competition_id
FROM notice_state a
LEFT JOIN notice_state c
  ON c.root_type = 'ContractNotice' AND c.procedure_id = a.procedure_id AND a.procedure_id <> ''
WHERE a.root_type = 'ContractAwardNotice'
"""

RECOVER_ORGNR_SQL = """
WITH r AS (SELECT trim(regexp_replace(lower(name), '\\s+', ' ', 'g')) AS k, min(orgnr) AS o
           FROM registry GROUP BY 1 HAVING count(*) = 1)
SELECT p.notice_id, p.role, p.name, p.lot_id,
       CASE WHEN p.orgnr IS NULL AND r.o IS NOT NULL THEN r.o ELSE p.orgnr END AS orgnr,
       (p.orgnr IS NULL AND r.o IS NOT NULL) AS recovered
FROM party_state p
LEFT JOIN r ON p.orgnr IS NULL AND trim(regexp_replace(lower(p.name), '\\s+', ' ', 'g')) = r.k
"""
