"""Market and competition indicators: how long procedures take, how much
competition each lot draws, how concentrated a buyer's spending is, and how
notices change between landed versions.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  Amounts are
never added across currencies, and every count is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import day_of
from ..operators import cdc
from ..operators.money import decimal_value
from ..operators.ranking import global_rank
from ..operators.roles import primary_buyer_columns
from ..operators.shred import current_copies
from ..session import scratch_path
from .common import Sources
from .state import materialize

AWARD = "ContractAwardNotice"
COMPETITION = "ContractNotice"


def _has_text(c: Column) -> Column:
    return c.isNotNull() & (F.trim(c) != "")


def award_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from a procedure's first competition notice to each of its award
    notices, per buyer of the award and year of the award's publication.

    Awards and competition notices are linked by procedure id (null or blank
    ids link nothing).  An award with no competition notice counts in
    ``awards`` but not in ``linked_awards`` or the day statistics; one with no
    buyer row counts under a null buyer.
    """
    s = Sources(spark, data_dir)
    n = s.notices.select("notice_id", "root_type", "procedure_id", day_of(F.col("publication_date")).alias("day"))
    # One row per procedure: its earliest competition notice (combines map-side).
    calls = (
        n.where((F.col("root_type") == COMPETITION) & _has_text(F.col("procedure_id")))
        .groupBy("procedure_id")
        .agg(F.min("day").alias("call_day"), F.lit(True).alias("_linked"))
    )
    # Awards without a procedure id skip the join (null keys would all hash
    # to one task) and come back unlinked.
    all_awards = n.where(F.col("root_type") == AWARD).select("notice_id", "procedure_id", F.col("day").alias("award_day"))
    linkable = _has_text(F.col("procedure_id"))
    awards = (
        all_awards.where(linkable)
        .join(calls, "procedure_id", "left")
        .unionByName(
            all_awards.where(~F.coalesce(linkable, F.lit(False))).select(
                "procedure_id", "notice_id", "award_day",
                F.lit(None).cast("date").alias("call_day"), F.lit(None).cast("boolean").alias("_linked"),
            )
        )
    )
    buyers = (
        s.parties.where((F.col("role") == "buyer") & F.col("orgnr").isNotNull())
        .select("notice_id", F.col("orgnr").alias("buyer_orgnr"))
        .distinct()
    )
    days = F.datediff("award_day", "call_day")
    return (
        awards.join(buyers, "notice_id", "left")
        .groupBy("buyer_orgnr", F.year("award_day").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("awards"),
            F.count_if(F.coalesce(F.col("_linked"), F.lit(False))).alias("linked_awards"),
            F.min(days).alias("min_days"),
            F.avg(days).alias("avg_days"),
            F.max(days).alias("max_days"),
        )
    )


AWARD_LATENCY_SQL = """
WITH n AS (
  SELECT notice_id, root_type, procedure_id,
         CASE WHEN length(substr(publication_date, 1, 10)) = 10
              THEN try_strptime(substr(publication_date, 1, 10), '%Y-%m-%d')::DATE END AS day
  FROM notice_state
), calls AS (
  SELECT procedure_id, min(day) AS call_day
  FROM n WHERE root_type = 'ContractNotice' AND procedure_id IS NOT NULL AND trim(procedure_id) <> ''
  GROUP BY procedure_id
), awards AS (
  SELECT n.notice_id, n.day AS award_day, c.call_day, c.procedure_id IS NOT NULL AS linked
  FROM n LEFT JOIN calls c ON n.procedure_id = c.procedure_id
  WHERE n.root_type = 'ContractAwardNotice'
), buyers AS (
  SELECT DISTINCT notice_id, orgnr AS buyer_orgnr FROM party_state WHERE role = 'buyer' AND orgnr IS NOT NULL
)
SELECT b.buyer_orgnr, year(a.award_day) AS year, count(*) AS awards,
       count(*) FILTER (WHERE a.linked) AS linked_awards,
       min(a.award_day - a.call_day) AS min_days,
       avg(a.award_day - a.call_day) AS avg_days,
       max(a.award_day - a.call_day) AS max_days
FROM awards a LEFT JOIN buyers b ON a.notice_id = b.notice_id
GROUP BY 1, 2
"""


def _bid_pairs() -> Column:
    """Distinct (lot_id, tender_id) of a copy's winner and tenderer rows with a
    lot: a tender counts once however many members it has."""
    return F.array_distinct(
        F.transform(
            F.filter(
                "parties",
                lambda p: p["role"].isin("winner", "tenderer") & _has_text(p["lot_id"]) & p["tender_id"].isNotNull(),
            ),
            lambda p: F.struct(p["lot_id"].alias("lot_id"), p["tender_id"].alias("tender_id")),
        )
    )


def _bids_per_lot(current: DataFrame) -> DataFrame:
    """(notice_id, buyer_orgnr, lot_id, tenders) for every lot that drew a bid,
    from current copies carrying ``buyer_orgnr`` and their bid pairs ``_bids``.
    All bids of a notice sit in its row, so the per-lot counts are taken there
    too (bounded by the document, no shuffle)."""
    per_lot = F.transform(
        F.array_distinct(F.transform("_bids", lambda b: b["lot_id"])),
        lambda lot: F.struct(
            lot.alias("lot_id"), F.size(F.filter("_bids", lambda b: b["lot_id"] == lot)).cast("long").alias("tenders")
        ),
    )
    return current.select("notice_id", "buyer_orgnr", F.explode(per_lot).alias("l")).select(
        "notice_id", "buyer_orgnr", "l.lot_id", "l.tenders"
    )


def lot_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenders per lot and the share of single-bidder lots, per buyer and
    product code.

    A lot is a lot id with at least one tender (winner or tenderer rows of the
    notice's current copy); the buyer is the notice's first buyer; the product
    codes are those of the notice's search hit, so a notice with several codes
    counts under each, and one without a hit or codes under a null code.
    """
    s = Sources(spark, data_dir)
    # Each copy is reduced to its first buyer and bid pairs before the current
    # copy is chosen, so only those travel through that shuffle.
    per_copy = s.shredded.select(
        "notice_id", "arrival_seq", "well_formed", primary_buyer_columns()[0], _bid_pairs().alias("_bids")
    )
    current = current_copies(per_copy, extra=["buyer_orgnr", "_bids"])
    codes = s.landed_hits.select("notice_id", F.array_distinct("cpv_codes").alias("_codes"))
    lots = _bids_per_lot(current).join(codes, "notice_id", "left")
    return (
        lots.select("buyer_orgnr", F.explode_outer("_codes").alias("cpv_code"), "tenders")
        .groupBy("buyer_orgnr", "cpv_code")
        .agg(
            F.count(F.lit(1)).alias("lots"),
            F.sum("tenders").alias("tenders"),
            F.count_if(F.col("tenders") == 1).alias("single_bidder_lots"),
        )
        .withColumn("single_bidder_share", F.col("single_bidder_lots") / F.col("lots"))
        .withColumn("avg_tenders_per_lot", F.col("tenders") / F.col("lots"))
    )


def buyer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer and currency: value awarded, distinct suppliers, and the
    largest supplier with its share of the value.

    The buyer is the notice's first buyer (notices whose first buyer has no
    orgnr are left out).  A winning tender's value counts once toward the
    buyer's total and in full toward each of its members, as consortium
    members carry the full value; so a share never exceeds 1, but shares of a
    buyer's suppliers may add to more than 1.  Ties for the largest supplier go
    to the smallest orgnr.

    Within each notice's row the winner rows are made distinct per (tender,
    supplier) and the first member of each tender is marked, so the tender's
    value is counted once; two chained aggregates (per supplier, then per
    buyer) follow, both combining map-side.
    """
    s = Sources(spark, data_dir)
    winners = F.array_distinct(
        F.transform(
            F.filter(
                "parties",
                lambda p: (p["role"] == "winner") & p["orgnr"].isNotNull() & p["tender_id"].isNotNull()
                & p["currency"].isNotNull() & decimal_value(p["tender_value"]).isNotNull(),
            ),
            lambda p: F.struct(
                p["tender_id"].alias("tender_id"), p["orgnr"].alias("orgnr"),
                p["currency"].alias("currency"), decimal_value(p["tender_value"]).alias("value"),
            ),
        )
    )
    # Each copy is reduced to its first buyer and winner entries before the
    # current copy is chosen, so only those travel through that shuffle.
    per_copy = s.shredded.select(
        "notice_id", "arrival_seq", "well_formed", primary_buyer_columns()[0], winners.alias("_w")
    )
    rows = (
        current_copies(per_copy, extra=["buyer_orgnr", "_w"])
        .where(F.col("buyer_orgnr").isNotNull())
        .select(
            "buyer_orgnr",
            F.posexplode("_w").alias("_i", "w"),
            F.transform("_w", lambda w: w["tender_id"]).alias("_tids"),
        )
        .select(
            "buyer_orgnr", "w.currency", F.col("w.orgnr").alias("supplier_orgnr"), "w.value",
            (F.array_position("_tids", F.col("w.tender_id")) == F.col("_i") + 1).alias("_first"),
        )
    )
    keys = ["buyer_orgnr", "currency"]
    per_supplier = rows.groupBy(*keys, "supplier_orgnr").agg(
        F.sum("value").alias("supplier_value"),
        F.sum(F.when(F.col("_first"), F.col("value"))).alias("_value_part"),
        F.count_if(F.col("_first")).alias("_tenders_part"),
    )
    per_buyer = per_supplier.groupBy(*keys).agg(
        F.sum("_tenders_part").alias("winning_tenders"),
        F.sum("_value_part").alias("total_value"),
        F.count(F.lit(1)).alias("n_suppliers"),
        F.min(F.struct((-F.col("supplier_value")).alias("neg"), F.col("supplier_orgnr").alias("orgnr"))).alias("_top"),
    )
    return per_buyer.select(
        *keys,
        "winning_tenders",
        "total_value",
        "n_suppliers",
        F.col("_top.orgnr").alias("top_supplier_orgnr"),
        (-F.col("_top.neg")).alias("top_supplier_value"),
        # Null when every winning tender of the buyer is worth zero.
        F.try_divide(-F.col("_top.neg"), F.col("total_value")).cast("double").alias("top_supplier_share"),
    )


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct landed copy of a notice, in arrival order, with
    what changed against the copy before it: the content hash, and the counts
    of parties, lots and pooled organisations.

    ``version`` numbers an id's copies from 1.  The copy before is found by a
    global rank over (notice_id, arrival_seq) and an equi-join on the rank, so a
    notice with very many copies is spread over many tasks.  A malformed copy
    has null counts; deltas are null where either side is null.
    """
    s = Sources(spark, data_dir)
    lot_ids = F.array_distinct(F.filter(F.transform("lrs", lambda r: r["lot_id"]), lambda x: x.isNotNull()))
    wf = F.col("well_formed")
    copies = cdc.distinct_copies(s.shredded).select(
        "notice_id", "arrival_seq", "content_hash", "well_formed",
        F.when(wf, F.size("parties")).cast("int").alias("n_parties"),
        F.when(wf, F.size(lot_ids)).cast("int").alias("n_lots"),
        F.when(wf, F.size("orgs")).cast("int").alias("n_organizations"),
    )
    # Parse once: the ranking reads the copies several times.
    copies = materialize(copies, scratch_path(spark, "change_history"), "copies")
    ranked = global_rank(copies, [F.col("notice_id").asc(), F.col("arrival_seq").asc()], name="_g")
    counts = ["n_parties", "n_lots", "n_organizations"]
    before = ranked.select(
        (F.col("_g") + 1).alias("_g"),
        F.col("notice_id").alias("_prev_id"),
        F.col("arrival_seq").alias("_prev_seq"),
        F.col("content_hash").alias("_prev_hash"),
        *[F.col(c).alias(f"_prev_{c}") for c in counts],
    )
    firsts = ranked.groupBy("notice_id").agg(F.min("_g").alias("_first_g"))
    linked = ranked.join(before, "_g", "left").join(firsts, "notice_id")
    same = F.coalesce(F.col("_prev_id") == F.col("notice_id"), F.lit(False))
    return linked.select(
        "notice_id",
        "arrival_seq",
        (F.col("_g") - F.col("_first_g") + 1).cast("int").alias("version"),
        F.when(same, F.col("_prev_seq")).alias("prev_arrival_seq"),
        "well_formed",
        "content_hash",
        F.when(same, F.col("content_hash") != F.col("_prev_hash")).alias("hash_changed"),
        *[
            x
            for c in counts
            for x in (F.col(c), F.when(same, F.col(c) - F.col(f"_prev_{c}")).alias(c.replace("n_", "") + "_delta"))
        ],
    )


def supplier_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer and year: the suppliers winning from that buyer, and how many
    of them win from it for the first time.

    A win is a (buyer, supplier, notice) triple from stored parties, the buyer
    being any buyer of the notice with an orgnr; its year is that of the
    notice's publication date, and wins without a readable date are left out.
    A supplier is new in the year of its first win from that buyer.
    """
    s = Sources(spark, data_dir)
    p = s.parties.where(F.col("orgnr").isNotNull())
    buyers = p.where(F.col("role") == "buyer").select("notice_id", F.col("orgnr").alias("buyer_orgnr")).distinct()
    winners = p.where(F.col("role") == "winner").select("notice_id", F.col("orgnr").alias("supplier_orgnr")).distinct()
    days = s.notices.select("notice_id", day_of(F.col("publication_date")).alias("day")).where(F.col("day").isNotNull())
    # Both sides of the buyer-winner join are keyed by notice: the pairs are
    # those of one notice, bounded by its document.
    wins = buyers.join(winners, "notice_id").join(days, "notice_id")
    yearly = wins.select("buyer_orgnr", "supplier_orgnr", F.year("day").alias("year")).distinct()
    first = yearly.groupBy("buyer_orgnr", "supplier_orgnr").agg(F.min("year").alias("_first_year"))
    return (
        yearly.join(first, ["buyer_orgnr", "supplier_orgnr"])
        .groupBy("buyer_orgnr", "year")
        .agg(
            F.count(F.lit(1)).alias("suppliers"),
            F.count_if(F.col("year") == F.col("_first_year")).alias("new_suppliers"),
        )
        .withColumn("new_supplier_share", F.col("new_suppliers") / F.col("suppliers"))
    )


SUPPLIER_ENTRY_SQL = """
WITH p AS (SELECT * FROM party_state WHERE orgnr IS NOT NULL),
days AS (
  SELECT notice_id,
         CASE WHEN length(substr(publication_date, 1, 10)) = 10
              THEN try_strptime(substr(publication_date, 1, 10), '%Y-%m-%d')::DATE END AS day
  FROM notice_state
), yearly AS (
  SELECT DISTINCT b.orgnr AS buyer_orgnr, w.orgnr AS supplier_orgnr, year(d.day) AS year
  FROM p b JOIN p w ON b.notice_id = w.notice_id AND b.role = 'buyer' AND w.role = 'winner'
  JOIN days d ON d.notice_id = b.notice_id
  WHERE d.day IS NOT NULL
), firsts AS (
  SELECT buyer_orgnr, supplier_orgnr, min(year) AS first_year FROM yearly GROUP BY 1, 2
)
SELECT y.buyer_orgnr, y.year, count(*) AS suppliers,
       count(*) FILTER (WHERE y.year = f.first_year) AS new_suppliers,
       (count(*) FILTER (WHERE y.year = f.first_year))::DOUBLE / count(*) AS new_supplier_share
FROM yearly y JOIN firsts f USING (buyer_orgnr, supplier_orgnr)
GROUP BY 1, 2
"""


def award_value_vs_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each award notice's awarded value against the estimate published for
    its procedure.

    The awarded value is, per currency, the sum of the award's distinct
    winning tenders (a consortium's tender counts once).  The estimate is the
    amount of the search hit of the procedure's competition notice, the one
    published first (ties and missing dates: smallest notice id; hits without
    an amount are passed over).  ``award_to_estimate`` is the ratio when both
    are in the same currency and the estimate is above zero.  Award notices
    come from the current copies; one with no valued winning tender gives no
    row, one whose procedure has no estimate gets null estimate columns.
    """
    s = Sources(spark, data_dir)
    winners = F.filter(
        "parties",
        lambda p: (p["role"] == "winner") & p["tender_id"].isNotNull() & p["currency"].isNotNull()
        & decimal_value(p["tender_value"]).isNotNull(),
    )
    tenders = F.array_distinct(
        F.transform(
            winners,
            lambda p: F.struct(
                p["tender_id"].alias("tender_id"), p["currency"].alias("currency"),
                decimal_value(p["tender_value"]).alias("value"),
            ),
        )
    )
    # Each copy is reduced to its type, procedure, first buyer and valued
    # winning tenders before the current copy is chosen (only those travel
    # through that shuffle).  One narrow row per current copy is written once:
    # both the awards and the competition notices are read from it, so the
    # XML is parsed once.
    per_copy = s.shredded.select(
        "notice_id", "arrival_seq", "well_formed", "root_type", "procedure_id",
        primary_buyer_columns()[0], tenders.alias("tenders"),
    )
    per_notice = materialize(
        current_copies(per_copy, extra=["buyer_orgnr", "tenders"])
        .where(_has_text(F.col("procedure_id")))
        .select("notice_id", "root_type", "procedure_id", "buyer_orgnr", "tenders"),
        scratch_path(spark, "award_value_vs_estimate"),
        "notices",
    )
    awarded = (
        per_notice.where(F.col("root_type") == AWARD)
        .select("notice_id", "procedure_id", "buyer_orgnr", F.explode("tenders").alias("t"))
        .groupBy("notice_id", "procedure_id", "buyer_orgnr", F.col("t.currency").alias("currency"))
        .agg(F.count(F.lit(1)).alias("winning_tenders"), F.sum("t.value").alias("awarded_value"))
    )
    hits = s.landed_hits.where(F.col("amount").isNotNull()).select(
        "notice_id", "amount", F.col("currency").alias("_hit_currency"), "publication_date"
    )
    estimates = (
        per_notice.where(F.col("root_type") == COMPETITION)
        .select("notice_id", "procedure_id")
        .join(hits, "notice_id")
        .groupBy("procedure_id")
        .agg(
            F.min_by(
                F.struct(
                    F.col("notice_id").alias("estimate_notice_id"),
                    F.col("amount").alias("estimated_value"),
                    F.col("_hit_currency").alias("estimate_currency"),
                ),
                F.struct(F.coalesce(F.col("publication_date"), F.lit("9999")), F.col("notice_id")),
            ).alias("_e")
        )
    )
    same = (F.col("currency") == F.col("_e.estimate_currency")) & (F.col("_e.estimated_value") > 0)
    return awarded.join(estimates, "procedure_id", "left").select(
        F.col("notice_id").alias("award_id"),
        "procedure_id",
        "buyer_orgnr",
        "currency",
        "winning_tenders",
        "awarded_value",
        F.col("_e.estimate_notice_id").alias("estimate_notice_id"),
        F.col("_e.estimated_value").alias("estimated_value"),
        F.col("_e.estimate_currency").alias("estimate_currency"),
        F.when(same, F.col("awarded_value").cast("double") / F.col("_e.estimated_value")).alias("award_to_estimate"),
    )


def result_transparency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer and year, the share of competitions with a published result, and of
    those the share whose result names losing bidders.

    A competition is a procedure; several notices of it count once, in the year of its
    first competition notice.  It counts for each of its known buyers.
    """
    s = Sources(spark, data_dir)
    n = s.notices.where(F.col("procedure_id") != "")
    calls = n.where(F.col("root_type") == COMPETITION).select("notice_id", "procedure_id", day_of(F.col("publication_date")).alias("day"))
    years = calls.groupBy("procedure_id").agg(F.year(F.min("day")).alias("year"))
    known = s.parties.where((F.col("role") == "buyer") & F.col("orgnr").isNotNull()).select("notice_id", F.col("orgnr").alias("buyer_orgnr"))
    buyers = calls.join(known, "notice_id").select("procedure_id", "buyer_orgnr").distinct()
    losers = s.parties.where(F.col("role") == "tenderer").select("notice_id").distinct().withColumn("_loser", F.lit(True))
    results = (
        n.where(F.col("root_type") == AWARD).join(losers, "notice_id", "left")
        .groupBy("procedure_id").agg(F.count("_loser").alias("_losers"))
    )
    counted = buyers.join(years, "procedure_id").join(results, "procedure_id", "left").groupBy("buyer_orgnr", "year").agg(
        F.count(F.lit(1)).alias("competitions"), F.count("_losers").alias("with_result"), F.count_if(F.col("_losers") > 0).alias("with_losers")
    )
    share = F.when(F.col("with_result") > 0, F.col("with_losers") / F.col("with_result"))
    return counted.withColumn("result_share", F.col("with_result") / F.col("competitions")).withColumn("losers_share", share)


RESULT_TRANSPARENCY_SQL = """
WITH calls AS (
    SELECT notice_id, procedure_id,
           CASE WHEN length(publication_date[:10]) = 10 THEN try_cast(publication_date[:10] AS DATE) END AS day
    FROM notice_state WHERE root_type = 'ContractNotice' AND procedure_id <> ''
), competitions AS (
    SELECT procedure_id, year(min(day)) AS year,
           procedure_id IN (SELECT procedure_id FROM notice_state WHERE root_type = 'ContractAwardNotice' AND procedure_id IS NOT NULL) AS result,
           procedure_id IN (SELECT a.procedure_id FROM notice_state a JOIN party_state p USING (notice_id)
                            WHERE a.root_type = 'ContractAwardNotice' AND p.role = 'tenderer' AND a.procedure_id IS NOT NULL) AS losers
    FROM calls GROUP BY procedure_id
), buyers AS (
    SELECT DISTINCT c.procedure_id, p.orgnr FROM calls c JOIN party_state p USING (notice_id)
    WHERE p.role = 'buyer' AND p.orgnr IS NOT NULL
)
SELECT orgnr AS buyer_orgnr, year, count(*) AS competitions, count(*) FILTER (result) AS with_result,
       count(*) FILTER (losers) AS with_losers, count(*) FILTER (result) / count(*) AS result_share,
       CASE WHEN count(*) FILTER (result) > 0 THEN count(*) FILTER (losers) / count(*) FILTER (result) END AS losers_share
FROM buyers JOIN competitions USING (procedure_id) GROUP BY orgnr, year
"""
