"""What awards say about suppliers: failures after an award, prices of losing bids
and awards that go to the same supplier again.  Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import day_of, parse_iso
from ..operators import cdc, roles
from ..operators.money import SUM_TYPE, decimal_value
from ..operators.ranking import global_rank
from ..session import scratch_path
from .analytics import BANKRUPTCY, FORCED_DISSOLUTION, _clean_orgnr
from .common import Sources
from .state import materialize

BIDDER_COLUMNS = ["notice_id", "role", "orgnr", "tender_id", "lot_id", "tender_value", "currency"]


def _written_parties(s: Sources, name: str, *columns: str) -> DataFrame:
    """Resolved party rows of all current copies, parsed once and written."""
    current = s.current_of("parties", *columns)
    parties = current.select("notice_id", *columns, F.explode("parties").alias("p")).select("notice_id", *columns, "p.*")
    return materialize(parties.select(*BIDDER_COLUMNS, *columns), scratch_path(s.spark, name), "parties")


def _buyers(parties: DataFrame) -> DataFrame:
    """(notice_id, buyer_orgnr): the distinct known buyers of each notice."""
    known = parties.where((F.col("role") == "buyer") & F.col("orgnr").isNotNull())
    return known.select("notice_id", F.col("orgnr").alias("buyer_orgnr")).distinct()


def supplier_failure_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer and currency, the value of awards whose winner later went bankrupt or
    was forcibly dissolved, against the value of all awards.

    An award is a won tender.  It is exposed if one of its winners has such an event on
    or after its date, which only the winner's latest event can tell: events are reduced
    to that one before the join, so that an award stays one row whatever their number.
    An award counts in full for each buyer of its notice; one without a date or a known
    winner is never exposed.
    """
    s = Sources(spark, data_dir)
    parties = _written_parties(s, "failure-exposure", "issue_date")
    failures = (
        s.table("corp_events")
        .where(F.lower("event_type").isin(BANKRUPTCY, FORCED_DISSOLUTION))
        .groupBy(_clean_orgnr().alias("orgnr"))
        .agg(F.max("announced").alias("failed"))
        .where(F.col("orgnr").isNotNull())
    )
    winners = parties.where("role = 'winner'")
    named = winners.where(F.col("orgnr").isNotNull()).join(failures, "orgnr", "left")
    unnamed = winners.where(F.col("orgnr").isNull()).withColumn("failed", F.lit(None).cast("date"))
    awards = named.unionByName(unnamed).groupBy("notice_id", "tender_id").agg(
        F.max("issue_date").alias("issue_date"), F.max("currency").alias("currency"),
        F.max(decimal_value(F.col("tender_value"))).alias("value"), F.max("failed").alias("failed"),
    )
    day = day_of(cdc.publication_date(F.col("issue_date"), F.col("_has_hit"), F.col("_hit_publication")))
    dated = cdc.with_hits(awards, s.landed_hits).withColumn("exposed", F.coalesce(F.col("failed") >= day, F.lit(False)))
    return dated.join(_buyers(parties), "notice_id").groupBy("buyer_orgnr", "currency").agg(
        F.count(F.lit(1)).alias("awards"),
        F.count_if("exposed").alias("exposed_awards"),
        F.sum("value").cast(SUM_TYPE).alias("awarded_value"),
        F.sum(F.when(F.col("exposed"), F.col("value"))).cast(SUM_TYPE).alias("exposed_value"),
    )


def exact_medians(rows: DataFrame, by: list[str], value: str) -> DataFrame:
    """Median of ``value`` per group, the mean of the middle two when their number is even.

    Rows are ranked over the whole table, so a group of any size spreads over tasks; of
    each group only its one or two middle rows are then read.
    """
    ranked = global_rank(rows.select(*by, value), [F.col(c).asc() for c in [*by, value]], name="_rank")
    groups = ranked.groupBy(*by).agg(F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("_n"))
    middle = F.array(*[F.col("_first") + F.floor(n / 2) for n in (F.col("_n") - 1, F.col("_n"))])
    wanted = groups.select(F.explode(middle).alias("_rank"))
    return ranked.join(wanted, "_rank", "left_semi").groupBy(*by).agg(F.avg(value).alias("median"))


def losing_bid_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per supplier and currency, how its losing bids were priced against the winning bid.

    Bids compete within a notice, lot and currency; the price is the lowest winning one.
    Bids without a lot, a currency or a value above 0 are left out, and so are losing
    bids on a lot without a price.  A bid counts once for every member of a consortium.
    """
    s = Sources(spark, data_dir)
    bids = _written_parties(s, "losing-bids").withColumn("value", decimal_value(F.col("tender_value")))
    bids = bids.where(F.col("role").isin("winner", "tenderer") & (F.col("value") > 0) & F.col("lot_id").isNotNull() & F.col("currency").isNotNull())
    lot = ["notice_id", "lot_id", "currency"]
    prices = bids.where("role = 'winner'").groupBy(*lot).agg(F.min("value").alias("price"))
    lost = bids.where("role = 'tenderer'").where(F.col("orgnr").isNotNull()).select(*lot, "tender_id", "orgnr", "value").distinct()
    compared = materialize(
        lost.join(prices, lot).select(
            "orgnr", "currency", (F.col("value") < F.col("price")).alias("cheaper"),
            (F.col("value").cast("double") / F.col("price").cast("double")).alias("ratio"),
        ),
        scratch_path(spark, "losing-bids"), "compared",
    )
    counts = compared.groupBy("orgnr", "currency").agg(F.count(F.lit(1)).alias("losing_bids"), F.count_if("cheaper").alias("cheaper_bids"))
    return counts.join(exact_medians(compared, ["orgnr", "currency"], "ratio"), ["orgnr", "currency"]).withColumnRenamed("median", "median_ratio")


def repeat_shares(awards: DataFrame) -> DataFrame:
    """Per (buyer_orgnr, cpv_code), the awards of which a winner also won the one before.

    ``awards`` has these two, ``issued``, ``notice_id`` and the array ``winners``.  All
    awards are ranked together and each is joined to the rank before its own, so that a
    busy buyer's awards spread over tasks.
    """
    order = ["buyer_orgnr", "cpv_code", "issued", "notice_id"]
    ranked = global_rank(awards, [F.col(c).asc() for c in order], name="_rank")
    before = ranked.select(
        (F.col("_rank") + 1).alias("_rank"), F.col("buyer_orgnr").alias("_buyer"), F.col("cpv_code").alias("_code"), F.col("winners").alias("_before")
    )
    again = (F.col("_buyer") == F.col("buyer_orgnr")) & (F.col("_code") == F.col("cpv_code")) & F.arrays_overlap("winners", "_before")
    shares = ranked.join(before, "_rank", "left").groupBy("buyer_orgnr", "cpv_code").agg(
        F.count(F.lit(1)).alias("awards"), F.count_if(again).alias("repeats")
    )
    return shares.withColumn("repeat_share", F.when(F.col("awards") > 1, F.col("repeats") / (F.col("awards") - 1)))


def repeat_award_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer and product code, the share of awards going to a supplier that also won
    the buyer's previous award with that code.

    An award is a notice with a known winner and a search hit, which has the product
    codes and the issue date; it counts for every buyer and code.
    """
    s = Sources(spark, data_dir)
    known = F.filter("parties", lambda p: p["orgnr"].isNotNull())

    def numbers(role: str):
        return F.array_distinct(F.transform(F.filter(known, lambda p: p["role"] == role), lambda p: p["orgnr"]))

    per_notice = s.current_of("parties").select("notice_id", numbers("buyer").alias("buyers"), numbers("winner").alias("winners"))
    per_notice = per_notice.where((F.size("buyers") > 0) & (F.size("winners") > 0))
    # Text without an offset is UTC whatever the session's time zone.
    text = F.col("issue_date")
    issued = F.coalesce(parse_iso(F.concat(text, F.lit("Z"))), parse_iso(text), F.try_to_timestamp(F.concat(text, F.lit("T00:00:00Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))
    hits = s.landed_hits.select("notice_id", issued.alias("issued"), F.array_distinct("cpv_codes").alias("codes")).where(F.col("issued").isNotNull())
    awards = (
        per_notice.join(hits, "notice_id")
        .select("notice_id", "issued", "winners", "codes", F.explode("buyers").alias("buyer_orgnr"))
        .select("notice_id", "issued", "winners", "buyer_orgnr", F.explode("codes").alias("cpv_code"))
        .where(F.col("cpv_code").isNotNull())
    )
    return repeat_shares(awards)
