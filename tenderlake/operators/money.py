"""Bid values per organisation and currency.

Amounts are stored as text and read as DECIMAL(24,4) (unreadable text is
null).  They are never added across currencies.  Consortium members each
carry the whole value of their tender, so sums are per organisation and not
additive across organisations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALUE_TYPE = "decimal(24,4)"
SUM_TYPE = "decimal(38,4)"


def decimal_value(col: Column) -> Column:
    """Text read as DECIMAL(24,4); null when null, empty or unreadable."""
    return col.try_cast(VALUE_TYPE)


def _bidder_rows(parties: DataFrame) -> DataFrame:
    return parties.where(F.col("orgnr").isNotNull() & F.col("role").isin("winner", "tenderer")).withColumn(
        "_value", decimal_value(F.col("tender_value"))
    )


def _sum_if(cond: Column) -> Column:
    return F.sum(F.when(cond, F.col("_value"))).cast(SUM_TYPE)


def bid_values(parties: DataFrame) -> DataFrame:
    """Value won and value bid but lost per (orgnr, currency), with zero bids."""
    rows = _bidder_rows(parties)
    return rows.groupBy("orgnr", "currency").agg(
        _sum_if(F.col("role") == "winner").alias("won_value"),
        _sum_if(F.col("role") == "tenderer").alias("lost_value"),
        F.count_if(F.col("_value") == 0).alias("zero_bids"),
    )


def supplier_values(party_detail: DataFrame) -> DataFrame:
    """As :func:`bid_values`, plus the value won in consortia (tenders with two
    or more member rows), from resolved party rows that keep the tender id."""
    rows = _bidder_rows(party_detail)
    members = F.count(F.lit(1)).over(Window.partitionBy("notice_id", "tender_id"))
    rows = rows.withColumn("_members", members)
    return rows.groupBy("orgnr", "currency").agg(
        _sum_if(F.col("role") == "winner").alias("won_value"),
        _sum_if(F.col("role") == "tenderer").alias("lost_value"),
        _sum_if((F.col("role") == "winner") & (F.col("_members") >= 2)).alias("shared_won_value"),
        F.count_if(F.col("_value") == 0).alias("zero_bids"),
    )
