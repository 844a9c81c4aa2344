"""Shared inputs of the jobs: the tables of one data folder and the derived
frames most jobs start from (shredded copies, current copies, landed hits)."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.shred import current_copies, shred_notices
from ..sources.raw import read_payloads
from ..sources.search import hit_dates, hit_rows, land_search_hits, parse_pages
from ..sources.tables import read_table

# Defaults used when a job is run without explicit parameters.
DEFAULT_RUN_TS = dt.datetime(2026, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_AS_OF = dt.date(2026, 6, 30)
DEFAULT_BACKFILL_START = dt.date(2026, 1, 1)
DEFAULT_BACKFILL_END = dt.date(2026, 6, 30)


class Sources:
    """Lazily built frames over one data folder (nothing runs until an action)."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def raw(self) -> DataFrame:
        return read_payloads(self.spark, self.data_dir)

    @cached_property
    def shredded(self) -> DataFrame:
        return shred_notices(self.raw)

    @cached_property
    def current(self) -> DataFrame:
        return current_copies(self.shredded)

    def current_of(self, *columns: str) -> DataFrame:
        """Current copies carrying only ``columns`` of the shredded document
        (besides ``notice_id`` and ``arrival_seq``).  Choosing the current copy
        shuffles one document per id and map task; narrowing it first keeps
        the shuffle to what the job reads."""
        return current_copies(self.shredded.select("notice_id", "arrival_seq", "well_formed", *columns))

    @cached_property
    def pages(self) -> DataFrame:
        return self.table("search_pages")

    @cached_property
    def parsed_pages(self) -> DataFrame:
        return parse_pages(self.pages)

    @cached_property
    def hits(self) -> DataFrame:
        return hit_rows(self.pages)

    @cached_property
    def landed_hits(self) -> DataFrame:
        return land_search_hits(self.pages)

    @cached_property
    def hit_dates(self) -> DataFrame:
        """The landed hits with their dates only, for jobs that read nothing else of them."""
        return hit_dates(self.pages)

    @cached_property
    def notices(self) -> DataFrame:
        return self.table("notice_state")

    @cached_property
    def parties(self) -> DataFrame:
        return self.table("party_state")

    def watched(self) -> DataFrame:
        """Distinct watched organisation numbers, white space removed."""
        from ..functions.text import remove_whitespace

        return (
            self.table("portfolio")
            .select(remove_whitespace(F.col("orgnr")).alias("orgnr"))
            .where(F.col("orgnr").isNotNull() & (F.col("orgnr") != ""))
            .distinct()
        )
