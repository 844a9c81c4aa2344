"""Change capture, snapshots, the changelog and the state jobs."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tenderlake.functions.hashing import content_hash
from tenderlake.operators import cdc
from tenderlake.schemas import NOTICES_SCHEMA


def _state_row(notice_id, content_hash):
    return (notice_id, "ContractNotice", "cn", "2026-01-01", "2026-01-02", "p", "eforms", content_hash, 10, 1, 1,
            "2026-01-03T00:00:00+00:00", "2026-01-03T00:00:00+00:00")


def _classify_by_hand(copies, stored):
    """Walk each id's copies in arrival order (the brute-force rule)."""
    out = {}
    by_id = {}
    for notice_id, seq, h in sorted(set(copies), key=lambda c: (c[0], c[1])):
        by_id.setdefault(notice_id, []).append((seq, h))
    for notice_id, seqs in by_id.items():
        known = notice_id in stored
        prev = stored.get(notice_id)
        for seq, h in seqs:
            if prev is None and not known:
                kind = "new"
            elif h == prev:
                kind = "unchanged"
            else:
                kind = "modified"
            out[(notice_id, seq)] = (prev, kind)
            prev, known = h, True
    return out


def test_classify_changes_by_hand(spark):
    # Made-up copies: A -> B -> A, a stored unchanged id, a stored modified id,
    # a file listed twice and a hot id with many copies.
    copies = [("n1", 1, "A"), ("n1", 2, "B"), ("n1", 3, "A"), ("n2", 4, "S"), ("n3", 5, "X"), ("n3", 5, "X")]
    copies += [("hot", 100 + i, "H" if i % 3 else "G") for i in range(500)]
    stored = {"n2": "S", "n3": "Y", "gone": "Z"}
    keys = spark.createDataFrame(copies, "notice_id string, arrival_seq long, content_hash string")
    state_notices = spark.createDataFrame([_state_row(k, v) for k, v in stored.items()], NOTICES_SCHEMA)
    got = {
        (r["notice_id"], r["arrival_seq"]): (r["prev_hash"], r["change_type"])
        for r in cdc.classify_changes(keys, state_notices).collect()
    }
    expected = _classify_by_hand(copies, stored)
    assert got == expected
    assert [got[("n1", s)][1] for s in (1, 2, 3)] == ["new", "modified", "modified"]


def test_typed_view_bad_text_is_null(spark):
    from tenderlake.functions.dates import day_of, parse_iso

    df = spark.createDataFrame(
        [("2026-03-23+02:00", "2026-03-23T10:00:00+00:00"), ("Z", "not a time"), ("", None)], "d string, t string"
    )
    rows = df.select(day_of(F.col("d")).alias("d"), parse_iso(F.col("t")).alias("t")).collect()
    assert rows[0]["d"] == dt.date(2026, 3, 23)
    assert rows[0]["t"] is not None
    assert rows[1]["d"] is None and rows[1]["t"] is None
    assert rows[2]["d"] is None and rows[2]["t"] is None
