"""Landed search pages: parsing, first occurrence, filters and window plans,
checked against plain ``json`` parsing of the same bodies."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tenderlake.operators import search as ops
from tenderlake.plans import search
from tenderlake.sources.search import dedup_hits, hit_rows


def _hits_by_hand(data_dir):
    pages = pq.read_table(os.path.join(data_dir, "search_pages.parquet")).to_pylist()
    rows = []
    for p in pages:
        try:
            body = json.loads(p["body"], strict=False)
        except json.JSONDecodeError:
            continue
        for pos, h in enumerate(body.get("hits") or []):
            rows.append((p["fetched_at"], p["fetch_id"], pos, p["page"], h))
    return rows


@pytest.mark.parametrize("folder", ["odd", "small"])
def test_hit_rows_match_json(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = sorted((fid, pos, h.get("id"), h.get("heading")) for _, fid, pos, _, h in _hits_by_hand(data_dir))
    df = hit_rows(spark.read.parquet(os.path.join(data_dir, "search_pages.parquet")))
    got = sorted((r["fetch_id"], r["pos"], r["notice_id"], r["heading"]) for r in df.collect())
    assert got == expected


@pytest.mark.parametrize("folder", ["odd", "small"])
def test_first_occurrence_matches_json(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    first = {}
    for fetched_at, fid, pos, page, h in sorted(_hits_by_hand(data_dir), key=lambda r: (r[0], r[1], r[2])):
        if h.get("id") is not None and h["id"] not in first:
            first[h["id"]] = (fid, page, pos)
    got = dedup_hits(spark.read.parquet(os.path.join(data_dir, "search_pages.parquet")))
    assert {r["notice_id"]: (r["fetch_id"], r["page"], r["pos"]) for r in got.collect()} == first


def _made_up_hits(spark):
    # Made-up hits with odd values: null dates, a raw newline in a heading,
    # an amount in another currency and an empty location list.
    rows = [
        ("2026-000001", "2026-03-01T00:00:00Z", "Rammeavtale\nrådgivning", "ACTIVE", "COMPETITION", 5.0e5, ["NO081"], ["33100000"]),
        ("2026-000002", None, "Vedlikehold", "EXPIRED", "RESULT", 2.0e6, [], ["45000000", "33100000"]),
        ("2026-000003", "2026-03-15T00:00:00Z", None, "ACTIVE", "COMPETITION", None, ["NO082"], None),
        ("2026-000004", "2026-03-31T00:00:00Z", "RÅDGIVNING og rammeavtale", None, "PLANNING", 5.0e7, None, []),
    ]
    schema = "notice_id string, issue_date string, heading string, status string, type string, amount double, location_ids array<string>, cpv_codes array<string>"
    return spark.createDataFrame(rows, schema).withColumn("description", F.lit(None).cast("string"))


def test_filters_on_made_up_hits(spark):
    hits = _made_up_hits(spark)

    def ids(df):
        return sorted(r["notice_id"] for r in df.collect())

    assert ids(ops.filter_issue_date(hits, dt.date(2026, 3, 1), dt.date(2026, 3, 15))) == ["2026-000001", "2026-000003"]
    assert len(ids(ops.filter_issue_date(hits, None, None))) == 4  # no bounds: every hit
    assert ids(ops.filter_text(hits, "rammeavtale rådgivning")) == ["2026-000001", "2026-000004"]
    assert ids(ops.filter_cpv(hits, "33100000")) == ["2026-000001", "2026-000002"]
    assert ids(ops.filter_location(hits, "NO081")) == ["2026-000001"]
    assert ids(ops.filter_value(hits, 1.0e6, 5.0e7)) == ["2026-000002", "2026-000004"]


def test_plan_search_windows_cover_the_range(spark, small):
    plan = search.plan_search_windows(spark, small).orderBy("window_from").collect()
    assert plan, "a plan has at least one window"
    for a, b in zip(plan, plan[1:]):
        assert b["window_from"] == a["window_to"] + dt.timedelta(days=1)
    for w in plan:
        assert w["hits"] <= 1000 or w["unsplittable"]


@pytest.mark.parametrize("cap", [0, 2, 5, 1000])
def test_plan_search_windows_equals_plain_halving(spark, small, cap):
    start, end = dt.date(2026, 3, 3), dt.date(2026, 6, 30)
    days = Counter(row.issue_date[:10] for row in search.land_search_hits(spark, small).where("issue_date is not null").collect())

    def split(first, last):
        hits = sum(days[(first + dt.timedelta(i)).isoformat()] for i in range((last - first).days + 1))
        if hits <= cap or first == last:
            return [(first, last, hits, hits > cap)]
        middle = first + dt.timedelta((last - first).days // 2)
        return split(first, middle) + split(middle + dt.timedelta(1), last)

    chunks = [first for i in range(0, (end - start).days + 1, 14) for first in split(start + dt.timedelta(i), min(start + dt.timedelta(i + 13), end))]
    found = search.plan_search_windows(spark, small, start, end, cap).orderBy("window_from").collect()
    assert [tuple(row) for row in found] == chunks
    assert search.plan_search_windows(spark, small, end, start, cap).count() == 0
