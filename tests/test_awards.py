"""Awards, named hit parties, alerts and the state audit against plain Python over
whole tables, with the ElementTree resolver for the payloads."""

from __future__ import annotations

import datetime as dt
import json
import os
import statistics
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tenderlake.plans import audit, awards, search

from . import xml_reference as ref
from .test_markets import _records, _value

FOLDERS = pytest.mark.parametrize("folder", ["odd", "tiny"])


def _table(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def _hits(data_dir):
    """The first occurrence of every hit id, by plain JSON."""
    first = {}
    for page in sorted(_table(data_dir, "search_pages"), key=lambda p: (p["fetched_at"], p["fetch_id"])):
        for hit in json.loads(page["body"], strict=False).get("hits") or []:
            if hit["id"] is not None:
                first.setdefault(hit["id"], hit)
    return first


def _roles(data_dir):
    return {notice_id: (root, ref.resolve_roles(root)) for notice_id, root in ref.current_roots(_records(data_dir)).items()}


def _day(text):
    try:
        return dt.date.fromisoformat((text or "")[:10])
    except ValueError:
        return None


def _clean(orgnr):
    return "".join((orgnr or "").split()) or None


@FOLDERS
def test_failure_exposure_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    hits, failed = _hits(data_dir), defaultdict(list)
    for event in _table(data_dir, "corp_events"):
        if event["event_type"].lower() in ("konkursåpning", "tvangsoppløsning"):
            failed[_clean(event["orgnr"])].append(event["announced"])
    groups = defaultdict(lambda: [0, 0, [], []])
    for notice_id, (root, rows) in _roles(data_dir).items():
        published = ref.first_text([root], "IssueDate")
        if notice_id in hits and hits[notice_id].get("publicationDate") != "":
            published = hits[notice_id].get("publicationDate")
        day, tenders = _day(published), defaultdict(list)
        for row in rows:
            if row[0] == "winner":
                tenders[row[5]].append(row)
        for members in tenders.values():
            value = _value(members[0][6])
            exposed = day is not None and any(event >= day for m in members if m[2] for event in failed[m[2]])
            for buyer in {row[2] for row in rows if row[0] == "buyer" and row[2]}:
                group = groups[(buyer, members[0][7])]
                group[0] += 1
                group[1] += exposed
                group[2] += [value] * (value is not None)
                group[3] += [value] * (value is not None and exposed)
    expected = {key: (n, k, sum(a) if a else None, sum(b) if b else None) for key, (n, k, a, b) in groups.items()}
    found = awards.supplier_failure_exposure(spark, data_dir).collect()
    assert {(r.buyer_orgnr, r.currency): tuple(r)[2:] for r in found} == expected and len(found) == len(expected)


@FOLDERS
def test_losing_bid_prices_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    ratios = defaultdict(list)
    for _, rows in _roles(data_dir).values():
        bids = [(r[0], r[2], r[4], r[5], _value(r[6]), r[7]) for r in rows if r[0] in ("winner", "tenderer")]
        bids = {b for b in bids if b[2] is not None and b[5] is not None and b[4] is not None and b[4] > 0}
        for role, orgnr, lot, _, value, currency in bids:
            prices = [b[4] for b in bids if b[0] == "winner" and (b[2], b[5]) == (lot, currency)]
            if role == "tenderer" and orgnr and prices:
                ratios[(orgnr, currency)].append((float(value) / float(min(prices)), value < min(prices)))
    found = {(r.orgnr, r.currency): r for r in awards.losing_bid_prices(spark, data_dir).collect()}
    assert set(found) == set(ratios)
    for key, pairs in ratios.items():
        row = found[key]
        assert (row.losing_bids, row.cheaper_bids) == (len(pairs), sum(cheaper for _, cheaper in pairs))
        assert row.median_ratio == pytest.approx(statistics.median(ratio for ratio, _ in pairs))


def test_exact_medians_of_a_hot_group(spark):
    rows = [("hot", float(i * 7 % 1000)) for i in range(1000)] + [("odd", 3.0), ("odd", 1.0), ("odd", 9.0), ("one", 4.0), (None, 2.0), (None, 4.0)]
    table = spark.createDataFrame(rows, "name string, value double").repartition(6)
    found = {r["name"]: r["median"] for r in awards.exact_medians(table, ["name"], "value").collect()}
    assert found == {"hot": 499.5, "odd": 3.0, "one": 4.0, None: 3.0}


@FOLDERS
def test_repeat_award_share_matches_a_walk(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    hits, history = _hits(data_dir), defaultdict(list)
    for notice_id, (_, rows) in _roles(data_dir).items():
        winners = {r[2] for r in rows if r[0] == "winner" and r[2]}
        issued = hits.get(notice_id, {}).get("issueDate")
        if winners and issued:
            for buyer in {r[2] for r in rows if r[0] == "buyer" and r[2]}:
                for code in {c for c in hits[notice_id].get("cpvCodes") or [] if c is not None}:
                    history[(buyer, code)].append((issued, notice_id, winners))
    expected = {}
    for key, found in history.items():
        found.sort(key=lambda award: award[:2])
        repeats = sum(bool(a[2] & b[2]) for a, b in zip(found, found[1:]))
        expected[key] = (len(found), repeats, repeats / (len(found) - 1) if len(found) > 1 else None)
    rows = awards.repeat_award_share(spark, data_dir).collect()
    assert {(r.buyer_orgnr, r.cpv_code): tuple(r)[2:] for r in rows} == expected and len(rows) == len(expected)


def test_repeat_shares_of_a_busy_buyer(spark):
    """Made-up awards: one buyer with many, where every third winner wins again."""
    day = dt.datetime(2026, 1, 1)
    rows = [("busy", "1", day + dt.timedelta(hours=i // 2), f"n{i:05d}", [str(i // 3), "x" if i == 7 else f"only{i}"]) for i in range(3000)]
    rows += [("calm", "1", day, "a", ["1"]), ("calm", "2", day, "b", ["1"])]
    table = spark.createDataFrame(rows, "buyer_orgnr string, cpv_code string, issued timestamp, notice_id string, winners array<string>")
    found = {(r.buyer_orgnr, r.cpv_code): tuple(r)[2:] for r in awards.repeat_shares(table.repartition(5)).collect()}
    assert found == {("busy", "1"): (3000, 2000, 2000 / 2999), ("calm", "1"): (1, 0, None), ("calm", "2"): (1, 0, None)}


@FOLDERS
def test_hit_parties_match_plain_json(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    parsed, expected = set(ref.current_roots(_records(data_dir))), []
    for notice_id, hit in _hits(data_dir).items():
        named = [("buyer", None, i, None, p) for i, p in enumerate(hit.get("buyer") or [])]
        for k, lot in enumerate(hit.get("lots") or []):
            named += [("winner", k, i, lot["heading"], p) for i, p in enumerate(lot.get("winner") or [])]
        expected += [(notice_id, *row, ref.normalize_orgnr(p["organizationId"]), p["name"], notice_id in parsed) for *row, p in named if p]
    assert Counter(map(tuple, search.hit_parties(spark, data_dir).collect())) == Counter(expected)


def test_audit_of_the_stored_tables(spark, odd):
    found = audit.audit_state(spark, odd)
    assert found.count() == found.select("notice_id", "finding").distinct().count() > 0
    stored = {row["notice_id"] for row in _table(odd, "notice_state")}
    parsed = set(ref.current_roots(_records(odd)))
    kinds = {kind: {r.notice_id for r in found.where(F.col("finding") == kind).collect()} for kind in ("not_stored", "no_payload")}
    assert kinds == {"not_stored": parsed - stored, "no_payload": stored - parsed}
