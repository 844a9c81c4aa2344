"""Market indicator jobs against brute-force Python over whole tables: the
ElementTree resolver for the payloads, plain walks for versions."""

from __future__ import annotations

import decimal
import hashlib
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tenderlake.plans import markets
from tenderlake.sources.search import land_search_hits

from . import xml_reference as ref
from .compare import bag, spark_rows


def _records(data_dir):
    t = pq.read_table(os.path.join(data_dir, "notice_xml.parquet"), columns=["notice_id", "arrival_seq", "content"])
    return list(zip(*(t.column(c).to_pylist() for c in ["notice_id", "arrival_seq", "content"])))


def _first_buyer_orgnr(rows):
    return rows[0][2] if rows and rows[0][0] == "buyer" else None


def _codes(spark, data_dir):
    pages = spark.read.parquet(os.path.join(data_dir, "search_pages.parquet"))
    return {r["notice_id"]: r["cpv_codes"] for r in land_search_hits(pages).select("notice_id", "cpv_codes").collect()}


def _value(text):
    if text is None:
        return None
    try:
        d = decimal.Decimal(text.strip())
    except decimal.InvalidOperation:
        return None
    return d if d.is_finite() else None


@pytest.mark.parametrize("folder", ["odd", "tiny"])
def test_lot_competition_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    codes = _codes(spark, data_dir)
    groups = defaultdict(list)
    for notice_id, root in ref.current_roots(_records(data_dir)).items():
        rows = ref.resolve_roles(root)
        per_lot = defaultdict(set)
        for role, _, _, _, lot, tender, *_ in rows:
            if role in ("winner", "tenderer") and lot is not None and lot.strip() != "" and tender is not None:
                per_lot[lot].add(tender)
        cpvs = sorted(set(codes.get(notice_id) or [])) or [None]
        for tenders in per_lot.values():
            for cpv in cpvs:
                groups[(_first_buyer_orgnr(rows), cpv)].append(len(tenders))
    expected = [
        (b, c, len(n), sum(n), sum(1 for x in n if x == 1), sum(1 for x in n if x == 1) / len(n), sum(n) / len(n))
        for (b, c), n in groups.items()
    ]
    df = markets.lot_competition(spark, data_dir)
    assert df.columns == [
        "buyer_orgnr", "cpv_code", "lots", "tenders", "single_bidder_lots", "single_bidder_share", "avg_tenders_per_lot",
    ]
    assert bag(spark_rows(df)) == bag(expected)


@pytest.mark.parametrize("folder", ["odd", "tiny"])
def test_buyer_concentration_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    tenders = defaultdict(dict)
    suppliers = defaultdict(lambda: defaultdict(set))
    for notice_id, root in ref.current_roots(_records(data_dir)).items():
        rows = ref.resolve_roles(root)
        buyer = _first_buyer_orgnr(rows)
        if buyer is None:
            continue
        for role, _, orgnr, _, _, tender, value, currency, *_ in rows:
            v = _value(value)
            if role != "winner" or orgnr is None or tender is None or currency is None or v is None:
                continue
            key = (buyer, currency)
            tenders[key][(notice_id, tender)] = v
            suppliers[key][orgnr].add((notice_id, tender, v))
    expected = []
    for key, ts in tenders.items():
        total = sum(ts.values())
        values = {org: sum(v for _, _, v in items) for org, items in suppliers[key].items()}
        top = min(values, key=lambda org: (-values[org], org))
        share = float(values[top] / total) if total != 0 else None
        expected.append((*key, len(ts), total, len(values), top, values[top], share))
    df = markets.buyer_concentration(spark, data_dir)
    assert bag(spark_rows(df)) == bag(expected)


def _lot_ids(root):
    ext = ref.path([root], "UBLExtensions", "UBLExtension", "ExtensionContent", "EformsExtension")
    results = ref.path(ext, "NoticeResult")
    lrs = []
    for lr in ref.children(results, "LotResult"):
        lr_id = ref.first_text([lr], "ID")
        if lr_id:
            lrs.append({"lr_id": lr_id, "lot": ref.first_text([lr], "TenderLot", "ID")})
    return {r["lot"] for r in ref.keep_last_at_first(lrs, "lr_id") if r["lot"] is not None}


@pytest.mark.parametrize("folder", ["odd", "tiny"])
def test_change_history_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    copies = {}
    for notice_id, seq, content in _records(data_dir):
        copies[(notice_id, seq)] = content
    by_id = defaultdict(list)
    for (notice_id, seq), content in sorted(copies.items()):
        by_id[notice_id].append((seq, content))
    expected = []
    for notice_id, versions in by_id.items():
        prev = None
        for version, (seq, content) in enumerate(versions, start=1):
            root = ref.parse(content)
            h = hashlib.sha256(content).hexdigest()[:16]
            counts = (
                (len(ref.resolve_roles(root)), len(_lot_ids(root)), len(ref.organizations(root)))
                if root is not None else (None, None, None)
            )
            deltas = [
                None if prev is None or c is None or p is None else c - p
                for c, p in zip(counts, prev[2] if prev else (None, None, None))
            ]
            expected.append((
                notice_id, seq, version, prev[0] if prev else None, root is not None, h,
                (h != prev[1]) if prev else None,
                counts[0], deltas[0], counts[1], deltas[1], counts[2], deltas[2],
            ))
            prev = (seq, h, counts)
    df = markets.change_history(spark, data_dir)
    assert bag(spark_rows(df)) == bag(expected)


@pytest.mark.parametrize("folder", ["odd", "small"])
def test_award_value_vs_estimate_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pages = spark.read.parquet(os.path.join(data_dir, "search_pages.parquet"))
    hits = {
        r["notice_id"]: r
        for r in land_search_hits(pages).select("notice_id", "amount", "currency", "publication_date").collect()
    }
    awards, competitions = [], defaultdict(list)
    for notice_id, root in ref.current_roots(_records(data_dir)).items():
        procedure = ref.first_text([root], "ContractFolderID")
        if procedure in (None, ""):
            continue
        kind = ref.local(root.tag)
        if kind == "ContractNotice":
            hit = hits.get(notice_id)
            if hit is not None and hit["amount"] is not None:
                competitions[procedure].append(((hit["publication_date"] or "9999", notice_id), hit))
        elif kind == "ContractAwardNotice":
            rows = ref.resolve_roles(root)
            valued = {
                (tender, currency, _value(value))
                for role, _, _, _, _, tender, value, currency, *_ in rows
                if role == "winner" and tender is not None and currency is not None and _value(value) is not None
            }
            per_currency = defaultdict(list)
            for _, currency, v in valued:
                per_currency[currency].append(v)
            for currency, values in per_currency.items():
                awards.append((notice_id, procedure, _first_buyer_orgnr(rows), currency, len(values), sum(values)))
    expected = []
    for notice_id, procedure, buyer, currency, n, total in awards:
        est = min(competitions[procedure], key=lambda x: x[0])[1] if competitions.get(procedure) else None
        if est is None:
            expected.append((notice_id, procedure, buyer, currency, n, total, None, None, None, None))
            continue
        ratio = float(total) / est["amount"] if currency == est["currency"] and est["amount"] > 0 else None
        expected.append((notice_id, procedure, buyer, currency, n, total, est["notice_id"], est["amount"], est["currency"], ratio))
    df = markets.award_value_vs_estimate(spark, data_dir)
    assert bag(spark_rows(df)) == bag(expected)
    assert any(r[-1] is not None for r in expected) or folder == "odd"
