"""A slow, obviously-correct resolver of party roles written with the standard
library's ElementTree, one document at a time.  The tests compare the Spark
shredder with it over whole tables.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

_VAT_FORM = re.compile(r"(?:[Nn][Oo])?([0-9]{9})(?:[Mm][Vv][Aa])?")
_LABEL_FORM = re.compile(r"[Oo]rg\.?nr\.?([0-9]{9})")
# A document type declaration in the prolog makes a copy malformed.
_DOCTYPE = re.compile(r"\ufeff?(?:\s|<\?.*?\?>|<!--.*?-->)*<!DOCTYPE", re.S)
# Zero-width space, non-joiner, joiner and the byte-order mark.
_ZERO_WIDTH = "\u200b\u200c\u200d\ufeff"


def local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1].split(":")[-1]


def children(elems, name):
    return [c for e in elems for c in e if local(c.tag) == name]


def path(elems, *names):
    for name in names:
        elems = children(elems, name)
    return elems


def text_of(elem):
    if elem is None:
        return None
    raw = "".join(elem.itertext())
    if raw == "":
        return None
    return raw.strip()


def first_text(elems, *names):
    found = path(elems, *names)
    return text_of(found[0]) if found else None


def normalize_orgnr(raw):
    if raw is None:
        return None
    s = "".join(ch for ch in raw if not ch.isspace() and ch not in _ZERO_WIDTH)
    for form in (_VAT_FORM, _LABEL_FORM):
        m = form.fullmatch(s)
        if m:
            return m.group(1)
    return None


def parse(content: bytes):
    """The root element, or None when the copy is not well-formed."""
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        return None
    if _DOCTYPE.match(text):
        return None
    try:
        return ET.fromstring(text.lstrip("\ufeff"))
    except ET.ParseError:
        return None


def keep_last_at_first(entries, key):
    order, latest = [], {}
    for e in entries:
        k = e[key]
        if k not in latest:
            order.append(k)
        latest[k] = e
    return [latest[k] for k in order]


def organizations(root):
    ext = path([root], "UBLExtensions", "UBLExtension", "ExtensionContent", "EformsExtension")
    out = []
    for org in path(ext, "Organizations", "Organization"):
        companies = children([org], "Company")
        if not companies:
            continue
        c = companies[0]
        org_id = first_text([c], "PartyIdentification", "ID")
        if org_id is None:
            continue
        numbers = [text_of(n) for n in path([c], "PartyLegalEntity", "CompanyID")]
        raw = next((n for n in numbers if n is not None), None)
        out.append({"org_id": org_id, "name": first_text([c], "PartyName", "Name"), "orgnr": normalize_orgnr(raw)})
    return keep_last_at_first(out, "org_id")


def resolve_roles(root):
    """Ordered party rows of one document as tuples
    (role, org_id, orgnr, name, lot_id, tender_id, value, currency, is_winner, is_leader)."""
    orgs = {o["org_id"]: o for o in organizations(root)}
    ext = path([root], "UBLExtensions", "UBLExtension", "ExtensionContent", "EformsExtension")
    results = path(ext, "NoticeResult")

    def party(role, org_id, lot_id, tender_id, value, currency, winner, leader):
        o = orgs.get(org_id, {}) if org_id else {}
        return (role, org_id, o.get("orgnr"), o.get("name"), lot_id, tender_id, value, currency, winner, leader)

    rows = [
        party("buyer", text_of(b), None, None, None, None, False, False)
        for b in path([root], "ContractingParty", "Party", "PartyIdentification", "ID")
    ]

    tps = []
    for tp in children(results, "TenderingParty"):
        tp_id = first_text([tp], "ID")
        if tp_id is None:
            continue
        members = []
        for m in children([tp], "Tenderer"):
            mid = first_text([m], "ID")
            if mid is not None:
                members.append((mid, first_text([m], "GroupLeadIndicator") == "true"))
        subs = [s for s in (first_text([s], "ID") for s in children([tp], "SubContractor")) if s is not None]
        tps.append({"tp_id": tp_id, "members": members, "subs": subs})
    tps = {t["tp_id"]: t for t in keep_last_at_first(tps, "tp_id")}

    lts = []
    for lt in children(results, "LotTender"):
        lt_id = first_text([lt], "ID")
        if lt_id is None:
            continue
        amounts = path([lt], "LegalMonetaryTotal", "PayableAmount")
        value = text_of(amounts[0]) if amounts else None
        currency = amounts[0].get("currencyID") if amounts else None
        lts.append({"lt_id": lt_id, "tp_id": first_text([lt], "TenderingParty", "ID"), "value": value, "currency": currency})
    lts = keep_last_at_first(lts, "lt_id")

    scs = []
    for sc in children(results, "SettledContract"):
        sc_id = first_text([sc], "ID")
        if sc_id is not None:
            scs.append({"sc_id": sc_id, "winner": first_text([sc], "LotTender", "ID")})
    winning = {s["winner"] for s in keep_last_at_first(scs, "sc_id") if s["winner"]}

    lrs = []
    for lr in children(results, "LotResult"):
        lr_id = first_text([lr], "ID")
        if lr_id is not None:
            ids = [text_of(t) for t in path([lr], "LotTender", "ID")]
            lrs.append({"lr_id": lr_id, "tenders": [t for t in ids if t is not None], "lot": first_text([lr], "TenderLot", "ID")})
    lrs = keep_last_at_first(lrs, "lr_id")

    for lt in lts:
        tp = tps.get(lt["tp_id"]) if lt["tp_id"] else None
        if tp is None:
            continue
        lot = next((r["lot"] for r in lrs if lt["lt_id"] and lt["lt_id"] in r["tenders"]), None)
        win = lt["lt_id"] in winning
        role = "winner" if win else "tenderer"
        for mid, leader in tp["members"]:
            rows.append(party(role, mid, lot, lt["lt_id"], lt["value"], lt["currency"], win, leader))
        for sid in tp["subs"]:
            rows.append(party("subcontractor", sid, lot, lt["lt_id"], None, None, False, False))
    return rows


def current_roots(records):
    """notice_id -> root of its well-formed copy with the greatest arrival_seq.

    ``records`` are (notice_id, arrival_seq, content) tuples.
    """
    best = {}
    for notice_id, seq, content in sorted(records, key=lambda r: (r[0], -r[1])):
        if notice_id in best:
            continue
        root = parse(content)
        if root is not None:
            best[notice_id] = root
    return best
