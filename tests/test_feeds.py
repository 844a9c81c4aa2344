"""Party changes, the organisation directory, the award cross-check and payload copies
against plain Python over whole tables."""

from __future__ import annotations

from collections import Counter, defaultdict

from tenderlake.plans import audit, feeds, shredding

from . import xml_reference as ref
from .compare import bag
from .test_awards import FOLDERS, _day, _hits, _roles, _table
from .test_markets import _records

PARTY = ["role", "orgnr", "name", "lot_id", "tender_value", "currency", "is_winner", "is_leader"]


@FOLDERS
def test_party_changes_match_a_walk(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected, before = [], defaultdict(Counter)
    for notice_id, seq, content in sorted({(n, s): (n, s, c) for n, s, c in _records(data_dir)}.values(), key=lambda r: r[:2]):
        root = ref.parse(content)
        if root is None:
            continue
        rows = Counter((r[0], r[2], r[3], *r[4:5], *r[6:10]) for r in ref.resolve_roles(root))
        for row in rows | before[notice_id]:
            n = rows[row] - before[notice_id][row]
            if n:
                expected.append((notice_id, seq, "added" if n > 0 else "removed", *row, abs(n)))
        before[notice_id] = rows
    found = feeds.party_changes(spark, data_dir)
    assert bag(found.collect()) == bag(expected)
    # Applied in order, the changes give the party rows of the current copies.
    sums = Counter()
    for r in found.collect():
        sums[(r.notice_id, *(r[c] for c in PARTY))] += r.n_rows if r.change == "added" else -r.n_rows
    current = Counter((r.notice_id, *(r[c] for c in PARTY)) for r in shredding.party_rows(spark, data_dir).collect())
    assert +sums == current and min(sums.values()) >= 0


@FOLDERS
def test_directory_matches_a_walk(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    days = {r.notice_id: _day(r.issue_date) for r in shredding.notice_headers(spark, data_dir).collect()}
    rows = defaultdict(list)
    for r in shredding.organizations(spark, data_dir).where("orgnr is not null").collect():
        day = days[r.notice_id]
        rows[r.orgnr].append(((day is not None, str(day), r.notice_id, r.org_pos), r))
    register = {r["orgnr"]: r["name"] for r in _table(data_dir, "registry")}
    plain = lambda name: " ".join(name.lower().split())
    expected = []
    for orgnr, found in rows.items():
        latest = max(found, key=lambda pair: pair[0])[1]
        names = sorted({plain(r.name) for _, r in found if r.name is not None})
        registered = register.get(orgnr)
        expected.append((orgnr, *(latest[c] for c in feeds.DETAILS), len({r.notice_id for _, r in found}), names, registered, None if registered is None else plain(registered) in names))
    assert expected and bag(feeds.organization_directory(spark, data_dir).collect()) == bag(expected)


@FOLDERS
def test_award_crosscheck_matches_plain_json(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    hits, expected = _hits(data_dir), []
    parsed = Counter(r.notice_id for r in shredding.lot_tenders(spark, data_dir).select("notice_id").collect())
    for notice_id, (root, parties) in _roles(data_dir).items():
        if ref.local(root.tag) != "ContractAwardNotice" or notice_id not in hits:
            continue
        hit, n = hits[notice_id], parsed[notice_id]
        received = hit.get("receivedTenders")
        listed = next((t["total"] for t in hit.get("allReceivedTenders") or [] if t["type"] == "tenders"), None)
        named = {ref.normalize_orgnr(w["organizationId"]) for lot in hit.get("lots") or [] for w in lot.get("winner") or [] if w} - {None}
        missing = named - {p[2] for p in parties if p[0] == "winner"}
        expected.append((notice_id, received, listed, n, None if received is None else received == n, len(named), len(missing)))
    assert expected and bag(audit.award_crosscheck(spark, data_dir).collect()) == bag(expected)
