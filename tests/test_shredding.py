"""Shredding and role resolution, checked against a brute-force ElementTree
resolver over whole tables, plus hand-made documents for the odd cases."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tenderlake.operators import roles
from tenderlake.operators.shred import current_copies, shred_notices
from tenderlake.plans import shredding
from tenderlake.schemas import RAW_SCHEMA

from . import xml_reference as ref

ROLE_COLUMNS = ["role", "org_id", "orgnr", "name", "lot_id", "tender_id", "tender_value", "currency", "is_winner", "is_leader"]


def _reference_roles(data_dir):
    t = pq.read_table(os.path.join(data_dir, "notice_xml.parquet"), columns=["notice_id", "arrival_seq", "content"])
    records = list(zip(*(t.column(c).to_pylist() for c in ["notice_id", "arrival_seq", "content"])))
    roots = ref.current_roots(records)
    expected = {}
    for notice_id, root in roots.items():
        for pos, row in enumerate(ref.resolve_roles(root)):
            expected[(notice_id, pos)] = row
    return roots, expected


@pytest.mark.parametrize("folder", ["odd", "tiny"])
def test_resolve_roles_matches_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    roots, expected = _reference_roles(data_dir)
    got = {
        (r["notice_id"], r["party_pos"]): tuple(r[c] for c in ROLE_COLUMNS)
        for r in shredding.resolve_roles(spark, data_dir).collect()
    }
    assert len(got) == len(expected)
    diffs = [(k, got.get(k), v) for k, v in expected.items() if got.get(k) != v]
    assert diffs == []


@pytest.mark.parametrize("folder", ["odd", "tiny"])
def test_current_copy_choice_matches_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    roots, _ = _reference_roles(data_dir)
    headers = shredding.notice_headers(spark, data_dir).collect()
    assert {r["notice_id"] for r in headers} == set(roots)
    for r in headers:
        root = roots[r["notice_id"]]
        assert r["root_type"] == ref.local(root.tag)
        assert r["issue_date"] == ref.first_text([root], "IssueDate")
        assert r["procedure_id"] == ref.first_text([root], "ContractFolderID")


def _raw(spark, docs):
    """Landed copies from (notice_id, arrival_seq, xml text) triples."""
    import datetime as dt

    rows = [(nid, dt.date(2026, 5, 1), seq, dt.datetime(2026, 5, 1, 0, 0, seq), doc.encode("utf-8")) for nid, seq, doc in docs]
    return spark.createDataFrame(rows, RAW_SCHEMA)


# Made-up award notice exercising consortia, subcontractors, unknown parties,
# repeated ids, a blank buyer id and a foreign prefix for the extension.
AWARD = """﻿<?xml version="1.0" encoding="UTF-8"?>
<ContractAwardNotice xmlns:cbc="urn:cbc" xmlns:cac="urn:cac" xmlns:x="urn:ext" xmlns:efac="urn:efac">
  <cbc:ID> award-1 </cbc:ID>
  <cbc:IssueDate>2026-03-23+02:00</cbc:IssueDate>
  <cbc:ContractFolderID>proc-9</cbc:ContractFolderID>
  <cac:ContractingParty><cac:Party><cac:PartyIdentification><cbc:ID>ORG-1</cbc:ID></cac:PartyIdentification></cac:Party></cac:ContractingParty>
  <cac:ContractingParty><cac:Party><cac:PartyIdentification><cbc:ID>  </cbc:ID></cac:PartyIdentification></cac:Party></cac:ContractingParty>
  <x:UBLExtensions><x:UBLExtension><x:ExtensionContent><efac:EformsExtension>
    <efac:Organizations>
      <efac:Organization><efac:Company>
        <cac:PartyIdentification><cbc:ID>ORG-1</cbc:ID></cac:PartyIdentification>
        <cac:PartyName><cbc:Name>Old Name</cbc:Name></cac:PartyName>
        <cac:PartyLegalEntity><cbc:CompanyID>NO 999 601 391 MVA</cbc:CompanyID></cac:PartyLegalEntity>
      </efac:Company></efac:Organization>
      <efac:Organization><efac:Company>
        <cac:PartyIdentification><cbc:ID>ORG-2</cbc:ID></cac:PartyIdentification>
        <cac:PartyName><cbc:Name> Lead AS </cbc:Name></cac:PartyName>
        <cac:PartyLegalEntity><cbc:CompanyID>Org.nr.952522035</cbc:CompanyID></cac:PartyLegalEntity>
      </efac:Company></efac:Organization>
      <efac:Organization><efac:Company>
        <cac:PartyIdentification><cbc:ID>ORG-3</cbc:ID></cac:PartyIdentification>
        <cac:PartyName><cbc:Name>Partner AB</cbc:Name></cac:PartyName>
        <cac:PartyLegalEntity><cbc:CompanyID>SE556289739601</cbc:CompanyID></cac:PartyLegalEntity>
      </efac:Company></efac:Organization>
      <efac:Organization><efac:Company>
        <cac:PartyIdentification><cbc:ID>ORG-1</cbc:ID></cac:PartyIdentification>
        <cac:PartyName><cbc:Name>Buyer Kommune</cbc:Name></cac:PartyName>
        <cac:PartyLegalEntity><cbc:CompanyID>999601391</cbc:CompanyID></cac:PartyLegalEntity>
      </efac:Company></efac:Organization>
      <efac:Organization><efac:Touchpoint><cbc:ID>TP-X</cbc:ID></efac:Touchpoint></efac:Organization>
    </efac:Organizations>
    <efac:NoticeResult>
      <efac:LotResult><cbc:ID>RES-1</cbc:ID>
        <efac:LotTender><cbc:ID>TEN-1</cbc:ID></efac:LotTender>
        <efac:LotTender><cbc:ID>TEN-2</cbc:ID></efac:LotTender>
        <efac:TenderLot><cbc:ID>LOT-1</cbc:ID></efac:TenderLot>
      </efac:LotResult>
      <efac:LotTender><cbc:ID>TEN-1</cbc:ID>
        <cac:LegalMonetaryTotal><cbc:PayableAmount currencyID="NOK">1500000</cbc:PayableAmount></cac:LegalMonetaryTotal>
        <efac:TenderingParty><cbc:ID>TPA-1</cbc:ID></efac:TenderingParty>
      </efac:LotTender>
      <efac:LotTender><cbc:ID>TEN-2</cbc:ID>
        <cac:LegalMonetaryTotal><cbc:PayableAmount currencyID="EUR"></cbc:PayableAmount></cac:LegalMonetaryTotal>
        <efac:TenderingParty><cbc:ID>TPA-2</cbc:ID></efac:TenderingParty>
      </efac:LotTender>
      <efac:LotTender><cbc:ID>TEN-3</cbc:ID>
        <efac:TenderingParty><cbc:ID>TPA-UNKNOWN</cbc:ID></efac:TenderingParty>
      </efac:LotTender>
      <efac:SettledContract><cbc:ID>CON-1</cbc:ID><efac:LotTender><cbc:ID>TEN-1</cbc:ID></efac:LotTender></efac:SettledContract>
      <efac:TenderingParty><cbc:ID>TPA-1</cbc:ID>
        <efac:Tenderer><cbc:ID>ORG-2</cbc:ID><efbc:GroupLeadIndicator xmlns:efbc="urn:efbc">true</efbc:GroupLeadIndicator></efac:Tenderer>
        <efac:Tenderer><cbc:ID>ORG-3</cbc:ID><efbc:GroupLeadIndicator xmlns:efbc="urn:efbc">True</efbc:GroupLeadIndicator></efac:Tenderer>
        <efac:SubContractor><cbc:ID>ORG-9</cbc:ID></efac:SubContractor>
      </efac:TenderingParty>
      <efac:TenderingParty><cbc:ID>TPA-2</cbc:ID>
        <efac:Tenderer><cbc:ID>ORG-3</cbc:ID></efac:Tenderer>
      </efac:TenderingParty>
    </efac:NoticeResult>
  </efac:EformsExtension></x:ExtensionContent></x:UBLExtension></x:UBLExtensions>
</ContractAwardNotice>
"""


def test_hand_made_award_notice(spark):
    docs = [
        ("2026-100001", 1, AWARD),
        ("2026-100001", 2, AWARD[: len(AWARD) // 2]),  # a later truncated copy is not current
        ("2026-100002", 3, '<!DOCTYPE x [<!ENTITY e "1">]><ContractNotice><ID>&e;</ID></ContractNotice>'),
    ]
    current = current_copies(shred_notices(_raw(spark, docs)))
    rows = roles.resolve_roles(current).orderBy("party_pos").collect()
    got = [tuple(r[c] for c in ["party_pos", *ROLE_COLUMNS]) for r in rows]
    assert got == [
        (0, "buyer", "ORG-1", "999601391", "Buyer Kommune", None, None, None, None, False, False),
        (1, "buyer", "", None, None, None, None, None, None, False, False),
        (2, "winner", "ORG-2", "952522035", "Lead AS", "LOT-1", "TEN-1", "1500000", "NOK", True, True),
        (3, "winner", "ORG-3", None, "Partner AB", "LOT-1", "TEN-1", "1500000", "NOK", True, False),
        (4, "subcontractor", "ORG-9", None, None, "LOT-1", "TEN-1", None, None, False, False),
        (5, "tenderer", "ORG-3", None, "Partner AB", "LOT-1", "TEN-2", None, "EUR", False, False),
    ]
    headers = roles.notice_headers(current).collect()
    assert [(h["notice_id"], h["xml_id"], h["issue_date"], h["procedure_id"]) for h in headers] == [
        ("2026-100001", "award-1", "2026-03-23+02:00", "proc-9")
    ]


def test_malformed_copies_are_rejected(spark):
    docs = [
        ("2026-200001", 1, "<ContractNotice><ID>ok</ID></ContractNotice>"),
        ("2026-200002", 2, "<ContractNotice><ID>cut"),
        ("2026-200003", 3, '<!DOCTYPE ContractNotice><ContractNotice><ID>x</ID></ContractNotice>'),
        ("2026-200004", 4, "<ContractNotice><ID>x</ID></ContractNotice><Trailing/>"),
        ("2026-200005", 5, "<ContractNotice><ID>x</ID></ContractNotice><ContractNotice><ID>y</ID></ContractNotice>"),
        ("2026-200006", 6, '<?xml version="1.0"?>\n<ContractNotice kind="empty"/>\n<!-- end -->\n'),
    ]
    shredded = shred_notices(_raw(spark, docs))
    flags = {r["notice_id"]: r["well_formed"] for r in shredded.select("notice_id", "well_formed").collect()}
    assert flags == {
        "2026-200001": True, "2026-200002": False, "2026-200003": False,
        "2026-200004": False, "2026-200005": False, "2026-200006": True,
    }
    for notice_id, seq, doc in docs:
        assert flags[notice_id] == (ref.parse(doc.encode("utf-8")) is not None)
    rejected = shredded.where(F.col("rejected_content").isNotNull()).count()
    assert rejected == 4


def test_document_end_checks_match_the_xml_parser(spark):
    """The end of a document is checked on its tail first and over the whole
    text only when that fails; both must agree with a real XML parser."""
    # Made-up documents, built to probe what may follow the root element.
    body = '<n:ContractNotice xmlns:n="urn:x"><ID>x</ID></n:ContractNotice>'
    docs = [
        body,
        body + "\n  <!-- trailing comment -->\n<?pi data?>  \n",
        body.replace("</n:ContractNotice>", "</n:ContractNotice   >") + "\n",
        body + "<!-- closes </n:ContractNotice> again -->",
        body + "<!-- a -- b -->",
        body + "<?pi a ?> b ?>",
        body + "</n:ContractNotice>",
        body + "<!-- open",
        body + "x",
        "<ContractNotice><ID>x</ID><Inner>t</Inner></ContractNotice><!---->",
        "<ContractNotice><ID>x</ID></ContractNoticeX>",
        '<?xml version="1.0"?><!-- <!DOCTYPE not really --><ContractNotice/>',
    ]
    rows = [(f"2026-3{i:05d}", i, doc) for i, doc in enumerate(docs)]
    shredded = shred_notices(_raw(spark, rows))
    flags = {r["notice_id"]: r["well_formed"] for r in shredded.select("notice_id", "well_formed").collect()}
    for notice_id, _, doc in rows:
        assert flags[notice_id] == (ref.parse(doc.encode("utf-8")) is not None), doc


def test_normalize_orgnr_laws(spark):
    from tenderlake.functions.orgnr import normalize_orgnr

    # Made-up raw forms of organisation numbers.
    raw = [
        "999 601 391", "NO952522035MVA", "no952522035mva", "952522035MVA", "NO952522035",
        "Org.nr.952522035", "org nr 952522035", "Orgnr952522035", "ORG.NR.952522035",
        "SE556289739601", "N/A", "", None, "​952522035", "95252203", "9525220351",
    ]
    df = spark.createDataFrame([(r,) for r in raw], "raw STRING")
    out = df.select("raw", normalize_orgnr(F.col("raw")).alias("clean"))
    out = out.select("raw", "clean", normalize_orgnr(F.col("clean")).alias("again"))
    got = {r["raw"]: (r["clean"], r["again"]) for r in out.collect()}
    for r in raw:
        assert got[r][0] == ref.normalize_orgnr(r), r
        assert got[r][1] == got[r][0]  # idempotent
    assert got["999 601 391"][0] == "999601391"
    assert got["NO952522035MVA"][0] == "952522035"
    assert got["SE556289739601"][0] is None
    assert got["ORG.NR.952522035"][0] is None


def test_parse_notices_counts(spark, odd):
    parsed = shredding.parse_notices(spark, odd)
    raw = pq.read_table(os.path.join(odd, "notice_xml.parquet"), columns=["notice_id", "arrival_seq", "content"])
    distinct = {(n, s) for n, s in zip(raw.column("notice_id").to_pylist(), raw.column("arrival_seq").to_pylist())}
    rows = parsed.collect()
    assert {(r["notice_id"], r["arrival_seq"]) for r in rows} == distinct
    contents = dict(zip(zip(raw.column("notice_id").to_pylist(), raw.column("arrival_seq").to_pylist()), raw.column("content").to_pylist()))
    for r in rows:
        root = ref.parse(contents[(r["notice_id"], r["arrival_seq"])])
        assert r["well_formed"] == (root is not None)
        if root is not None:
            assert r["n_organizations"] == len(ref.organizations(root))
            assert r["root_type"] == ref.local(root.tag)
