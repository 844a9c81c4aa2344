"""Fixed schemas of the stored tables and of the landed inputs.

Every input gets an explicit schema: inference would turn ids and postal
codes into numbers and would make the output schema depend on the data.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_FLAT_TYPES = {
    "STRING": StringType(),
    "INT": IntegerType(),
    "BIGINT": LongType(),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "TIMESTAMP": TimestampType(),
    "BINARY": BinaryType(),
}


def flat_schema(ddl: str) -> StructType:
    """StructType of a flat ``name TYPE, ...`` list (no session needed)."""
    fields = []
    for part in ddl.split(", "):
        name, typ = part.split()
        fields.append(StructField(name, _FLAT_TYPES[typ], True))
    return StructType(fields)

# Stored notice table, one row per notice id.
NOTICES_DDL = (
    "notice_id STRING, root_type STRING, notice_type_code STRING, issue_date STRING, "
    "publication_date STRING, procedure_id STRING, customization_id STRING, "
    "content_hash STRING, xml_size INT, n_organizations INT, n_parties INT, "
    "first_seen STRING, last_seen STRING"
)

# Stored party table, a bag of role assignments owned by a notice.
PARTIES_DDL = (
    "notice_id STRING, role STRING, orgnr STRING, name STRING, lot_id STRING, "
    "tender_value STRING, currency STRING, is_winner BOOLEAN, is_leader BOOLEAN"
)

# Change events, one per new or modified notice version.
CHANGELOG_DDL = (
    "notice_id STRING, change_type STRING, publication_date STRING, root_type STRING, "
    "buyer_orgnr STRING, buyer_name STRING, n_parties INT, detected_at STRING, source STRING"
)

# Resolved party rows with the notice-local keys kept (org, tender, position).
PARTY_DETAIL_DDL = (
    "notice_id STRING, party_pos INT, role STRING, org_id STRING, orgnr STRING, "
    "name STRING, lot_id STRING, tender_id STRING, tender_value STRING, currency STRING, "
    "is_winner BOOLEAN, is_leader BOOLEAN"
)

NOTICE_COLUMNS = [c.split()[0] for c in NOTICES_DDL.split(", ")]
PARTY_COLUMNS = [c.split()[0] for c in PARTIES_DDL.split(", ")]
CHANGELOG_COLUMNS = [c.split()[0] for c in CHANGELOG_DDL.split(", ")]
PARTY_DETAIL_COLUMNS = [c.split()[0] for c in PARTY_DETAIL_DDL.split(", ")]

NOTICES_SCHEMA = flat_schema(NOTICES_DDL)
PARTIES_SCHEMA = flat_schema(PARTIES_DDL)
CHANGELOG_SCHEMA = flat_schema(CHANGELOG_DDL)

# Landed payloads: one row per landed copy of a notice's XML.
RAW_DDL = "notice_id STRING, ingest_date DATE, arrival_seq BIGINT, landed_at TIMESTAMP, content BINARY"
RAW_SCHEMA = flat_schema(RAW_DDL)

# Landed search responses: one row per fetched page.
PAGES_DDL = (
    "fetch_id BIGINT, window_from DATE, window_to DATE, page INT, "
    "fetched_at TIMESTAMP, body STRING"
)
PAGES_SCHEMA = flat_schema(PAGES_DDL)

# JSON body of one search page.  Only the fields used downstream are declared;
# anything else in the body is ignored by the parser.
_HIT_DDL = (
    "id STRING, "
    "buyer ARRAY<STRUCT<id: STRING, organizationId: STRING, name: STRING>>, "
    "heading STRING, description STRING, locationId ARRAY<STRING>, "
    "estimatedValue STRUCT<currencyCode: STRING, amount: DOUBLE>, "
    "type STRING, allTypes ARRAY<STRING>, status STRING, issueDate STRING, "
    "deadline STRING, publicationDate STRING, "
    "cpvCodes ARRAY<STRING>"
)
SEARCH_BODY_DDL = f"numHitsTotal BIGINT, numHitsAccessible BIGINT, hits ARRAY<STRUCT<{_HIT_DDL}>>"

# The organisations that a hit names: its buyers and the winners of its lots.
_NAMED = "ARRAY<STRUCT<organizationId: STRING, name: STRING>>"
HIT_PARTIES_DDL = f"hits ARRAY<STRUCT<id: STRING, buyer: {_NAMED}, lots: ARRAY<STRUCT<heading: STRING, winner: {_NAMED}>>>>"
# What a hit says of an award's outcome.
HIT_OUTCOME_DDL = (
    "hits ARRAY<STRUCT<id: STRING, receivedTenders: BIGINT, allReceivedTenders: ARRAY<STRUCT<type: STRING, total: BIGINT>>, "
    f"lots: ARRAY<STRUCT<winner: {_NAMED}>>>>"
)


def _s(name: str) -> str:
    """An element that may repeat: always declared as an array of text."""
    return f"{name}: ARRAY<STRING>"


def _id_holder(name: str) -> str:
    """An element whose only child of interest is cbc:ID."""
    return f"{name}: ARRAY<STRUCT<{_s('ID')}>>"


# Every step of every path is declared as an array so that the first match in
# document order can be taken (a scalar field would keep the last repeat).
_COMPANY = (
    "STRUCT<"
    f"{_id_holder('PartyIdentification')}, "
    f"PartyName: ARRAY<STRUCT<{_s('Name')}>>, "
    f"PartyLegalEntity: ARRAY<STRUCT<{_s('CompanyID')}>>, "
    f"{_s('CompanySizeCode')}, {_s('WebsiteURI')}, "
    f"PostalAddress: ARRAY<STRUCT<{_s('StreetName')}, {_s('CityName')}, {_s('PostalZone')}, "
    f"{_s('CountrySubentityCode')}, Country: ARRAY<STRUCT<{_s('IdentificationCode')}>>>>, "
    f"Contact: ARRAY<STRUCT<{_s('ElectronicMail')}>>"
    ">"
)

_NOTICE_RESULT = (
    "STRUCT<"
    f"LotResult: ARRAY<STRUCT<{_s('ID')}, {_s('TenderResultCode')}, {_id_holder('LotTender')}, "
    f"{_id_holder('SettledContract')}, {_id_holder('TenderLot')}>>, "
    f"LotTender: ARRAY<STRUCT<{_s('ID')}, "
    "LegalMonetaryTotal: ARRAY<STRUCT<PayableAmount: ARRAY<STRUCT<_VALUE: STRING, _currencyID: STRING>>>>, "
    f"{_id_holder('TenderingParty')}>>, "
    f"SettledContract: ARRAY<STRUCT<{_s('ID')}, {_id_holder('LotTender')}>>, "
    f"TenderingParty: ARRAY<STRUCT<{_s('ID')}, "
    f"Tenderer: ARRAY<STRUCT<{_s('ID')}, {_s('GroupLeadIndicator')}>>, "
    f"{_id_holder('SubContractor')}>>"
    ">"
)

_EFORMS_EXTENSION = (
    f"STRUCT<NoticeResult: ARRAY<{_NOTICE_RESULT}>, "
    f"Organizations: ARRAY<STRUCT<Organization: ARRAY<STRUCT<Company: ARRAY<{_COMPANY}>>>>>>"
)

# Schema of one eForms notice as read by from_xml (local names, namespaces ignored).
NOTICE_XML_DDL = "STRUCT<" + ", ".join(
    [
        _s("ID"),
        _s("IssueDate"),
        _s("IssueTime"),
        _s("NoticeTypeCode"),
        _s("CustomizationID"),
        _s("ContractFolderID"),
        "ContractingParty: ARRAY<STRUCT<Party: ARRAY<STRUCT<"
        f"{_id_holder('PartyIdentification')}>>>>",
        "UBLExtensions: ARRAY<STRUCT<UBLExtension: ARRAY<STRUCT<ExtensionContent: ARRAY<"
        f"STRUCT<EformsExtension: ARRAY<{_EFORMS_EXTENSION}>>>>>>>",
        "_corrupt_record: STRING",
    ]
) + ">"

XML_OPTIONS = {
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "attributePrefix": "_",
    "valueTag": "_VALUE",
}
