"""Extracting named element paths from every notice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shred import current_copies, shred_notices

# Paths (local element names below the root) read by default.
DEFAULT_PATHS = {
    "xml_id": "ID",
    "issue_date": "IssueDate",
    "notice_type_code": "NoticeTypeCode",
    "procedure_id": "ContractFolderID",
    "first_buyer_ref": "ContractingParty/Party/PartyIdentification/ID",
    "first_org_name": "UBLExtensions/UBLExtension/ExtensionContent/EformsExtension/Organizations/Organization/Company/PartyName/Name",
    "first_tender_amount": "UBLExtensions/UBLExtension/ExtensionContent/EformsExtension/NoticeResult/LotTender/LegalMonetaryTotal/PayableAmount",
}


def extract_fields(raw: DataFrame, paths: dict[str, str]) -> DataFrame:
    """One row per current notice and named path: the stripped text of the
    path's first match (absent or empty null, blank '').  The paths are read
    in the same single parse as the rest of the notice."""
    shredded = shred_notices(raw, extra_paths=paths)
    # Only the fields travel to the current-copy choice, so nothing else of
    # the shredded notice is computed or shuffled.
    current = current_copies(shredded.select("notice_id", "arrival_seq", "well_formed", "fields"), extra=["fields"])
    return current.select("notice_id", F.explode("fields").alias("f")).select("notice_id", "f.field", "f.value")
