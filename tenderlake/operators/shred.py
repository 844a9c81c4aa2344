"""Shredding eForms notices into nested per-notice structures.

Each landed copy is parsed exactly once with Spark's built-in ``from_xml``
against an all-array schema (so that the *first* match of a repeated element
can be taken).  Everything after the parse is array expressions inside one
row: the organisation pool, buyer references, tendering parties, lot tenders,
settled contracts, lot results and the resolved party list.  Nothing here
shuffles; choosing the current copy of a notice (one aggregate keyed by
notice id with map-side combining) is the only wide step.

Parsing rules shared by every derived table:

* elements match by local name whatever their namespace prefix;
* a path yields its first match in document order over all parents;
* an absent or empty element is null, a blank one is '';
* text is stripped of leading and trailing Unicode white space;
* an entity (organisation, tendering party, lot tender, settled contract,
  lot result) with a null or blank id is skipped, and a repeated id keeps the
  values of its last definition at the position of its first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ..functions.hashing import byte_size, content_hash
from ..functions.orgnr import normalize_orgnr
from ..functions.text import element_text
from ..schemas import NOTICE_XML_DDL, XML_OPTIONS

# Prolog before the root element: byte-order mark, XML declaration, comments,
# processing instructions, a document type declaration and white space.
_PROLOG = r"\x{feff}?(?:\s|<\?.*?\?>|<!--.*?-->|<!DOCTYPE(?:[^\[>]|\[.*?\])*>)*"
_ROOT_QNAME = r"(?s)^" + _PROLOG + r"<((?:[A-Za-z_][\w.\-]*:)?([A-Za-z_][\w.\-]*))"
_DOCTYPE = r"(?s)^\x{feff}?(?:\s|<\?.*?\?>|<!--.*?-->)*<!DOCTYPE"
# Trailing comments, processing instructions and white space after the root
# (a comment body may hold no "--", an instruction body no "?>").
_EPILOG = r"(?s)(?:\s|<!--(?:(?!--).)*-->|<\?(?:(?!\?>).)*\?>)*$"
# What may follow the root's end tag, read backwards from the end of the text:
# comments and processing instructions (strict: a comment body without '--'
# and not ending in '-', an instruction body without '?>' or '<?'), white
# space, then the tag's '>' with optional white space before it.
_REVERSED_END = r"(?s)^(?:\s|>--(?!-)(?:(?!--).)*--!<|>\?(?:(?!\?<|>\?).)*\?<)*>\s*$"
# A whole document that is a single self-closing root element.
_SELF_CLOSING_DOC = r"(?s)^" + _PROLOG + r"<[A-Za-z_][\w.:\-]*(?:\s[^<>]*)?/>$"


def _nonempty(col: Column) -> Column:
    return col.isNotNull() & (col != "")


def _empty_if_null(arr: Column) -> Column:
    return F.coalesce(arr, F.array())


def descend(arr: Column, *steps: str) -> Column:
    """All elements reached by following ``steps`` from an array of elements,
    in document order (absent steps contribute nothing)."""
    for step in steps:
        arr = F.flatten(F.filter(F.transform(arr, _field(step)), lambda a: a.isNotNull()))
    return arr


def _field(name: str):
    return lambda e: e[name]


def first_text(arr: Column, *steps: str) -> Column:
    """Stripped text of the first element reached by ``steps``."""
    return element_text(F.get(descend(arr, *steps), 0))


def _first_known_text(arr: Column, *steps: str) -> Column:
    """Stripped text of the first element reached by ``steps`` that has any."""
    return F.get(F.filter(F.transform(descend(arr, *steps), element_text), lambda t: t.isNotNull()), 0)


def keep_last_at_first(entries: Column, key: str) -> Column:
    """Deduplicate entries by ``key``: the last definition wins, placed at the
    position of the first one (insertion-ordered dictionary semantics)."""
    ids = F.transform(entries, lambda e: e[key])
    n = F.size(entries)
    return F.filter(
        F.transform(
            entries,
            lambda e, i: F.when(
                F.array_position(ids, e[key]) == i + 1,
                F.element_at(entries, (n + 1 - F.array_position(F.reverse(ids), e[key])).cast("int")),
            ),
        ),
        lambda e: e.isNotNull(),
    )


def _lookup(entries: Column, key: str, value: Column) -> Column:
    """First entry whose ``key`` equals ``value`` (null when none).  A blank
    value refers to nothing, even where an entry has a blank key."""
    return F.get(F.filter(entries, lambda e: (e[key] == value) & (value != "")), 0)


def notice_schema(spark, extra_paths: dict[str, str] | None = None):
    """The parse schema, widened with the element paths of ``extra_paths``."""
    if not extra_paths:
        return NOTICE_XML_DDL
    schema = StructType.fromDDL(NOTICE_XML_DDL)
    for path in extra_paths.values():
        schema = _with_path(schema, [p for p in path.split("/") if p])
    return schema


def _with_path(struct: StructType, steps: list[str]) -> StructType:
    head, rest = steps[0], steps[1:]
    fields = {f.name: f for f in struct.fields}
    current = fields.get(head)
    if not rest:
        if current is None:
            fields[head] = StructField(head, ArrayType(StringType()), True)
        return StructType(list(fields.values()))
    if current is None:
        inner = StructType([])
    else:
        element = current.dataType.elementType if isinstance(current.dataType, ArrayType) else current.dataType
        if not isinstance(element, StructType):
            raise ValueError(f"path step {head!r} holds text, it has no child {rest[0]!r}")
        inner = element
    fields[head] = StructField(head, ArrayType(_with_path(inner, rest)), True)
    return StructType(list(fields.values()))


def _path_value(x: Column, steps: list[str]) -> Column:
    """First match of a path below the root; for an element parsed with its
    attributes (a struct with ``_VALUE``) the element text."""
    matches = descend(x[steps[0]], *steps[1:])
    first = F.get(matches, 0)
    return first


def _extra_fields(x: Column, extra_paths: dict[str, str], schema: StructType) -> Column:
    out = []
    for name, path in extra_paths.items():
        steps = [p for p in path.split("/") if p]
        value = _path_value(x, steps)
        if _leaf_is_struct(schema, steps):
            value = value["_VALUE"]
        out.append(F.struct(F.lit(name).alias("field"), element_text(value).alias("value")))
    return F.array(*out)


def _leaf_is_struct(schema: StructType, steps: list[str]) -> bool:
    dtype = schema
    for step in steps:
        dtype = dtype[step].dataType
        dtype = dtype.elementType if isinstance(dtype, ArrayType) else dtype
    return isinstance(dtype, StructType)


def _expression_cache(spark) -> dict:
    """Per-JVM cache of built expressions.

    The shredding expressions are large trees of higher-order functions;
    building them from Python costs hundreds of gateway round trips.  They are
    unresolved (independent of any DataFrame), so each is built once per JVM
    and reused by every job of the process.
    """
    gateway = spark.sparkContext._gateway
    if _CACHE.get("gateway") is not gateway:
        _CACHE.clear()
        _CACHE["gateway"] = gateway
    return _CACHE


_CACHE: dict = {}


def _paths_key(extra_paths: dict[str, str] | None) -> tuple:
    return tuple(sorted((extra_paths or {}).items()))


def _parse_columns(spark, extra_paths: dict[str, str] | None):
    cache = _expression_cache(spark)
    key = ("parse", _paths_key(extra_paths))
    if key not in cache:
        text = F.col("content").cast("string")
        decoded = {
            "content_hash": content_hash(F.col("content")),
            "xml_size": byte_size(F.col("content")),
            "_text": F.when(F.is_valid_utf8(text), text),
        }
        t = F.col("_text")
        qname = F.regexp_extract(t, _ROOT_QNAME, 1)
        local = F.regexp_extract(t, _ROOT_QNAME, 2)
        # The root's end tag must close the text, and occur only there: two
        # documents written one after the other are not one document.
        end_tag = F.concat(F.lit("</"), qname, F.lit(">"))
        # Fast check, touching only the end of the text: find the root's last
        # end tag by searching the reversed text, and require that only white
        # space, '>' and strict comments or processing instructions follow it.
        open_end = F.concat(F.lit("</"), qname)
        from_end = F.instr(F.reverse(t), F.reverse(open_end))
        last_end = F.length(t) - from_end - F.length(open_end) + 2
        after_rev = F.reverse(F.right(t, from_end - 1))
        first_exact = F.instr(t, end_tag)
        fast_closed = (
            (F.length(qname) > 0)
            & (from_end > 0)
            & after_rev.rlike(_REVERSED_END)
            & ((first_exact == 0) | (first_exact == last_end))
        )
        # Full check over the whole text.  It sits in a CASE branch so that it
        # runs only for the rare copies the fast check refuses.
        tail = F.regexp_replace(F.regexp_replace(t, _EPILOG, ""), r"\s+>$", ">")
        closes_once = F.endswith(tail, end_tag) & (F.instr(tail, end_tag) == F.length(tail) - F.length(end_tag) + 1)
        closed = F.when(F.coalesce(fast_closed, F.lit(False)), F.lit(True)).otherwise(
            closes_once | tail.rlike(_SELF_CLOSING_DOC)
        )
        parsed = {
            "_x": F.from_xml(t, notice_schema(spark, extra_paths), XML_OPTIONS),
            "_root": F.nullif(local, F.lit("")),
            "_closed": F.coalesce(closed, F.lit(False)),
            "_doctype": F.coalesce((F.instr(t, "<!DOCTYPE") > 0) & t.rlike(_DOCTYPE), F.lit(False)),
        }
        well_formed = (
            t.isNotNull()
            & F.col("_x").isNotNull()
            & F.col("_x._corrupt_record").isNull()
            & F.col("_root").isNotNull()
            & F.col("_closed")
            & ~F.col("_doctype")
        )
        cache[key] = (decoded, parsed, well_formed)
    return cache[key]


def decode_payloads(raw: DataFrame) -> DataFrame:
    """Add the payload as text, its fingerprint and the prolog checks."""
    decoded, _, _ = _parse_columns(raw.sparkSession, None)
    return raw.withColumns(decoded)


def parse_payloads(raw: DataFrame, extra_paths: dict[str, str] | None = None) -> DataFrame:
    """Parse each payload once: adds ``well_formed``, ``root_type`` and the
    parsed document ``_x`` (null fields for malformed copies).

    A copy is well-formed when the XML parser accepts it, it is valid UTF-8,
    it declares no document type, and nothing but comments, processing
    instructions or white space follows the root element.
    """
    decoded, parsed_cols, well_formed = _parse_columns(raw.sparkSession, extra_paths)
    parsed = raw.withColumns(decoded).withColumns(parsed_cols)
    return parsed.withColumn("well_formed", well_formed).withColumn(
        "root_type", F.when(F.col("well_formed"), F.col("_root"))
    ).drop("_text", "_closed", "_doctype", "_root")


def _organization_entries(ext: Column) -> Column:
    companies = F.filter(
        F.transform(descend(ext, "Organizations", "Organization"), lambda o: F.get(o["Company"], 0)),
        lambda c: c.isNotNull(),
    )
    entries = F.transform(
        companies,
        lambda c: F.struct(
            first_text(c["PartyIdentification"], "ID").alias("org_id"),
            first_text(c["PartyName"], "Name").alias("name"),
            _first_known_text(c["PartyLegalEntity"], "CompanyID").alias("orgnr_raw"),
            element_text(F.get(c["CompanySizeCode"], 0)).alias("size_code"),
            first_text(c["PostalAddress"], "StreetName").alias("street"),
            first_text(c["PostalAddress"], "CityName").alias("city"),
            first_text(c["PostalAddress"], "PostalZone").alias("postal_code"),
            first_text(c["PostalAddress"], "Country", "IdentificationCode").alias("country"),
            first_text(c["PostalAddress"], "CountrySubentityCode").alias("nuts"),
            first_text(c["Contact"], "ElectronicMail").alias("email"),
            element_text(F.get(c["WebsiteURI"], 0)).alias("website"),
        ),
    )
    return F.filter(entries, lambda e: e["org_id"].isNotNull())


def _tendering_party_entries(nr: Column) -> Column:
    entries = F.transform(
        descend(nr, "TenderingParty"),
        lambda tp: F.struct(
            first_text(tp["ID"]).alias("tp_id"),
            _empty_if_null(
                F.filter(
                    F.transform(
                        tp["Tenderer"],
                        lambda m: F.struct(
                            first_text(m["ID"]).alias("org_id"),
                            F.coalesce(first_text(m["GroupLeadIndicator"]) == "true", F.lit(False)).alias(
                                "is_leader"
                            ),
                        ),
                    ),
                    lambda m: m["org_id"].isNotNull(),
                )
            ).alias("tenderers"),
            _empty_if_null(
                F.filter(F.transform(tp["SubContractor"], lambda s: first_text(s["ID"])), lambda s: s.isNotNull())
            ).alias("subcontractors"),
        ),
    )
    return F.filter(entries, lambda e: e["tp_id"].isNotNull())


def _lot_tender_entries(nr: Column) -> Column:
    def amount(lt: Column) -> Column:
        return F.get(descend(lt["LegalMonetaryTotal"], "PayableAmount"), 0)

    entries = F.transform(
        descend(nr, "LotTender"),
        lambda lt: F.struct(
            first_text(lt["ID"]).alias("lt_id"),
            first_text(lt["TenderingParty"], "ID").alias("tp_id"),
            element_text(amount(lt)["_VALUE"]).alias("value"),
            amount(lt)["_currencyID"].alias("currency"),
        ),
    )
    return F.filter(entries, lambda e: e["lt_id"].isNotNull())


def _settled_contract_entries(nr: Column) -> Column:
    entries = F.transform(
        descend(nr, "SettledContract"),
        lambda sc: F.struct(
            first_text(sc["ID"]).alias("sc_id"),
            first_text(sc["LotTender"], "ID").alias("winning_tender_id"),
        ),
    )
    return F.filter(entries, lambda e: e["sc_id"].isNotNull())


def _lot_result_entries(nr: Column) -> Column:
    entries = F.transform(
        descend(nr, "LotResult"),
        lambda lr: F.struct(
            first_text(lr["ID"]).alias("lr_id"),
            first_text(lr["SettledContract"], "ID").alias("settled_contract_id"),
            F.filter(
                F.transform(descend(lr["LotTender"], "ID"), element_text), lambda t: t.isNotNull()
            ).alias("all_tender_ids"),
            first_text(lr["TenderResultCode"]).alias("result_code"),
            first_text(lr["TenderLot"], "ID").alias("lot_id"),
        ),
    )
    return F.filter(entries, lambda e: e["lr_id"].isNotNull())


def _party(role, org_id, orgs, lot_id, tender_id, value, currency, is_winner, is_leader) -> Column:
    org = _lookup(orgs, "org_id", org_id)
    return F.struct(
        role.alias("role"),
        org_id.alias("org_id"),
        org["orgnr"].alias("orgnr"),
        org["name"].alias("name"),
        lot_id.cast("string").alias("lot_id"),
        tender_id.cast("string").alias("tender_id"),
        value.cast("string").alias("tender_value"),
        currency.cast("string").alias("currency"),
        is_winner.alias("is_winner"),
        is_leader.alias("is_leader"),
    )


def _null() -> Column:
    return F.lit(None).cast("string")


def _false() -> Column:
    return F.lit(False)


def _shred_columns(spark, extra_paths: dict[str, str] | None) -> dict:
    """The computed columns of each shredding step (see :func:`shred_notices`),
    built once per JVM."""
    cache = _expression_cache(spark)
    key = ("shred", _paths_key(extra_paths))
    if key in cache:
        return cache[key]

    x = F.col("_x")
    ext = descend(x["UBLExtensions"], "UBLExtension", "ExtensionContent", "EformsExtension")
    step1 = [
        F.when(~F.col("well_formed"), F.col("content")).alias("rejected_content"),
        *([_extra_fields(x, extra_paths, notice_schema(spark, extra_paths)).alias("fields")] if extra_paths else []),
        *[
            F.when(F.col("well_formed"), first_text(x[src])).alias(dst)
            for src, dst in [
                ("ID", "xml_id"),
                ("IssueDate", "issue_date"),
                ("IssueTime", "issue_time"),
                ("NoticeTypeCode", "notice_type_code"),
                ("CustomizationID", "customization_id"),
                ("ContractFolderID", "procedure_id"),
            ]
        ],
        F.when(F.col("well_formed"), ext).alias("_ext"),
        F.when(
            F.col("well_formed"),
            _empty_if_null(
                F.transform(descend(x["ContractingParty"], "Party", "PartyIdentification", "ID"), element_text)
            ),
        ).alias("buyer_refs"),
    ]

    nr = descend(F.col("_ext"), "NoticeResult")
    step2 = [
        _empty_if_null(_organization_entries(F.col("_ext"))).alias("_orgs"),
        _empty_if_null(_tendering_party_entries(nr)).alias("_tps"),
        _empty_if_null(_lot_tender_entries(nr)).alias("_lts"),
        _empty_if_null(_settled_contract_entries(nr)).alias("_scs"),
        _empty_if_null(_lot_result_entries(nr)).alias("_lrs"),
    ]

    # Field order of the organisation entries as published.
    org_fields = [
        "org_id", "name", "orgnr", "orgnr_raw", "size_code", "street", "city",
        "postal_code", "country", "nuts", "email", "website",
    ]
    step3 = [
        F.transform(
            keep_last_at_first(F.col("_orgs"), "org_id"),
            lambda o: F.struct(*[(normalize_orgnr(o["orgnr_raw"]) if f == "orgnr" else o[f]).alias(f) for f in org_fields]),
        ).alias("orgs"),
        keep_last_at_first(F.col("_tps"), "tp_id").alias("tps"),
        keep_last_at_first(F.col("_lts"), "lt_id").alias("_lts"),
        keep_last_at_first(F.col("_scs"), "sc_id").alias("scs"),
        keep_last_at_first(F.col("_lrs"), "lr_id").alias("lrs"),
    ]

    winning = F.filter(F.transform(F.col("scs"), lambda s: s["winning_tender_id"]), _nonempty)
    step4 = F.transform(
        F.col("_lts"),
        lambda lt: F.struct(
            lt["lt_id"].alias("lt_id"),
            lt["tp_id"].alias("tp_id"),
            lt["value"].alias("value"),
            lt["currency"].alias("currency"),
            F.coalesce(F.array_contains(winning, lt["lt_id"]), _false()).alias("is_winning"),
            F.get(
                F.filter(F.col("lrs"), lambda r: F.array_contains(r["all_tender_ids"], lt["lt_id"]) & (lt["lt_id"] != "")), 0
            )["lot_id"].alias("lot_id"),
        ),
    ).alias("lts")

    orgs = F.col("orgs")

    def tender_rows(lt: Column) -> Column:
        tp = _lookup(F.col("tps"), "tp_id", lt["tp_id"])
        role = F.when(lt["is_winning"], F.lit("winner")).otherwise(F.lit("tenderer"))
        members = F.transform(
            _empty_if_null(tp["tenderers"]),
            lambda m: _party(
                role, m["org_id"], orgs, lt["lot_id"], lt["lt_id"], lt["value"], lt["currency"],
                lt["is_winning"], m["is_leader"],
            ),
        )
        subs = F.transform(
            _empty_if_null(tp["subcontractors"]),
            lambda s: _party(
                F.lit("subcontractor"), s, orgs, lt["lot_id"], lt["lt_id"], _null(), _null(), _false(), _false()
            ),
        )
        return F.concat(members, subs)

    buyers = F.transform(
        F.col("buyer_refs"),
        lambda b: _party(F.lit("buyer"), b, orgs, _null(), _null(), _null(), _null(), _false(), _false()),
    )
    parties = F.concat(_empty_if_null(buyers), F.flatten(F.transform(F.col("lts"), tender_rows)))
    cache[key] = {
        "step1": step1,
        "step2": step2,
        "step3": step3,
        "step4": step4,
        "parties": F.when(F.col("well_formed"), parties),
    }
    return cache[key]


def shred_notices(raw: DataFrame, extra_paths: dict[str, str] | None = None) -> DataFrame:
    """Parse and shred every landed copy (one output row per input row).

    Input needs ``content``; every other input column passes through.  Adds
    ``content_hash``, ``xml_size``, ``well_formed``, the header fields and
    the arrays ``orgs``, ``buyer_refs``, ``tps``, ``lts``, ``scs``, ``lrs``
    and ``parties`` (the ordered role rows).  ``rejected_content`` keeps the
    bytes of malformed copies only.  With ``extra_paths`` (field name -> path
    of local element names below the root) a ``fields`` array of
    ``(field, value)`` is added from the same parse.

    Steps: (1) header fields and the extension element from the parse;
    (2) raw entity lists; (3) entity lists deduplicated by id; (4) lot tenders
    with their winning flag and lot; then the ordered party rows.
    """
    cols = _shred_columns(raw.sparkSession, extra_paths)
    passthrough = [c for c in raw.columns if c != "content"]
    parsed = parse_payloads(raw, extra_paths)
    stage1 = parsed.select(*passthrough, "content_hash", "xml_size", "well_formed", "root_type", *cols["step1"])
    stage2 = stage1.select(*[c for c in stage1.columns if c != "_ext"], *cols["step2"])
    stage3 = stage2.select(*[c for c in stage2.columns if not c.startswith("_")], *cols["step3"])
    stage4 = stage3.select(*[c for c in stage3.columns if c != "_lts"], cols["step4"])
    return stage4.withColumn("parties", cols["parties"])


DOC_COLUMNS = [
    "content_hash", "xml_size", "root_type", "xml_id", "issue_date", "issue_time",
    "notice_type_code", "customization_id", "procedure_id",
    "orgs", "buyer_refs", "tps", "lts", "scs", "lrs", "parties",
]


def current_copies(shredded: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The current copy of each notice: its well-formed copy with the greatest
    ``arrival_seq``.  Ids with no well-formed copy give no row.

    One aggregate keyed by notice id; ``max_by`` combines map-side, so a hot
    id with many copies is reduced before the shuffle.
    """
    keep = ["arrival_seq", *(extra or []), *DOC_COLUMNS]
    keep = [c for c in dict.fromkeys(keep) if c in shredded.columns]
    doc = F.struct(*[F.col(c) for c in keep])
    # The well-formed condition sits in the ordering key rather than in a
    # filter: a filter on a parsed field would be pushed below the projection
    # and evaluate the XML parser again.  max_by skips null keys.
    order = F.when(F.col("well_formed"), F.col("arrival_seq"))
    return (
        shredded.groupBy("notice_id")
        .agg(F.max_by(doc, order).alias("_doc"))
        .where(F.col("_doc").isNotNull())
        .select("notice_id", "_doc.*")
    )
