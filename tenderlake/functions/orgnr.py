"""Norwegian organisation numbers (orgnr): cleaning and format census.

An orgnr is nine digits.  Notices write it in many ways: spaced, with a
``NO`` prefix and ``MVA`` (VAT) suffix, with an ``Org.nr.`` label, with
zero-width characters, or not at all.  Everything here is a plain column
expression so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WHITESPACE_CLASS

# White space plus the zero-width characters U+200B, U+200C, U+200D and U+FEFF.
_STRIP_CLASS = r"(?U)[\s\x{1c}-\x{1f}\x{200b}\x{200c}\x{200d}\x{feff}]"
_ZERO_WIDTH = r"[\x{200b}\x{200c}\x{200d}\x{feff}]"

# Accepted spellings: nine digits, optionally after NO and/or before MVA
# (both in any case), or after Org.nr. with either dot optional (only the O
# may be upper or lower case).
_VAT_FORM = r"^(?i:NO)?([0-9]{9})(?i:MVA)?$"
_LABEL_FORM = r"^[Oo]rg\.?nr\.?([0-9]{9})$"


def compact_orgnr(col: Column) -> Column:
    """Raw id with all white space and zero-width characters removed."""
    return F.regexp_replace(col, _STRIP_CLASS, "")


def normalize_orgnr(col: Column) -> Column:
    """Clean a raw organisation id to nine digits, or null when it is not one."""
    s = compact_orgnr(col)
    return F.coalesce(
        F.nullif(F.regexp_extract(s, _VAT_FORM, 1), F.lit("")),
        F.nullif(F.regexp_extract(s, _LABEL_FORM, 1), F.lit("")),
    )


def orgnr_format_class(col: Column) -> Column:
    """Format class of a raw organisation id; the first class that applies wins."""
    compact = F.regexp_replace(col, WHITESPACE_CLASS, "")
    n_digits = F.length(F.regexp_replace(col, r"[^0-9]", ""))
    return (
        F.when(col.isNull() | (col == ""), F.lit("absent"))
        .when(col.rlike(_ZERO_WIDTH), F.lit("zero_width"))
        .when(col.rlike(r"^[0-9]{9}$"), F.lit("plain"))
        .when(compact.rlike(r"^[0-9]{9}$"), F.lit("spaced"))
        .when(compact.rlike(r"^(?i:NO)[0-9]{9}(?i:MVA)$"), F.lit("no_mva"))
        .when(compact.rlike(r"^(?i:NO)[0-9]{9}$"), F.lit("no"))
        .when(compact.rlike(r"^[0-9]{9}(?i:MVA)$"), F.lit("mva"))
        .when(compact.rlike(_LABEL_FORM), F.lit("org_nr"))
        .when(n_digits >= 6, F.lit("foreign"))
        .otherwise(F.lit("garbage"))
    )


def is_valid_orgnr(col: Column) -> Column:
    """True for exactly nine ASCII digits."""
    return col.rlike(r"^[0-9]{9}$")
