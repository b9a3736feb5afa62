"""Normalised join and grouping keys.

Raw extracts spell the same supplier, category or country in several ways
(case, stray spaces, no-break spaces).  These expressions fold the spellings
into one key, JVM-side, so grouping and joins stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any run of white space, the no-break space included, becomes one space.
_SPACE_RUN = r"[\s\u00A0]+"
# A raw supplier id that can be canonicalised: "SUP-" in any case, then digits.
_SUPPLIER_ID = r"^(?i)SUP-([0-9]+)$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def supplier_key(c: str | Column = "supplier_id") -> Column:
    """Supplier id trimmed of spaces and upper-cased; null stays null."""
    return F.upper(F.trim(_col(c)))


def text_key(c: str | Column) -> Column:
    """Category or country key: white-space runs made one space, trimmed, lower-cased."""
    return F.lower(F.trim(F.regexp_replace(_col(c), _SPACE_RUN, " ")))


def category_key(c: str | Column = "category") -> Column:
    return text_key(c)


def country_key(c: str | Column = "country_of_origin") -> Column:
    return text_key(c)


def supplier_number(c: str | Column) -> Column:
    """The number in a raw id such as ' sup-0042 ', or null when the id has another shape."""
    trimmed = F.trim(_col(c))
    digits = F.regexp_extract(trimmed, _SUPPLIER_ID, 1)
    return F.when(trimmed.rlike(_SUPPLIER_ID), digits.try_cast("bigint"))


def canonical_supplier_id(number: Column, prefix: str = "SUP-", width: int = 3) -> Column:
    """'SUP-' plus the number zero-padded to at least ``width`` digits, never cut."""
    return F.when(number.isNotNull(), F.concat(F.lit(prefix), F.format_string(f"%0{width}d", number)))
