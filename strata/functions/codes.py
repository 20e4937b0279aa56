"""Code tables and decoders for the closed domains of the extracts.

Codes are matched on their trimmed, upper-cased form; anything else gets the default label.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Customer marital status codes and their labels.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
# Customer gender codes in the CRM; full words are not accepted there.
CRM_GENDER = {"F": "Female", "M": "Male"}
# Product line codes and their labels.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Sport", "T": "Touring"}
# Gender codes and words in the ERP demographics extract.
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
# Country aliases decoded to a standard name; other values pass through trimmed.
COUNTRY_NAMES = {"DE": "Germany", "US": "United States", "USA": "United States"}
# Maintenance flag values that mean Yes; everything else, NULL included, means No.
YES_FLAGS = ("Y", "YES", "1")

NOT_AVAILABLE = "n/a"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_codes(c: Column | str, mapping: Mapping[str, str], default: str) -> Column:
    """Decode ``upper(trim(c))`` through ``mapping``; NULL and unknown codes get ``default``."""
    code = F.upper(F.trim(_col(c)))
    out = None
    for key, label in mapping.items():
        out = F.when(code == key, label) if out is None else out.when(code == key, label)
    return out.otherwise(default) if out is not None else F.lit(default)


def standardize_country(c: Column | str, aliases: Mapping[str, str] = COUNTRY_NAMES) -> Column:
    """Decode country aliases, turn blank or NULL into 'n/a', pass other values through trimmed."""
    raw = _col(c)
    code = F.upper(F.trim(raw))
    out = F.when(raw.isNull() | (F.trim(raw) == ""), NOT_AVAILABLE)
    for key, label in aliases.items():
        out = out.when(code == key, label)
    return out.otherwise(F.trim(raw))


def normalize_flag(c: Column | str, yes: tuple[str, ...] = YES_FLAGS) -> Column:
    """'Yes' when the trimmed upper-cased flag is one of ``yes``, otherwise 'No' (NULL included)."""
    return F.when(F.upper(F.trim(_col(c))).isin(*yes), "Yes").otherwise("No")


def prefer_source(primary: Column | str, fallback: Column | str, unknown: str = NOT_AVAILABLE) -> Column:
    """The primary value unless it is ``unknown``; then the fallback; then ``unknown``."""
    a, b = _col(primary), _col(fallback)
    return F.when(a != unknown, a).otherwise(F.coalesce(b, F.lit(unknown)))
