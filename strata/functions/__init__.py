"""Column expressions for cleansing raw extracts.

Every function takes and returns ``pyspark.sql.Column`` objects made of Spark built-ins, so they
stay inside whole-stage code generation and need no shuffle.
"""

from strata.functions.codes import (
    COUNTRY_NAMES,
    CRM_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
    YES_FLAGS,
    map_codes,
    normalize_flag,
    prefer_source,
    standardize_country,
)
from strata.functions.dates import int_date_out_of_range, null_after, parse_int_date
from strata.functions.hashing import row_hash
from strata.functions.measures import repaired_measures
from strata.functions.text import (
    cast_or_default,
    differs_from_trimmed,
    full_name,
    key_norm,
    remove_chars,
    sentence_case,
    split_category_id,
    split_product_number,
    strip_prefix,
    trim_spaces,
)

__all__ = [
    "cast_or_default",
    "COUNTRY_NAMES",
    "CRM_GENDER",
    "ERP_GENDER",
    "MARITAL_STATUS",
    "PRODUCT_LINE",
    "YES_FLAGS",
    "differs_from_trimmed",
    "full_name",
    "int_date_out_of_range",
    "key_norm",
    "map_codes",
    "normalize_flag",
    "null_after",
    "parse_int_date",
    "prefer_source",
    "remove_chars",
    "repaired_measures",
    "row_hash",
    "sentence_case",
    "split_category_id",
    "split_product_number",
    "standardize_country",
    "strip_prefix",
    "trim_spaces",
]
