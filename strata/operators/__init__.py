"""Reusable DataFrame operators built from Spark built-ins.

They know nothing about the warehouse's table names: the jobs in ``strata.plans`` compose them.
"""

from strata.operators.audit import audit_columns
from strata.operators.contract import ContractViolation, TableContract, enforce, violations
from strata.operators.dedup import keep_any, keep_first, keep_latest
from strata.operators.history import current_versions, effective_end_dates, scd2_stamp, ts_ntz
from strata.operators.merge import DuplicateSourceKeys, delete_where, merge_counts, reject_duplicate_keys, scd1_merge
from strata.operators.profile import (
    distinct_values,
    duplicate_surplus,
    group_count,
    labelled_counts,
    preview,
    row_counts,
    sample_per_key,
    top_k,
    union_all,
)
from strata.operators.quality import (
    check_int_dates,
    check_key,
    check_range,
    check_whitespace,
    drop_null_keys,
    failed_samples,
    out_of_order,
    outside_domain,
    report,
)
from strata.operators.relate import enrich, fk_filter, lookup_key, not_in_parent, orphans, unique_lookup

__all__ = [
    "check_int_dates",
    "check_key",
    "check_range",
    "check_whitespace",
    "drop_null_keys",
    "failed_samples",
    "lookup_key",
    "out_of_order",
    "outside_domain",
    "preview",
    "report",
    "sample_per_key",
    "union_all",
    "ContractViolation",
    "DuplicateSourceKeys",
    "TableContract",
    "audit_columns",
    "current_versions",
    "delete_where",
    "distinct_values",
    "duplicate_surplus",
    "effective_end_dates",
    "enforce",
    "enrich",
    "fk_filter",
    "group_count",
    "keep_any",
    "keep_first",
    "keep_latest",
    "labelled_counts",
    "merge_counts",
    "not_in_parent",
    "orphans",
    "reject_duplicate_keys",
    "row_counts",
    "scd1_merge",
    "scd2_stamp",
    "top_k",
    "ts_ntz",
    "unique_lookup",
    "violations",
]
