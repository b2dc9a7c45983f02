"""Reusable DataFrame operators. Each takes DataFrames and column names and returns a
DataFrame; none reads or writes storage."""

from comptoir.operators.aggregate import count_and_revenue, group_max, publish_revenue
from comptoir.operators.basic import (
    count_distinct_keys,
    count_rows,
    distinct_values,
    filter_in_list,
    filter_not_null,
    filter_positive,
    join_star,
    limit_rows,
    project_columns,
    sort_descending,
)
from comptoir.operators.dedup import first_per_key, ordering
from comptoir.operators.keys import (
    dense_surrogate_key,
    extend_surrogate_keys,
    ordered_positions,
    unique_row_key,
)
from comptoir.operators.lookup import lookup_key
from comptoir.operators.quality import (
    QualityGateError,
    Rule,
    check_no_duplicates,
    check_not_null,
    check_positive,
    check_row_count,
    enforce_gate,
    failed_rules,
    quality_report,
)
from comptoir.operators.ranking import top_k_within

__all__ = [
    "check_no_duplicates",
    "check_not_null",
    "check_positive",
    "check_row_count",
    "count_distinct_keys",
    "count_rows",
    "distinct_values",
    "filter_in_list",
    "filter_not_null",
    "filter_positive",
    "join_star",
    "limit_rows",
    "project_columns",
    "sort_descending",
    "QualityGateError",
    "Rule",
    "count_and_revenue",
    "dense_surrogate_key",
    "enforce_gate",
    "extend_surrogate_keys",
    "failed_rules",
    "first_per_key",
    "group_max",
    "lookup_key",
    "ordered_positions",
    "ordering",
    "publish_revenue",
    "quality_report",
    "top_k_within",
    "unique_row_key",
]
