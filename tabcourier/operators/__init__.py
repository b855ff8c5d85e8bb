"""DataFrame -> DataFrame operators."""

from tabcourier.operators.audiences import tag_by_filter_sets
from tabcourier.operators.columns import (
    apply_filter_set,
    drop_columns,
    filter_equals,
    filter_in,
    insert_column_after,
    select_columns,
)
from tabcourier.operators.delivery import delivery_summary, resend_candidates, unique_replies
from tabcourier.operators.lookups import (
    key_conflicts,
    latest_status,
    lookup_profiles,
    readiness,
    resolve_names,
    upsert_profiles,
)
from tabcourier.operators.numbering import number_rows, split_even, split_of
from tabcourier.operators.reconcile import diff_both_ways, diff_rows, export_headers, field_changes, reconciliation_summary
from tabcourier.operators.reshape import (
    distinct_in_order,
    distinct_values,
    duplicate_cells,
    measure_lists,
    measure_order,
    pick_per_group,
    pivot_measures,
    pivot_measures_mean,
    sort_rows,
)

__all__ = [
    "apply_filter_set",
    "delivery_summary",
    "diff_both_ways",
    "diff_rows",
    "distinct_in_order",
    "distinct_values",
    "drop_columns",
    "duplicate_cells",
    "filter_equals",
    "filter_in",
    "insert_column_after",
    "key_conflicts",
    "latest_status",
    "lookup_profiles",
    "measure_lists",
    "measure_order",
    "number_rows",
    "pick_per_group",
    "pivot_measures",
    "pivot_measures_mean",
    "readiness",
    "export_headers",
    "field_changes",
    "reconciliation_summary",
    "resend_candidates",
    "resolve_names",
    "select_columns",
    "sort_rows",
    "split_even",
    "split_of",
    "tag_by_filter_sets",
    "unique_replies",
    "upsert_profiles",
]
