"""DataFrame-to-DataFrame operators over the long meta table."""

from metafold.operators.counts import (
    aggregate_values,
    approx_distinct_values,
    approx_top_values,
    approx_value_sessions,
    count_by_key,
    key_profile,
    top_values,
    top_values_one_key,
    value_counts,
)
from metafold.operators.quality import (
    check_sessionid_consistency,
    conflicting_values,
    dedupe_meta_records,
    key_name_collisions,
    validate_meta_records,
)
from metafold.operators.runs import carry_forward, limit_runs, number_runs, session_runs, split_sessions
from metafold.operators.select import hydrate, matching_sessions, non_null, select_keys, session_ids_from_records
from metafold.operators.sessions import (
    collapse_response,
    explode_entries,
    fold_sessions,
    key_lists,
    last_values,
    meta_pairs,
    pivot_collect,
    pivot_first,
    pivot_last,
    query_sessions,
    session_lists,
    session_maps,
    session_time,
    with_timestamp,
)

__all__ = [
    "aggregate_values",
    "approx_distinct_values",
    "approx_top_values",
    "approx_value_sessions",
    "carry_forward",
    "check_sessionid_consistency",
    "collapse_response",
    "conflicting_values",
    "count_by_key",
    "dedupe_meta_records",
    "explode_entries",
    "fold_sessions",
    "hydrate",
    "key_lists",
    "key_name_collisions",
    "key_profile",
    "last_values",
    "limit_runs",
    "matching_sessions",
    "meta_pairs",
    "non_null",
    "number_runs",
    "pivot_collect",
    "pivot_first",
    "pivot_last",
    "query_sessions",
    "select_keys",
    "session_ids_from_records",
    "session_lists",
    "session_maps",
    "session_runs",
    "session_time",
    "split_sessions",
    "top_values",
    "top_values_one_key",
    "validate_meta_records",
    "value_counts",
    "with_timestamp",
]
