"""Generic DataFrame -> DataFrame operators that take column names as arguments."""

from orderlake.operators.aggregate import aggregate
from orderlake.operators.columns import (
    categorize,
    category_domain,
    drop_columns,
    rename_columns,
    select_columns,
    to_timestamps,
    title_case_columns,
)
from orderlake.operators.joins import bounded_broadcast, chain_join, lookup_join
from orderlake.operators.ranking import count_strictly_below, cumulative_counts, running_max_before
from orderlake.operators.sketches import approx_distinct
from orderlake.operators.topk import top_k_per_group

__all__ = [
    "approx_distinct",
    "aggregate",
    "bounded_broadcast",
    "categorize",
    "category_domain",
    "chain_join",
    "count_strictly_below",
    "cumulative_counts",
    "drop_columns",
    "lookup_join",
    "rename_columns",
    "running_max_before",
    "select_columns",
    "title_case_columns",
    "to_timestamps",
    "top_k_per_group",
]
