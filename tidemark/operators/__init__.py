"""DataFrame-to-DataFrame operators: change reduction, merges and checks."""

from tidemark.operators.cdc import (
    apply_cdc,
    apply_change_feed,
    batch_winners,
    cdc_events,
    change_rows,
    emit_changes,
    feed_winners,
    silver_events,
)
from tidemark.operators.changes import drop_preimages, latest_per_key, net_changes, project_changes
from tidemark.operators.checks import invalid_changes, key_violations, multiset_difference
from tidemark.operators.merge import apply_merge, merge_events

__all__ = [
    "apply_cdc",
    "apply_change_feed",
    "apply_merge",
    "batch_winners",
    "cdc_events",
    "change_rows",
    "drop_preimages",
    "emit_changes",
    "feed_winners",
    "invalid_changes",
    "key_violations",
    "latest_per_key",
    "merge_events",
    "multiset_difference",
    "net_changes",
    "project_changes",
    "silver_events",
]
