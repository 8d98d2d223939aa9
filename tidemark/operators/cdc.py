"""Bronze and silver merges built from the change operators and the key merge.

* ``apply_cdc``: one batch of change rows into a bronze table, by key and ``OP``.
* ``cdc_events``: the same merge, also returning the row-change feed and the
  winners that changed nothing.
* ``apply_change_feed``: one batch of a bronze change feed into a silver table,
  by the silver key, through the silver model.

An insert on an existing key is ignored by default, as is the source's rule;
``insert_overwrites=True`` treats it as an update. With the default, a delete
and a re-insert of one key inside a single batch keeps the old row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.changes import latest_per_key, net_changes, project_changes
from tidemark.operators.merge import (
    CHANGES,
    ROWS,
    apply_merge,
    change_action,
    merge_events,
    op_action,
)
from tidemark.spec import Model, TableSpec, resolve


def change_rows(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """The row images of ``changes`` in ``spec``'s column order (provenance dropped)."""
    return changes.select(*[F.col(resolve(changes, c)).alias(c) for c in spec.columns])


def batch_winners(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """One winning change row per key of a batch."""
    return latest_per_key(change_rows(changes, spec), spec.key, spec.order_by, spec.op_column)


def cdc_events(
    target: DataFrame,
    winners: DataFrame,
    spec: TableSpec,
    insert_overwrites: bool = False,
    sections: Sequence[str] = (ROWS, CHANGES),
) -> DataFrame:
    """Merge already-deduplicated ``winners`` into bronze ``target``, tagged by section."""
    action = op_action(F.col(spec.op_column), insert_overwrites)
    return merge_events(target, winners, spec.key, action, spec.columns, sections)


def apply_cdc(
    target: DataFrame, changes: DataFrame, spec: TableSpec, insert_overwrites: bool = False
) -> DataFrame:
    """Bronze after merging one batch of change rows: one row per stored row."""
    action = op_action(F.col(spec.op_column), insert_overwrites)
    return apply_merge(change_rows(target, spec), batch_winners(changes, spec), spec.key, action, spec.columns)


def emit_changes(
    target: DataFrame, changes: DataFrame, spec: TableSpec, insert_overwrites: bool = False
) -> DataFrame:
    """Row changes (``_change_type`` plus row image) that merging ``changes`` causes."""
    events = cdc_events(change_rows(target, spec), batch_winners(changes, spec), spec, insert_overwrites, (CHANGES,))
    return events.select(*spec.columns, "_change_type")


def feed_winners(feed: DataFrame, model: Model) -> DataFrame:
    """The last effective change per bronze key, run through the silver model."""
    return project_changes(net_changes(feed, model.source_key), model)


def silver_events(
    silver: DataFrame,
    winners: DataFrame,
    model: Model,
    insert_overwrites: bool = False,
    sections: Sequence[str] = (ROWS, CHANGES),
) -> DataFrame:
    """Merge projected feed winners into ``silver`` on the silver key, tagged by section."""
    action = change_action(F.col("_change_type"), insert_overwrites)
    return merge_events(silver, winners, model.key, action, model.output_columns, sections)


def apply_change_feed(
    silver: DataFrame, feed: DataFrame, model: Model, insert_overwrites: bool = False
) -> DataFrame:
    """Silver after merging one batch of its bronze table's change feed."""
    action = change_action(F.col("_change_type"), insert_overwrites)
    return apply_merge(silver, feed_winners(feed, model), model.key, action, silver.columns)
