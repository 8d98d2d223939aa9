"""Operators on change rows and change feeds.

* ``latest_per_key``: one winning change per key within a batch.
* ``drop_preimages``: remove the before-image half of updates from a feed.
* ``net_changes``: one last effective feed change per key.
* ``project_changes``: run a silver model over feed rows, keeping the metadata.

Each is a per-key top-1 expressed as ``row_number() = 1`` over a key window.
Catalyst plans this with a partial ``WindowGroupLimit`` before the shuffle, so
every map task forwards at most one row per key: a key that holds a large
share of the batch does not land whole in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.ordering import (
    OP_DELETE,
    OP_INSERT,
    OP_UPDATE,
    UPDATE_PREIMAGE,
    change_rank,
    orderable_columns,
    winner_order,
)
from tidemark.operators.merge import sql_name
from tidemark.spec import FEED_COLUMNS, Model

_RN = "__rn"


def top1_per_key(df: DataFrame, key, order) -> DataFrame:
    """Keep the first row of each ``key`` group (a column or a list of them)
    under ``order``; NULL keys form one group."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def latest_per_key(df: DataFrame, key: str | list[str], order_by: str, op_column: str = "OP") -> DataFrame:
    """The change that a merge applies for each key of one batch.

    Greatest ``order_by`` wins, NULL lowest; ties go to operation D, U, I, other,
    then to greater values column by column in schema order, NULLs last.
    Keys compare exactly; NULL keys form a single group.
    """
    keys = ", ".join(map(sql_name, [key] if isinstance(key, str) else key))
    kind = f"CASE {sql_name(op_column)} WHEN '{OP_DELETE}' THEN 3 WHEN '{OP_UPDATE}' THEN 2 WHEN '{OP_INSERT}' THEN 1 ELSE 0 END DESC"
    values = [f"{sql_name(c)} DESC NULLS LAST" for c in orderable_columns(df)]
    order = ", ".join([f"{sql_name(order_by)} DESC NULLS LAST", kind, *values])
    # As SQL text, since every streamed micro-batch builds this plan anew.
    return df.selectExpr("*", f"row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS {_RN}").where(f"{_RN} = 1").drop(_RN)


def drop_preimages(feed: DataFrame) -> DataFrame:
    """Feed rows other than update pre-images; a NULL change type is removed as well."""
    return feed.where(F.col("_change_type") != UPDATE_PREIMAGE)


def net_changes(feed: DataFrame, key: str | list[str]) -> DataFrame:
    """The last effective feed change per ``key``.

    Pre-images (and NULL change types) are dropped; the greatest
    ``_commit_version`` wins, ties to delete, post-image, insert, other, then to
    greater values column by column, NULLs last.
    """
    rows = drop_preimages(feed)
    first = [
        F.col("_commit_version").desc_nulls_last(),
        change_rank(F.col("_change_type")).desc(),
    ]
    return top1_per_key(rows, key, winner_order(rows, first))


def project_changes(feed: DataFrame, model: Model) -> DataFrame:
    """Run ``model`` over feed rows, keeping the change metadata columns."""
    keep = tuple(c for c in FEED_COLUMNS if c in feed.columns)
    return model.apply(feed, keep=keep)
