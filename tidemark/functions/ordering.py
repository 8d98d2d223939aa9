"""Ordering expressions that pick one winning change per key.

All rules are deterministic: the order column first (greatest wins, NULL
lowest), then the kind of change, then every orderable column in schema order
(greatest wins, NULL lowest). Rows that still tie are identical in every
orderable column, so any of them is the same answer.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Operation codes of change rows; any other value, NULL included, is a no-op.
OP_DELETE, OP_UPDATE, OP_INSERT = "D", "U", "I"

# Change types of a row-change feed.
INSERT = "insert"
UPDATE_PREIMAGE = "update_preimage"
UPDATE_POSTIMAGE = "update_postimage"
DELETE = "delete"


def op_rank(op: Column) -> Column:
    """Tie-break rank of an operation code: D, then U, then I, then anything else."""
    return (
        F.when(op == OP_DELETE, 3)
        .when(op == OP_UPDATE, 2)
        .when(op == OP_INSERT, 1)
        .otherwise(0)
    )


def change_rank(change_type: Column) -> Column:
    """Tie-break rank of a feed change type: delete, post-image, insert, other."""
    return (
        F.when(change_type == DELETE, 3)
        .when(change_type == UPDATE_POSTIMAGE, 2)
        .when(change_type == INSERT, 1)
        .otherwise(0)
    )


def _orderable(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return False
    if isinstance(dtype, T.ArrayType):
        return _orderable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(_orderable(f.dataType) for f in dtype.fields)
    return True


def orderable_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Columns in schema order that Spark can sort (map columns cannot be)."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if f.name not in skip and _orderable(f.dataType)]


def winner_order(df: DataFrame, first: Sequence[Column], exclude: Iterable[str] = ()) -> list[Column]:
    """``first`` sort keys, then every orderable column descending, NULLs last."""
    rest = [F.col(c).desc_nulls_last() for c in orderable_columns(df, exclude)]
    return list(first) + rest
