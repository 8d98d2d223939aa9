"""Data-quality checks around the merge.

* ``key_violations``: snapshot keys that are NULL or held by several rows.
* ``invalid_changes``: change rows the merge will not treat as a valid change
  (missing key, or an operation other than exactly ``I``, ``U`` or ``D``).
* ``multiset_difference``: rows one table has more often than another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.ordering import OP_DELETE, OP_INSERT, OP_UPDATE
from tidemark.operators.merge import sql_name

NULL_KEY, BAD_OP = "null_key", "bad_op"


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Per violating key group: ``rows`` and ``distinct_rows`` (NULLs equal).

    A group violates when its key is NULL or it holds two or more rows. Whole
    rows are counted first (one row per distinct row with its multiplicity),
    then per key; both are partial (map-side) aggregations, so a key holding a
    large share of the rows is reduced before any shuffle.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_key = per_row.groupBy(key).agg(
        F.sum("__n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    )
    return per_key.where(F.col(key).isNull() | (F.col("rows") > 1))


def invalid_changes(changes: DataFrame, key: str, op_column: str = "OP") -> DataFrame:
    """Change rows with a NULL key (``null_key``) or a non-standard ``OP`` (``bad_op``)."""
    op = sql_name(op_column)
    bad = f"{op} IS NULL OR {op} NOT IN ('{OP_INSERT}', '{OP_UPDATE}', '{OP_DELETE}')"
    reason = f"CASE WHEN {sql_name(key)} IS NULL THEN '{NULL_KEY}' WHEN {bad} THEN '{BAD_OP}' END AS reason"
    return changes.selectExpr("*", reason).where("reason IS NOT NULL")


def multiset_difference(left: DataFrame, right: DataFrame, left_side: str, right_side: str) -> DataFrame:
    """Surplus copies of each side over the other, tagged with ``side``."""
    cols = left.columns
    right = right.select(*cols)
    return left.exceptAll(right).withColumn("side", F.lit(left_side)).unionByName(
        right.exceptAll(left).withColumn("side", F.lit(right_side))
    )
