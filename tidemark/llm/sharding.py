"""Shards by jump consistent hashing: no ring, no table, few moves when shards are added."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key. With one more shard, keys stay or move to the new one."""
    state = keys.astype(np.uint64)
    shard, target = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    jumping = np.ones(len(keys), bool)
    while jumping.any():
        shard[jumping] = target[jumping]
        state = state * np.uint64(2862933555777941757) + np.uint64(1)
        chance = (state >> np.uint64(33)).astype(np.float64) + 1
        target = ((shard + 1) * (float(1 << 31) / chance)).astype(np.int64)
        jumping &= target < shards
    return shard


def assign_shards(df: DataFrame, key_column: str, shards: int, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """``df`` with ``shard``, ``slot`` and ``grown_shard``; columns of those names are replaced.

    The key and the number of shards alone decide the shard, so equal keys share
    one, NULL keys too. ``grown_shard`` is the key's shard once there is one more:
    the same, or the new one. ``slot`` counts a shard's rows from 0 without gaps.

    No task sees a whole shard: rows are numbered within buckets of about
    ``rows_per_bucket`` rows, whose sizes then give each bucket its first slot.
    A bucket is chosen by the whole row, so rows with one frequent key spread out.
    """
    columns = [c for c in df.columns if c not in ("shard", "slot", "grown_shard")]
    rows = df.select(*columns)

    def shard_of(count: int):
        @F.pandas_udf("int")
        def shard(keys: pd.Series) -> pd.Series:
            return pd.Series(jump_hash(keys.to_numpy(np.int64), count), dtype="int32")

        return shard(F.xxhash64(key_column))

    buckets = max(1, -(-rows.count() // (rows_per_bucket * shards)))
    placed = rows.select(
        *columns,
        shard_of(shards).alias("shard"),
        shard_of(shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64(F.lit("bucket"), *columns), F.lit(buckets)).alias("__bucket"),
    )
    sizes = placed.groupBy("shard", "__bucket").count()
    earlier = Window.partitionBy("shard").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("shard", "__bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__first"))
    order = Window.partitionBy("shard", "__bucket").orderBy(key_column)
    return (
        placed.withColumn("__row", F.row_number().over(order) - 1)
        .join(firsts, ["shard", "__bucket"])
        .select(*columns, "shard", (F.col("__first") + F.col("__row")).cast("long").alias("slot"), "grown_shard")
    )
