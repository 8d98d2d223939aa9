"""A bit field of fixed size that tells tasks which 64-bit values a table may hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bit_field(values: DataFrame, bits: int) -> np.ndarray:
    """``2 ** bits`` cells with a 1 for every ``value`` of the table, by its last bits."""
    cell = F.col("value").bitwiseAND(F.lit((1 << bits) - 1))
    fields = (
        values.groupBy(F.shiftright(cell, 6).alias("place"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(value & 63 as int))")).alias("cells"))
        .toArrow()
    )
    field = np.zeros(1 << (bits - 6), np.int64)
    field[fields["place"].to_numpy()] = fields["cells"].to_numpy()
    return field.view(np.uint64)


def in_field(field: np.ndarray, values: np.ndarray, bits: int) -> np.ndarray:
    """Whether the table may hold each of the values; never false for one that it holds."""
    cell = values & np.uint64((1 << bits) - 1)
    return (field[cell >> np.uint64(6)] >> (cell & np.uint64(63)) & np.uint64(1)).astype(bool)
