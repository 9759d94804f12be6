"""Bitmaps of hashes, small enough to send to every task.

A bitmap's size is bounded whatever the table's size, so broadcasting
one is always safe. It answers "maybe present" or "surely absent": rows it lets
through are settled by a join afterwards, so a crowded bitmap costs time and
never changes a result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.session import shuffles_removed

DEFAULT_BITS = 1 << 27  # 16 MiB
MOST_BITS = 1 << 30  # 128 MiB
BITS_PER_ROW = 32768  # what one value of bitmap_construct_agg holds


def fitting_bits(rows: int) -> int:
    """Bits that ``rows`` hashes fill by a thirtieth or so, within the bounds: a fuller bitmap lets more absent hashes through."""
    return min(max(DEFAULT_BITS, 1 << (32 * rows - 1).bit_length()), MOST_BITS)


def build_bitmap(df: DataFrame, column: str, bits: int = DEFAULT_BITS) -> np.ndarray:
    """A bitmap with the bit of every 64-bit hash in ``column`` set."""
    with shuffles_removed(df.sparkSession):
        at = df.select(F.pmod(F.col(column), F.lit(bits)).alias("at"))
        rows = (at.groupBy(F.floor(F.col("at") / BITS_PER_ROW).cast("int").alias("row"))
                .agg(F.bitmap_construct_agg(F.col("at") % BITS_PER_ROW).alias("part"))).collect()  # at most bits / 8 bytes in all
    bitmap = np.zeros(bits // 8, np.uint8)
    width = BITS_PER_ROW // 8
    for row in rows:
        bitmap[row.row * width:(row.row + 1) * width] = np.frombuffer(row.part, np.uint8)
    return bitmap


def maybe_in(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Per hash (signed or unsigned 64-bit), whether its bit is set."""
    at = hashes.view(np.uint64) & np.uint64(bitmap.size * 8 - 1)
    return (bitmap[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
