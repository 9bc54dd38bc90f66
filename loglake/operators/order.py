"""Running maxima along an ordered key, computed in bounded pieces.

A topic partition is one ordered sequence that can hold a large share of all records, so a window
over a whole partition would put it into one task. Instead the order key (an offset) is cut into
fixed-width blocks. Each block's maximum is a small aggregate; a window over those block maxima
gives the carry-in from all earlier blocks, and a window inside each block finishes the job. No
task ever holds more than one block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def with_running_max_before(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out_col`` = greatest ``value_col`` among rows of the same group with a lower
    ``order_col`` (strictly lower; equal keys do not see each other). NULL for the first row.

    ``order_col`` must be an integer such as a topic offset or a time in microseconds.
    """
    if block_size < 1:
        raise ValueError("block_size must be positive")
    keys = [*group_cols, "_block"]
    blocked = df.withColumn("_block", F.floor(F.col(order_col) / F.lit(block_size)))
    block_max = blocked.groupBy(*keys).agg(F.max(value_col).alias("_block_max"))
    earlier_blocks = (
        Window.partitionBy(*group_cols).orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = block_max.select(*keys, F.max("_block_max").over(earlier_blocks).alias("_carry"))
    inside = (
        Window.partitionBy(*keys).orderBy(F.col(order_col))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        blocked.join(carry, on=keys, how="inner")
        .withColumn(out_col, F.greatest(F.col("_carry"), F.max(value_col).over(inside)))
        .drop("_block", "_carry")
    )
