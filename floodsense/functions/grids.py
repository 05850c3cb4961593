"""Dense tick grids and running totals that stay distributed.

Reports that must show silent ticks need every tick between two bounds,
and running totals need an order across the whole grid. Both are built in
two levels: coarse blocks (hours by default) first, then ticks inside each
block, so no single task generates or orders the whole grid; the coarse
level has one row per block, which is bounded by the time span, not by the
data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodsense.functions.timegrid import seconds_to_micros

BLOCK_SECONDS = 3600


def tick_grid(
    bounds: DataFrame,
    first_col: str,
    last_col: str,
    step_seconds: float,
    out_col: str = "tick",
    block_seconds: float = BLOCK_SECONDS,
) -> DataFrame:
    """Every tick from ``first`` to ``last`` (inclusive) every ``step`` seconds.

    ``bounds`` has one row per grid (usually a single global row); ticks are
    ``first + k * step``. The block size is rounded to a whole number of steps.
    """
    step = seconds_to_micros(step_seconds)
    per_block = max(1, seconds_to_micros(block_seconds) // step)
    first = F.unix_micros(F.col(first_col))
    n_ticks = (F.unix_micros(F.col(last_col)) - first) / F.lit(step)
    blocks = bounds.select(
        first.alias("_first"),
        n_ticks.cast("bigint").alias("_n"),
    ).select(
        "_first",
        "_n",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(F.col("_n") / F.lit(per_block)))).alias("_block"),
    )
    blocks = blocks.repartition("_block")
    lo = F.col("_block") * F.lit(per_block)
    hi = F.least(lo + F.lit(per_block - 1), F.col("_n"))
    ticks = blocks.select(
        "_first", F.explode(F.sequence(lo, hi)).alias("_k")
    )
    return ticks.select(F.timestamp_micros(F.col("_first") + F.col("_k") * F.lit(step)).alias(out_col))


def block_of(ts: Column, block_seconds: float = BLOCK_SECONDS) -> Column:
    step = F.lit(seconds_to_micros(block_seconds))
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, step)


def running_sum_by_time(
    df: DataFrame,
    time_col: str,
    value_col: str,
    out_col: str,
    block_seconds: float = BLOCK_SECONDS,
) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over rows with time <= this row's.

    ``time_col`` must be unique per row (a grid). Rows are ordered inside
    time blocks by a partitioned window; block totals are summed over the
    small block table and joined back.
    """
    blocked = df.withColumn("_blk", block_of(F.col(time_col), block_seconds))
    totals = blocked.groupBy("_blk").agg(F.sum(value_col).alias("_blk_total"))
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_blk", F.coalesce(F.sum("_blk_total").over(before), F.lit(0)).alias("_blk_base"))
    inside = Window.partitionBy("_blk").orderBy(time_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        blocked.withColumn("_in_blk", F.sum(value_col).over(inside))
        .join(offsets, "_blk")
        .withColumn(out_col, F.col("_blk_base") + F.col("_in_blk"))
        .drop("_blk", "_in_blk", "_blk_base")
    )
