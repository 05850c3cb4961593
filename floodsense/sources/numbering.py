"""Numbering the lines of each log file 0, 1, 2, … without a global sort.

A log file can be very large (one busy host may hold a third of all lines),
so lines are never gathered per file. Instead each file is cut into blocks
of ``block_bytes`` by byte offset:

1. each line is ranked inside its (file, block) by a partitioned window
   (a dense rank, so re-read copies of a line share its number), which
   holds at most one block's lines in a task, and one copy is kept;
2. the small table of per-block line counts is summed cumulatively per
   file, and the block's starting number is joined back.

The join is on (file, block), the same key the ranking window is
partitioned by, so the big side is not shuffled again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Byte span of one numbering block: bounds the lines one task ranks.
BLOCK_BYTES = 32 * 1024 * 1024
# Largest line number a 4-byte signed key can carry.
MAX_LINE_NO = 2**31 - 1


def number_lines(
    lines: DataFrame,
    file_col: str = "file_path",
    offset_col: str = "byte_offset",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``line_no``: the number of distinct smaller offsets in the same file.

    Input rows that repeat a (file, offset) pair are one line; one copy is
    kept. Other columns are carried along. The lines are shuffled once, by
    (file, block): the dense rank inside the block, the choice of one copy
    and the block's size are all computed on that partitioning.
    """
    blocked = lines.withColumn("_block", F.floor(F.col(offset_col) / F.lit(block_bytes)))
    in_block = Window.partitionBy(file_col, "_block").orderBy(offset_col)
    same_line = Window.partitionBy(file_col, "_block", offset_col).orderBy(offset_col)
    ranked = (
        blocked.withColumn("_rank", F.dense_rank().over(in_block) - 1)
        .withColumn("_copy", F.row_number().over(same_line))
        .filter(F.col("_copy") == 1)
        .drop("_copy")
    )
    block_sizes = ranked.groupBy(file_col, "_block").agg((F.max("_rank") + 1).alias("_n"))
    earlier = Window.partitionBy(file_col).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    bases = block_sizes.select(
        file_col, "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base")
    )
    numbered = ranked.join(bases, [file_col, "_block"])
    return numbered.withColumn("line_no", (F.col("_base") + F.col("_rank")).cast("bigint")).drop(
        "_block", "_rank", "_base"
    )


def refuse_large_line_numbers(numbered: DataFrame, limit: int = MAX_LINE_NO) -> DataFrame:
    """Fail the job when a line number does not fit the record key."""
    return numbered.filter(
        F.when(
            F.col("line_no") > F.lit(limit),
            F.raise_error(F.format_string("line number %d exceeds %d", F.col("line_no"), F.lit(limit))),
        ).otherwise(F.lit(True))
    )


def number_file_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` to lines read from raw text files, in file order.

    ``lines`` comes from ``read_log_files`` (``file_path``, ``split_start``,
    ``line``), whose rows carry no byte offset. Inside one task rows are
    read in file order, so ``monotonically_increasing_id`` ranks the lines
    of a split; the line counts of the file's earlier splits (a small
    table, one row per split) give each split's first number. A split is
    at most ``spark.sql.files.maxPartitionBytes``, which bounds every window
    partition.
    """
    with_order = lines.withColumn("_read", F.monotonically_increasing_id())
    in_split = Window.partitionBy("file_path", "split_start").orderBy("_read")
    ranked = with_order.withColumn("_rank", F.row_number().over(in_split) - 1)
    split_sizes = lines.groupBy("file_path", "split_start").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_path").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    bases = split_sizes.select(
        "file_path", "split_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base")
    )
    return (
        ranked.join(bases, ["file_path", "split_start"])
        .withColumn("line_no", (F.col("_base") + F.col("_rank")).cast("bigint"))
        .drop("_read", "_rank", "_base")
    )
