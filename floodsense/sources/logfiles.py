"""Reading raw access-log files as a table of lines.

``spark.read.text`` splits files across tasks by byte range. Lines are split
on line feeds only, so a carriage return before the line feed stays part of
the line, as in the line tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_log_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per line of the given files, folders or globs.

    Columns: ``file_path``, ``file_mtime`` (the file's modification time),
    ``split_start`` (start of the byte range the line was read from) and
    ``line``. Blank lines are kept. A missing path is an error.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.option("lineSep", "\n").text(list(paths))
    return raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_mtime"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )
