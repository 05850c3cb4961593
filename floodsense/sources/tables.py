"""Readers for the tables a deployment keeps in one folder.

``log_lines`` holds lines as a text reader returns them (file_path,
file_mtime, byte_offset, line); ``topic_records`` holds records captured
from the log topics in Kafka's source schema; ``raw_log_files`` holds whole log
files as bytes (file_path, file_mtime, content); ``detector_settings`` lists
configured detector runs. Every reader names only the columns it is asked
for so that the Parquet scan prunes the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

LOG_LINES = "log_lines"
TOPIC_RECORDS = "topic_records"
RAW_LOG_FILES = "raw_log_files"
DETECTOR_SETTINGS = "detector_settings"
#: Session setting: how many partitions to spread lines and records over before parsing.
INPUT_PARTITIONS = "spark.floodsense.inputPartitions"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """``df`` in as many partitions as the session's INPUT_PARTITIONS asks for, if it does.

    Parsing is bound by the processor, so a table stored as a few large row
    groups gains from it. Without the setting the scan's own splits stay.
    """
    wanted = df.sparkSession.conf.get(INPUT_PARTITIONS, None)
    return df.repartition(int(wanted)) if wanted else df


def read_table(
    spark: SparkSession, tables_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def log_lines(spark: SparkSession, tables_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return spread(read_table(spark, tables_dir, LOG_LINES, columns))


def topic_records(
    spark: SparkSession, tables_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    return spread(read_table(spark, tables_dir, TOPIC_RECORDS, columns))


def detector_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DETECTOR_SETTINGS)
