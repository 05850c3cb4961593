"""Where jobs keep their own outputs and stream state.

A cluster names a shared folder in ``spark.checkpoint.dir``; jobs that need
scratch space (stream checkpoints, suspect folders, staged tables) make a
fresh, uniquely named folder below it and never touch anything else.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        f"{CHECKPOINT_DIR_KEY} is not set; configure a folder that every executor shares"
    )


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new folder path under the shared folder, unique to this run."""
    return f"{shared_dir(spark)}/floodsense/{label}-{uuid.uuid4().hex[:12]}"


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system of ``path`` and the path itself, for renames, times and listings."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop


def read_if_written(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """The Parquet table at ``path``; without rows while nothing was written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_once(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared one and read it back.

    What several consumers need is computed once, and a lost executor costs a
    read instead of a computation.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
