"""Whether there is an attack, at every tick of a running stream.

Requests per (window, IP) are counted in the stream's state. Each batch notes the
windows it touched and the suspects among them, then counts the suspects of
every tick anew for the hours it touched. The status table thus holds one row
per tick with traffic and is current after each batch; silent ticks are
filled in when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from floodsense.functions.grids import tick_grid
from floodsense.operators.counts import SLIDE_SECONDS, WINDOW_SECONDS, window_column
from floodsense.streaming.detectors import _start
from floodsense.workspace import read_if_written

SEEN = "window_end TIMESTAMP, ip STRING, hour BIGINT, batch_id BIGINT"
STATUS = "window_end TIMESTAMP, suspects BIGINT, hour BIGINT"


def _replace(df: DataFrame, path: str, *by: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def attack_status_stream(
    events: DataFrame,
    limit: int,
    output_dir: str,
    checkpoint_dir: str,
    time_col: str = "ts",
    length: float = WINDOW_SECONDS,
    slide: float = SLIDE_SECONDS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep ``output_dir/status`` current: suspects at each tick with events."""
    counts = events.groupBy(window_column(time_col, length, slide).alias("window"), "ip").agg(
        F.count(F.lit(1)).alias("requests")
    )

    def update(batch: DataFrame, batch_id: int) -> None:
        end = F.col("window.end")
        seen = batch.select(
            end.alias("window_end"),
            F.when(F.col("requests") > limit, F.col("ip")).alias("ip"),
            F.floor(F.unix_seconds(end) / 3600).alias("hour"),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        ).distinct()
        _replace(seen, f"{output_dir}/seen", "hour", "batch_id")
        # batches after this one exist only when it is repeated
        noted = read_if_written(batch.sparkSession, SEEN, f"{output_dir}/seen").where(F.col("batch_id") <= batch_id)
        touched = noted.where(F.col("batch_id") == batch_id).select("hour").distinct()
        suspects = F.count_distinct("ip").alias("suspects")
        status = noted.join(touched, "hour", "left_semi").groupBy("window_end", "hour").agg(suspects)
        _replace(status, f"{output_dir}/status", "hour")

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
    return _start(writer.foreachBatch(update), trigger)


def read_attack_status(spark: SparkSession, output_dir: str, slide: float = SLIDE_SECONDS) -> DataFrame:
    """(window_end, suspects, under_attack) at every tick so far, silent ones included."""
    status = read_if_written(spark, STATUS, f"{output_dir}/status").drop("hour")
    bounds = status.agg(F.min("window_end").alias("first"), F.max("window_end").alias("last"))
    suspects = F.coalesce("suspects", F.lit(0))
    ticks = tick_grid(bounds.where(F.col("first").isNotNull()), "first", "last", slide, out_col="window_end")
    return ticks.join(status, "window_end", "left").select(
        "window_end", suspects.alias("suspects"), (suspects > 0).alias("under_attack")
    )
