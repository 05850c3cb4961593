"""Streaming jobs end to end: folder or topic in, checkpointed detection, results out.

Each job takes the input location, an output folder and a checkpoint folder
(both on storage every executor shares), runs the stream until the input
is drained and returns its result read back from the output, so a caller
sees exactly what a downstream reader would.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodsense.functions.parsing import EVENT_FIELDS
from floodsense.operators.detectors import LIFETIME_LIMIT, WINDOWED_LIMIT
from floodsense.session import DEFAULT_CONF, session_with
from floodsense.sinks.suspects import write_suspect_folders
from floodsense.sources.topics import ACCESS_TOPIC
from floodsense.streaming import detectors as sd
from floodsense.streaming.buckets import LeakyBucket, leaky_bucket_stream, read_bursts
from floodsense.streaming.ingest import ingest, ingest_topic
from floodsense.streaming.merge import run_totals_merge
from floodsense.streaming.sources import log_file_stream, topic_stream
from floodsense.streaming.status import attack_status_stream, read_attack_status
from floodsense.workspace import read_if_written

SINGLE_OPERATOR_KEY = "spark.sql.streaming.statefulOperator.allowMultiple"
ROCKSDB_KEY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def file_stream_session(spark: SparkSession, **conf: str) -> SparkSession:
    """A session for streams that take one file per batch, with ``conf`` on top.

    Every batch commits every partition of the state, however small the file. So
    state has one partition per core, not as many as large batch queries
    shuffle to. It is kept on disk, and a batch saves only what it changed.
    A file is split among the cores even if it is small, as parsing takes longer than opening it.
    """
    return session_with(spark, {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.streaming.stateStore.providerClass": DEFAULT_CONF["spark.sql.streaming.stateStore.providerClass"],
        ROCKSDB_KEY: "true",
        "spark.sql.files.openCostInBytes": str(256 << 10),
        **conf,
    })


def _events(parsed: DataFrame) -> DataFrame:
    keep = [c for c in parsed.columns if c not in (*EVENT_FIELDS, "reason", "line")]
    return parsed.filter(F.col("reason").isNull()).select(*keep, *EVENT_FIELDS)


# -- log files arriving in a folder ------------------------------------------------

def lifetime_line_detection(
    spark: SparkSession,
    landing: str,
    output_dir: str,
    checkpoint_dir: str,
    limit: int = LIFETIME_LIMIT,
    fmt: str = "parquet",
) -> DataFrame:
    """Lifetime detector over log files arriving in ``landing``, one file per batch.

    Lines are parsed once into ``lines``, bad ones with their reason; each
    batch writes the current suspects. Returns the suspects after the last batch.
    """
    parsed = sd.parsed_lines(log_file_stream(file_stream_session(spark), landing, fmt))
    _, events = ingest(parsed, f"{output_dir}/lines", f"{checkpoint_dir}/lines", files_per_batch=1)
    sd.run_to_end(sd.lifetime_suspects_stream(events, limit, output_dir, f"{checkpoint_dir}/lifetime"))
    return read_if_written(spark, "ip STRING, requests BIGINT", f"{output_dir}/current")


def text_log_detection(
    spark: SparkSession,
    landing: str,
    output_dir: str,
    checkpoint_dir: str,
    limit: int = LIFETIME_LIMIT,
) -> DataFrame:
    """Lifetime detector over raw text log files arriving in ``landing``, in order of their times.

    Only a line feed ends a line. ``cr_requests`` counts a suspect's events on
    lines that end in a carriage return. ``files`` reports lines, blank lines
    and carriage-return endings of each file; lines that are no events are set
    aside in ``lines``, text unchanged.
    """
    lines = log_file_stream(file_stream_session(spark), landing, "text").withColumns(
        {"has_cr": F.endswith("line", F.lit("\r")), "is_blank": F.col("line").isin("", "\r")}
    )
    _, events = ingest(sd.parsed_lines(lines), f"{output_dir}/lines", f"{checkpoint_dir}/lines", files_per_batch=1)
    with_cr = {"cr_requests": F.count_if("has_cr")}
    sd.run_to_end(sd.lifetime_suspects_stream(events, limit, output_dir, f"{checkpoint_dir}/lifetime", with_cr))
    text_file_report(spark, output_dir).write.mode("overwrite").parquet(f"{output_dir}/files")
    return read_if_written(spark, "ip STRING, requests BIGINT, cr_requests BIGINT", f"{output_dir}/current")


def text_file_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Lines, blank lines and lines ending in a carriage return of each ingested text file."""
    lines = read_if_written(spark, "file_path STRING, has_cr BOOLEAN, is_blank BOOLEAN", f"{output_dir}/lines")
    return lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_blank").alias("blank_lines"),
        F.count_if("has_cr").alias("cr_lines"),
    )


def lifetime_counts_resumable(
    spark: SparkSession,
    landing: str,
    output_dir: str,
    checkpoint_dir: str,
    fmt: str = "parquet",
    files_per_batch: int = 1,
) -> DataFrame:
    """Run (or resume) the checkpointed lifetime totals until the folder is drained.

    Called again with the same checkpoint after more files arrive, it
    continues where it stopped; with a new checkpoint it counts from the start.
    """
    events = _events(sd.parsed_lines(log_file_stream(file_stream_session(spark), landing, fmt, files_per_batch)))
    sd.run_to_end(sd.lifetime_totals_stream(events, output_dir, checkpoint_dir))
    return read_if_written(spark, "ip STRING, requests BIGINT", f"{output_dir}/totals")


def start_lifetime_totals(
    spark: SparkSession,
    landing: str,
    output_dir: str,
    checkpoint_dir: str,
    trigger: dict,
    fmt: str = "parquet",
):
    """Start the checkpointed lifetime totals as a long-running query."""
    events = _events(sd.parsed_lines(log_file_stream(file_stream_session(spark), landing, fmt)))
    return sd.lifetime_totals_stream(events, output_dir, checkpoint_dir, trigger)


def lifetime_update_report(
    spark: SparkSession,
    landing: str,
    output_dir: str,
    checkpoint_dir: str,
    limit: int = LIFETIME_LIMIT,
    fmt: str = "parquet",
) -> DataFrame:
    """Per batch, the offenders whose totals changed (update mode)."""
    events = _events(sd.parsed_lines(log_file_stream(file_stream_session(spark), landing, fmt)))
    sd.run_to_end(sd.lifetime_updates_stream(events, limit, output_dir, checkpoint_dir))
    updates = read_if_written(spark, "ip STRING, requests BIGINT, batch_id BIGINT", f"{output_dir}/updates")
    return updates.select("batch_id", "ip", "requests")


def lifetime_totals_merge(
    spark: SparkSession,
    landing: str,
    table_dir: str,
    checkpoint_dir: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Merge each arriving log file's per-IP counts into the totals table."""
    events = _events(sd.parsed_lines(log_file_stream(file_stream_session(spark), landing, fmt)))
    return run_totals_merge(events.select("ip", "ts"), table_dir, checkpoint_dir)


def windowed_append_detection(
    spark: SparkSession,
    landing: str,
    output_dir: str,
    checkpoint_dir: str,
    limit: int = WINDOWED_LIMIT,
    watermark: str = sd.WATERMARK_DELAY,
    fmt: str = "parquet",
) -> DataFrame:
    """Windowed detector by event time with a watermark over a file stream.

    Returns the closed windows over the limit, each emitted once.
    """
    # With one stateful operator, late rows are filtered against the watermark
    # computed before the current batch (Spark's multi-operator mode would use
    # the one before the previous batch instead).
    own = file_stream_session(spark, **{SINGLE_OPERATOR_KEY: "false"})
    events = _events(sd.parsed_lines(log_file_stream(own, landing, fmt)))
    for _ in range(2):
        # a drained availableNow run may leave windows that the last
        # batch's watermark closed; a run with no new data emits them
        sd.run_to_end(sd.windowed_suspects_stream(
            events, limit, output_dir, checkpoint_dir, watermark=watermark
        ))
    return sd.read_alerts(spark, output_dir).drop("batch_id")


def windowed_update_report(
    spark: SparkSession,
    landing: str,
    output_dir: str,
    checkpoint_dir: str,
    limit: int = WINDOWED_LIMIT,
    fmt: str = "parquet",
) -> DataFrame:
    """Per batch, the offenders whose windows have grown, with the count so far.

    Alerts come before a window closes, and no event is too late.
    """
    events = _events(sd.parsed_lines(log_file_stream(file_stream_session(spark), landing, fmt)))
    sd.run_to_end(sd.growing_windows_stream(events, limit, output_dir, checkpoint_dir))
    return sd.read_alerts(spark, output_dir).select("batch_id", "window_start", "window_end", "ip", "requests")


def late_rows_report(
    spark: SparkSession,
    landing: str,
    output_dir: str,
    checkpoint_dir: str,
    delay_seconds: float = 30,
    fmt: str = "parquet",
) -> DataFrame:
    """Per file batch: valid events and the (event, window) pairs the watermark drops."""
    parsed = sd.parsed_lines(log_file_stream(file_stream_session(spark), landing, fmt))
    # a file without valid lines is reported too
    times = parsed.select("file_path", F.when(F.col("reason").isNull(), F.col("ts")).alias("ts"))
    sd.run_to_end(sd.late_pairs_stream(times, output_dir, checkpoint_dir, delay_seconds))
    return sd.read_late_report(spark, output_dir)


# -- topics ---------------------------------------------------------------------------

def topic_subscribe(
    spark: SparkSession,
    output_dir: str,
    checkpoint_dir: str,
    topic: str = ACCESS_TOPIC,
    kafka_options: Mapping[str, str] | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Read one topic from its earliest offset as keyed lines; returns what was delivered."""
    records = topic_stream(spark, topic, kafka_options, folder)
    sd.run_to_end(sd.topic_lines_stream(records, output_dir, checkpoint_dir))
    lines = "partition INT, offset BIGINT, line_no BIGINT, line STRING, ts TIMESTAMP"
    return read_if_written(spark, lines, output_dir)


def windowed_topic_detection(
    spark: SparkSession,
    output_dir: str,
    checkpoint_dir: str,
    topic: str = ACCESS_TOPIC,
    kafka_options: Mapping[str, str] | None = None,
    folder: str | None = None,
    limit: int = WINDOWED_LIMIT,
    files_per_batch: int | None = None,
) -> DataFrame:
    """The main job: stream the topic, parse, flag IPs per window by arrival time.

    Every window counts, those still open when the topic's records end
    included, however the records are spread over micro-batches.
    Records are parsed once into ``records``, unparseable ones with their
    reason; suspects are written per tick; offsets and window state live in
    the checkpoint, so a stopped job resumes where it left off.
    """
    events = ingest_topic(
        spark, topic, f"{output_dir}/records", f"{checkpoint_dir}/records", kafka_options, folder, files_per_batch
    )
    sd.run_to_end(
        sd.growing_windows_stream(events, limit, output_dir, f"{checkpoint_dir}/windows", time_col="arrival")
    )
    suspects = sd.read_latest_alerts(spark, output_dir)
    write_suspect_folders(suspects, f"{output_dir}/suspects")
    return suspects


def live_attack_status(
    spark: SparkSession,
    output_dir: str,
    checkpoint_dir: str,
    topic: str = ACCESS_TOPIC,
    kafka_options: Mapping[str, str] | None = None,
    folder: str | None = None,
    limit: int = WINDOWED_LIMIT,
    files_per_batch: int | None = None,
) -> DataFrame:
    """At every tick of the topic's time, how many IPs are over the windowed limit.

    ``read_attack_status`` gives the same answer as of the last batch at any
    time while the stream runs.
    """
    events = ingest_topic(
        spark, topic, f"{output_dir}/records", f"{checkpoint_dir}/records", kafka_options, folder, files_per_batch
    )
    sd.run_to_end(attack_status_stream(events, limit, output_dir, f"{checkpoint_dir}/status", time_col="arrival"))
    return read_attack_status(spark, output_dir)


def leaky_bucket_detection(
    spark: SparkSession,
    output_dir: str,
    checkpoint_dir: str,
    topic: str = ACCESS_TOPIC,
    kafka_options: Mapping[str, str] | None = None,
    folder: str | None = None,
    bucket: LeakyBucket = LeakyBucket(),
    files_per_batch: int | None = None,
) -> DataFrame:
    """Bursts in which a client's leaky bucket refused requests, by arrival time."""
    events = ingest_topic(
        spark, topic, f"{output_dir}/records", f"{checkpoint_dir}/records", kafka_options, folder, files_per_batch
    )
    sd.run_to_end(leaky_bucket_stream(events, output_dir, f"{checkpoint_dir}/buckets", bucket))
    return read_bursts(spark, output_dir)
