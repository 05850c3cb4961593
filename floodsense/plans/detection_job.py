"""The whole detection job and the loads around it.

``run_detection`` is the parse-and-sink job: lines are parsed once, bad
lines are set aside with their reason, a detector (any function from
events to suspect rows) runs on the good events, and the suspects of each
tick are written as text, one folder per tick. Everything here parses into
one table on shared storage (``write_parsed``) with a folder for events and
one for what was set aside, so that many detectors can run on it and a lost
executor costs a read, not a second parse.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodsense.functions.combined import COMBINED_FIELDS, with_combined_parse
from floodsense.functions.parsing import EVENT_FIELDS, with_parse_result
from floodsense.operators.detectors import Detector, windowed_detector
from floodsense.sinks.suspects import NO_MARKER, read_suspect_folders, write_suspect_folders
from floodsense.sources import tables
from floodsense.sources.topics import (
    ACCESS_TOPIC,
    log_file_records,
    publish_to_folder,
    publish_to_kafka,
    RECORD_SCHEMA,
    with_record_parse,
)
from floodsense.workspace import new_run_dir


@dataclass(frozen=True)
class DetectionOutputs:
    suspects_dir: str
    parsed_dir: str


def write_parsed(
    parsed: DataFrame, table_dir: str, by_date: bool = False, fields: Sequence[str] = EVENT_FIELDS
) -> tuple[DataFrame, DataFrame]:
    """Write parsed lines or records once; returns the events and what was set aside.

    ``parsed`` has the event ``fields``, the text in ``line`` and ``reason``. The
    table replaces what is at ``table_dir``. Its folders are ``valid=true`` and
    ``valid=false``, with ``by_date`` split further by the events' UTC
    ``event_date``.
    """
    keep = [c for c in parsed.columns if c not in (*fields, "line", "reason")]
    rejected = F.col("reason").isNotNull()
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int"))
    parts = {"valid": ~rejected} | ({"event_date": F.when(~rejected, day)} if by_date else {})
    rows = parsed.select(
        *keep,
        *fields,
        F.when(rejected, F.col("line")).alias("line"),
        "reason",
        *[column.alias(name) for name, column in parts.items()],
    )
    rows.write.mode("overwrite").partitionBy(*parts).parquet(table_dir)
    table = parsed.sparkSession.read.schema(rows.schema).parquet(table_dir)
    events = table.where("valid").select(*keep, *fields, *list(parts)[1:])
    return events, table.where("not valid").select(*keep, "line", "reason")


def run_detection(
    lines: DataFrame,
    detector: Detector,
    output_dir: str,
    tick_col: str = "window_end",
) -> DetectionOutputs:
    """Parse ``lines``, set bad ones aside, detect, write suspect folders per tick.

    Suspects without ``tick_col`` (a lifetime detector) are written under the
    end of the last event's second.
    """
    out = DetectionOutputs(f"{output_dir}/suspects", f"{output_dir}/parsed")
    events, _ = write_parsed(with_parse_result(lines, "line"), out.parsed_dir)
    suspects = detector(events)
    if tick_col not in suspects.columns:
        last = events.agg(F.max("ts") + F.expr("INTERVAL 1 SECOND")).scalar()
        suspects = suspects.withColumn(tick_col, last)
    write_suspect_folders(suspects, out.suspects_dir, tick_col)
    return out


def detection_pipeline(
    lines: DataFrame,
    detector: Detector,
    output_dir: str,
    checkpoint_dir: str | None = None,
    output_mode: str = "update",
    trigger: dict | None = None,
):
    """The whole job on a table or a stream of lines: parse, quarantine, detect, sink.

    A table runs ``run_detection`` once and returns its output folders. A
    stream starts two checkpointed queries and returns them (Spark's own
    ``StreamingQuery`` objects, to await or stop): one parses each line once
    into ``parsed``, the other runs the detector on the events and writes the
    suspects of each micro-batch as one text folder per batch
    (``suspects/tick=<batch id>``), replaced on retry.
    ``output_mode`` must suit the detector: ``update`` or ``complete`` for
    aggregations without a watermark, ``append`` with one.
    """
    if not lines.isStreaming:
        return run_detection(lines, detector, output_dir)
    if checkpoint_dir is None:
        raise ValueError("a streaming detection needs a checkpoint folder")
    from floodsense.streaming.ingest import ingest

    parse, events = ingest(
        with_parse_result(lines, "line"), f"{output_dir}/parsed", f"{checkpoint_dir}/parsed", trigger, files_per_batch=1
    )
    suspects = detector(events)

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.select("ip").distinct().withColumn("tick", F.lit(batch_id))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .options(**NO_MARKER).partitionBy("tick").text(f"{output_dir}/suspects")
        )

    writer = (
        suspects.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{checkpoint_dir}/detector")
        .foreachBatch(write)
    )
    detect = writer.trigger(**(trigger or {"availableNow": True})).start()
    return parse, detect


def batch_detection(spark: SparkSession, tables_dir: str, output_dir: str, limit: int = 40) -> DataFrame:
    """Lines, parse, windowed detector, text sink; returns the written (tick, ip) pairs."""
    lines = tables.log_lines(spark, tables_dir, ["file_path", "byte_offset", "line"])
    out = run_detection(lines, windowed_detector(limit), output_dir)
    return read_suspect_folders(spark, out.suspects_dir)


def load_access_events(lines: DataFrame, table_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load a log: the events, partitioned by UTC date, and the lines set aside.

    Both are replaced on every run, so a rerun adds no rows.
    """
    return write_parsed(with_parse_result(lines, "line"), table_dir, by_date=True)


def load_combined_log(lines: DataFrame, table_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load lines of the full combined log format: the events, and the lines set aside.

    Both are replaced on every run.
    """
    return write_parsed(with_combined_parse(lines, "line"), table_dir, fields=COMBINED_FIELDS)


def load_topic_events(records: DataFrame, table_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse captured records of one topic, each (partition, offset) once, into events and a rest.

    Null values and lines that do not parse are set aside with their reason.
    Records are parsed before copies are dropped: events are smaller than lines.
    """
    return write_parsed(with_record_parse(records).dropDuplicates(["partition", "offset"]), table_dir)


def publish_text_files(
    spark: SparkSession,
    paths: str | list[str],
    topic: str = ACCESS_TOPIC,
    kafka_options: dict[str, str] | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Publish raw log files line by line, keyed by each line's number in its file."""
    from floodsense.sources.logfiles import read_log_files
    from floodsense.sources.numbering import number_file_lines, refuse_large_line_numbers
    from floodsense.sources.topics import encode_lines

    numbered = refuse_large_line_numbers(number_file_lines(read_log_files(spark, paths)))
    records = encode_lines(numbered, topic)
    if kafka_options is not None:
        publish_to_kafka(records, kafka_options)
        return records
    if folder is None:
        raise ValueError("give kafka_options or folder")
    publish_to_folder(records, folder)
    return spark.read.schema(RECORD_SCHEMA).parquet(folder).select("topic", "key", "value")


def publish_log_files(
    lines: DataFrame,
    topic: str = ACCESS_TOPIC,
    kafka_options: dict[str, str] | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Publish every distinct log line keyed by its line number; returns the records.

    Sends to Kafka when ``kafka_options`` are given, else appends to a
    record folder. Line numbers above 2^31 - 1 fail the job.
    """
    records = log_file_records(lines, topic)
    if kafka_options is not None:
        publish_to_kafka(records, kafka_options)
        return records
    if folder is None:
        raise ValueError("give kafka_options or folder")
    publish_to_folder(records, folder)
    spark = lines.sparkSession
    return spark.read.schema(RECORD_SCHEMA).parquet(folder).select("topic", "key", "value")


# -- entry points over a tables folder ------------------------------------------

def suspect_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the windowed suspects per tick and read the folders back."""
    from floodsense.plans.batch_jobs import detect_windowed_job

    root = new_run_dir(spark, "suspects")
    write_suspect_folders(detect_windowed_job(spark, tables_dir), root)
    return read_suspect_folders(spark, root)


def demo_suspect_readback_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct IPs found in every suspect folder a windowed detection run wrote."""
    root = new_run_dir(spark, "demo")
    out = batch_detection(spark, tables_dir, root)
    return out.select("ip").distinct()


def batch_detection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_detection(spark, tables_dir, new_run_dir(spark, "batch-detection"))


def load_access_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = new_run_dir(spark, "load")
    lines = tables.log_lines(spark, tables_dir, ["file_path", "byte_offset", "line"])
    events, _ = load_access_events(lines, f"{root}/events")
    return events


def combined_log_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of every line in the full combined format, referrers and named clients included."""
    lines = tables.log_lines(spark, tables_dir, ["file_path", "byte_offset", "line"])
    return load_combined_log(lines, new_run_dir(spark, "combined-log"))[0]


def custom_detector_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user-written detector plugged into the parse-and-sink job.

    The detector here flags, per 30 s window, IPs that hammer a single
    path: more than 20 requests of which at least 60% go to one request line.
    """

    def single_target(events: DataFrame) -> DataFrame:
        from floodsense.operators.counts import windowed_aggregate

        per_path = windowed_aggregate(events, 30, 9, ("ip", "request"), "ts")
        per_ip = per_path.groupBy("window_start", "window_end", "ip").agg(
            F.sum("requests").alias("requests"), F.max("requests").alias("top_path_requests")
        )
        return per_ip.filter(
            (F.col("requests") > 20) & (F.col("top_path_requests") >= F.col("requests") * 0.6)
        )

    root = new_run_dir(spark, "custom")
    lines = tables.log_lines(spark, tables_dir, ["file_path", "byte_offset", "line"])
    out = run_detection(lines, single_target, root)
    return read_suspect_folders(spark, out.suspects_dir)


def publish_log_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = tables.log_lines(spark, tables_dir, ["file_path", "byte_offset", "line"])
    return publish_log_files(lines, folder=new_run_dir(spark, "topic"))


def replay_detection_demo_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the log files to a topic, then detect windowed floods by arrival time.

    As in a fast replay, arrival times are the publishing times, so the
    windows hold whatever arrived together; the result shows what
    arrival-time detection reports on a replayed log.
    """
    from floodsense.operators.detectors import detect_windowed
    from floodsense.sources.topics import read_topic, topic_events

    folder = new_run_dir(spark, "replay-topic")
    lines = tables.log_lines(spark, tables_dir, ["file_path", "byte_offset", "line"])
    publish_log_files(lines, folder=folder)
    events = topic_events(read_topic(spark, ACCESS_TOPIC, folder=folder))
    return detect_windowed(events, 40, time_col="arrival")
