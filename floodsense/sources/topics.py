"""Log topics: record encoding, decoding, publishing and subscribing.

Records follow Kafka's source schema (key, value, topic, partition, offset,
timestamp, timestampType). A record's key is the line's 0-based number in
its source file as 4 big-endian bytes; its value is the line as UTF-8.

The Kafka connector is used when it is on the classpath. Where it is not,
a topic can be kept as a *record folder*: Parquet files with the same
schema, which is also how captured records are stored. Both paths share
the encoding and decoding expressions below.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floodsense.functions.parsing import EVENT_FIELDS, with_parse_result
from floodsense.sources.numbering import number_lines, refuse_large_line_numbers

ACCESS_TOPIC = "weblog.access"

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def key_bytes(line_no):
    """4-byte big-endian encoding of a non-negative line number."""
    return F.unhex(F.lpad(F.hex(line_no), 8, "0"))


def key_number(key):
    """A 4-byte big-endian key read as an unsigned integer; null stays null."""
    return F.conv(F.hex(key), 16, 10).cast("bigint")


def value_text(value):
    """Record bytes as UTF-8 text, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def decode_records(records: DataFrame) -> DataFrame:
    """Keyed text lines from raw records; topic, partition and offset are copied."""
    return records.select(
        "topic",
        "partition",
        "offset",
        key_number(F.col("key")).alias("line_no"),
        value_text(F.col("value")).alias("line"),
    )


def encode_lines(lines: DataFrame, topic: str = ACCESS_TOPIC) -> DataFrame:
    """Records ``topic, key, value`` for numbered lines (``line_no``, ``line``)."""
    return lines.select(
        F.lit(topic).alias("topic"),
        key_bytes(F.col("line_no")).alias("key"),
        F.encode(F.col("line"), "UTF-8").alias("value"),
    )


def log_file_records(lines: DataFrame, topic: str = ACCESS_TOPIC) -> DataFrame:
    """Records for every distinct line of every log file, keyed by line number."""
    numbered = refuse_large_line_numbers(number_lines(lines.select("file_path", "byte_offset", "line")))
    return encode_lines(numbered, topic)


def kafka_available(spark: SparkSession) -> bool:
    jvm = spark.sparkContext._jvm
    try:
        jvm.java.lang.Class.forName("org.apache.spark.sql.kafka010.KafkaSourceProvider")
        return True
    except Exception:
        return False


def publish_to_kafka(records: DataFrame, options: Mapping[str, str]) -> None:
    """Write ``topic, key, value`` records with the Kafka connector."""
    records.write.format("kafka").options(**options).save()


def publish_to_folder(records: DataFrame, folder: str, partitions: int = 10) -> None:
    """Append records to a record folder, assigning partitions and offsets.

    Records are spread over ``partitions`` by key hash, like Kafka's default
    partitioner. Offsets come from ``monotonically_increasing_id`` above the
    folder's current largest offset: unique and increasing in write order
    within each task, assigned without any shuffle. The timestamp is the
    write time (create time).
    """
    spark = records.sparkSession
    part = F.pmod(F.xxhash64(F.col("key")), F.lit(partitions)).cast("int")
    try:
        base = spark.read.schema(RECORD_SCHEMA).parquet(folder).agg(
            F.coalesce(F.max("offset") + 1, F.lit(0))
        ).scalar()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        base = F.lit(0)
    records.select(
        "key",
        "value",
        "topic",
        part.alias("partition"),
        (F.monotonically_increasing_id() + base).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    ).write.mode("append").parquet(folder)


def read_topic(
    spark: SparkSession,
    topic: str,
    kafka_options: Mapping[str, str] | None = None,
    folder: str | None = None,
    records: DataFrame | None = None,
) -> DataFrame:
    """All records of ``topic`` from the earliest offset, each (partition, offset) once.

    Reads Kafka when ``kafka_options`` are given, otherwise a record folder
    or an already loaded records table. Copies of one record (same
    partition and offset) are delivered once; a producer retry sits at a
    new offset and is delivered again.
    """
    if kafka_options is not None:
        raw = (
            spark.read.format("kafka")
            .options(**kafka_options)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .load()
        )
        return raw
    if records is not None:
        raw = records.filter(F.col("topic") == topic)
    elif folder is not None:
        raw = spark.read.schema(RECORD_SCHEMA).parquet(folder).filter(F.col("topic") == topic)
    else:
        raise ValueError("give kafka_options, folder or records")
    return deliver_once(raw)


def deliver_once(records: DataFrame) -> DataFrame:
    """Keep one copy of records captured more than once (same topic, partition, offset)."""
    return records.dropDuplicates(["topic", "partition", "offset"])


def subscribed_lines(records: DataFrame) -> DataFrame:
    """Keyed lines of delivered records: partition, offset, line_no, line, ts."""
    return records.select(
        "partition",
        "offset",
        key_number(F.col("key")).alias("line_no"),
        value_text(F.col("value")).alias("line"),
        F.col("timestamp").alias("ts"),
    )


def with_record_parse(records: DataFrame) -> DataFrame:
    """Parse record values; adds event fields, ``arrival`` and ``reason``.

    A null value is set aside as ``null_value``; other failures carry the
    line parser's reasons.
    """
    lines = records.select(
        "partition",
        "offset",
        F.col("timestamp").alias("arrival"),
        F.col("value").isNull().alias("_null_value"),
        value_text(F.col("value")).alias("line"),
    )
    parsed = with_parse_result(lines, "line")
    reason = F.when(F.col("_null_value"), F.lit("null_value")).otherwise(F.col("reason"))
    return parsed.select(
        "partition", "offset", "arrival", *EVENT_FIELDS, reason.alias("reason"), "line"
    )


def topic_events(records: DataFrame) -> DataFrame:
    """Typed events from delivered records, with partition, offset and arrival."""
    parsed = with_record_parse(records)
    return parsed.filter(F.col("reason").isNull()).select(
        "partition", "offset", "arrival", *EVENT_FIELDS
    )
