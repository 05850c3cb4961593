"""Run every enabled detector setting as its own checkpointed stream.

``detector_settings`` is a small configuration table (one row per run);
reading it on the driver is reading configuration, not data. Each topic that
a setting names is read from its earliest offset and parsed once. For each
enabled setting a streaming query counts the topic's events by the setting's
clock and window, writes suspects into the setting's output folder and keeps
its state in the setting's checkpoint folder (a fresh folder below the shared
one when the setting names none; likewise for a missing output folder). A
setting without a topic has nothing to read and finds nobody.

Windowed runs use update mode without a watermark, so every window's count
is exact however late a record arrives; the evidence rows of each batch are
kept and the final count of a window is its largest reported count.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodsense.operators.counts import SLIDE_SECONDS, WINDOW_SECONDS
from floodsense.sinks.suspects import write_suspect_folders
from floodsense.streaming.detectors import (
    growing_windows_stream,
    lifetime_suspects_stream,
    read_latest_alerts,
    run_to_end,
)
from floodsense.streaming.ingest import ingest_topic
from floodsense.workspace import new_run_dir, read_if_written

RESULT_SCHEMA = (
    "detector_id INT, window_start TIMESTAMP, window_end TIMESTAMP, ip STRING, requests BIGINT"
)


@dataclass(frozen=True)
class DetectorSetting:
    detector_id: int
    name: str
    kind: str
    request_limit: int
    window_seconds: int | None
    slide_seconds: int | None
    batch_seconds: int | None
    clock: str | None
    topic: str | None
    output_dir: str | None
    checkpoint_dir: str | None

    @property
    def trigger(self) -> dict:
        """The micro-batch interval of a continuous deployment of this run."""
        return {"processingTime": f"{self.batch_seconds or 3} seconds"}

    @property
    def time_col(self) -> str:
        """Events carry their own time and that of their arrival, which counts unless the clock is ``event``."""
        return "ts" if (self.clock or "").strip().lower() == "event" else "arrival"


def enabled_settings(settings: DataFrame) -> list[DetectorSetting]:
    """The enabled settings, with ``kind`` trimmed and lower-cased."""
    rows = (
        settings.filter(F.col("enabled"))
        .withColumn("kind", F.lower(F.trim("kind")))
        .orderBy("detector_id")
        .collect()
    )
    return [
        DetectorSetting(
            r.detector_id, r.name, r.kind, r.request_limit, r.window_seconds, r.slide_seconds,
            r.batch_seconds, r.clock, r.topic, r.output_dir, r.checkpoint_dir,
        )
        for r in rows
    ]


def _under(base_dir: str | None, path: str) -> str:
    if not base_dir:
        return path
    return f"{base_dir.rstrip('/')}/{path.lstrip('/')}"


def run_setting(
    setting: DetectorSetting, events: DataFrame, base_dir: str | None = None, trigger: dict | None = None
) -> DataFrame:
    """Run one setting over a stream of topic events until it is drained; return its suspects.

    With a processing-time trigger such as ``setting.trigger`` the call blocks
    while the stream runs, as a long-running job does, and returns once the
    stream is stopped.
    """
    spark = events.sparkSession
    out = (
        _under(base_dir, setting.output_dir)
        if setting.output_dir
        else new_run_dir(spark, f"detector-{setting.detector_id}-out")
    )
    state = (
        _under(base_dir, setting.checkpoint_dir)
        if setting.checkpoint_dir
        else new_run_dir(spark, f"detector-{setting.detector_id}")
    )
    if setting.kind == "lifetime":
        run_to_end(lifetime_suspects_stream(events, setting.request_limit, out, state, trigger=trigger))
        found = read_if_written(spark, "ip STRING, requests BIGINT", f"{out}/current")
        nothing = F.lit(None).cast("timestamp")
        found = found.withColumns({"window_start": nothing, "window_end": nothing})
    elif setting.kind == "windowed":
        length = WINDOW_SECONDS if setting.window_seconds is None else setting.window_seconds
        slide = SLIDE_SECONDS if setting.slide_seconds is None else setting.slide_seconds
        run_to_end(
            growing_windows_stream(
                events, setting.request_limit, out, state, setting.time_col, length, slide, trigger
            )
        )
        found = read_latest_alerts(spark, out)
        write_suspect_folders(found, f"{out}/suspects")
    else:
        raise ValueError(f"unknown detector kind {setting.kind!r} in setting {setting.detector_id}")
    number = F.lit(setting.detector_id).cast("int").alias("detector_id")
    return found.select(number, "window_start", "window_end", "ip", "requests")


def configured_detector_runs(
    spark: SparkSession,
    settings: DataFrame,
    base_dir: str | None = None,
    kafka_options: Mapping[str, str] | None = None,
    folder: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run every enabled setting; returns all settings' suspects together."""
    runs = [setting for setting in enabled_settings(settings) if setting.topic is not None]
    events = {}
    for topic in dict.fromkeys(setting.topic for setting in runs):
        table = new_run_dir(spark, "topic")
        events[topic] = ingest_topic(spark, topic, table, f"{table}-state", kafka_options, folder, files_per_batch)
    found = [run_setting(setting, events[setting.topic], base_dir) for setting in runs]
    return reduce(DataFrame.unionByName, found, spark.createDataFrame([], RESULT_SCHEMA))


def configured_detector_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every enabled setting over the captured topic records of ``tables_dir``.

    Output and checkpoint folders named by the settings are placed below a
    new folder under the shared checkpoint folder.
    """
    from floodsense.plans.stream_jobs import capture_glob
    from floodsense.sources.tables import detector_settings

    base = new_run_dir(spark, "configured")
    return configured_detector_runs(
        spark, detector_settings(spark, tables_dir), base_dir=base, folder=capture_glob(tables_dir)
    )
