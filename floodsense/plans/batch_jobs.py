"""Batch jobs over the ``log_lines`` and ``topic_records`` tables.

Each function takes a session and the folder holding the tables and
returns the job's result as a lazy DataFrame. Defaults are the deployed
settings: 3 s intervals, 30 s windows every 9 s, a windowed limit of 40
requests and a lifetime limit of 75.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodsense.functions.parsing import REJECT_REASONS, parse_access_log, with_parse_result
from floodsense.functions.parsing import rejected_lines as _rejected_lines
from floodsense.operators import approx, behaviour, reports, traffic
from floodsense.operators.counts import (
    interval_counts,
    lifetime_counts,
    lifetime_history,
    sliding_counts,
)
from floodsense.operators.detectors import (
    LIFETIME_LIMIT,
    WINDOWED_LIMIT,
    detect_lifetime,
    detect_windowed,
)
from floodsense.operators.incidents import incident_evidence
from floodsense.operators.summaries import source_summaries, sources_by_period
from floodsense.sources import tables
from floodsense.sources.numbering import number_lines as _number_lines
from floodsense.sources.numbering import refuse_large_line_numbers
from floodsense.sources.topics import (
    ACCESS_TOPIC,
    decode_records as _decode_records,
    read_topic,
    subscribed_lines,
    topic_events as _topic_events,
)
from floodsense.workspace import new_run_dir, write_once

LINE_COLUMNS = ["file_path", "byte_offset", "line"]


def log_events(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Parsed events of ``log_lines``: file_path, byte_offset, *extra and the event fields."""
    lines = tables.log_lines(spark, tables_dir, ["file_path", "byte_offset", *extra, "line"])
    return parse_access_log(lines)


def access_topic_records(spark: SparkSession, tables_dir: str, topic: str = ACCESS_TOPIC) -> DataFrame:
    """Captured records of one topic, each (partition, offset) once."""
    return read_topic(spark, topic, records=tables.topic_records(spark, tables_dir))


def access_topic_events(spark: SparkSession, tables_dir: str, topic: str = ACCESS_TOPIC) -> DataFrame:
    """Events of one topic, each (partition, offset) once; copies are dropped after the parse, when rows are small."""
    records = tables.topic_records(spark, tables_dir).filter(F.col("topic") == topic)
    return _topic_events(records).dropDuplicates(["partition", "offset"])


# -- parsing and input quality ---------------------------------------------

def parse_access_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events for every valid log line."""
    return log_events(spark, tables_dir)


def rejected_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that are not valid events, with the first reason that applies."""
    return _rejected_lines(tables.log_lines(spark, tables_dir, LINE_COLUMNS))


def reject_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log file: lines parsed and lines set aside per reason."""
    lines = tables.log_lines(spark, tables_dir, ["file_path", "line"])
    per_file = with_parse_result(lines).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in REJECT_REASONS],
    )
    return per_file.withColumn("valid_share", F.col("valid") / F.col("total"))


def reread_rows_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file, offset) positions that occur in more than one row."""
    lines = tables.log_lines(spark, tables_dir, ["file_path", "byte_offset"])
    return (
        lines.groupBy("file_path", "byte_offset").agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def clock_skew_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events stamped after their file was written or more than two hours before."""
    return traffic.clock_skew(log_events(spark, tables_dir, ("file_mtime",)))


def number_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0-based line numbers per log file, in byte-offset order; numbers past 2^31 - 1 fail the job."""
    numbered = refuse_large_line_numbers(_number_lines(tables.log_lines(spark, tables_dir, LINE_COLUMNS)))
    return numbered.select("file_path", "byte_offset", "line_no", "line")


# -- counts -----------------------------------------------------------------

def interval_ip_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interval_counts(log_events(spark, tables_dir))


def sliding_ip_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sliding_counts(log_events(spark, tables_dir))


def lifetime_ip_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifetime_counts(log_events(spark, tables_dir))


def lifetime_count_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifetime_history(log_events(spark, tables_dir))


# -- detectors and their reports ----------------------------------------------

def detect_windowed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IPs over 40 requests in a 30 s window (every 9 s), per window."""
    return detect_windowed(log_events(spark, tables_dir), WINDOWED_LIMIT)


def detect_lifetime_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IPs over 75 requests in the whole log."""
    return detect_lifetime(log_events(spark, tables_dir), LIFETIME_LIMIT)


def lifetime_suspect_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.lifetime_suspect_history(log_events(spark, tables_dir), LIFETIME_LIMIT)


def attack_status_lifetime_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.attack_status_lifetime(log_events(spark, tables_dir), LIFETIME_LIMIT)


def attack_status_windowed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.attack_status_windowed(log_events(spark, tables_dir), WINDOWED_LIMIT)


def suspect_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.suspect_alerts(detect_windowed_job(spark, tables_dir), WINDOWED_LIMIT)


def lifetime_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A warning with the running count whenever an IP over 75 requests sends more."""
    return reports.lifetime_alerts(lifetime_history(log_events(spark, tables_dir)), LIFETIME_LIMIT)


def status_code_mix_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.status_mix(log_events(spark, tables_dir))


def new_source_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.new_sources(log_events(spark, tables_dir))


def suspect_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.suspect_summary(detect_windowed_job(spark, tables_dir))


def suspect_episodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.suspect_episodes(detect_windowed_job(spark, tables_dir))


def peak_window_per_ip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.peak_windows(sliding_counts(log_events(spark, tables_dir)))


def detector_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.detector_comparison(log_events(spark, tables_dir), WINDOWED_LIMIT)


def limit_sweep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.limit_sweep(log_events(spark, tables_dir))


# -- traffic profiles and extra detectors -------------------------------------

def interval_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.interval_totals(log_events(spark, tables_dir))


def hourly_traffic_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.hourly_summary(log_events(spark, tables_dir))


def source_entropy_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.source_entropy(log_events(spark, tables_dir))


def error_response_detector_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.error_responses(log_events(spark, tables_dir))


def traffic_uptick_detector_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.traffic_upticks(log_events(spark, tables_dir))


def subnet_flood_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.subnet_floods(log_events(spark, tables_dir)).select(
        "window_start", "window_end", "subnet", "requests", "distinct_ips"
    )


def agent_flood_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.agent_floods(log_events(spark, tables_dir)).select(
        "window_start", "window_end", "user_agent", "requests", "distinct_ips"
    )


def attack_incident_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each attack's IP requested and how the servers answered; the log is parsed once."""
    events = log_events(spark, tables_dir).select("ip", "ts", "request", "status", "bytes", "user_agent")
    events = write_once(events, "incident-events")
    episodes = write_once(reports.suspect_episodes(detect_windowed(events, WINDOWED_LIMIT)), "episodes")
    return incident_evidence(events, episodes)


def distinct_sources_by_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct clients and suspects per hour, day and in all, from summaries of ten minutes each."""
    intervals = write_once(interval_counts(log_events(spark, tables_dir)), "interval-counts")
    return sources_by_period(write_once(source_summaries(intervals), "source-summaries"))


# -- approximate answers --------------------------------------------------------

def approx_distinct_ips_total_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_total(log_events(spark, tables_dir))


def approx_distinct_sources_per_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_per_window(log_events(spark, tables_dir))


def approx_heavy_hitters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.heavy_hitters(log_events(spark, tables_dir))


def approx_window_count_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_window_count_quantiles(log_events(spark, tables_dir))


# -- behaviour ------------------------------------------------------------------

def ip_behaviour_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.behaviour_clusters(log_events(spark, tables_dir))


def learned_rate_baseline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.learned_rate_outliers(log_events(spark, tables_dir))


# -- topics -----------------------------------------------------------------------

def decode_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every captured record as (topic, partition, offset, line_no, line)."""
    return _decode_records(tables.topic_records(spark, tables_dir, ["topic", "partition", "offset", "key", "value"]))


def topic_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of the access topic, written with a quarantine of records that do not parse."""
    from floodsense.plans.detection_job import load_topic_events
    records = tables.topic_records(spark, tables_dir).filter(F.col("topic") == ACCESS_TOPIC)
    events, _ = load_topic_events(records, new_run_dir(spark, "topic-events"))
    return events


def topic_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The access topic as keyed lines, read as a table (the stream's batch twin)."""
    return subscribed_lines(access_topic_records(spark, tables_dir))


def all_sources_windowed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windowed detection over log files and the access topic together, by event time."""
    from_files = log_events(spark, tables_dir).select("ip", "ts")
    from_topic = access_topic_events(spark, tables_dir).select("ip", "ts")
    return detect_windowed(from_files.unionByName(from_topic), WINDOWED_LIMIT)


def arrival_vs_event_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic suspects by arrival time and by event time, side by side."""
    return reports.clock_comparison(access_topic_events(spark, tables_dir), WINDOWED_LIMIT)
