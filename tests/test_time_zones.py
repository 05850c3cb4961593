"""Results are instants and UTC dates whatever the session time zone."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floodsense.plans import batch_jobs, detection_job


def _as_instants(df):
    cols = [
        F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


@pytest.mark.parametrize("job", [
    batch_jobs.hourly_traffic_summary_job,
    batch_jobs.detect_windowed_job,
    batch_jobs.interval_totals_job,
    batch_jobs.clock_skew_lines_job,
    detection_job.load_access_events_job,
], ids=lambda j: j.__name__)
def test_job_ignores_session_time_zone(spark, tables_dir, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = _as_instants(job(spark, tables_dir))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = _as_instants(job(spark, tables_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other
