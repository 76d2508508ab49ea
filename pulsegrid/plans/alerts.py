"""Threshold alerts and arrival-time (processing-time) volume jobs.

Arrival time stands in for processing and ingestion time: the collector stamps
every row on receipt, so windows over ``arrival_time`` reproduce what a live
processing-time job computes, deterministically. Event-time jobs live in
:mod:`pulsegrid.plans.eventtime`.

All of these are one scan, a code-generated parse and filter, and at most one
partially aggregated shuffle on ``(key, window)``; sliding windows are summed per
slide-long pane before they are copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.rates import byte_total, mbps, strictly_above, strictly_below
from pulsegrid.functions.render import double_text, tuple_text
from pulsegrid.functions.timecols import local_date
from pulsegrid.operators.windows import sliding_sums, tumbling
from pulsegrid.plans.ingest import GOOD_CPU_LINES_SQL, UNTIMED_TRAFFIC_LINES_SQL, parse_cpu_lines, parse_traffic_lines
from pulsegrid.sources.tables import read_feed

HIGH_USAGE_PERCENT = 90.0
LOW_BANDWIDTH_MBPS = 100.0
MINUTE = 60

# Reference SQL (DuckDB dialect) for the jobs below; windows are whole UTC minutes.
_MINUTE_START_SQL = "to_timestamp(epoch_us({t}) // 60000000 * 60)"
_MINUTE_END_SQL = "to_timestamp(epoch_us({t}) // 60000000 * 60 + 60)"
_MBPS_SQL = "CAST({b} AS DOUBLE) * 8.0 / {r} / 1024.0 / 1024.0"

CPU_HIGH_USAGE_ALERT_SQL = f"""
SELECT seq, host, cpu, usage FROM ({GOOD_CPU_LINES_SQL}) g WHERE usage > 90.0 AND NOT isnan(usage)
"""
CPU_SAMPLE_HIGH_USAGE_ALERT_SQL = """
SELECT seq, event_time, host, cpu, usage FROM cpu_samples WHERE usage > 90.0 AND NOT isnan(usage)
"""
BANDWIDTH_MINUTE_ALERT_SQL = f"""
SELECT channel, {_MINUTE_START_SQL.format(t="arrival_time")} AS window_start,
       {_MINUTE_END_SQL.format(t="arrival_time")} AS window_end, CAST(sum(bytes) AS BIGINT) AS bytes
FROM ({UNTIMED_TRAFFIC_LINES_SQL}) g
GROUP BY ALL
HAVING {_MBPS_SQL.format(b="sum(bytes)", r=60)} < 100.0
"""
BANDWIDTH_SAMPLE_MINUTE_ALERT_SQL = f"""
SELECT channel, {_MINUTE_START_SQL.format(t="arrival_time")} AS window_start,
       {_MINUTE_END_SQL.format(t="arrival_time")} AS window_end, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes
FROM traffic_samples
GROUP BY ALL
HAVING {_MBPS_SQL.format(b="coalesce(sum(bytes), 0)", r=60)} < 100.0
"""
TRAFFIC_MINUTE_VOLUME_SQL = f"""
SELECT channel, {_MINUTE_START_SQL.format(t="arrival_time")} AS window_start,
       {_MINUTE_END_SQL.format(t="arrival_time")} AS window_end, count(*) AS rows,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes, {_MBPS_SQL.format(b="coalesce(sum(bytes), 0)", r=60)} AS mbps
FROM traffic_samples
GROUP BY ALL
"""
BANDWIDTH_EVENT_MINUTE_HISTORY_SQL = f"""
SELECT channel, {_MINUTE_START_SQL.format(t="event_time")} AS window_start,
       {_MINUTE_END_SQL.format(t="event_time")} AS window_end, count(*) AS rows,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes, {_MBPS_SQL.format(b="coalesce(sum(bytes), 0)", r=60)} AS mbps
FROM traffic_samples WHERE event_time IS NOT NULL
GROUP BY ALL
"""
TRAFFIC_LOCAL_DAY_VOLUME_SQL = f"""
SELECT channel, CAST(DATE '1970-01-01' + CAST((epoch_us(event_time) + 28800000000) // 86400000000 AS INTEGER) AS DATE) AS local_date,
       count(*) AS rows, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes,
       {_MBPS_SQL.format(b="coalesce(sum(bytes), 0)", r=86400)} AS mbps
FROM traffic_samples WHERE event_time IS NOT NULL
GROUP BY ALL
"""


# ------------------------------------------------------------ DataFrame level


def high_usage(samples: DataFrame, limit: float = HIGH_USAGE_PERCENT) -> DataFrame:
    """Samples whose usage is strictly above ``limit``; NaN and null never alert."""
    return samples.where(strictly_above(F.col("usage"), limit))


def alert_text(alerts: DataFrame, *fields: str) -> DataFrame:
    """``(f1,f2,...)`` text of each alert row; doubles are written the JVM way."""
    parts = []
    for name in fields:
        dtype = dict(alerts.dtypes)[name]
        parts.append(double_text(name) if dtype == "double" else F.col(name))
    return alerts.withColumn("text", tuple_text(*parts))


def arrival_minute_bytes(records: DataFrame, key: str = "channel", size_s: int = MINUTE) -> DataFrame:
    """Rows and byte totals per key and tumbling arrival-time window.

    ``bytes`` sums the non-null values and is 0 when all are null.
    """
    return (
        tumbling(records, "arrival_time", size_s)
        .groupBy(key, "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("rows"), byte_total("bytes").alias("bytes"))
    )


def low_bandwidth(windows: DataFrame, rate_seconds, limit: float = LOW_BANDWIDTH_MBPS) -> DataFrame:
    """Windows whose bandwidth over ``rate_seconds`` is strictly below ``limit`` Mbps."""
    return windows.where(strictly_below(mbps("bytes", rate_seconds), limit))


# ------------------------------------------------------------------ the jobs


def cpu_high_usage_alert(spark: SparkSession, data_dir: str, limit: float = HIGH_USAGE_PERCENT) -> DataFrame:
    """Every good CPU line whose usage is strictly above ``limit`` percent."""
    samples = parse_cpu_lines(read_feed(spark, data_dir, "cpu_lines"))
    return high_usage(samples, limit).select("seq", "host", "cpu", "usage")


def cpu_alert_lines(spark: SparkSession, data_dir: str, limit: float = HIGH_USAGE_PERCENT) -> DataFrame:
    """High-usage CPU alerts as ``(host,cpu,usage)`` text lines for a text sink."""
    return alert_text(cpu_high_usage_alert(spark, data_dir, limit), "host", "cpu", "usage").select("seq", "text")


def cpu_sample_high_usage_alert(spark: SparkSession, data_dir: str, limit: float = HIGH_USAGE_PERCENT) -> DataFrame:
    """Typed CPU samples whose usage is strictly above ``limit`` percent."""
    samples = read_feed(spark, data_dir, "cpu_samples")
    return high_usage(samples, limit).select("seq", "event_time", "host", "cpu", "usage")


def bandwidth_minute_alert(spark: SparkSession, data_dir: str, limit: float = LOW_BANDWIDTH_MBPS) -> DataFrame:
    """Channels whose arrival-minute bandwidth (raw lines) is below ``limit`` Mbps."""
    records = parse_traffic_lines(read_feed(spark, data_dir, "traffic_lines"))
    windows = arrival_minute_bytes(records)
    return low_bandwidth(windows, MINUTE, limit).select("channel", "window_start", "window_end", "bytes")


def bandwidth_sample_minute_alert(spark: SparkSession, data_dir: str, limit: float = LOW_BANDWIDTH_MBPS) -> DataFrame:
    """Channels whose arrival-minute bandwidth (typed samples) is below ``limit`` Mbps."""
    windows = arrival_minute_bytes(read_feed(spark, data_dir, "traffic_samples"))
    return low_bandwidth(windows, MINUTE, limit).select("channel", "window_start", "window_end", "bytes")


def bandwidth_sliding_arrival_alert(
    spark: SparkSession,
    data_dir: str,
    size_s: int = 60,
    slide_s: int = 15,
    limit: float = LOW_BANDWIDTH_MBPS,
) -> DataFrame:
    """Arrival-time windows of ``size_s`` every ``slide_s`` seconds below ``limit`` Mbps.

    The rate divisor is one minute, as in the tumbling alert.
    """
    records = parse_traffic_lines(read_feed(spark, data_dir, "traffic_lines"))
    windows = sliding_sums(records, ["channel"], "arrival_time", size_s, slide_s, sums={"bytes": "bytes"})
    return low_bandwidth(windows, MINUTE, limit).select("channel", "window_start", "window_end", "bytes")


def traffic_minute_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, bytes and Mbps per channel per arrival-time minute, unfiltered."""
    windows = arrival_minute_bytes(read_feed(spark, data_dir, "traffic_samples"))
    return windows.select(
        "channel", "window_start", "window_end", "rows", "bytes", mbps("bytes", MINUTE).alias("mbps")
    )


def bandwidth_event_minute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-channel bandwidth by one-minute event-time windows over all stored rows, none late."""
    samples = read_feed(spark, data_dir, "traffic_samples").where(F.col("event_time").isNotNull())
    windows = (
        tumbling(samples, "event_time", MINUTE)
        .groupBy("channel", "window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("rows"), byte_total("bytes").alias("bytes"))
    )
    return windows.select(
        "channel", "window_start", "window_end", "rows", "bytes", mbps("bytes", MINUTE).alias("mbps")
    )


def traffic_local_day_volume(spark: SparkSession, data_dir: str, offset_hours: int = 8) -> DataFrame:
    """Rows, bytes and mean Mbps per channel and calendar day at a fixed UTC offset."""
    samples = read_feed(spark, data_dir, "traffic_samples").where(F.col("event_time").isNotNull())
    days = samples.groupBy("channel", local_date("event_time", offset_hours * 3600).alias("local_date")).agg(
        F.count(F.lit(1)).alias("rows"), byte_total("bytes").alias("bytes")
    )
    return days.select("channel", "local_date", "rows", "bytes", mbps("bytes", 86400).alias("mbps"))
