"""Session jobs: activity sessions of channels and reporting sessions of hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.timecols import MICROS
from pulsegrid.operators.sessions import session_of_rows, sessions, time_width
from pulsegrid.sources.tables import read_feed

TRAFFIC_GAP_SECONDS = 60
HOST_SILENCE_SECONDS = 300


def traffic_sessions(spark: SparkSession, data_dir: str, gap_s: int = TRAFFIC_GAP_SECONDS) -> DataFrame:
    """Event-time activity sessions per channel, closed after ``gap_s`` seconds of silence."""
    samples = read_feed(spark, data_dir, "traffic_samples")
    return sessions(samples, ["channel"], "event_time", gap_s, sums={"bytes": "bytes"}).select(
        "channel", "session_start", "session_end", "rows", "bytes"
    )


def host_report_sessions(spark: SparkSession, data_dir: str, gap_s: int = HOST_SILENCE_SECONDS) -> DataFrame:
    """Reporting sessions per host, split by silences longer than ``gap_s`` seconds.

    ``cores`` counts distinct non-null core labels; rows are first reduced to
    distinct ``(host, time, cpu)`` triples so a hot session carries at most one
    row per core and time into the count.
    """
    samples = read_feed(spark, data_dir, "cpu_samples")
    width = time_width(samples, "event_time")
    spans = sessions(samples, ["host"], "event_time", gap_s, rows_name="samples", width=width)
    triples = samples.select("host", "event_time", "cpu").where(F.col("event_time").isNotNull()).distinct()
    cores = (
        session_of_rows(triples, ["host"], "event_time", gap_s, width)
        .groupBy("host", "session_start")
        .agg(F.count_distinct("cpu").alias("cores"))
    )
    return spans.join(cores, ["host", "session_start"]).select(
        "host", "session_start", "session_end", "samples", "cores"
    )
