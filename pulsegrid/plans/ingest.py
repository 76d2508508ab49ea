"""Ingest jobs: typed rows, rejects with reasons, quality counts and feed merges.

The DataFrame functions (``parse_*``, ``*_rejects``) are the building blocks every
line-based job starts from; the ``(spark, data_dir)`` functions are the named jobs.
Parsing is pure column expressions, so a scan, the parse and the filter form one
code-generated stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.lines import DEFAULT_LOCAL_OFFSET, cpu_line_fields, traffic_line_fields
from pulsegrid.functions.timecols import hour_start
from pulsegrid.sources.tables import read_feed

CPU_TYPED_COLUMNS = ["seq", "arrival_time", "event_time", "host", "cpu", "usage"]

# Reference SQL (DuckDB dialect) for the ingest jobs, over tables registered as
# views under their names. Lists are 1-based there, so ``tok[1]`` is token 0.
CPU_TOKENS_SQL = "SELECT seq, arrival_time, line, string_split(line, ' ') AS tok FROM cpu_lines"
CPU_USAGE_OK_SQL = r"regexp_full_match(tok[4], '[ \t\r]*([+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)[ \t\r]*')"
GOOD_CPU_LINES_SQL = f"""
SELECT seq, arrival_time,
       CASE WHEN regexp_full_match(tok[1], '-?[0-9]+')
             AND abs(try_cast(tok[1] AS BIGINT)) <= 9000000000000
            THEN to_timestamp(try_cast(tok[1] AS BIGINT)) END AS event_time,
       tok[2] AS host, tok[3] AS cpu,
       try_cast(trim(tok[4], ' ' || chr(9) || chr(13)) AS DOUBLE) AS usage
FROM ({CPU_TOKENS_SQL}) t
WHERE len(tok) >= 4 AND {CPU_USAGE_OK_SQL}
"""
CPU_INGEST_SQL = GOOD_CPU_LINES_SQL
CPU_LINE_REJECTS_SQL = f"""
SELECT seq, line,
       CASE WHEN line = '' THEN 'empty' WHEN len(tok) < 4 THEN 'missing_token' ELSE 'bad_usage' END AS reason
FROM ({CPU_TOKENS_SQL}) t
WHERE NOT (len(tok) >= 4 AND {CPU_USAGE_OK_SQL})
"""
TRAFFIC_TOKENS_SQL = rf"""
SELECT seq, arrival_time, line, tok,
       CASE WHEN regexp_full_match(tok[3], '[+-]?[0-9]+') THEN try_cast(tok[3] AS BIGINT) END AS bytes,
       CASE WHEN regexp_full_match(tok[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}(\.[0-9]{{1,9}})?)?')
             AND substr(tok[1], 12, 2) <= '23'
            THEN to_timestamp(floor(epoch(try_cast(replace(tok[1], 'T', ' ') || '+08:00' AS TIMESTAMPTZ)))) END AS local_time
FROM (SELECT seq, arrival_time, line, string_split(line, ' ') AS tok FROM traffic_lines) t
"""
UNTIMED_TRAFFIC_LINES_SQL = f"""
SELECT seq, arrival_time, CASE WHEN local_time IS NOT NULL THEN local_time END AS event_time,
       tok[2] AS channel, bytes
FROM ({TRAFFIC_TOKENS_SQL}) t
WHERE len(tok) >= 3 AND bytes IS NOT NULL
"""
TRAFFIC_INGEST_SQL = UNTIMED_TRAFFIC_LINES_SQL
TRAFFIC_LINE_REJECTS_SQL = f"""
SELECT seq, line,
       CASE WHEN line = '' THEN 'empty' WHEN len(tok) < 3 THEN 'missing_token'
            WHEN bytes IS NULL THEN 'bad_bytes' ELSE 'bad_time' END AS reason
FROM ({TRAFFIC_TOKENS_SQL}) t
WHERE NOT (len(tok) >= 3 AND bytes IS NOT NULL AND local_time IS NOT NULL)
"""
TYPED_FEED_QUARANTINE_SQL = """
SELECT 'cpu' AS feed, seq, CASE WHEN event_time IS NULL THEN 'no_event_time' ELSE 'no_measure' END AS reason
FROM cpu_samples WHERE event_time IS NULL OR usage IS NULL
UNION ALL
SELECT 'traffic', seq, CASE WHEN event_time IS NULL THEN 'no_event_time' ELSE 'no_measure' END
FROM traffic_samples WHERE event_time IS NULL OR bytes IS NULL
"""
TRAFFIC_TYPED_COLUMNS = ["seq", "arrival_time", "event_time", "channel", "bytes"]


# ------------------------------------------------------------ DataFrame level


def classify_cpu_lines(lines: DataFrame) -> DataFrame:
    """Every CPU line with its typed fields, ``good`` flag and first failing ``reason``."""
    f = cpu_line_fields("line")
    return lines.select(
        "seq",
        "arrival_time",
        "line",
        f["good"].alias("good"),
        f["reason"].alias("reason"),
        f["event_time"].alias("event_time"),
        f["host"].alias("host"),
        f["cpu"].alias("cpu"),
        f["usage"].alias("usage"),
    )


def parse_cpu_lines(lines: DataFrame) -> DataFrame:
    """Good CPU lines as typed samples; repeats kept."""
    return classify_cpu_lines(lines).where("good").select(*CPU_TYPED_COLUMNS)


def cpu_rejects(lines: DataFrame) -> DataFrame:
    return classify_cpu_lines(lines).where(~F.col("good")).select("seq", "line", "reason")


def classify_traffic_lines(lines: DataFrame, offset: str = DEFAULT_LOCAL_OFFSET) -> DataFrame:
    f = traffic_line_fields("line", offset)
    return lines.select(
        "seq",
        "arrival_time",
        "line",
        f["untimed_good"].alias("untimed_good"),
        f["timed_good"].alias("timed_good"),
        f["reason"].alias("reason"),
        f["event_time"].alias("event_time"),
        f["channel"].alias("channel"),
        f["bytes"].alias("bytes"),
    )


def parse_traffic_lines(lines: DataFrame, timed: bool = False, offset: str = DEFAULT_LOCAL_OFFSET) -> DataFrame:
    """Untimed-good traffic lines as typed records (``event_time`` null where the
    timed rule fails); with ``timed=True`` only timed-good lines."""
    flag = "timed_good" if timed else "untimed_good"
    return classify_traffic_lines(lines, offset).where(flag).select(*TRAFFIC_TYPED_COLUMNS)


def traffic_rejects(lines: DataFrame, offset: str = DEFAULT_LOCAL_OFFSET) -> DataFrame:
    return classify_traffic_lines(lines, offset).where(~F.col("timed_good")).select("seq", "line", "reason")


def typed_quarantine_reasons(samples: DataFrame, measure: str, feed: str) -> DataFrame:
    """Typed rows that event-time jobs cannot use, with the first reason."""
    reason = F.when(F.col("event_time").isNull(), F.lit("no_event_time")).when(
        F.col(measure).isNull(), F.lit("no_measure")
    )
    return samples.select(F.lit(feed).alias("feed"), "seq", reason.alias("reason")).where(F.col("reason").isNotNull())


def quality_counts(classified: DataFrame, good_col: str, feed: str) -> DataFrame:
    return classified.groupBy(hour_start("arrival_time").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col(good_col), F.lit(1))).alias("good_lines"),
        F.count_distinct("line").alias("distinct_lines"),
    ).select(
        F.lit(feed).alias("feed"),
        "hour_start",
        "lines",
        "good_lines",
        (F.col("lines") - F.col("good_lines")).alias("bad_lines"),
        "distinct_lines",
    )


# ------------------------------------------------------------------ the jobs


def cpu_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed CPU samples from raw CPU lines (one row per good line)."""
    return parse_cpu_lines(read_feed(spark, data_dir, "cpu_lines"))


def traffic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed traffic records from raw traffic lines (one row per untimed-good line)."""
    return parse_traffic_lines(read_feed(spark, data_dir, "traffic_lines"))


def cpu_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every CPU line failing the CPU line rule, with the first reason."""
    return cpu_rejects(read_feed(spark, data_dir, "cpu_lines"))


def traffic_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every traffic line failing the timed traffic rule, with the first reason."""
    return traffic_rejects(read_feed(spark, data_dir, "traffic_lines"))


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly received, good, rejected and distinct line counts per raw feed."""
    cpu = quality_counts(classify_cpu_lines(read_feed(spark, data_dir, "cpu_lines")), "good", "cpu")
    traffic = quality_counts(
        classify_traffic_lines(read_feed(spark, data_dir, "traffic_lines")), "timed_good", "traffic"
    )
    return cpu.unionByName(traffic)


def merge_cpu_feeds(lines: DataFrame, samples: DataFrame) -> DataFrame:
    """Parsed raw CPU lines (feed ``lines``) and typed samples (feed ``samples``), keyed by feed and seq."""
    a = parse_cpu_lines(lines).select(F.lit("lines").alias("feed"), *CPU_TYPED_COLUMNS)
    b = samples.select(F.lit("samples").alias("feed"), *CPU_TYPED_COLUMNS)
    return a.unionByName(b)


def merge_traffic_feeds(lines: DataFrame, samples: DataFrame) -> DataFrame:
    a = parse_traffic_lines(lines).select(F.lit("lines").alias("feed"), *TRAFFIC_TYPED_COLUMNS)
    b = samples.select(F.lit("samples").alias("feed"), *TRAFFIC_TYPED_COLUMNS)
    return a.unionByName(b)


def typed_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows set aside before windows: no event time, or no measure."""
    cpu = typed_quarantine_reasons(read_feed(spark, data_dir, "cpu_samples"), "usage", "cpu")
    traffic = typed_quarantine_reasons(read_feed(spark, data_dir, "traffic_samples"), "bytes", "traffic")
    return cpu.unionByName(traffic)
