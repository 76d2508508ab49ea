"""CPU statistics: windowed mean and median, running peaks and count windows.

Window statistics are plain ``groupBy(key, window)`` aggregates, partially
aggregated before the shuffle. Exact medians rank the distinct values of a window by a
sort that can spill (see :mod:`pulsegrid.operators.quantiles`); the approximate variant
uses a fixed-size quantile sketch.

Running peaks and count windows are ordered scans per key; they go through the
bucketed prefix scan of :mod:`pulsegrid.operators.scan`, so a hot host is split
over many tasks instead of sitting in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.rates import byte_total
from pulsegrid.operators.quantiles import exact_median, median_from_histogram, value_histogram
from pulsegrid.operators.scan import running_scan
from pulsegrid.operators.windows import tumbling
from pulsegrid.plans.ingest import GOOD_CPU_LINES_SQL, parse_cpu_lines
from pulsegrid.sources.tables import read_feed, seq_width

MINUTE = 60
# Relative rank accuracy of the approximate median: 1 / APPROX_ACCURACY of the count.
APPROX_ACCURACY = 10_000

# Reference SQL (DuckDB dialect) for the jobs below.
_MINUTE_SQL = "to_timestamp(epoch_us(arrival_time) // 60000000 * 60) AS window_start, to_timestamp(epoch_us(arrival_time) // 60000000 * 60 + 60) AS window_end"
CPU_MINUTE_MEAN_SQL = f"""
SELECT host, {_MINUTE_SQL}, avg(usage) AS mean_usage, count(usage) AS samples
FROM ({GOOD_CPU_LINES_SQL}) g GROUP BY ALL
"""
CPU_MINUTE_MEDIAN_SQL = f"""
SELECT host, {_MINUTE_SQL}, median(usage) AS median_usage, count(usage) AS samples
FROM ({GOOD_CPU_LINES_SQL}) g GROUP BY ALL
"""
CPU_MINUTE_SUMMARY_SQL = f"""
SELECT host, {_MINUTE_SQL}, count(usage) AS samples, avg(usage) AS mean_usage,
       median(usage) AS median_usage, max(usage) AS peak_usage
FROM cpu_samples WHERE usage IS NOT NULL GROUP BY ALL
"""
CPU_PEAK_BY_HOST_SQL = f"""
SELECT host, arg_min(cpu, seq) AS cpu, max(usage) AS peak, count(*) AS samples, max(seq) AS last_seq
FROM ({GOOD_CPU_LINES_SQL}) g GROUP BY host
"""
_RUNNING_PEAK_SQL = """
SELECT seq, host,
       first_value(cpu) OVER (PARTITION BY host ORDER BY seq) AS cpu,
       max(usage) OVER (PARTITION BY host ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
FROM ({rows}) g
"""
CPU_RUNNING_PEAK_SQL = _RUNNING_PEAK_SQL.format(rows=GOOD_CPU_LINES_SQL)
CPU_SAMPLE_RUNNING_PEAK_SQL = _RUNNING_PEAK_SQL.format(rows="SELECT * FROM cpu_samples WHERE usage IS NOT NULL")
_COUNT_WINDOWS_SQL = """
SELECT {key}, (rn - 1) // {n} AS window_index, min(seq) AS first_seq, max(seq) AS last_seq, {agg}
FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY seq) AS rn FROM {rows}) t
GROUP BY ALL HAVING count(*) = {n}
"""
TRAFFIC_COUNT_WINDOWS_SQL = _COUNT_WINDOWS_SQL.format(
    key="channel", n=5, agg="CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes", rows="traffic_samples"
)
CPU_COUNT_WINDOW_MEAN_SQL = _COUNT_WINDOWS_SQL.format(
    key="host", n=10, agg="avg(usage) AS mean_usage", rows="(SELECT * FROM cpu_samples WHERE usage IS NOT NULL)"
)


# ------------------------------------------------------------ DataFrame level


def window_stats(df: DataFrame, key: str, time_col: str, size_s: int, **stats) -> DataFrame:
    """Per key and tumbling window: ``stats[out] = aggregate Column``."""
    return (
        tumbling(df, time_col, size_s)
        .groupBy(key, "window_start", "window_end")
        .agg(*[agg.alias(out) for out, agg in stats.items()])
    )


def running_peak(
    samples: DataFrame, key: str = "host", value: str = "usage", order: str = "seq", width: int | None = None
) -> DataFrame:
    """Each row with ``peak`` (greatest ``value`` of its key so far, this row included)
    and ``cpu`` replaced by the key's first ``cpu`` in ``order``."""
    scanned = running_scan(
        samples.withColumnRenamed("cpu", "_row_cpu"),
        order,
        [key],
        running_max={"peak": value},
        first_value={"cpu": "_row_cpu"},
        width=width,
    )
    return scanned.select(order, key, "cpu", "peak")


def peak_table(samples: DataFrame, key: str = "host", value: str = "usage", order: str = "seq") -> DataFrame:
    """One row per key: first ``cpu``, greatest ``value``, row count and last ``order``."""
    return samples.groupBy(key).agg(
        F.min_by("cpu", order).alias("cpu"),
        F.max(value).alias("peak"),
        F.count(F.lit(1)).alias("samples"),
        F.max(order).alias("last_seq"),
    )


def numbered_windows(rows: DataFrame, key: str, n: int, order: str = "seq", width: int | None = None, **stats) -> DataFrame:
    """Windows of ``n`` consecutive rows per key in ``order``, with ``n_rows``: below ``n`` in a key's last window only.

    Window ``k`` holds rows ``n*k+1 .. n*k+n``. ``stats[out]`` are aggregates over
    the window's rows.
    """
    numbered = running_scan(rows, order, [key], row_number="_rn", width=width)
    return (
        numbered.withColumn("window_index", F.floor((F.col("_rn") - 1) / F.lit(n)).cast("long"))
        .groupBy(key, "window_index")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min(order).alias("first_seq"),
            F.max(order).alias("last_seq"),
            *[agg.alias(out) for out, agg in stats.items()],
        )
    )


def count_windows(rows: DataFrame, key: str, n: int, order: str = "seq", width: int | None = None, **stats) -> DataFrame:
    """The full ones of :func:`numbered_windows`; incomplete tails are withheld."""
    return numbered_windows(rows, key, n, order, width, **stats).where(F.col("n_rows") == n).drop("n_rows")


# ------------------------------------------------------------------ the jobs


def cpu_minute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean usage over all cores per host per arrival-time minute (raw lines)."""
    samples = parse_cpu_lines(read_feed(spark, data_dir, "cpu_lines"))
    return window_stats(
        samples, "host", "arrival_time", MINUTE, mean_usage=F.avg("usage"), samples=F.count("usage")
    )


def cpu_minute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median usage over all cores per host per arrival-time minute (raw lines)."""
    samples = tumbling(parse_cpu_lines(read_feed(spark, data_dir, "cpu_lines")), "arrival_time", MINUTE)
    return exact_median(samples, ["host", "window_start", "window_end"], "usage", "median_usage", count="samples")


def cpu_minute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, exact median and peak usage per host per arrival-time minute (typed feed)."""
    window = ["host", "window_start", "window_end"]
    values = value_histogram(tumbling(read_feed(spark, data_dir, "cpu_samples"), "arrival_time", MINUTE), window, "usage")
    others = {"mean_usage": F.sum(F.col("usage") * F.col("_n")) / F.sum("_n"), "peak_usage": F.max("usage")}
    found = median_from_histogram(values, window, "usage", "median_usage", "samples", others)
    return found.select(*window, "samples", "mean_usage", "median_usage", "peak_usage")


def cpu_minute_median_approx(spark: SparkSession, data_dir: str, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate median usage per host per arrival-time minute with bounded rank error.

    The sketch keeps at most ``O(accuracy)`` entries per window whatever the row
    count, and always returns a value present in the window.
    """
    samples = read_feed(spark, data_dir, "cpu_samples").where(
        F.col("usage").isNotNull() & ~F.isnan("usage")
    )
    return window_stats(
        samples,
        "host",
        "arrival_time",
        MINUTE,
        median_usage=F.percentile_approx("usage", 0.5, accuracy),
        samples=F.count("usage"),
    )


def cpu_running_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every good CPU line in arrival order: the host's peak so far and first core."""
    return running_peak(parse_cpu_lines(read_feed(spark, data_dir, "cpu_lines")), width=seq_width(spark, data_dir, "cpu_lines"))


def cpu_sample_running_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every typed CPU sample with a usage, in arrival order: the host's peak so far."""
    samples = read_feed(spark, data_dir, "cpu_samples").where(F.col("usage").isNotNull())
    return running_peak(samples, width=seq_width(spark, data_dir, "cpu_samples"))


def cpu_peak_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final per-host peak table from the good CPU lines."""
    return peak_table(parse_cpu_lines(read_feed(spark, data_dir, "cpu_lines")))


def traffic_count_windows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Byte totals of every ``n`` consecutive rows per channel in arrival order."""
    rows = read_feed(spark, data_dir, "traffic_samples")
    return count_windows(
        rows, "channel", n, width=seq_width(spark, data_dir, "traffic_samples"), bytes=byte_total("bytes")
    ).select("channel", "window_index", "first_seq", "last_seq", "bytes")


def cpu_count_window_mean(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Mean usage of every ``n`` consecutive usable samples per host in arrival order."""
    rows = read_feed(spark, data_dir, "cpu_samples").where(F.col("usage").isNotNull())
    return count_windows(rows, "host", n, width=seq_width(spark, data_dir, "cpu_samples"), mean_usage=F.avg("usage")).select(
        "host", "window_index", "first_seq", "last_seq", "mean_usage"
    )
