"""User window functions applied to the typed feeds.

Shows the two distributed forms of :mod:`pulsegrid.operators.user_windows` on
both typed feeds, per key and one-minute arrival-time window:

* an accumulator ``(count, sum, sum of squares)`` finished into a mean and a
  population standard deviation;
* an associative reduce that keeps the greatest value.

The result has one row per feed, key and window holding at least one value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.operators.user_windows import window_accumulate, window_reduce
from pulsegrid.sources.tables import read_feed

MINUTE = 60


def user_window_stats(df: DataFrame, key: str, value: str, size_s: int = MINUTE) -> DataFrame:
    """Accumulator and reduce results per key and arrival-time window."""
    rows = df.select("seq", "arrival_time", F.col(key).alias("key"), F.col(value).cast("double").alias("value"))
    rows = rows.where(F.col("value").isNotNull())
    acc = window_accumulate(
        rows,
        ["key"],
        "arrival_time",
        size_s,
        accumulators={
            "n": F.count("value"),
            "total": F.sum("value"),
            "stddev": F.stddev_pop("value"),
        },
        finish={
            "mean": F.col("total") / F.col("n"),
            "stddev": F.col("stddev"),
        },
    )
    peak = window_reduce(rows, ["key"], "arrival_time", size_s, "value", lambda a, b: F.greatest(a, b), out="peak")
    return acc.join(peak, ["key", "window_start", "window_end"]).select(
        "key", "window_start", "window_end", F.col("n").alias("values"), "mean", "stddev", "peak"
    )


def keyed_window_user_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """User accumulator and reduce per host (CPU usage) and per channel (bytes) per minute."""
    cpu = user_window_stats(read_feed(spark, data_dir, "cpu_samples"), "host", "usage")
    traffic = user_window_stats(read_feed(spark, data_dir, "traffic_samples"), "channel", "bytes")
    return cpu.select(F.lit("cpu").alias("feed"), "*").unionByName(
        traffic.select(F.lit("traffic").alias("feed"), "*")
    )
