"""Gap-based sessions per key, computed without holding a key in one task.

A key's rows, ordered by time, start a new session whenever a time is more than
``gap`` after the previous distinct time; a row exactly ``gap`` later joins.
A session runs from its first time to its last time plus ``gap``.

Rows are first collapsed to distinct ``(key, time)`` points (map-side combined),
then two bucketed prefix scans over the points find, for each point, the previous
distinct time and the latest session start at or before it. Both scans split a
hot key over many tasks (see :mod:`pulsegrid.operators.scan`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.rates import exact_total, saturated
from pulsegrid.functions.timecols import MICROS
from pulsegrid.operators.scan import bucket_width, running_scan


def session_points(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_s: int,
    point_aggs: Mapping[str, Column] | None = None,
    width: int | None = None,
) -> DataFrame:
    """Distinct ``(keys, time)`` points with ``session_start`` (microseconds).

    ``point_aggs[out]`` are aggregates over the rows of each point, kept as columns.
    ``width`` is the time range (microseconds) per scan bucket; by default it is
    sized from the time column of ``df`` alone, before any grouping.
    """
    point_aggs = dict(point_aggs or {})
    if width is None:
        width = time_width(df, time_col)
    points = (
        df.where(F.col(time_col).isNotNull())
        .groupBy(*keys, F.unix_micros(F.col(time_col)).alias("_t"))
        .agg(F.count(F.lit(1)).alias("_rows"), *[a.alias(o) for o, a in point_aggs.items()])
    )
    with_prev = running_scan(points, "_t", keys, earlier_max={"_prev_t": "_t"}, width=width)
    starts = with_prev.withColumn(
        "_start_t",
        F.when(F.col("_prev_t").isNull() | (F.col("_t") - F.col("_prev_t") > F.lit(gap_s * MICROS)), F.col("_t")),
    )
    return running_scan(starts, "_t", keys, running_max={"_session_t": "_start_t"}, width=width).drop(
        "_prev_t", "_start_t"
    )


def time_width(df: DataFrame, time_col: str) -> int:
    """Scan bucket width for epoch microseconds of ``time_col`` (one-column pass over ``df``)."""
    us = df.where(F.col(time_col).isNotNull()).select(F.unix_micros(F.col(time_col)).alias("_t"))
    return bucket_width(us, "_t")


def sessions(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_s: int,
    sums: Mapping[str, Column | str] | None = None,
    rows_name: str = "rows",
    width: int | None = None,
) -> DataFrame:
    """One row per session: ``session_start``, ``session_end``, row count and sums.

    ``sums[out] = expr`` sums non-null whole numbers ``expr`` (0 when none; beyond 64
    bits, the largest or smallest such number).
    """
    sums = dict(sums or {})
    point_aggs = {f"_s_{o}": F.coalesce(exact_total(_c(e)), F.lit(0)) for o, e in sums.items()}
    points = session_points(df, keys, time_col, gap_s, point_aggs, width)
    return points.groupBy(*keys, "_session_t").agg(
        F.max("_t").alias("_last_t"),
        F.sum("_rows").alias(rows_name),
        *[exact_total(F.col(f"_s_{o}")).alias(o) for o in sums],
    ).select(
        *keys,
        F.timestamp_micros(F.col("_session_t")).alias("session_start"),
        F.timestamp_micros(F.col("_last_t") + F.lit(gap_s * MICROS)).alias("session_end"),
        F.col(rows_name).cast("long").alias(rows_name),
        *[saturated(F.col(o)).alias(o) for o in sums],
    )


def session_of_rows(df: DataFrame, keys: Sequence[str], time_col: str, gap_s: int, width: int | None = None) -> DataFrame:
    """Every row of ``df`` (with a time) tagged with its ``session_start`` timestamp.

    The join is on ``(keys, time)``, which spreads even a hot key over many
    partitions.
    """
    points = session_points(df, keys, time_col, gap_s, width=width).select(*keys, "_t", "_session_t")
    rows = df.where(F.col(time_col).isNotNull()).withColumn("_t", F.unix_micros(F.col(time_col)))
    return rows.join(points, [*keys, "_t"]).withColumn(
        "session_start", F.timestamp_micros(F.col("_session_t"))
    ).drop("_t", "_session_t")


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x
