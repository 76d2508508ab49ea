"""Time windows: tumbling, sliding, with optional per-row lateness.

A window of ``size`` seconds every ``slide`` seconds is numbered ``k``: it covers
``[k * slide, k * slide + size)`` (epoch-aligned, half-open). A row lies in the
windows ``k_lo..k_hi``. Under a watermark, a row counts only toward the windows
still open for it, those ending after its watermark; that is a contiguous tail
``max(k_lo, k_open)..k_hi`` of its windows, so lateness is applied per window,
exactly, before any row is copied.

Sliding windows copy each row ``size / slide`` times. :func:`sliding_sums`
first sums rows that share a key and the same range of windows (all rows of a
key in one slide-long pane, with the same open range), then copies those partial
sums, so the fan-out applies to panes rather than rows and the input is combined
map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from pulsegrid.functions.rates import exact_total, saturated
from pulsegrid.functions.timecols import MICROS, first_open_window, micros, window_index_range


# Window numbers per block when co-locating sliding panes (see sliding_sums).
WINDOWS_PER_BLOCK = 4096


def _lit(v) -> Column:
    # Long literals, so products with MICROS cannot overflow 32-bit integers.
    return (v if isinstance(v, Column) else F.lit(v)).cast("long")


def window_range(
    df: DataFrame,
    time_col: str,
    size_s,
    slide_s,
    watermark_us: Column | None = None,
) -> DataFrame:
    """Add ``_k_lo`` and ``_k_hi``: the windows a row counts toward.

    Rows with a null time, or late for every one of their windows, are removed.
    """
    k_lo, k_hi = window_index_range(micros(time_col), size_s, slide_s)
    if watermark_us is not None:
        k_open = first_open_window(watermark_us, size_s, slide_s)
        k_lo = F.when(watermark_us.isNull(), k_lo).otherwise(F.greatest(k_lo, k_open))
    ranged = df.withColumn("_k_lo", k_lo).withColumn("_k_hi", k_hi)
    if watermark_us is None and not isinstance(size_s, Column) and not isinstance(slide_s, Column) and size_s >= slide_s:
        # Every time has a window; a filter on the range would compute the time again.
        return ranged.where(_c(time_col).isNotNull())
    return ranged.where(F.col("_k_lo") <= F.col("_k_hi"))


def explode_windows(df: DataFrame, size_s, slide_s, start: str = "window_start", end: str = "window_end") -> DataFrame:
    """One row per window of ``_k_lo.._k_hi``, with window bounds as timestamps."""
    slide_us = _lit(slide_s) * MICROS
    size_us = _lit(size_s) * MICROS
    k = F.explode(F.sequence(F.col("_k_lo"), F.col("_k_hi")))
    out = df.withColumn("_k", k).drop("_k_lo", "_k_hi")
    start_us = F.col("_k") * slide_us
    return out.withColumn(start, F.timestamp_micros(start_us)).withColumn(
        end, F.timestamp_micros(start_us + size_us)
    ).drop("_k")


def assign_windows(
    df: DataFrame,
    time_col: str,
    size_s,
    slide_s=None,
    watermark_us: Column | None = None,
    start: str = "window_start",
    end: str = "window_end",
) -> DataFrame:
    """One row per (row, window it counts toward). ``slide_s=None`` means tumbling."""
    slide = size_s if slide_s is None else slide_s
    return explode_windows(window_range(df, time_col, size_s, slide, watermark_us), size_s, slide, start, end)


def tumbling(df: DataFrame, time_col: str, size_s: int, start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Add the aligned tumbling window of ``size_s`` seconds holding each row (no copies)."""
    size_us = size_s * MICROS
    us = micros(time_col)
    start_us = us - F.pmod(us, F.lit(size_us))
    return df.withColumn(start, F.timestamp_micros(start_us)).withColumn(end, F.timestamp_micros(start_us + size_us))


def sliding_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size_s,
    slide_s,
    sums: Mapping[str, Column | str],
    counts: Mapping[str, Column | str] | None = None,
    watermark_us: Column | None = None,
    extra_group: Sequence[str] = (),
) -> DataFrame:
    """Per key and window: sums and non-null counts of the rows counted there.

    ``sums[out] = expr`` sums ``expr`` (null when every value is null; whole numbers
    beyond 64 bits become the largest or smallest such number);
    ``counts[out] = expr`` counts non-null ``expr`` (``F.lit(1)`` counts rows).
    ``extra_group`` columns (for example a rule id carrying its own size and
    slide) are kept as grouping columns.
    """
    counts = dict(counts or {})
    ranged = window_range(df, time_col, size_s, slide_s, watermark_us)
    group = [*extra_group, *keys, "_k_lo", "_k_hi"]
    whole = {o for o, e in sums.items() if isinstance(df.select(_c(e).alias("_")).schema["_"].dataType, IntegralType)}
    panes = ranged.groupBy(*group).agg(
        *[(exact_total(_c(e)) if o in whole else F.sum(_c(e))).alias(o) for o, e in sums.items()],
        *[F.count(_c(e)).alias(o) for o, e in counts.items()],
    )
    if _is_tumbling(size_s, slide_s):
        # Each row has one window, so the panes are the windows.
        windows = panes.withColumnRenamed("_k_hi", "_k")
    else:
        # Panes of a key whose windows fall in the same block of window numbers go
        # to one task, so their overlapping copies are summed before the final
        # shuffle; its size then follows the number of windows, not panes times
        # size / slide. Panes are at most one per key and slide, whatever the
        # row count, so a hot key does not make a block large.
        block = F.floor(F.col("_k_hi") / F.lit(WINDOWS_PER_BLOCK))
        panes = panes.repartition(*extra_group, *keys, block)
        copies = panes.select(
            *extra_group, *keys, F.explode(F.sequence(F.col("_k_lo"), F.col("_k_hi"))).alias("_k"), *sums, *counts
        )
        windows = copies.groupBy(*extra_group, *keys, "_k").agg(
            *[(exact_total(F.col(o)) if o in whole else F.sum(o)).alias(o) for o in sums],
            *[F.sum(o).alias(o) for o in counts],
        )
    start_us = F.col("_k") * (_lit(slide_s) * MICROS)
    return windows.select(
        *extra_group,
        *keys,
        F.timestamp_micros(start_us).alias("window_start"),
        F.timestamp_micros(start_us + _lit(size_s) * MICROS).alias("window_end"),
        *[saturated(F.col(o)).alias(o) if o in whole else o for o in sums],
        *counts,
    )


def _is_tumbling(size_s, slide_s) -> bool:
    return not isinstance(size_s, Column) and not isinstance(slide_s, Column) and size_s == slide_s


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x
