"""Deterministic event-time replay of stored feeds (backtests and exact lateness).

A live event-time job holds back a watermark: the greatest event time seen so far
minus an allowed disorder (the *delay*). Rows whose windows already closed under
that watermark are late. Replaying stored history reproduces this per row, as if
the watermark advanced after every row:

* rows are taken in arrival order (``seq``); rows without an event time are
  ignored entirely;
* a row's ``watermark`` is the greatest event time among *earlier* rows, over all
  keys, minus the delay; the first row has none;
* the *final* watermark is the greatest event time of all rows minus the delay;
  a window has fired once its end is at or before it.

The greatest-earlier-event-time is a distributed prefix scan (see
:mod:`pulsegrid.operators.scan`), so replay scales with the feed and never runs
on a single task. It does not depend on the delay, so one scan serves any number
of rules with different delays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.timecols import MICROS
from pulsegrid.operators.scan import DEFAULT_ROWS_PER_BUCKET, running_scan

PREV_MAX_US = "_prev_max_event_us"
FINAL_MAX_US = "_final_max_event_us"


def with_event_time_progress(
    df: DataFrame,
    time_col: str = "event_time",
    order_col: str = "seq",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    width: int | None = None,
    earlier_us: int | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Keep rows with an event time and add the delay-free replay columns.

    ``_prev_max_event_us``: greatest event time (epoch microseconds) of earlier
    rows, null for the first row. ``_final_max_event_us``: greatest of all rows.
    If ``df`` continues a feed, ``earlier_us`` is the greatest event time before it.
    ``tasks`` is that of :func:`running_scan`.
    """
    timed = df.where(F.col(time_col).isNotNull()).withColumn("_event_us", F.unix_micros(F.col(time_col)))
    scanned = running_scan(
        timed,
        order_col,
        (),
        earlier_max={PREV_MAX_US: "_event_us"},
        total_max={FINAL_MAX_US: "_event_us"},
        rows_per_bucket=rows_per_bucket,
        width=width,
        tasks=tasks,
    )
    if earlier_us is not None:
        for name in (PREV_MAX_US, FINAL_MAX_US):
            scanned = scanned.withColumn(name, F.greatest(name, F.lit(earlier_us).cast("long")))
    return scanned.drop("_event_us")


def _delay_us(seconds) -> Column:
    if isinstance(seconds, Column):
        negative = F.raise_error(F.concat(F.lit("a watermark delay can't be negative: "), seconds.cast("string")))
        return F.when(seconds < 0, negative.cast("long")).otherwise(seconds.cast("long") * MICROS)
    if seconds < 0:
        raise ValueError(f"a watermark delay can't be negative: {seconds}")
    return F.lit(int(seconds) * MICROS)


def watermark_us(delay_seconds) -> Column:
    """Per-row watermark in epoch microseconds, from :func:`with_event_time_progress`.

    A delay is a number or a column of seconds; a negative one is an error.
    """
    return F.col(PREV_MAX_US) - _delay_us(delay_seconds)


def final_watermark_us(delay_seconds) -> Column:
    return F.col(FINAL_MAX_US) - _delay_us(delay_seconds)


def with_replay_watermark(
    df: DataFrame,
    delay_seconds: int = 60,
    time_col: str = "event_time",
    order_col: str = "seq",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    width: int | None = None,
) -> DataFrame:
    """Rows with an event time, plus ``watermark`` and ``final_watermark`` timestamps."""
    prog = with_event_time_progress(df, time_col, order_col, rows_per_bucket, width)
    return prog.withColumn("watermark", F.timestamp_micros(watermark_us(delay_seconds))).withColumn(
        "final_watermark", F.timestamp_micros(final_watermark_us(delay_seconds))
    )
