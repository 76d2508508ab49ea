"""Exact time arithmetic on timestamp columns.

Windows are computed on epoch microseconds with integer arithmetic, so bounds
never depend on the session time zone or on floating-point rounding. A window of
``size`` seconds starting every ``slide`` seconds has starts at whole multiples of
``slide`` since the epoch and is half-open ``[start, start + size)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lit(v) -> Column:
    # Long literals, so products with MICROS cannot overflow 32-bit integers.
    return (v if isinstance(v, Column) else F.lit(v)).cast("long")


def micros(ts) -> Column:
    """Epoch microseconds of a timestamp column."""
    return F.unix_micros(_col(ts))


def from_micros(us: Column) -> Column:
    return F.timestamp_micros(us)


def floor_to(us: Column, step_us) -> Column:
    """Largest multiple of ``step_us`` at or below ``us`` (floor, also for negatives)."""
    step = _lit(step_us)
    return us - F.pmod(us, step)


def floor_div(us: Column, step_us) -> Column:
    """Integer floor of ``us / step_us`` for a positive step."""
    step = _lit(step_us)
    return (us - F.pmod(us, step)) / step


def tumbling_start(ts, seconds) -> Column:
    """Start of the aligned tumbling window of ``seconds`` holding ``ts``."""
    return from_micros(floor_to(micros(ts), _lit(seconds) * MICROS))


def tumbling_end(ts, seconds) -> Column:
    return from_micros(floor_to(micros(ts), _lit(seconds) * MICROS) + _lit(seconds) * MICROS)


def hour_start(ts) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return tumbling_start(ts, 3600)


def local_date(ts, offset_seconds: int = 8 * 3600) -> Column:
    """Calendar date of ``ts`` at a fixed UTC offset (no daylight saving)."""
    day_us = 86400 * MICROS
    days = floor_div(micros(ts) + F.lit(offset_seconds * MICROS), day_us).cast("int")
    return F.date_from_unix_date(days)


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds as a double, fractions kept."""
    return (micros(later) - micros(earlier)).cast("double") / MICROS


def window_index_range(t_us: Column, size_s, slide_s):
    """Range ``[k_lo, k_hi]`` of window numbers whose window contains ``t_us``.

    Window ``k`` covers ``[k * slide, k * slide + size)``. Works with literal or
    column parameters, so one plan can serve many rules.
    """
    slide_us = _lit(slide_s) * MICROS
    size_us = _lit(size_s) * MICROS
    k_hi = floor_div(t_us, slide_us)
    k_lo = floor_div(t_us - size_us, slide_us) + 1
    return k_lo.cast("long"), k_hi.cast("long")


def first_open_window(wm_us: Column, size_s, slide_s) -> Column:
    """Smallest window number whose end is after the watermark ``wm_us``.

    A window ``k`` ends at ``k * slide + size``; it is still open while
    ``end > wm``. Null watermark means every window is open.
    """
    slide_us = _lit(slide_s) * MICROS
    size_us = _lit(size_s) * MICROS
    return (floor_div(wm_us - size_us, slide_us) + 1).cast("long")
