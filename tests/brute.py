"""Brute-force Python versions of the ordered and event-time computations, for tests."""

from __future__ import annotations

import math
from collections import defaultdict


def spark_max(values):
    """Greatest non-null value with NaN above every number; None when there is none."""
    vals = [v for v in values if v is not None]
    if not vals:
        return None
    if any(isinstance(v, float) and math.isnan(v) for v in vals):
        return float("nan")
    return max(vals)


def windows_of(t, size, slide):
    """Starts of the epoch-aligned windows ``[k*slide, k*slide+size)`` holding ``t``."""
    k_hi = math.floor(t / slide)
    k_lo = math.floor((t - size) / slide) + 1
    return [k * slide for k in range(k_lo, k_hi + 1)]


def replay(rows, size, slide, delay, lateness=0):
    """Row-by-row event-time replay.

    ``rows``: (seq, key, t, value) with ``t`` in seconds (None is ignored).
    Returns (counted, fired, classes):
    counted[(key, start)] = values counted while the window was open (or within
    the allowed lateness); fired = window starts whose end is at or before the
    final watermark; classes[seq] = {start: 'on_time'|'allowed_late'|'too_late'}.
    """
    counted = defaultdict(list)
    classes = {}
    top = None
    for seq, key, t, value in sorted((r for r in rows if r[2] is not None), key=lambda r: r[0]):
        wm = None if top is None else top - delay
        classes[seq] = {}
        for start in windows_of(t, size, slide):
            end = start + size
            if wm is None or wm < end:
                cls = "on_time"
            elif wm < end + lateness:
                cls = "allowed_late"
            else:
                cls = "too_late"
            classes[seq][start] = cls
            if cls != "too_late":
                counted[(key, start)].append(value)
        top = t if top is None else max(top, t)
    final_wm = None if top is None else top - delay
    fired = {ks for ks in counted if final_wm is not None and ks[1] + size <= final_wm}
    return counted, fired, classes
