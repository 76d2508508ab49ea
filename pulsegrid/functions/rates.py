"""Bandwidth and threshold expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mbps(total_bytes: Column | str, rate_seconds) -> Column:
    """Megabits per second: ``bytes * 8 / rate_seconds / 1024 / 1024``.

    Computed in doubles in this exact operation order, so results agree to the
    last bit with the alerting rule as it is usually written.
    """
    b = F.col(total_bytes) if isinstance(total_bytes, str) else total_bytes
    rate = rate_seconds if isinstance(rate_seconds, Column) else F.lit(float(rate_seconds))
    return b.cast("double") * F.lit(8.0) / rate.cast("double") / F.lit(1024.0) / F.lit(1024.0)


def strictly_above(value: Column, limit) -> Column:
    """``value > limit`` where NaN never passes (Spark orders NaN above all numbers)."""
    lim = limit if isinstance(limit, Column) else F.lit(limit)
    return (value > lim) & ~F.isnan(value)


def strictly_below(value: Column, limit) -> Column:
    lim = limit if isinstance(limit, Column) else F.lit(limit)
    return (value < lim) & ~F.isnan(value)


def compare(value: Column, comparison: Column | str, limit) -> Column:
    """Strict comparison chosen per row by a ``'>'`` / ``'<'`` column; NaN never passes."""
    cmp = F.col(comparison) if isinstance(comparison, str) else comparison
    return (
        F.when(cmp == ">", strictly_above(value, limit))
        .when(cmp == "<", strictly_below(value, limit))
        .otherwise(F.lit(False))
    )


def exact_total(value: Column) -> Column:
    """Sum of whole numbers as a decimal, which cannot overflow; null when all values are null."""
    return F.sum(value.cast("decimal(38,0)"))


def saturated(total: Column) -> Column:
    """A decimal total as a 64-bit number; one beyond becomes the largest or smallest such number."""
    bound = lambda n: F.lit(str(n)).cast("decimal(38,0)")
    inside = F.greatest(F.least(total, bound(2**63 - 1)), bound(-(2**63)))
    return F.when(total.isNotNull(), inside).cast("long")


def byte_total(name: str) -> Column:
    """Sum of a byte column as a 64-bit number; 0 when all values are null.

    A sum beyond 64 bits becomes the largest such number (the smallest, if negative), so one
    absurd report cannot stop a job for every channel.
    """
    rough = F.sum(F.col(name).cast("double"))
    beyond = F.when(rough > 0, F.lit(2**63 - 1)).when(rough < 0, F.lit(-(2**63))).otherwise(F.lit(0))
    return F.coalesce(F.try_sum(name), beyond.cast("long"))
