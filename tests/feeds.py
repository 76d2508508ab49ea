"""Small feeds built inside tests."""

from __future__ import annotations

from datetime import datetime, timezone


def utc(seconds: float) -> datetime:
    """UTC timestamp of epoch ``seconds``."""
    return datetime.fromtimestamp(seconds, tz=timezone.utc)


def lines_df(spark, lines, start=1_700_000_000, step=1.0):
    """A raw-lines feed: ``seq`` in listed order, arrival one ``step`` apart."""
    rows = [(i, utc(start + i * step), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "seq bigint, arrival_time timestamp, line string")
