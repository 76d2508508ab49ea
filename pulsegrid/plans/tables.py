"""Results kept as tables and text files that a second run overwrites instead of doubling."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pulsegrid.sources.keyed_table import KeyedTable, date_name

_SERIES = "channel string, window_start timestamp, window_end timestamp, rows long, bytes long, mbps double"
_BACKFILL = "channel string, window_start timestamp, window_end timestamp, bytes long, mbps double"


def history_table(spark: SparkSession, path: str) -> KeyedTable:
    """Bandwidth per channel and minute, in one bucket per UTC date.

    ``replace`` with the series of some dates overwrites these dates and leaves the others.
    """
    return KeyedTable(spark, path, _SERIES, ["channel", "window_start"], date_name("window_start"))


def backfill_table(spark: SparkSession, path: str) -> KeyedTable:
    """Recomputed sliding bandwidth alerts, in one bucket per UTC date.

    A new backfill may have no alert left on some date, so it replaces ``everything``.
    """
    return KeyedTable(spark, path, _BACKFILL, ["channel", "window_start"], date_name("window_start"))


def write_alert_lines(alerts: DataFrame, path: str) -> None:
    """Write the ``text`` of alerts to the folder ``path``, one line each.

    The folder appears in one step when all lines are written. A folder that is there
    already stays as it is, so a second run leaves one copy.
    """
    spark = alerts.sparkSession
    Path = spark._jvm.org.apache.hadoop.fs.Path
    final, draft = Path(path), Path(f"{path}-{uuid.uuid4()}")
    files = final.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(final):
        alerts.select("text").write.option("lineSep", "\n").text(draft.toString())
        if not files.rename(draft, final):
            raise OSError(f"can't move {draft} to {path}")
