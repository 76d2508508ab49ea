"""One keyed table of samples from a raw and a typed feed, kept up to date by a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsegrid.plans.ingest import merge_cpu_feeds, merge_traffic_feeds
from pulsegrid.sources.keyed_table import KeyedTable, hashed, hour_name
from pulsegrid.sources.tables import read_feed_stream
from pulsegrid.streaming.sinks import start_batches

_SCHEMAS = {
    "cpu": "feed string, seq long, arrival_time timestamp, event_time timestamp, host string, cpu string, usage double",
    "traffic": "feed string, seq long, arrival_time timestamp, event_time timestamp, channel string, bytes long",
}
_MERGES = {"cpu": merge_cpu_feeds, "traffic": merge_traffic_feeds}


def merged_feeds(spark: SparkSession, path: str, kind: str) -> KeyedTable:
    """All samples of ``kind`` (``cpu`` or ``traffic``), one row per ``feed`` (``lines`` or ``samples``) and ``seq``.

    Buckets are hours of arrival, so a merge rewrites the latest ones only.
    """
    bucket = F.concat_ws("-", "feed", hour_name("arrival_time"), hashed(["seq"], 4))
    return KeyedTable(spark, path, _SCHEMAS[kind], ["feed", "seq"], bucket)


def start_feed_merge(
    spark: SparkSession,
    kind: str,
    lines: str,
    samples: str,
    table_path: str,
    checkpoint: str,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Merge good raw lines and typed samples into :func:`merged_feeds` as they land.

    A row that comes again, by redelivery or because another job reads the same input from
    the start, replaces itself, so the table stays as it is.
    """
    table = merged_feeds(spark, table_path, kind)
    both = _MERGES[kind](
        read_feed_stream(spark, lines, f"{kind}_lines", max_files_per_trigger), read_feed_stream(spark, samples, f"{kind}_samples", max_files_per_trigger)
    )

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        table.merge(rows)

    return start_batches(both, write_batch, checkpoint, available_now)
