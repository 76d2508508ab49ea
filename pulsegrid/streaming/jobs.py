"""Structured Streaming versions of the monitoring jobs.

Every job reads a folder of parquet files of a feed as a stream with the feed's
declared schema, and writes to folders of parquet files with a checkpoint, so a
restarted job resumes where it stopped without losing or repeating rows:

* append-only results (typed rows, alerts, closed windows) go through Spark's
  file sink, whose commit log makes every micro-batch land exactly once;
* results that revise earlier rows (per-key tables) go through ``foreachBatch``:
  batch ``n`` is written to its own ``batch=n`` folder. A batch replayed after a
  failure skips a folder that is complete and adds the missing rows to one that
  is not, so nothing is lost, written twice or deleted; the current table is the latest row per
  key over all batches (:func:`read_upserted`).

The per-row logic is the same column code as the batch jobs. Windows on a stream
use Spark's own ``window`` and watermark; note that Spark moves its watermark
between micro-batches, not after every row, so per-row lateness on a live stream
can differ from the deterministic replay of :mod:`pulsegrid.operators.replay`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsegrid.functions.rates import byte_total, mbps, strictly_above, strictly_below
from pulsegrid.plans.alerts import alert_text, high_usage
from pulsegrid.plans.ingest import (
    CPU_TYPED_COLUMNS,
    TRAFFIC_TYPED_COLUMNS,
    classify_cpu_lines,
    classify_traffic_lines,
    parse_cpu_lines,
    parse_traffic_lines,
)
from pulsegrid.plans.stats import peak_table, running_peak
from pulsegrid.sources.keyed_table import IS_NEW, KeyedTable
from pulsegrid.sources.tables import read_feed_stream
from pulsegrid.streaming.sinks import refuse_foreign_batches, start, start_batches, write_once

HIGH_USAGE_PERCENT = 90.0
LOW_BANDWIDTH_MBPS = 100.0


def _lines(spark: SparkSession, source: str, feed: str, max_files_per_trigger: int | None) -> DataFrame:
    return read_feed_stream(spark, source, feed, max_files_per_trigger)


# ------------------------------------------------------------------ ingest


def start_line_ingest(
    spark: SparkSession,
    source: str,
    feed: str,
    typed_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Typed rows of a raw line feed (``cpu_lines`` or ``traffic_lines``) and a
    quarantine of malformed lines with their first reason, in one query.

    Each micro-batch is classified once and written to ``typed_path/batch=n`` and
    ``quarantine_path/batch=n``, each exactly once, also after an interrupted write.
    A new checkpoint needs folders without batches.
    Read the results with ``spark.read.parquet(path)``.
    """
    if feed == "cpu_lines":
        classify, good, rejected, columns = classify_cpu_lines, "good", "good", CPU_TYPED_COLUMNS
    elif feed == "traffic_lines":
        classify, good, rejected, columns = classify_traffic_lines, "untimed_good", "timed_good", TRAFFIC_TYPED_COLUMNS
    else:
        raise ValueError(f"not a raw line feed: {feed}")

    def write_batch(raw: DataFrame, batch_id: int) -> None:
        batch = classify(raw).persist()
        typed = batch.where(F.col(good)).select(*columns)
        write_once(typed, f"{typed_path}/batch={batch_id}", "seq")
        write_once(batch.where(~F.col(rejected)).select("seq", "line", "reason"), f"{quarantine_path}/batch={batch_id}", "seq")
        batch.unpersist()

    refuse_foreign_batches(spark, checkpoint, typed_path, quarantine_path)
    lines = _lines(spark, source, feed, max_files_per_trigger)
    return start_batches(lines, write_batch, checkpoint, available_now)


# ------------------------------------------------------------------ alerts


def start_cpu_high_usage_alert(
    spark: SparkSession,
    source: str,
    alerts_path: str,
    checkpoint: str,
    limit: float = HIGH_USAGE_PERCENT,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Every good CPU line with usage strictly above ``limit``, appended as it arrives."""
    samples = parse_cpu_lines(_lines(spark, source, "cpu_lines", max_files_per_trigger))
    alerts = samples.where(strictly_above(F.col("usage"), limit)).select("seq", "host", "cpu", "usage")
    return start(alerts, alerts_path, checkpoint, available_now)


def start_cpu_alert_lines(
    spark: SparkSession,
    source: str,
    text_path: str,
    checkpoint: str,
    limit: float = HIGH_USAGE_PERCENT,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """The same alerts as ``(host,cpu,usage)`` lines, appended to a folder of text files."""
    samples = parse_cpu_lines(_lines(spark, source, "cpu_lines", max_files_per_trigger))
    text = alert_text(high_usage(samples, limit), "host", "cpu", "usage").select("text")
    return start(text, text_path, checkpoint, available_now, "text")


def arrival_window_stream(samples: DataFrame, key: str, size: str, aggs: dict[str, Column]) -> DataFrame:
    """Per key and arrival-time window, emitted once when the window has closed.

    Arrival time never decreases along the feed, so the watermark needs no delay:
    a window closes as soon as a later row has arrived. ``aggs[out] = aggregate``.
    """
    return (
        samples.withWatermark("arrival_time", "0 seconds")
        .groupBy(F.col(key), F.window("arrival_time", size).alias("w"))
        .agg(*[agg.alias(out) for out, agg in aggs.items()])
        .select(key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *aggs)
    )


def start_cpu_minute_stats(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    statistic: str = "mean",
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Mean (``statistic='mean'``) or exact median (``'median'``) usage per host per
    arrival-time minute, appended once each window has closed."""
    samples = parse_cpu_lines(_lines(spark, source, "cpu_lines", max_files_per_trigger))
    stat = {"mean_usage": F.avg("usage")} if statistic == "mean" else {"median_usage": F.median("usage")}
    windows = arrival_window_stream(samples, "host", "1 minute", {**stat, "samples": F.count("usage")})
    return start(windows, out_path, checkpoint, available_now)


def start_bandwidth_minute_alert(
    spark: SparkSession,
    source: str,
    alerts_path: str,
    checkpoint: str,
    limit: float = LOW_BANDWIDTH_MBPS,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Channels whose closed arrival-minute bandwidth is below ``limit`` Mbps.

    Only closed windows are emitted (append mode), so a partial window never
    raises a false low-bandwidth alert.
    """
    records = parse_traffic_lines(_lines(spark, source, "traffic_lines", max_files_per_trigger))
    windows = arrival_window_stream(records, "channel", "1 minute", {"bytes": byte_total("bytes")})
    alerts = windows.where(strictly_below(mbps("bytes", 60), limit))
    return start(alerts, alerts_path, checkpoint, available_now)


def start_bandwidth_sliding_event_alert(
    spark: SparkSession,
    source: str,
    alerts_path: str,
    checkpoint: str,
    size: str = "5 minutes",
    slide: str = "5 seconds",
    delay: str = "1 minute",
    rate_seconds: int = 60,
    limit: float = LOW_BANDWIDTH_MBPS,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Event-time sliding bandwidth alert with a watermark; late lines are dropped."""
    records = parse_traffic_lines(_lines(spark, source, "traffic_lines", max_files_per_trigger), timed=True)
    windows = (
        records.withWatermark("event_time", delay)
        .groupBy("channel", F.window("event_time", size, slide).alias("w"))
        .agg(byte_total("bytes").alias("bytes"))
    )
    rate = mbps("bytes", rate_seconds)
    alerts = windows.where(strictly_below(rate, limit)).select(
        "channel", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), rate.alias("mbps")
    )
    return start(alerts, alerts_path, checkpoint, available_now)


# ------------------------------------------------------------ keyed tables


def start_peak_table(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per-host peak table, upserted after every micro-batch.

    The state store keeps one small aggregate per host (first core, peak, count,
    last seq); the hosts changed by a batch are written to ``batch=n``.
    """
    samples = parse_cpu_lines(_lines(spark, source, "cpu_lines", max_files_per_trigger))
    peaks = samples.groupBy("host").agg(
        F.min_by("cpu", "seq").alias("cpu"),
        F.max("usage").alias("peak"),
        F.count(F.lit(1)).alias("samples"),
        F.max("seq").alias("last_seq"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_once(batch.withColumn("batch", F.lit(batch_id).cast("long")), f"{table_path}/batch={batch_id}", "host")

    refuse_foreign_batches(spark, checkpoint, table_path)
    return start_batches(peaks, write_batch, checkpoint, available_now, "update")


def read_upserted(spark: SparkSession, table_path: str, keys: Sequence[str]) -> DataFrame:
    """Current content of a table written by ``foreachBatch`` upserts: per key, the
    row of the latest batch."""
    rows = spark.read.parquet(table_path)
    latest = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return rows.withColumn("_rank", F.row_number().over(latest)).where("_rank = 1").drop("_rank", "batch")


def start_cpu_running_peak(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """For every good CPU line: the host's peak so far and first core, appended to ``out_path/batch=n``.

    Within a micro-batch the peaks are the distributed scan of the batch job, which splits a
    hot host. What a host carries on to the next batch is one row in a keyed table beside
    the checkpoint. Files must arrive in ``seq`` order.
    """
    carried = KeyedTable(spark, f"{checkpoint}-peaks", "host string, first_cpu string, peak_before double", ["host"])
    earlier = {"first_cpu": F.max_by("first_cpu", ~F.col(IS_NEW)), "peak_before": F.max("peak_before")}

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        samples = parse_cpu_lines(lines).persist()
        found = running_peak(samples).join(carried.read(), "host", "left")
        first = F.when(F.col("first_cpu").isNotNull(), F.col("first_cpu")).otherwise(F.col("cpu"))
        write_once(found.select("seq", "host", first.alias("cpu"), F.greatest("peak", "peak_before").alias("peak")), f"{out_path}/batch={batch_id}", "seq")
        carried.merge(peak_table(samples).select("host", F.col("cpu").alias("first_cpu"), F.col("peak").alias("peak_before")), earlier, ("stream", batch_id))
        samples.unpersist()

    refuse_foreign_batches(spark, checkpoint, out_path)
    return start_batches(_lines(spark, source, "cpu_lines", max_files_per_trigger), write_batch, checkpoint, available_now)
