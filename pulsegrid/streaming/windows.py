"""Windows on a stream that Spark's own do not give: closed while input is idle, or of a number of rows.

Session windows are Spark's.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pulsegrid.functions.rates import byte_total, exact_total, saturated
from pulsegrid.functions.timecols import tumbling_start
from pulsegrid.plans.ingest import parse_cpu_lines
from pulsegrid.plans.stats import numbered_windows
from pulsegrid.sources.keyed_table import IS_NEW, KeyedTable
from pulsegrid.sources.tables import SCHEMAS, read_feed_stream
from pulsegrid.streaming.sinks import refuse_foreign_batches, start, start_batches, write_once

MINUTE = 60

# ------------------------------------------------------- closed on idle input

#: Groups into which the hosts of a minute are dealt. Python is called once for each, not for each host.
HOST_GROUPS = 32

_MEAN_STATE = "hosts array<string>, totals binary, samples binary, watermark_ms long, looked_at_ms long"
_MEAN_OUT = "host string, minute long, total double, not_a_number boolean, samples long"

_Sums = tuple[np.ndarray, np.ndarray, np.ndarray]


def _per_host(parts: list[_Sums]) -> _Sums:
    """Hosts with their sums and counts, from parts that may repeat a host."""
    hosts, totals, samples = (np.concatenate(column) for column in zip(*parts))
    place, names = pd.factorize(hosts)
    return names, np.bincount(place, totals, len(names)), np.bincount(place, samples, len(names)).astype(np.int64)


def _minute_means(idle_ms: int, close_idle: bool) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """Sum the usages of each host in a group and minute until the minute is complete.

    That is so once a later minute has arrived at any host. With no more input it is so when
    the watermark stood still between two looks that lie ``idle_ms`` apart. A longer gap
    between looks means that the job itself stood still; then what arrived meanwhile is read
    first.
    """

    def update(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        minute = key[0]
        hosts, totals, samples, watermark, looked_at = state.get if state.exists else ([], b"", b"", -1, -1)
        sums = np.array(hosts, object), np.frombuffer(totals, np.float64), np.frombuffer(samples, np.int64)
        now = state.getCurrentProcessingTimeMs()
        if state.hasTimedOut:
            reached = state.getCurrentWatermarkMs()
            idle = close_idle and reached == watermark and now - looked_at < 3 * idle_ms
            if reached >= (minute + MINUTE) * 1000 or idle:
                state.remove()
                nan = np.isnan(sums[1])  # would leave Python as null
                yield pd.DataFrame({"host": sums[0], "minute": minute, "total": np.where(nan, 0.0, sums[1]), "not_a_number": nan, "samples": sums[2]})
                return
            watermark, looked_at = reached, now
        else:
            for rows in chunks:
                sums = _per_host([sums, (rows["host"].to_numpy(object), rows["usage"].to_numpy(), np.ones(len(rows), np.int64))])
            watermark = -1
        state.update((sums[0].tolist(), sums[1].tobytes(), sums[2].tobytes(), watermark, looked_at))
        state.setTimeoutDuration(idle_ms)

    return update


def start_cpu_minute_means(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    idle_seconds: float = 90,
    max_files_per_trigger: int | None = None,
    close_idle: bool = True,
) -> StreamingQuery:
    """Mean usage per host and arrival minute of raw CPU lines, each written once when complete.

    The last minutes are written too, though no more input comes: two looks after
    ``idle_seconds`` each. Set these to more than a minute plus the time that files take to
    land. Lines of one minute may come in any order and in several files. The job runs until
    it is stopped, for example by :func:`finish`; the next run goes on with open minutes.
    Without ``close_idle`` only a later minute closes one, however long input takes to come.
    """
    samples = parse_cpu_lines(read_feed_stream(spark, source, "cpu_lines", max_files_per_trigger)).withWatermark("arrival_time", "0 seconds")
    group = F.pmod(F.xxhash64("host"), F.lit(HOST_GROUPS)).alias("hosts")
    keyed = samples.select("host", group, F.unix_seconds(tumbling_start("arrival_time", MINUTE)).alias("minute"), "arrival_time", "usage")
    # Spark looks at timers in micro-batches only, and after a restart it starts none before
    # there is input. A clock gives it input, none of whose rows are used.
    clock = spark.readStream.format("rate").load().where("value < 0")
    keyed = keyed.union(clock.select(F.lit(""), F.lit(0), "value", "timestamp", F.lit(0.0)))
    means = keyed.groupBy("minute", "hosts").applyInPandasWithState(
        _minute_means(int(idle_seconds * 1000), close_idle), _MEAN_OUT, _MEAN_STATE, "append", GroupStateTimeout.ProcessingTimeTimeout
    )
    mean = F.when(F.col("not_a_number"), F.lit(float("nan"))).otherwise(F.col("total") / F.col("samples"))
    bounds = [F.timestamp_seconds(F.col("minute") + k).alias(name) for k, name in ((0, "window_start"), (MINUTE, "window_end"))]
    return start(means.select("host", *bounds, mean.alias("mean_usage"), "samples"), out_path, checkpoint, False, every=f"{int(idle_seconds * 250)} milliseconds")


def finish(query: StreamingQuery, timeout_seconds: float = 3600, close: bool = True) -> None:
    """Stop a running job once it has read all its input and closed all its windows.

    Without ``close``, windows that are still open wait for the next run.
    """
    end = time.monotonic() + timeout_seconds
    while query.isActive and time.monotonic() < end:
        # The first batch may repeat one that the run before left unfinished, without looking for new files.
        batches = {p["batchId"]: p for p in query.recentProgress if p["stateOperators"]}
        if len(batches) > 1:
            last = batches[max(batches)]
            read = sum(s["numInputRows"] for s in last["sources"] if s["description"].startswith("FileStreamSource"))
            if not read and not (close and any(s["numRowsTotal"] for s in last["stateOperators"])):
                break
        time.sleep(0.2)
    failed = query.exception()
    query.stop()
    if failed:
        raise failed
    if time.monotonic() >= end:
        raise TimeoutError(f"the job has not finished after {timeout_seconds} seconds")


# ------------------------------------------------------------------ sessions


def start_traffic_sessions(
    spark: SparkSession,
    source: str,
    out_path: str,
    checkpoint: str,
    gap: str = "60 seconds",
    delay: str = "1 minute",
    available_now: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Activity sessions per channel by event time, each written once after it has closed.

    A session closes when an event later than its end plus ``delay`` has arrived at any
    channel. Rows that come after that are dropped, so ``delay`` is how late rows may be.
    """
    samples = read_feed_stream(spark, source, "traffic_samples", max_files_per_trigger).withWatermark("event_time", delay)
    found = samples.groupBy("channel", F.session_window("event_time", gap).alias("s")).agg(
        F.count(F.lit(1)).alias("rows"), saturated(F.coalesce(exact_total(F.col("bytes")), F.lit(0))).alias("bytes")
    )
    return start(found.select("channel", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "rows", "bytes"), out_path, checkpoint, available_now)


# -------------------------------------------------------------- count windows


def _start_count_windows(
    spark: SparkSession, source: str, feed: str, key: str, value: str, n: int, out: str, stat: Column, rows_used: Column,
    out_path: str, checkpoint: str, available_now: bool, max_files_per_trigger: int | None,
) -> StreamingQuery:
    kind = SCHEMAS[feed][value].dataType.simpleString()
    carried = KeyedTable(spark, f"{checkpoint}-unfinished", f"{key} string, windows long, unfinished array<struct<seq: long, {value}: {kind}>>", [key])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(rows_used).select(key, "seq", value).persist()
        before = carried.read().join(rows.select(key).distinct(), key, "left_semi").persist()
        held = before.select(key, F.explode("unfinished").alias("row")).select(key, "row.*")
        found = numbered_windows(rows.unionByName(held), key, n, **{out: stat, "items": F.collect_list(F.struct("seq", value))}).persist()
        full = found.where(F.col("n_rows") == n).join(before.select(key, "windows"), key, "left")
        index = F.col("window_index") + F.coalesce("windows", F.lit(0))
        write_once(full.select(key, index.alias("window_index"), "first_seq", "last_seq", out), f"{out_path}/batch={batch_id}", key, "window_index")
        left = found.groupBy(key).agg(
            F.count_if(F.col("n_rows") == n).alias("windows"), F.flatten(F.collect_list(F.when(F.col("n_rows") < n, F.col("items")))).alias("unfinished")
        )
        carried.merge(left, {"windows": F.sum("windows"), "unfinished": F.max_by("unfinished", IS_NEW)}, ("stream", batch_id))
        for frame in (found, before, rows):
            frame.unpersist()

    refuse_foreign_batches(spark, checkpoint, out_path)
    return start_batches(read_feed_stream(spark, source, feed, max_files_per_trigger), write_batch, checkpoint, available_now)


def start_traffic_count_windows(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, n: int = 5, available_now: bool = False, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Byte totals of every ``n`` consecutive rows per channel, written to ``out_path/batch=n`` as they fill up.

    What a channel's last window holds so far, fewer than ``n`` rows, is carried to the next
    batch in a keyed table beside the checkpoint. Files must arrive in ``seq`` order; how
    rows are split over them makes no difference.
    """
    return _start_count_windows(
        spark, source, "traffic_samples", "channel", "bytes", n, "bytes", byte_total("bytes"), F.lit(True), out_path, checkpoint, available_now, max_files_per_trigger
    )


def start_cpu_count_window_means(
    spark: SparkSession, source: str, out_path: str, checkpoint: str, n: int = 10, available_now: bool = False, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Mean usage of every ``n`` consecutive usable samples per host; see :func:`start_traffic_count_windows`."""
    return _start_count_windows(
        spark, source, "cpu_samples", "host", "usage", n, "mean_usage", F.avg("usage"), F.col("usage").isNotNull(), out_path, checkpoint, available_now, max_files_per_trigger
    )
