"""What alerts on single windows get wrong: short spikes, drops below a domain's own level, and late data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pulsegrid.functions.rates import exact_total, mbps, strictly_above
from pulsegrid.functions.timecols import MICROS, tumbling_start
from pulsegrid.operators.replay import watermark_us, with_event_time_progress
from pulsegrid.plans.monitoring import BILLING_SECONDS, HOT_USAGE, MINUTE, cpu_core_minutes, domain_totals
from pulsegrid.sources.tables import read_feed, seq_width

#: Windows before a window whose median is a domain's usual level.
USUAL_WINDOWS = 12
LOW_MBPS = 100.0


def sustained_runs(reports: DataFrame, least: int = 3, limit: float = HOT_USAGE) -> DataFrame:
    """Runs of at least ``least`` successive reports of a core above ``limit`` percent.

    ``reports`` has one row per host, cpu and minute_start. Minutes without a report are
    skipped. NaN is not above any limit.
    """
    order = Window.partitionBy("host", "cpu").orderBy("minute_start").rowsBetween(Window.unboundedPreceding, 0)
    marked = reports.select("host", "cpu", "minute_start", "usage", strictly_above(F.col("usage"), limit).alias("hot"))
    runs = marked.withColumn("run", F.count_if(~F.col("hot")).over(order)).where("hot").groupBy("host", "cpu", "run")
    return runs.agg(
        F.min("minute_start").alias("hot_from"), (F.max("minute_start") + F.expr(f"interval {MINUTE} seconds")).alias("hot_until"),
        F.count("*").alias("reports"), F.max("usage").alias("peak_usage"),
    ).where(F.col("reports") >= least).drop("run")


def cpu_sustained_hot_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cores above 90 percent for three or more reports in a row, so that single spikes raise no alarm."""
    return sustained_runs(cpu_core_minutes(spark, data_dir))


def bandwidth_drops(samples: DataFrame) -> DataFrame:
    """Five-minute windows in which a domain sends less than half of its usual total, or nothing.

    The usual total is the median over the hour before, in which windows without rows count
    as 0; so a drop can only be found within an hour after a window with rows, and only these
    windows are made. Windows that the last arrival has not passed may still fill and are left out.
    """
    step = BILLING_SECONDS * MICROS
    totals = domain_totals(samples).select("domain", F.expr(f"at div {step}").alias("k"), "bytes")
    following = F.lead("k").over(Window.partitionBy("domain").orderBy("k"))
    until = F.least(F.coalesce(following - 1, F.col("k") + USUAL_WINDOWS), F.col("k") + USUAL_WINDOWS)
    filled = totals.withColumn("until", until).select("domain", F.col("k").alias("from"), F.explode(F.sequence("k", "until")).alias("k"), "bytes")
    filled = filled.withColumn("bytes", F.when(F.col("k") == F.col("from"), F.col("bytes")).otherwise(0).cast("decimal(38,0)"))
    before = Window.partitionBy("domain").orderBy("k").rangeBetween(-USUAL_WINDOWS, -1)
    hour = F.collect_list("bytes").over(before)
    level = F.array_sort(F.concat(hour, F.array_repeat(F.lit(0).cast("decimal(38,0)"), USUAL_WINDOWS - F.size(hour))))
    twice = level[USUAL_WINDOWS // 2 - 1] + level[USUAL_WINDOWS // 2]
    closed = samples.agg((F.unix_micros(F.max("arrival_time"))).alias("closed"))
    judged = filled.withColumn("twice", twice).where((F.col("twice") > 0) & (F.col("bytes") * 4 < F.col("twice")))
    at = lambda k: F.timestamp_micros(k * step)
    return judged.join(F.broadcast(closed), (F.col("k") + 1) * step <= F.col("closed")).select(
        "domain", at(F.col("k")).alias("window_start"), at(F.col("k") + 1).alias("window_end"),
        mbps("bytes", BILLING_SECONDS).alias("mbps"), mbps(F.col("twice").cast("double") / 2, BILLING_SECONDS).alias("usual_mbps"),
    )


def domain_bandwidth_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """When a domain falls below half of its own usual bandwidth, outages included."""
    return bandwidth_drops(read_feed(spark, data_dir, "traffic_samples"))


def alert_accuracy(samples: DataFrame, delay_s: int = 60, limit: float = LOW_MBPS, width: int | None = None) -> DataFrame:
    """Channels and minutes where low-bandwidth alerts by arrival, by event time and by the complete data differ.

    Monitoring by event time drops rows that arrive after their minute has closed under the
    delay. A minute without rows has no alert. Only minutes closed at the end are judged.
    """
    total = F.coalesce(exact_total(F.col("bytes")), F.lit(0)).cast("decimal(38,0)")
    minute = lambda name: tumbling_start(name, MINUTE).alias("window_start")
    arrived = samples.groupBy("channel", minute("arrival_time")).agg(total.alias("arrival"))
    timed = with_event_time_progress(samples, width=width)
    closed = watermark_us(delay_s) >= F.unix_micros(tumbling_start("event_time", MINUTE)) + MINUTE * MICROS
    in_time = timed.withColumn("late", F.coalesce(closed, F.lit(False))).groupBy("channel", minute("event_time"), "late").agg(total.alias("complete"))
    in_time = in_time.withColumn("event", F.when(~F.col("late"), F.col("complete"))).drop("late")

    ways = ["arrival", "event", "complete"]
    sums = arrived.unionByName(in_time, allowMissingColumns=True).groupBy("channel", "window_start").agg(*[F.sum(w).alias(w) for w in ways])
    last = samples.agg((F.unix_micros(F.max("event_time")) - (delay_s + MINUTE) * MICROS).alias("last"))
    rates = sums.join(F.broadcast(last), F.unix_micros("window_start") <= F.col("last")).select("channel", "window_start", *[mbps(w, MINUTE).alias(f"{w}_mbps") for w in ways])
    alert: dict[str, Column] = {w: F.coalesce(F.col(f"{w}_mbps") < limit, F.lit(False)) for w in ways}
    judged = rates.select("*", *[alert[w].alias(f"{w}_alert") for w in ways])
    return judged.where("arrival_alert != complete_alert or event_alert != complete_alert")


def bandwidth_alert_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """False and missed low-bandwidth alerts of both ways of monitoring, against the complete data."""
    return alert_accuracy(read_feed(spark, data_dir, "traffic_samples"), width=seq_width(spark, data_dir, "traffic_samples"))
