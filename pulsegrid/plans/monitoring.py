"""Reports on top of alerts and samples: incidents, silences, lateness per rule, hot cores, billing bandwidth."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from pyspark.sql.window import Window

from pulsegrid.functions.rates import mbps
from pulsegrid.functions.timecols import MICROS, first_open_window, tumbling_start, window_index_range
from pulsegrid.operators.quantiles import exact_median
from pulsegrid.operators.replay import PREV_MAX_US, watermark_us, with_event_time_progress
from pulsegrid.operators.user_windows import window_process
from pulsegrid.operators.windows import tumbling
from pulsegrid.plans.backtest import cpu_rule_backtest, feed_rules, join_rules, traffic_rule_backtest
from pulsegrid.sources.tables import read_feed, seq_width

MINUTE = 60
BILLING_SECONDS = 300
HOT_USAGE = 90.0


def incidents(alerts: DataFrame, rules: DataFrame) -> DataFrame:
    """Join alert windows of one rule and source that overlap or touch.

    ``alerts`` has rule_id, source, window_start, window_end and value. The worst value is
    the one farthest past the rule's threshold.
    """
    order = Window.partitionBy("rule_id", "source").orderBy("window_start")
    before = F.max("window_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = alerts.withColumn("opens", F.when(before >= F.col("window_start"), 0).otherwise(1))
    grouped = opened.withColumn("incident", F.sum("opens").over(order)).groupBy("rule_id", "source", "incident").agg(
        F.min("window_start").alias("incident_start"), F.max("window_end").alias("incident_end"),
        F.count("*").alias("alerts"), F.max("value").alias("greatest"), F.min("value").alias("least"),
    )
    return grouped.join(rules.select("rule_id", "feed", "comparison"), "rule_id").select(
        "rule_id", "feed", "source", "incident_start", "incident_end", "alerts",
        F.when(F.col("comparison") == ">", F.col("greatest")).otherwise(F.col("least")).alias("worst_value"),
    )


def rule_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents of every catalogue rule over both stored feeds, so that one outage is reported once."""
    cpu = cpu_rule_backtest(spark, data_dir).select("rule_id", F.col("host").alias("source"), "window_start", "window_end", "value")
    traffic = traffic_rule_backtest(spark, data_dir).select("rule_id", F.col("channel").alias("source"), "window_start", "window_end", F.col("mbps").alias("value"))
    return incidents(cpu.unionByName(traffic), read_feed(spark, data_dir, "alert_rules"))


def silences(samples: DataFrame, source_col: str) -> DataFrame:
    """Runs of arrival minutes without a row of a source, from its first row to the feed's last."""
    seen = samples.select(F.col(source_col).alias("source"), F.unix_micros(tumbling_start("arrival_time", MINUTE)).alias("at")).distinct()
    end = seen.agg(F.max("at").alias("last"))
    following = F.lead("at").over(Window.partitionBy("source").orderBy("at"))
    step = MINUTE * MICROS
    runs = seen.withColumn("next", following).join(F.broadcast(end)).select(
        "source", (F.col("at") + step).alias("from"), F.coalesce("next", F.col("last") + step).alias("until"), F.col("next").isNull().alias("ongoing")
    )
    return runs.where(F.col("until") > F.col("from")).select(
        "source", F.timestamp_micros("from").alias("silent_from"), F.timestamp_micros("until").alias("silent_until"),
        F.expr(f"(until - from) div {step}").alias("minutes"), "ongoing",
    )


def source_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """When hosts and channels sent nothing, which alerts on windows never notice."""
    found = [
        silences(read_feed(spark, data_dir, table), key).select(F.lit(feed).alias("feed"), "*")
        for feed, table, key in (("cpu", "cpu_samples", "host"), ("traffic", "traffic_samples", "channel"))
    ]
    return found[0].unionByName(found[1])


def rule_lateness(samples: DataFrame, rules: DataFrame, feed: str, width: int | None = None) -> DataFrame:
    """Rows that are late for all, or for some, of their windows under each rule of ``feed``.

    Rules have whole seconds only, so rows are first counted per second of event time and
    of the greatest earlier event time; only these counts meet the rules.
    """
    second = lambda us: (F.floor(F.col(us) / MICROS) * MICROS).alias(us)
    timed = with_event_time_progress(samples.select("seq", "event_time"), width=width).withColumn("us", F.unix_micros("event_time"))
    counted = timed.groupBy(second("us"), second(PREV_MAX_US)).agg(F.count("*").alias("n"))
    paired = join_rules(counted, feed_rules(rules, feed))
    low, high = window_index_range(F.col("us"), F.col("_size"), F.col("_slide"))
    still = F.coalesce(first_open_window(watermark_us(F.col("_delay")), F.col("_size"), F.col("_slide")), low)
    in_window, late = low <= high, still > low
    counts = paired.groupBy("rule_id").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(in_window & late & (still > high), F.col("n"))).alias("late_rows"),
        F.sum(F.when(in_window & late & (still <= high), F.col("n"))).alias("partly_late_rows"),
    )
    none = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return rules.where(F.col("feed") == feed).join(counts, "rule_id", "left").select("rule_id", "feed", "delay_seconds", none("rows"), none("late_rows"), none("partly_late_rows"))


def rule_backtest_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue rule, the rows that its delay drops as late, to tune delays."""
    rules = read_feed(spark, data_dir, "alert_rules")
    found = [rule_lateness(read_feed(spark, data_dir, t), rules, feed, seq_width(spark, data_dir, t)) for feed, t in (("cpu", "cpu_samples"), ("traffic", "traffic_samples"))]
    return found[0].unionByName(found[1])


def cpu_core_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last received complete report of each host, core and event-time minute."""
    samples = read_feed(spark, data_dir, "cpu_samples").where("event_time is not null and cpu is not null and usage is not null")
    last = samples.groupBy("host", "cpu", tumbling_start("event_time", MINUTE).alias("minute_start")).agg(F.max_by(F.struct("seq", "event_time", "usage"), "seq").alias("report"))
    return last.select("host", "cpu", "minute_start", "report.*")


def hidden_hot_cores(samples: DataFrame) -> DataFrame:
    """Cores above 90 percent in an arrival minute of a host whose pooled median is not."""
    window = ["host", "window_start", "window_end"]
    rows = tumbling(samples, "arrival_time", MINUTE)
    hot = rows.where((F.col("usage") > HOT_USAGE) & F.col("cpu").isNotNull()).groupBy(*window, "cpu").agg(F.max("usage").alias("peak_usage"))
    normal = exact_median(rows, window, "usage", "median_usage").where(F.col("median_usage") <= HOT_USAGE)
    return hot.join(normal, window).select(*window, "cpu", "peak_usage", "median_usage")


def cpu_hidden_hot_cores(spark: SparkSession, data_dir: str, rule: Callable[[pd.DataFrame], pd.DataFrame] | None = None) -> DataFrame:
    """Hot cores that a normal median hides, or what a user's own ``rule`` finds.

    A rule gets all samples of one host and arrival minute and returns rows of the same columns.
    """
    samples = read_feed(spark, data_dir, "cpu_samples").select("host", "arrival_time", "cpu", "usage")
    finite = samples.where(F.abs("usage") < float("inf"))
    if rule is None:
        return hidden_hot_cores(finite)
    return window_process(finite, ["host"], "arrival_time", MINUTE, rule, "host string, window_start timestamp, window_end timestamp, cpu string, peak_usage double, median_usage double")


@F.pandas_udf(StringType())
def composed(names: pd.Series) -> pd.Series:
    """Unicode text with composed characters (NFC)."""
    return names.map(lambda name: unicodedata.normalize("NFC", name), na_action="ignore")


def domain_totals(samples: DataFrame) -> DataFrame:
    """Bytes of each domain, in any spelling, per five minutes of event time from ``at`` (microseconds) on."""
    window = F.unix_micros(tumbling_start("event_time", BILLING_SECONDS))
    total = lambda c: F.coalesce(F.sum(F.col(c).cast("decimal(38,0)")), F.lit(0)).cast("decimal(38,0)").alias("bytes")
    spelled = samples.where("event_time is not null").groupBy("channel", window.alias("at")).agg(total("bytes"))
    return spelled.groupBy(F.lower(composed("channel")).alias("domain"), "at").agg(total("bytes"))


def domain_bandwidth(samples: DataFrame) -> DataFrame:
    """95th percentile and peak of five-minute bandwidth per domain; windows without rows count as 0.

    Empty windows are not made: they only move the ranks of the totals from 0 on.
    """
    sums = domain_totals(samples)
    period = sums.agg(((F.max("at") - F.min("at")) / (BILLING_SECONDS * MICROS) + 1).cast("long").alias("n"))
    domain = Window.partitionBy("domain")
    ranked = sums.join(F.broadcast(period)).withColumn("empty", F.col("n") - F.count("*").over(domain)).withColumn("rank", F.row_number().over(domain.orderBy("bytes")))
    placed = ranked.withColumn("rank", F.col("rank") + F.when(F.col("bytes") >= 0, F.col("empty")).otherwise(0))
    at_rank = F.max(F.when(F.col("rank") == F.expr("(95 * n + 99) div 100"), F.col("bytes")))
    peak = F.greatest(F.max("bytes"), F.when(F.max("empty") > 0, F.lit(0)))
    return placed.groupBy("domain").agg(at_rank.alias("p95"), peak.alias("peak")).select(
        "domain", mbps(F.coalesce("p95", F.lit(0)), BILLING_SECONDS).alias("p95_mbps"), mbps("peak", BILLING_SECONDS).alias("peak_mbps")
    )


def domain_bandwidth_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usual measure for billing hosted traffic, per domain in any spelling."""
    return domain_bandwidth(read_feed(spark, data_dir, "traffic_samples"))
