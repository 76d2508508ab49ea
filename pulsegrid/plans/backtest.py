"""Rule backtests: replay the alert rule catalogue over stored typed feeds.

Every rule of a feed is evaluated in one plan. The replay scan (greatest earlier
event time) does not depend on a rule's delay, so it runs once per feed. Rules have
whole seconds only, so rows are then counted per key, second of event time and second of
the greatest earlier event time, and only these counts meet the rules, each with its own
window length, slide, delay and threshold as columns.

The catalogue is small by nature; it is broadcast only after its size has been
checked. A larger one is joined by a shuffle that spreads the counts evenly.

Means and maxima come from sums per range of windows. Only rules on the median need the
number of rows per value.

Windows are cut into blocks. A block's counts go to one task, which makes its windows and
completes them, so the many copies of sliding windows are never shuffled. A block spans a few
window lengths at most, so that many tasks share a busy key. The number of tasks grows with
the feed, and the memory of a task hardly does.

For sums and maxima, a block is a span of time that rules with windows of similar length
share. Its counts are shuffled once for all these rules and meet them afterwards
(:func:`shared_windows`). A median needs every value, so each of its rules has blocks of its
own, which are smaller (:func:`rule_windows`).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.rates import compare, exact_total, mbps, saturated
from pulsegrid.operators.replay import FINAL_MAX_US, PREV_MAX_US, watermark_us, with_event_time_progress
from pulsegrid.functions.timecols import MICROS
from pulsegrid.operators.quantiles import median_from_histogram, ranked_aggregates, tasks_for, value_at, value_histogram
from pulsegrid.operators.windows import explode_windows, window_range
from pulsegrid.sources.shared import new_folder
from pulsegrid.sources.tables import read_feed, seq_width

# Largest rule catalogue that is broadcast to every task.
MAX_BROADCAST_RULES = 10_000

# What a task gets on average: rows of a feed, and copies of rows in the windows of all rules.
ROWS_PER_TASK, COPIES_PER_TASK = 1 << 18, 1 << 22
# Rows of a feed in one range of the replay scan.
ROWS_PER_RANGE = 1 << 17
# Most windows of a rule and key in one block. Counts at the edges of a block go to two blocks; a block
# is as many times longer than the overlap of its windows, so that these stay few.
WINDOWS_PER_BLOCK, BLOCK_PER_OVERLAP = 512, 4
# Rules share blocks of time if the binary logarithms of their window lengths are in the same range of this width.
SHARED_LOG2 = 5

RULE_COLUMNS = ["rule_id", "statistic", "comparison", "threshold", "_size", "_slide", "_delay", "_rate"]


def feed_rules(rules: DataFrame, feed: str) -> DataFrame:
    """Rules of ``feed`` with resolved window parameters as columns."""
    return rules.where(F.col("feed") == feed).select(
        "rule_id",
        "statistic",
        "comparison",
        "threshold",
        F.col("window_seconds").alias("_size"),
        F.coalesce(F.col("slide_seconds"), F.col("window_seconds")).alias("_slide"),
        F.col("delay_seconds").alias("_delay"),
        F.coalesce(F.col("rate_seconds"), F.col("window_seconds")).alias("_rate"),
    )


def join_rules(counts: DataFrame, rules: DataFrame) -> DataFrame:
    """Every count paired with every rule. Each part of the counts has its own copy of the rules."""
    small = rules.count() <= MAX_BROADCAST_RULES
    parts = 1 if small else int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = rules.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    dealt = counts.withColumn("_part", F.pmod(F.xxhash64(*counts.columns), F.lit(parts)).cast("int"))
    return dealt.join(F.broadcast(copies) if small else copies, "_part").drop("_part")


def task_counts(samples: DataFrame, rules: DataFrame) -> tuple[int, int]:
    """Into how many tasks to deal the rows of a feed, and their copies in the windows of ``rules``."""
    rows = samples.count()
    copies = rules.agg(F.sum(F.ceil(F.try_divide("_size", "_slide")))).first()[0] or 0
    least = samples.sparkSession.sparkContext.defaultParallelism
    return max(least, math.ceil(rows / ROWS_PER_TASK)), max(least, math.ceil(rows * int(copies) / COPIES_PER_TASK))


def per_second(rows: DataFrame, keys: list[str], aggs: list[Column], width: int | None, tasks: int, needed: str | None = None) -> DataFrame:
    """``aggs`` per ``keys``, second of event time and second of the greatest earlier event time.

    Rows without a value in ``needed`` only advance the time.
    """
    second = lambda us: F.col(us) - F.pmod(F.col(us), F.lit(MICROS))
    prog = with_event_time_progress(rows, rows_per_bucket=ROWS_PER_RANGE, width=width, tasks=tasks).withColumn("_us", F.unix_micros("event_time"))
    times = {"event_time": F.timestamp_micros(second("_us")), PREV_MAX_US: second(PREV_MAX_US), FINAL_MAX_US: second(FINAL_MAX_US)}
    used = prog if needed is None else prog.where(F.col(needed).isNotNull())
    return used.withColumns(times).repartition(tasks, keys[0], "event_time").groupBy(*keys, *times).agg(*aggs)


def rule_windows(counts: DataFrame, rules: DataFrame, key: str, tasks: int) -> DataFrame:
    """Counts and the range of each rule's windows they belong to, cut and dealt by ``_block``."""
    ranged = window_range(join_rules(counts, rules), "event_time", F.col("_size"), F.col("_slide"), watermark_us(F.col("_delay")))
    overlaps = F.ceil(F.try_divide("_size", "_slide")) - 1
    length = F.least(F.lit(WINDOWS_PER_BLOCK), F.greatest(F.lit(0), overlaps) * BLOCK_PER_OVERLAP + 1)
    block = lambda k: F.floor(F.col(k) / length)
    first = F.col("_block") * length
    blocks = ranged.withColumn("_block", F.explode(F.sequence(block("_k_lo"), block("_k_hi"))))
    cut = {"_k_lo": F.greatest("_k_lo", first), "_k_hi": F.least("_k_hi", first + length - 1)}
    return blocks.withColumns(cut).repartition(tasks, "rule_id", key, "_block")


def shared_windows(counts: DataFrame, rules: DataFrame, key: str, tasks: int) -> DataFrame:
    """Counts and the range of each rule's windows they belong to, for counts of which a key has few in each second.

    They are dealt by key and block of time before they meet the rules. A block makes the
    windows that begin in it (:func:`in_block`), so counts near its start go to the block
    before as well.
    """
    similar = rules.where("_size > 0").groupBy(F.floor(F.log2("_size") / SHARED_LOG2))
    lengths = similar.agg(F.min("_size").alias("_shortest"), F.max("_size").alias("_longest"))
    second = F.unix_seconds("event_time")
    blocks = F.explode(F.sequence(block_of(second - F.col("_longest") + 1), block_of(second)))
    dealt = counts.join(F.broadcast(lengths)).withColumn("_block", blocks).repartition(tasks, key, "_block")
    near = block_of(second - F.col("_size") + 1) <= F.col("_block")
    paired = join_rules(dealt, rules).where(F.col("_size").between(F.col("_shortest"), F.col("_longest")) & near)
    return window_range(paired, "event_time", F.col("_size"), F.col("_slide"), watermark_us(F.col("_delay")))


def block_of(second: Column) -> Column:
    """The block of time that holds a second, for windows of up to ``_longest`` seconds."""
    return F.floor(second / (F.col("_longest") * BLOCK_PER_OVERLAP))


def in_block() -> Column:
    """Whether a window begins in the block that made it."""
    return block_of(F.unix_seconds("window_start")) == F.col("_block")


def fired(delay_col: str = "_delay") -> F.Column:
    return F.unix_micros(F.col("window_end")) <= F.col(FINAL_MAX_US) - F.col(delay_col) * MICROS


def cpu_rule_values(samples: DataFrame, rules: DataFrame, width: int | None = None) -> DataFrame:
    """The mean, median or maximum in every fired window of every CPU rule, with the rule's columns."""
    catalogue = feed_rules(rules, "cpu")
    row_tasks, tasks = task_counts(samples, catalogue)
    totals = [F.sum("usage").alias("_sum"), F.max("usage").alias("_max"), F.count(F.lit(1)).alias("_n")]
    seconds = per_second(samples, ["host"], totals, width, row_tasks, "usage")
    counts = per_second(samples, ["host", "usage"], [F.count(F.lit(1)).alias("_n")], width, row_tasks, "usage")
    group = [*RULE_COLUMNS, "host", "_block", "window_start", "window_end"]
    pane = [*RULE_COLUMNS, FINAL_MAX_US, "host", "_block", "_k_lo", "_k_hi"]

    sums = shared_windows(seconds, catalogue.where("statistic in ('mean', 'max')"), "host", tasks).groupBy(*pane, "_longest").agg(
        F.sum("_sum").alias("_sum"), F.max("_max").alias("_max"), F.sum("_n").alias("_n")
    )
    summed = explode_windows(sums, F.col("_size"), F.col("_slide")).where(fired() & in_block()).groupBy(*group).agg(
        F.when(F.col("statistic") == "mean", F.sum("_sum") / F.sum("_n")).otherwise(F.max("_max")).alias("value"), F.sum("_n").alias("samples")
    )
    values = rule_windows(counts, catalogue.where("statistic = 'median'"), "host", tasks).groupBy(*pane, "usage").agg(F.sum("_n").alias("_n"))
    windows = explode_windows(values, F.col("_size"), F.col("_slide")).where(fired())
    return summed.unionByName(median_from_histogram(windows, group, "usage", out="value", count="samples")).drop("_block")


def cpu_backtest(samples: DataFrame, rules: DataFrame, width: int | None = None) -> DataFrame:
    """Fired windows in which a CPU rule's mean, median or maximum is past its threshold."""
    past = cpu_rule_values(samples, rules, width).where(compare(F.col("value"), "comparison", F.col("threshold")))
    return past.select("rule_id", "host", "window_start", "window_end", "value", F.col("samples").cast("long"))


def traffic_rule_values(samples: DataFrame, rules: DataFrame, width: int | None = None) -> DataFrame:
    """Bytes and bandwidth in every fired window of every traffic rule, with the rule's columns."""
    catalogue = feed_rules(rules, "traffic")
    row_tasks, tasks = task_counts(samples, catalogue)
    counts = per_second(samples, ["channel"], [F.coalesce(exact_total(F.col("bytes")), F.lit(0)).alias("bytes")], width, row_tasks)
    panes = shared_windows(counts, catalogue, "channel", tasks).groupBy(*RULE_COLUMNS, FINAL_MAX_US, "channel", "_longest", "_block", "_k_lo", "_k_hi").agg(
        exact_total(F.col("bytes")).alias("_bytes")
    )
    windows = explode_windows(panes, F.col("_size"), F.col("_slide"))
    sums = windows.where(fired() & in_block()).groupBy(*RULE_COLUMNS, "channel", "_block", "window_start", "window_end").agg(
        saturated(exact_total(F.col("_bytes"))).alias("bytes")
    )
    return sums.drop("_block").withColumn("mbps", mbps("bytes", F.col("_rate")))


def traffic_backtest(samples: DataFrame, rules: DataFrame, width: int | None = None) -> DataFrame:
    """Fired windows in which a traffic rule's bandwidth is past its threshold."""
    past = traffic_rule_values(samples, rules, width).where(compare(F.col("mbps"), "comparison", F.col("threshold")))
    return past.select("rule_id", "channel", "window_start", "window_end", "bytes", "mbps")


def tuned_thresholds(values: DataFrame, rules: DataFrame, percent: int = 1) -> DataFrame:
    """Per rule: its windows, its alerts, and the threshold past which at most ``percent`` of windows lie.

    ``values`` has rule_id and the value of every fired window. NaN values don't count.
    Rules without windows have no such threshold. The values are stored in the shared folder, as
    their number decides how many tasks count them; so are the counts, as the ranking reads them
    more than once.
    """
    spark, path = values.sparkSession, new_folder(values.sparkSession, "rule-values")
    values.where(~F.isnan("value")).select("rule_id", "value").write.parquet(f"{path}/values")
    stored = spark.read.parquet(f"{path}/values")
    value_histogram(stored, ["rule_id"], "value", tasks=tasks_for(stored)).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts").join(rules.select("rule_id", "comparison", "threshold"), "rule_id")
    beyond = F.floor(F.col("_total") * percent / 100)
    place = F.when(F.col("comparison") == ">", F.col("_total") - beyond).otherwise(beyond + 1)
    past = F.when(compare(F.col("value"), "comparison", F.col("threshold")), F.col("_n"))
    found = ranked_aggregates(counts, "rule_id", "value", [F.max("_total").alias("windows"), F.sum(past).alias("alerts"), value_at(place, "value").alias("tuned_threshold")])
    none = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return rules.select("rule_id").join(found, "rule_id", "left").select("rule_id", none("windows"), none("alerts"), "tuned_threshold")


def write_rule_alerts(alerts: DataFrame, path: str) -> None:
    """Write backtest alerts as a parquet table partitioned by ``rule_id``.

    Each rule's alerts land in their own folder, so a reader of one rule prunes
    the others. One task writes a rule's alerts of one day. The table must not exist yet;
    nothing under ``path`` is removed.
    """
    alerts.repartition("rule_id", F.to_date("window_start")).write.partitionBy("rule_id").parquet(path)


def cpu_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows where each CPU rule of the catalogue would have alerted."""
    return cpu_backtest(
        read_feed(spark, data_dir, "cpu_samples"),
        read_feed(spark, data_dir, "alert_rules"),
        seq_width(spark, data_dir, "cpu_samples", ROWS_PER_RANGE),
    )


def traffic_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows where each traffic rule of the catalogue would have alerted."""
    return traffic_backtest(
        read_feed(spark, data_dir, "traffic_samples"),
        read_feed(spark, data_dir, "alert_rules"),
        seq_width(spark, data_dir, "traffic_samples", ROWS_PER_RANGE),
    )


def rule_backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per rule: alert count, distinct keys and first alerting window."""
    rules = read_feed(spark, data_dir, "alert_rules")
    cpu = cpu_rule_backtest(spark, data_dir).select("rule_id", F.col("host").alias("key"), "window_start")
    traffic = traffic_rule_backtest(spark, data_dir).select("rule_id", F.col("channel").alias("key"), "window_start")
    per_rule = cpu.unionByName(traffic).groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("key").alias("keys"),
        F.min("window_start").alias("first_window_start"),
    )
    return rules.join(per_rule, "rule_id", "left").select(
        "rule_id",
        "name",
        "feed",
        F.coalesce(F.col("alerts"), F.lit(0)).alias("alerts"),
        F.coalesce(F.col("keys"), F.lit(0)).alias("keys"),
        "first_window_start",
    )


def rule_threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue rule, the threshold at which at most one percent of its windows would alert."""
    rules = read_feed(spark, data_dir, "alert_rules")
    cpu = cpu_rule_values(read_feed(spark, data_dir, "cpu_samples"), rules, seq_width(spark, data_dir, "cpu_samples", ROWS_PER_RANGE))
    traffic = traffic_rule_values(read_feed(spark, data_dir, "traffic_samples"), rules, seq_width(spark, data_dir, "traffic_samples", ROWS_PER_RANGE))
    return tuned_thresholds(cpu.select("rule_id", "value").unionByName(traffic.select("rule_id", F.col("mbps").alias("value"))), rules)
