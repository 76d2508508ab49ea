"""Declared schemas and readers for the metric feeds.

Every feed is read with its declared schema, never inferred, so a batch read and
a streaming read of the same folder produce the same columns and types. Only the
columns a job needs are selected right after the scan, which lets the parquet
reader prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CPU_LINES = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("arrival_time", TimestampType(), False),
        StructField("line", StringType(), False),
    ]
)
TRAFFIC_LINES = CPU_LINES

CPU_SAMPLES = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("arrival_time", TimestampType(), False),
        StructField("event_time", TimestampType(), True),
        StructField("host", StringType(), False),
        StructField("cpu", StringType(), True),
        StructField("usage", DoubleType(), True),
    ]
)

TRAFFIC_SAMPLES = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("arrival_time", TimestampType(), False),
        StructField("event_time", TimestampType(), True),
        StructField("channel", StringType(), False),
        StructField("bytes", LongType(), True),
    ]
)

ALERT_RULES = StructType(
    [
        StructField("rule_id", LongType(), False),
        StructField("name", StringType(), False),
        StructField("feed", StringType(), False),
        StructField("statistic", StringType(), False),
        StructField("comparison", StringType(), False),
        StructField("threshold", DoubleType(), False),
        StructField("window_seconds", LongType(), False),
        StructField("slide_seconds", LongType(), True),
        StructField("delay_seconds", LongType(), False),
        StructField("rate_seconds", LongType(), True),
    ]
)

SCHEMAS: dict[str, StructType] = {
    "cpu_lines": CPU_LINES,
    "traffic_lines": TRAFFIC_LINES,
    "cpu_samples": CPU_SAMPLES,
    "traffic_samples": TRAFFIC_SAMPLES,
    "alert_rules": ALERT_RULES,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``: ``<name>.parquet`` (file or folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of a feed with its declared column names and types."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def seq_width(spark: SparkSession, data_dir: str, name: str, rows_per_bucket: int | None = None) -> int:
    """Bucket width of ``seq`` for the ordered scans over feed ``name``.

    Only the ``seq`` column of the stored table is read (a one-column scan that
    parquet footers can often answer), so a plan that parses or groups the feed
    is not run a second time just to size its scan buckets.
    """
    from pulsegrid.operators.scan import DEFAULT_ROWS_PER_BUCKET, bucket_width

    return bucket_width(read_feed(spark, data_dir, name).select("seq"), "seq", rows_per_bucket or DEFAULT_ROWS_PER_BUCKET)


def stream_source(data_dir: str, name: str) -> str:
    """Table ``name`` as the source of a stream, whether it is a file or a folder.

    Spark streams folders and patterns only; this pattern matches just the table.
    """
    return table_path(data_dir, name)[:-1] + "[t]"


def read_feed_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a folder of parquet files of feed ``name`` with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
