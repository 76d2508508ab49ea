"""CPU reports in folders of plain text log files, which have no arrival number or time.

Lines end at a line feed only, so a carriage return stays part of its line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsegrid.functions.lines import cpu_line_fields
from pulsegrid.streaming.sinks import start


def read_log_lines(spark: SparkSession, folder: str, stream: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every line of the folder's files with the ``file`` it stands in, once or as a stream."""
    reader = (spark.readStream if stream else spark.read).format("text").option("lineSep", "\n")
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(F.col("value").alias("line"), F.col("_metadata.file_name").alias("file"))


def log_samples(lines: DataFrame) -> DataFrame:
    """Good lines as typed samples, repeats kept."""
    fields = cpu_line_fields("line")
    return lines.where(fields["good"]).select(*(fields[name].alias(name) for name in ("event_time", "host", "cpu", "usage")))


def log_rejects(lines: DataFrame) -> DataFrame:
    """Malformed lines with the first reason and their file."""
    fields = cpu_line_fields("line")
    return lines.where(~fields["good"]).select("line", fields["reason"].alias("reason"), "file")


def start_log_ingest(
    spark: SparkSession, folder: str, typed_path: str, rejects_path: str, checkpoint: str, available_now: bool = False, max_files_per_trigger: int | None = None
) -> list[StreamingQuery]:
    """Two jobs that read each log file exactly once, also those added later: one writes
    typed samples, the other sets malformed lines aside."""
    lines = lambda: read_log_lines(spark, folder, True, max_files_per_trigger)
    return [
        start(log_samples(lines()), typed_path, f"{checkpoint}/typed", available_now),
        start(log_rejects(lines()), rejects_path, f"{checkpoint}/rejects", available_now),
    ]
