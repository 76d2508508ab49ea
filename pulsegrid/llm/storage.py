"""Results that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pulsegrid.sources.shared import new_folder

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_AT_ONCE = 1000


def settled(frame: DataFrame) -> DataFrame:
    """``frame``, computed once and kept in the shared folder, so a lost executor loses nothing of it.

    It is a written table rather than a checkpoint: later steps then read only the columns
    they need, in parts that follow its size, and Spark knows when it is small enough to
    broadcast. Python workers meanwhile get few rows at a time, as rows here hold whole
    texts, often two.
    """
    spark = frame.sparkSession
    path = new_folder(spark, "table")
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, min(int(before), TEXTS_AT_ONCE) if int(before) > 0 else TEXTS_AT_ONCE)
    try:
        frame.write.parquet(path)
    finally:
        spark.conf.set(BATCH_ROWS, before)
    return spark.read.schema(frame.schema).parquet(path)
