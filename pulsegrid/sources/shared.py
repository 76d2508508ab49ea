"""Folders that the driver and all executors can read."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share.

    Only a local session may do without a configured one: it gets a temporary folder. On a
    cluster each executor would write to its own disk, so that is an error.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder that does not exist yet, for results that a job reads again.

    It stays after the job; remove the checkpoint folder's content when no job runs.
    """
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4()}"
