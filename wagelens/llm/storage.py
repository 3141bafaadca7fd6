"""Intermediate tables and outputs on the storage that the whole cluster shares."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`; only a local session without that setting gets one of its own."""
    context = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not named and not context.master.startswith("local["):
        raise RuntimeError("spark.checkpoint.dir must name a folder that the whole cluster shares")
    return named or tempfile.mkdtemp(prefix="wagelens-checkpoint-")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's files."""
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def settle(table: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared folder, with no lineage behind them.

    The shuffle files that led to them are removed at once: nothing reads them again.
    """
    spark = table.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        return table.select("*").checkpoint()  # the setting holds for tables made under it
    finally:
        spark.conf.set(CLEANUP, before)
