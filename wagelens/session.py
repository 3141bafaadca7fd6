"""Session settings and shared storage locations."""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "wagelens.output.dir"


def build_session(master: str | None = None, app_name: str = "wagelens", **conf: str) -> SparkSession:
    """A session with the settings the jobs expect (UTC, AQE, no UI)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that cut lineage need a shared folder")
    return d.rstrip("/")


def output_dir(spark: SparkSession) -> str:
    """Where jobs write their tables and exports.

    ``wagelens.output.dir`` when set, else a folder under the session's
    warehouse directory.
    """
    d = spark.conf.get(OUTPUT_DIR_KEY, None)
    if d:
        return d.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/wagelens"
