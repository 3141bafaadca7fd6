"""Reading the stored tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagelens.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one stored table under ``base`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


class Tables:
    """Lazy access to the stored tables of one folder.

    ``Tables(spark, base).job_listings`` is a plain Parquet scan; nothing is
    read until an action runs, so unused tables cost nothing.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
