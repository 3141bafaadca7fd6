"""Choosing the current official release of each dataset.

A dataset's current release is its register row with the latest
``published_at``; equal times go to the greatest ``release_id``.  The result
has one row per dataset, so it is safe to broadcast whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_releases(stat_releases: DataFrame) -> DataFrame:
    """``dataset, release_id`` of each dataset's current release."""
    return stat_releases.groupBy("dataset").agg(
        F.max_by("release_id", F.struct("published_at", "release_id")).alias("release_id")
    )


def current_release_rows(official_wages: DataFrame, stat_releases: DataFrame, dataset: str) -> DataFrame:
    """The loaded rows of ``dataset``'s current release (repeats kept)."""
    cur = current_releases(stat_releases.where(F.col("dataset") == dataset)).select("release_id")
    # At most one row per dataset: a bounded broadcast.
    return official_wages.join(F.broadcast(cur), "release_id", "left_semi")


def release_rows_of(official_wages: DataFrame, stat_releases: DataFrame, dataset: str) -> DataFrame:
    """Every release's rows of ``dataset`` with the release's ``published_at``."""
    reg = stat_releases.where(F.col("dataset") == dataset).select("release_id", "published_at")
    return official_wages.drop("dataset").join(reg, "release_id")


def current_release_sql(dataset: str) -> str:
    """SQL fragment selecting the current release id of ``dataset``."""
    return (
        "(SELECT release_id FROM stat_releases "
        f"WHERE dataset = '{dataset}' "
        "ORDER BY published_at DESC, release_id DESC LIMIT 1)"
    )
