"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.llm.storage import settle

LINKS = 100_000  # that one task handles


def components(links: DataFrame) -> DataFrame:
    """For links (a, b): every id that has one, with `component`, the smallest id it is connected to.

    Each round hangs every node's neighbours and the node itself on the smallest of them, so that paths halve;
    it ends when every node hangs on a smallest one directly.  Loops, repeated links and nulls do no harm.
    A table of few links is kept in few files, whatever the number of shuffle partitions.
    """
    pairs = links.select("a", "b").where("a <> b")
    edges = settle(pairs.union(pairs.select("b", "a")).distinct())
    tasks = 1 + edges.count() // LINKS
    while True:
        lowest = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        moved = edges.join(lowest, "a").select("a", "b", "low")
        hung = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select("a", F.col("low").alias("b")))
        hung = hung.where("a <> b").coalesce(tasks).distinct()
        both = settle(hung.union(hung.select("b", "a")).distinct().coalesce(tasks))
        stars = both.where("b < a").groupBy("a").agg(F.count("*").alias("n"), F.min("b").alias("b"))
        centres = both.where("b > a").select("a").distinct()
        if stars.where("n > 1").isEmpty() and stars.join(centres, "a", "left_semi").isEmpty():
            leaves = stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
            return leaves.union(centres.select("a", "a"))
        edges = both
