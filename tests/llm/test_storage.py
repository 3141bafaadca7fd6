from pyspark.sql import functions as F

from wagelens.llm.components import components
from wagelens.llm.storage import settle


def shuffle_files(spark) -> int:
    return spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size()


def test_settled_tables_leave_no_shuffle_files(spark):
    numbers = spark.range(1000).groupBy((F.col("id") % 10).alias("key")).agg(F.sum("id").alias("total"))
    before = shuffle_files(spark)
    kept = settle(numbers)
    assert shuffle_files(spark) <= before
    assert sorted(map(tuple, kept.collect())) == [(k, 49500 + 100 * k) for k in range(10)]
    assert sorted(map(tuple, numbers.collect())) == sorted(map(tuple, kept.collect()))  # the table itself can still be read


def test_components_of_chains_loops_and_nulls(spark):
    links = [(k, k + 1) for k in range(0, 30)] + [(k + 1, k) for k in range(100, 110)] + [(100, 110), (7, 7), (500, 500), (None, 3), (4, None)]
    found = components(spark.createDataFrame(links, "a long, b long"))
    assert dict(map(tuple, found.collect())) == {k: 0 for k in range(31)} | {k: 100 for k in range(100, 111)}
