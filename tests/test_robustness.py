import datetime as dt

from pyspark.sql import functions as F

from wagelens.functions.salary import parse_salary
from wagelens.operators.offers import approx_distinct_titles
from wagelens.plans.store import store_for
from wagelens.sources.csv_files import body_cells
from wagelens.sources.html_nodes import parse_nodes


def test_unknown_marked_sections_do_not_end_a_page():
    """The markup is deliberately broken for the test."""
    texts = [row[6] for row in parse_nodes("<p>40 000 Kč</p><![foo[x]]><p>50 000 Kč</p>")]
    assert "40 000 Kč" in texts and "50 000 Kč" in texts


def test_long_csv_fields_are_read():
    assert body_cells(b'a,b\n1,"' + b"x" * 200_000 + b'"\n')[1][3] == "x" * 200_000


def test_leading_zeros_do_not_hide_a_salary(spark):
    rows = spark.createDataFrame([("0" * 30 + "40000 Kč",), ("000 Kč",)], "t string")
    assert [r.v for r in rows.select(parse_salary("t").alias("v")).collect()] == [40000, None]


def test_empty_titles_count_as_titles(spark):
    offers = spark.createDataFrame([("a", ""), ("a", "x"), ("a", None)], "source string, job_title string")
    assert [(r.offers, r.titles) for r in approx_distinct_titles(offers).collect()] == [(3, 2)]


def test_versions_follow_the_input_files(spark, scratch_dir):
    source, early, late = f"{scratch_dir}/in", dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    spark.range(1).write.parquet(f"{source}/t.parquet")
    store_for(spark, source).write(spark.range(3), "t", late.isoformat()[:10])
    assert store_for(spark, source).write(spark.range(4), "t", late.isoformat()[:10]).count() == 3
    spark.range(2).withColumn("more", F.lit(1)).write.mode("append").parquet(f"{source}/t.parquet")
    assert store_for(spark, source).write(spark.range(5), "t", early.isoformat()[:10]).count() == 5
    assert store_for(spark, source).read("t").count() == 5
