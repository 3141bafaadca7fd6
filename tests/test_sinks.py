"""CSV export round trip and versioned table storage."""

import datetime as dt
import os

from wagelens.plans.store import TableStore
from wagelens.sources.csv_files import write_single_csv

# Made-up offers with awkward text: commas, quotes, newlines, spaces, accents, NULL and empty.
ROWS = [
    ("Praha", 45000, 'Kuchař, "šéf"', "a.cz", 1, dt.datetime(2026, 1, 2, 3, 4, 5, 123456)),
    ("Brno", None, "  two\nlines  ", "b.cz", 2, dt.datetime(2026, 1, 2, 3, 4, 5, 1)),
    (None, 30000, "", None, 3, dt.datetime(2026, 2, 1)),
    ("Zlín", 30000, "\ue000", "c.cz", 4, dt.datetime(2026, 2, 1)),
    ("Zlín", 30000, None, "c.cz", 4, dt.datetime(2026, 2, 1)),
    ("Zlín", 30000, None, "c.cz", 4, dt.datetime(2026, 2, 1)),
]


def _key(r):
    return tuple((v is None, str(v)) for v in r)


def test_store_versions(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    assert store.read("t") is None
    store.write(spark.range(3), "t", "001")
    store.write(spark.range(5), "t", "002")
    assert store.read("t").count() == 5
    assert store.read("t", "001").count() == 3
    # A committed version is not written twice.
    store.write(spark.range(7), "t", "002")
    assert store.read("t").count() == 5
    # Asking for an earlier version makes it current again.
    assert store.write(spark.range(9), "t", "001").count() == 3
    assert store.read("t").count() == 3


def test_csv_scan_reads_missing_tokens(spark, scratch_dir):
    from wagelens.sources.csv_files import csv_scan

    path = os.path.join(scratch_dir, "in.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('region,value,share,day,none\nPraha,1,1.5,2026-01-02,\nNA,2,NA,,NA\n"Brno, m.",,2,null,\nnull,NA,NaN,,\n')
    found = csv_scan(spark, path)
    assert [f.dataType.simpleString() for f in found.schema] == ["string", "bigint", "double", "timestamp_ntz", "string"]
    rows = [tuple(r) for r in found.collect()]
    assert rows == [("Praha", 1, 1.5, dt.datetime(2026, 1, 2), None), (None, 2, None, None, None), ("Brno, m.", None, 2.0, None, None), (None,) * 5]


def test_csv_parts_keep_the_order(spark, scratch_dir):
    path = os.path.join(scratch_dir, "ordered.csv")
    write_single_csv(spark.range(1000, numPartitions=7).orderBy("id").withColumnRenamed("id", 'a "b", c'), path)
    with open(path, encoding="utf-8") as fh:
        assert fh.read().splitlines() == ['"a ""b"", c"', *map(str, range(1000))]
    write_single_csv(spark.range(0), path)
    with open(path, encoding="utf-8") as fh:
        assert fh.read() == "id\n"
    assert os.listdir(scratch_dir) in (["ordered.csv"], ["ordered.csv", ".ordered.csv.crc"], [".ordered.csv.crc", "ordered.csv"])


def test_cells_of_many_csv_bodies_are_passed_on_in_small_batches(spark, monkeypatch):
    """CSV bodies made up for the test."""
    import pyarrow as pa

    from wagelens.sources import csv_files

    class Caught:
        def mapInArrow(self, fn, schema):
            return fn

    monkeypatch.setattr(csv_files, "spread", lambda df: Caught())
    decode = csv_files.csv_body_cells(spark.createDataFrame([], "file string, content binary"), ["file"])
    bodies = pa.record_batch({"file": [str(k) for k in range(3000)], "content": [b"region,value\n" + b"Brno,NA\n" * 100] * 3000})
    found = [*decode([bodies])]
    assert max(batch.num_rows for batch in found) < 300_000
    assert sum(batch.num_rows for batch in found) == 3000 * 200
    assert found[-1].to_pylist()[-1] == {"file": "2999", "row_no": 99, "col_no": 1, "header": "value", "cell": None}
