"""CSV bodies and CSV files.

Landed CSV downloads are decoded into the same cell layout as spreadsheets
``(file, row_no, col_no, header, cell)``, so one cleaning job serves both.
The export side writes a table as one headed CSV file that reads back to
the same rows.
"""

from __future__ import annotations

import csv
import io
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wagelens.sources.html_nodes import decoded_rows, spread
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field texts read as missing values.
NULL_TOKENS = frozenset({"", "NA", "NaN", "null"})

CELL_FIELDS = [
    T.StructField("row_no", T.LongType()),
    T.StructField("col_no", T.IntegerType()),
    T.StructField("header", T.StringType()),
    T.StructField("cell", T.StringType()),
]


def decode_body(content: bytes) -> str:
    text = content.decode("utf-8", errors="replace")
    return text[1:] if text.startswith("\ufeff") else text


def body_cells(content: bytes) -> list[tuple]:
    """``(row_no, col_no, header, cell)`` of one CSV body.

    The first non-empty line is the header.  A record longer than the
    header makes the whole body unreadable (no rows); shorter records are
    padded with NULL cells.
    """
    csv.field_size_limit(max(csv.field_size_limit(), len(content) + 1))  # an unclosed quote makes one long field
    header = None
    records = []
    for rec in csv.reader(io.StringIO(decode_body(content), newline="")):
        if not rec:
            continue
        if header is None:
            header = rec
            continue
        if len(rec) > len(header):
            return []
        records.append(rec)
    out = []
    for r, rec in enumerate(records):
        for c, name in enumerate(header or []):
            v = rec[c] if c < len(rec) else None
            out.append((r, c, name, None if v is None or v in NULL_TOKENS else v))
    return out


def csv_body_cells(bodies: DataFrame, keys: list[str]) -> DataFrame:
    """Cells of every CSV body in ``bodies`` (columns ``keys`` + ``content``)."""
    schema = T.StructType([bodies.schema[k] for k in keys] + CELL_FIELDS)
    fn = decoded_rows(list(keys), "content", to_arrow_schema(schema), body_cells)
    return spread(bodies.select(*keys, "content")).mapInArrow(fn, schema)


def latest_landings(landed_files: DataFrame, urls: DataFrame | None = None,
                    successful_only: bool = False) -> DataFrame:
    """Each url's latest landing: ``url, http_status, content``.

    The latest fetch time per url is found from the url and time columns
    alone; the bodies are then semi-joined to those keys, so only the latest
    body of each url ever leaves its scan (adaptive execution broadcasts the
    key side when its measured size is small).  ``urls`` limits the result to
    those urls; ``successful_only`` considers only status-200 landings with a
    body.  Two landings of one url at the same time keep one of them.
    """
    files = landed_files
    if successful_only:
        files = files.where((F.col("http_status") == 200) & F.col("content").isNotNull())
    keys = files.select("url", "fetched_at")
    if urls is not None:
        keys = keys.join(urls.select("url").distinct(), "url", "left_semi")
    latest = keys.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    return (
        files.join(latest, ["url", "fetched_at"], "left_semi")
        .dropDuplicates(["url"])
        .select("url", "http_status", "content")
    )


def landed_csv_cells(landed_files: DataFrame) -> DataFrame:
    """Cells of every url's latest successful CSV landing (``file`` = url)."""
    bodies = latest_landings(landed_files, successful_only=True)
    return csv_body_cells(bodies.withColumnRenamed("url", "file"), ["file"])


# -- export -------------------------------------------------------------------

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def _csv_field(name: str) -> str:
    return '"' + name.replace('"', '""') + '"' if set(name) & set(',"\r\n') else name


def write_single_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as one headed CSV file at ``path``, replacing it.

    Many tasks format the rows, each into a part file in a staging folder made
    for this call; the parts' bytes are then appended to one headed file in
    their order, so an ordered table stays ordered.  The finished file is
    renamed onto ``path`` and the staging folder removed.
    """
    spark = df.sparkSession
    staging = f"{path}._staging-{uuid.uuid4().hex}"
    df.write.options(**CSV_OPTIONS | {"header": "false"}).csv(f"{staging}/parts")
    _, target, jvm = _hadoop_fs(spark, path)
    fs, folder, _ = _hadoop_fs(spark, staging)
    statuses = fs.listStatus(jvm.org.apache.hadoop.fs.Path(f"{staging}/parts"))
    parts = sorted((s.getPath() for s in statuses if s.getPath().getName().startswith("part-")), key=lambda p: p.getName())
    whole = jvm.org.apache.hadoop.fs.Path(f"{staging}/whole.csv")
    out = fs.create(whole)
    try:
        out.write(bytearray((",".join(map(_csv_field, df.columns)) + "\n").encode()))
        for part in parts:
            lines = fs.open(part)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(lines, out, 1 << 20, False)
            finally:
                lines.close()
    finally:
        out.close()
    # Rename with OVERWRITE replaces an earlier export in one step.
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.mkdir(target.getParent(), jvm.org.apache.hadoop.fs.permission.FsPermission.getDirDefault(), True)
    fc.rename(whole, target, opts)
    fs.delete(folder, True)
    return path


# Texts read as missing in headed CSV files besides the empty field.
MISSING_TOKENS = ("NA", "NaN", "null")


def _odd_lines(lines: DataFrame) -> dict[int, int]:
    """Per split of a text file (``block``), how many of its lines hold an odd number of quotes: one number each."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return {r["block"]: r["odd"] for r in lines.groupBy("block").agg(F.sum(quotes % 2).alias("odd")).collect()}


def _joined_records(lines: DataFrame, odd_lines: dict[int, int]) -> DataFrame:
    """The records (``value``) of one CSV file below its header, from lines that tasks read side by side.

    Quotes inside fields are doubled, so a line lies inside a field if an odd number of the lines before it hold an
    odd number of quotes.  Counting on from the splits before tells this for every line; only the lines
    of fields with line breaks are then brought together.
    """
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    before = dict(zip(sorted(odd_lines), np.cumsum([0, *(odd_lines[b] for b in sorted(odd_lines))]).tolist(), strict=False))

    def number(batches):
        met, read = dict(before), dict.fromkeys(before, 0)
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            for block in np.unique(blocks).tolist():
                own = batch.filter(pa.array(blocks == block))
                odd = pc.count_substring(own.column("value"), '"').to_numpy() % 2
                ahead = met[block] + np.cumsum(odd) - odd
                record = pa.array(ahead // 2, pa.int64(), mask=(ahead % 2 == 0) & (odd == 0))
                places = pa.array(np.arange(read[block], read[block] + own.num_rows), pa.int64())
                yield pa.RecordBatch.from_arrays([own.column("block"), places, record, own.column("value")], names=["block", "place", "record", "value"])
                met[block] += int(odd.sum())
                read[block] += own.num_rows

    told = lines.select("block", "value").mapInArrow(number, "block long, place long, record long, value string")
    header = (F.col("block") == 0) & (F.col("place") == 0)
    whole = told.where(F.col("record").isNull() & ~header).select("value")
    pieces = told.where(F.col("record").isNotNull()).groupBy("record").agg(
        F.max(header).alias("header"), F.array_sort(F.collect_list(F.struct("block", "place", "value"))).alias("lines")
    )
    return whole.union(pieces.where(~F.col("header")).select(F.array_join("lines.value", "\n"))).where(F.col("value") != "")


def read_csv(spark: SparkSession, path: str, schema: T.StructType, one_line_rows: bool = False) -> DataFrame:
    """Read a CSV file written by this module back with a fixed schema, by many tasks.

    Quoted empty fields come back as empty text, unquoted ones as NULL: the
    reader marks the former with a text of this call's own.  ``one_line_rows``
    tells that no field holds a line break, which otherwise is looked up first.
    """
    mark = f"empty-{uuid.uuid4().hex}"
    options = CSV_OPTIONS | {"emptyValue": mark, "lineSep": "\n"}
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_block_start").alias("block"), "value")
    odd_lines = {} if one_line_rows else _odd_lines(lines)
    if any(odd_lines.values()):
        parsed = F.from_csv("value", schema.toDDL(), options | {"header": "false"})
        raw = _joined_records(lines, odd_lines).select(parsed.alias("row")).select("row.*")
    else:
        raw = spark.read.schema(schema).options(**options | {"multiLine": "false"}).csv(path)
    cols = [
        F.when(F.col(f.name) == mark, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ]
    return raw.select(*cols)


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV files, typed by what their columns hold.

    Quoted fields may span lines and double their quotes; ``NA``, ``NaN``,
    ``null`` and the empty field read as missing.  A column whose other texts are
    all whole numbers, numbers or times gets that type, so a missing value
    never turns numbers into text.
    """
    df = spark.read.options(**CSV_OPTIONS).csv(path)
    df = df.select(*(F.when(~F.col(f"`{c}`").isin(*MISSING_TOKENS), F.col(f"`{c}`")).alias(c) for c in df.columns))
    kinds = ("long", "double", "timestamp_ntz")
    misfits = df.agg(*(F.count_if(F.col(f"`{c}`").isNotNull() & F.col(f"`{c}`").try_cast(k).isNull()) for c in df.columns for k in kinds), *(F.count(f"`{c}`") for c in df.columns)).first()
    typed = []
    for i, c in enumerate(df.columns):
        fits = [k for k, n in zip(kinds, misfits[i * len(kinds):], strict=False) if n == 0 and misfits[len(df.columns) * len(kinds) + i]]
        typed.append(F.col(f"`{c}`").cast(fits[0] if fits else "string").alias(c))
    return df.select(*typed)
