"""Versioned table storage under one root folder.

Every write goes to a new version folder ``<root>/<table>/v=<version>``;
readers take the version committed last (the newest ``_SUCCESS``).  A table
being read is therefore never overwritten, a stopped job leaves the previous
version current, and rerunning a job with the same version key on the same
input files finds its committed output, makes it current again and does not
write it twice.  Changed input files make a new version.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("wagelens")


def version_key(ts: dt.datetime) -> str:
    """A sortable folder-safe version key of a timestamp."""
    return ts.strftime("%Y%m%dT%H%M%S%f")


class TableStore:
    def __init__(self, spark: SparkSession, root: str, inputs: str = ""):
        """``inputs`` identifies the state of the input files and becomes part of every version's name."""
        self.spark = spark
        self.inputs = f"-{inputs}" if inputs else ""
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        return self._fs(p).exists(self._path(p))

    def version_path(self, table: str, version: str) -> str:
        return f"{self.root}/{table}/v={version}{self.inputs}"

    def committed(self, table: str, version: str) -> bool:
        return self.exists(self.version_path(table, version) + "/_SUCCESS")

    def versions(self, table: str) -> list[str]:
        """Committed versions, the last committed at the end."""
        base = f"{self.root}/{table}"
        if not self.exists(base):
            return []
        fs = self._fs(base)
        out = []
        for st in fs.listStatus(self._path(base)):
            name = st.getPath().getName()
            done = self._path(f"{base}/{name}/_SUCCESS")
            if st.isDirectory() and name.startswith("v=") and fs.exists(done):
                out.append((fs.getFileStatus(done).getModificationTime(), name[2:]))
        return [name for _, name in sorted(out)]

    def current_version(self, table: str) -> str | None:
        v = self.versions(table)
        return v[-1] if v else None

    def write(self, df: DataFrame, table: str, version: str) -> DataFrame:
        """Commit ``df`` as ``version`` of ``table`` unless already committed; either way it becomes current."""
        path = self.version_path(table, version)
        if self.committed(table, version):
            self.make_current(table, version)
        else:
            # The folder belongs to this version key only: a partial write
            # left by a stopped attempt of the same run is replaced.
            df.write.mode("overwrite").parquet(path)
            log.info("wrote %s version %s", table, version)
        return self.spark.read.parquet(path)

    def make_current(self, table: str, version: str) -> None:
        """Let readers take a version committed earlier."""
        if self.current_version(table) != version + self.inputs:
            done = self.version_path(table, version) + "/_SUCCESS"
            self._fs(done).create(self._path(done), True).close()  # written anew, it is the newest

    def read(self, table: str, version: str | None = None) -> DataFrame | None:
        if version is not None:
            return self.spark.read.parquet(self.version_path(table, version))
        current = self.current_version(table)
        return None if current is None else self.spark.read.parquet(f"{self.root}/{table}/v={current}")


def store_for(spark: SparkSession, base: str, job: str = "") -> TableStore:
    """The store of jobs reading the tables under ``base``.

    Each input folder gets its own store below the session's output folder,
    so versions of different inputs never mix.  A ``job`` that makes tables of
    the same names from other rows than the single jobs names a store of its own.
    """
    import hashlib

    from wagelens.session import output_dir

    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(base)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(folder, True)
    state = []
    while files.hasNext():
        f = files.next()
        state.append(f"{f.getPath().toUri().getPath()} {f.getLen()} {f.getModificationTime()}")
    key, inputs = (hashlib.sha1(text.encode()).hexdigest()[:12] for text in (base.rstrip("/"), "\n".join(sorted(state))))
    return TableStore(spark, f"{output_dir(spark)}/{key}{job and '-'}{job}", inputs)
