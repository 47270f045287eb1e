"""Tables written as numbered versions, so a job can read its previous output
while writing the next one, and a replayed write of the same version is
harmless.

Layout: ``<path>/v=<number>/`` Parquet folders. A version counts once Spark's
``_SUCCESS`` marker is in it; readers take the highest committed one, so a
write that died half-way is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from churnlab.session import storage_root


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(self.path)
        return jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), jpath

    def numbered(self, prefix: str, committed: bool = True) -> list[int]:
        """Numbers n of the ``<prefix>n`` sub-folders (only committed ones by default)."""
        fs, jpath = self._fs()
        if not fs.exists(jpath):
            return []
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        out = []
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if not (status.isDirectory() and name.startswith(prefix)):
                continue
            if committed and not fs.exists(hpath(status.getPath(), "_SUCCESS")):
                continue
            try:
                out.append(int(name[len(prefix):]))
            except ValueError:
                continue
        return sorted(out)

    def versions(self) -> list[int]:
        return self.numbered("v=")

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.latest() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.path}/v={version}")

    def commit(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as ``version`` (default: one past the latest)."""
        if version is None:
            latest = self.latest()
            version = 0 if latest is None else latest + 1
        df.write.mode("overwrite").parquet(f"{self.path}/v={version}")
        return version


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version of the table at ``path`` and return
    that version; earlier results stay readable."""
    table = VersionedTable(df.sparkSession, path)
    return table.read(table.commit(df))


def committed_batches(spark: SparkSession, path: str, prefix: str = "batch=") -> list[int]:
    """Numbers of the ``<path>/<prefix><n>`` folders that hold a ``_SUCCESS`` marker."""
    return VersionedTable(spark, path).numbered(prefix)


def any_batches(spark: SparkSession, path: str, prefix: str = "batch=") -> list[int]:
    """Numbers of all ``<path>/<prefix><n>`` folders, committed or not."""
    return VersionedTable(spark, path).numbered(prefix, committed=False)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """A new folder in the shared storage, removed when the block ends."""
    path = f"{storage_root(spark)}/churnlab/scratch-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def held(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` written to a new folder for as long as the block runs.

    For a costly intermediate table that several jobs read. Results based on it
    must be written inside the block; the folder is removed at its end."""
    with scratch_folder(df.sparkSession) as path:
        df.write.parquet(path)
        yield df.sparkSession.read.parquet(path)
