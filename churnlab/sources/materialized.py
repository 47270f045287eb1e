"""Derived tables written once per version of their input and then reused.

A derived table (the current snapshot, say) is stored under a folder named by a
fingerprint of its input's file listing: paths, sizes and modification times,
read from the file system without touching the data. Any change to the input
files gives a new fingerprint and so a new copy; an unchanged input is read
back instead of recomputed. Each writer uses a fresh sub-folder, and readers
take only copies that Spark finished (``_SUCCESS``), so a crashed or concurrent
writer never exposes a partial copy.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def is_folder(spark: SparkSession, path: str) -> bool:
    _, fs, jpath = _fs(spark, path)
    return fs.getFileStatus(jpath).isDirectory()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Digest of the files below ``path``: relative name, length, modification time."""
    _, fs, jpath = _fs(spark, path)
    entries = []
    files = fs.listFiles(jpath, True)
    root = fs.makeQualified(jpath).toString()
    while files.hasNext():
        st = files.next()
        name = st.getPath().toString()
        entries.append(f"{name[len(root):]}|{st.getLen()}|{st.getModificationTime()}")
    digest = hashlib.sha1("\n".join(sorted(entries)).encode()).hexdigest()
    return digest[:16]


def complete_copies(spark: SparkSession, base: str) -> list[str]:
    jvm, fs, jpath = _fs(spark, base)
    if not fs.exists(jpath):
        return []
    out = []
    for st in fs.listStatus(jpath):
        if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(st.getPath().toString())
    return sorted(out)


def materialized(spark: SparkSession, base: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The stored copy below ``base`` if one is complete, else ``build()``
    written to a fresh sub-folder and read back."""
    copies = complete_copies(spark, base)
    if copies:
        return spark.read.parquet(copies[0])
    target = f"{base}/copy-{uuid.uuid4().hex}"
    build().write.parquet(target)
    return spark.read.parquet(target)
