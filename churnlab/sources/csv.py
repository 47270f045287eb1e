"""CSV files with headers, read the way an analyst's table reader reads them.

Every file is read by its own header, and columns are aligned by name, so files
may order their columns differently or have further ones; a column that a file
lacks is null there. Spark's CSV reader splits the files (in parallel, one split
per block unless ``multiline`` is set) and reads every field as text, with a
doubled quote inside a quoted field standing for one quote. Empty fields and
missing-value tokens then become null, and each column's type is inferred over
all rows with the rules of ``churnlab.sources.extract``: bigint, else double,
else boolean (True/False), else string; date-like text stays text. Lines whose
field count differs from their file's header are dropped, or returned separately
with ``keep_malformed``.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.sources.extract import infer_types, missing_to_null, typed

_CORRUPT = "_corrupt_record"


def _headers(spark: SparkSession, path: str, sep: str, recursive: bool) -> dict[tuple[str, ...], list[str]]:
    """The files of each different header, by their first line that isn't blank. Headers hold no line breaks."""
    lines = (spark.read.option("recursiveFileLookup", recursive).text(path)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("row")).where(F.trim("value") != ""))
    first = lines.groupBy("file").agg(F.min_by("value", F.struct("block", "row")).alias("header"))
    files = first.groupBy("header").agg(F.min("file").alias("first"), F.collect_list("file").alias("files")).orderBy("first").collect()
    found: dict[tuple[str, ...], list[str]] = {}
    for row in files:
        names = tuple(next(csv.reader([row["header"].lstrip("\ufeff")], delimiter=sep)))
        found.setdefault(names, []).extend(row["files"])
    return found


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, sep: str = ",",
             multiline: bool = False, keep_malformed: bool = False,
             recursive: bool = False) -> DataFrame | tuple[DataFrame, DataFrame]:
    """Typed rows of the CSV file(s) at ``path``; columns in the order in which the files first name them.

    With ``schema`` its columns and types are returned instead of inferred ones.
    With ``keep_malformed`` returns (rows, malformed lines) instead of rows.
    With ``recursive`` every file below ``path`` is read and folder names are not
    taken as partition columns.
    """
    headers = _headers(spark, path, sep, recursive)
    raw = None
    for header, files in headers.items():
        text_schema = T.StructType([T.StructField(n, T.StringType()) for n in (*header, _CORRUPT)])
        part = (spark.read.schema(text_schema).option("header", True).option("enforceSchema", True).option("sep", sep)
                .option("quote", '"').option("escape", '"').option("multiLine", multiline)
                .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", _CORRUPT)
                .option("recursiveFileLookup", recursive)
                .option("nullValue", None).option("emptyValue", "").csv(path if len(headers) == 1 else files))
        raw = part if raw is None else raw.unionByName(part, allowMissingColumns=True)
    if raw is None:
        raw = spark.createDataFrame([], T.StructType([*(T.StructField(f.name, T.StringType()) for f in (schema or [])), T.StructField(_CORRUPT, T.StringType())]))
    names = [f.name for f in schema.fields] if schema is not None else [c for c in raw.columns if c != _CORRUPT]
    raw = raw.withColumns({n: F.lit(None).cast("string") for n in names if n not in raw.columns}).checkpoint()
    good = raw.where(F.col(_CORRUPT).isNull()).select(
        *[missing_to_null(F.col(f"`{n}`")).alias(n) for n in names])
    if schema is not None:
        types = {f.name: f.dataType.simpleString() for f in schema.fields}
    else:
        types = infer_types(good, names)
    rows = typed(good.withColumn("file_name", F.lit(None).cast("string"))
                 .withColumn("line_no", F.lit(None).cast("int")), types).drop("file_name", "line_no")
    if keep_malformed:
        return rows, raw.where(F.col(_CORRUPT).isNotNull()).select(F.col(_CORRUPT).alias("line"))
    return rows
