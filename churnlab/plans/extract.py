"""CRM export ingestion: typed rows, quarantined lines, per-file quality, and
scoring of the exported customers with the saved churn pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab import __version__
from churnlab.functions.columns import trim_lower
from churnlab.ml import churn as C
from churnlab.plans.models import churn_forest
from churnlab.session import output_path
from churnlab.sources import extract as E
from churnlab.sources.tables import extract_lines
from churnlab.sources.versioned import VersionedTable, any_batches, committed_batches


def _cell_sql(x: str) -> str:
    v = (f"(CASE WHEN length({x}) >= 2 AND starts_with({x}, '\"') AND ends_with({x}, '\"') "
         f"THEN replace(substring({x}, 2, length({x}) - 2), '\"\"', '\"') ELSE {x} END)")
    tokens = ", ".join("'" + t + "'" for t in E.MISSING_TOKENS)
    return f"(CASE WHEN {v} = '' OR {v} IN ({tokens}) THEN NULL ELSE {v} END)"


# A field with the comma before it, as in ``churnlab.sources.extract``.
_FIELD_SQL = r',("(?:[^"]|"")*"|[^,]*)'

# Lines split into fields and classified against their file's header.
_CLASSIFIED = f"""
WITH l AS (SELECT file_name, line_no, line, regexp_extract_all(',' || line, '{_FIELD_SQL}', 1) AS f FROM extract_lines),
h AS (SELECT file_name, f AS hf FROM l WHERE line_no = 1),
c AS (SELECT l.file_name, l.line_no, l.f, list_transform(h.hf, lambda x: {_cell_sql('x')}) AS names,
             CASE WHEN l.line_no = 1 THEN 'header' WHEN regexp_full_match(l.line, '\\s*') THEN 'blank'
                  WHEN h.hf IS NULL OR len(l.f) <> len(h.hf) THEN 'wrong_width' ELSE 'valid' END AS status
      FROM l LEFT JOIN h USING (file_name))"""

EXTRACT_QUALITY_REPORT_SQL = _CLASSIFIED + f"""
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE status = 'valid') AS accepted,
       count(*) FILTER (WHERE status = 'blank') AS blank,
       count(*) FILTER (WHERE status = 'wrong_width') AS wrong_width,
       CAST(coalesce(sum(CASE WHEN status = 'valid' THEN len(list_filter(f, lambda x: {_cell_sql('x')} IS NULL)) END), 0) AS BIGINT) AS missing_cells
FROM c GROUP BY file_name"""

# The export columns and the types their values imply.
_EXPORT_TYPES = [("cust_no", "BIGINT"), ("last_name", "VARCHAR"), ("sex", "VARCHAR"), ("age", "BIGINT"),
                 ("score", "BIGINT"), ("country", "VARCHAR"), ("tenure", "BIGINT"), ("balance", "DOUBLE"),
                 ("products", "BIGINT"), ("card", "BIGINT"), ("active", "BIGINT"), ("salary", "DOUBLE"),
                 ("exited", "BIGINT"), ("opened", "VARCHAR"), ("vip", "BOOLEAN"), ("segment", "VARCHAR")]


def _typed_sql(name: str, t: str) -> str:
    v = _cell_sql(f"f[list_position(names, '{name}')]")
    if t == "BOOLEAN":
        return f"({v} = 'True') AS {name}"
    return f"CAST({v} AS {t}) AS {name}"


EXTRACT_CSV_INGEST_SQL = _CLASSIFIED + "\nSELECT file_name, line_no, " + ", ".join(
    _typed_sql(n, t) for n, t in _EXPORT_TYPES) + " FROM c WHERE status = 'valid'"


def ingest(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Ingest the files of ``lines`` not ingested before into ``out_dir``.

    Each run writes its rows, what its cells say about the columns' types, its
    quarantined lines and, last, its list of files under ``batch=<n>``; the
    file list is the commit. Files already listed by a committed batch are
    skipped, so a rerun, or a restart after a run died part-way, ingests no
    file twice. Cells are stored as text and typed when read, by all committed
    batches together, so a later file can widen a column or add one. Returns
    all committed rows, typed.
    """
    ledger = f"{out_dir}/ledger"
    done = committed_batches(spark, ledger)
    if done:
        seen = spark.read.parquet(*[f"{ledger}/batch={b}" for b in done]).select("file_name")
        lines = lines.join(seen.distinct(), "file_name", "left_anti")
    new_files = lines.select("file_name").distinct()
    if new_files.limit(1).count():
        batch = max(any_batches(spark, ledger) + any_batches(spark, f"{out_dir}/rows") + [-1]) + 1
        rows, columns = E.parse_lines(lines)
        rows = rows.checkpoint()
        valid = rows.where(F.col("status") == "valid").select("file_name", "line_no", *[F.col(f"`{c}`") for c in columns])
        valid.write.mode("overwrite").parquet(f"{out_dir}/rows/batch={batch}")
        E.type_flags(valid, columns).write.mode("overwrite").parquet(f"{out_dir}/types/batch={batch}")
        E.quarantined(rows).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch}")
        new_files.write.mode("overwrite").parquet(f"{ledger}/batch={batch}")
    return E.typed(read_ingested(spark, out_dir, "rows"), E.column_types(read_ingested(spark, out_dir, "types")))


def read_ingested(spark: SparkSession, out_dir: str, part: str) -> DataFrame:
    """All committed batches of ``rows``, ``types`` or ``quarantine``; a column that a batch lacks is null there."""
    batches = committed_batches(spark, f"{out_dir}/ledger")
    return spark.read.option("mergeSchema", True).parquet(*[f"{out_dir}/{part}/batch={b}" for b in batches])


def _ingest_dir(spark: SparkSession, data_dir: str) -> str:
    return output_path(spark, data_dir, f"extract_rows-{__version__}")


def extract_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed customer rows, one per valid export line; malformed lines are
    written to the quarantine table."""
    return ingest(spark, extract_lines(spark, data_dir), _ingest_dir(spark, data_dir))


def extract_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, accepted rows, blank and wrong-width lines, and missing cells per file."""
    rows, columns = E.parse_lines(extract_lines(spark, data_dir))
    return E.quality_report(rows, columns)


def extract_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of every valid export line from the saved pipeline,
    written partitioned by file."""
    rows = extract_csv_ingest(spark, data_dir)
    inputs = rows.select(
        "file_name", "line_no", "cust_no", trim_lower(F.col("sex")).alias("gender"),
        F.col("age"), F.col("score").alias("credit_score"), F.col("tenure").alias("tenure_years"),
        F.col("balance"), F.col("products").alias("num_products"), F.col("card").alias("has_card"),
        F.col("active").alias("is_active"), F.col("salary"))
    model = churn_forest(spark, data_dir)
    scored = C.scores(model, inputs, ["file_name", "line_no", "cust_no"])
    table = VersionedTable(spark, output_path(spark, data_dir, "extract_batch_scoring", "scores"))
    latest = table.latest()
    path = f"{table.path}/v={0 if latest is None else latest + 1}"
    scored.write.mode("overwrite").partitionBy("file_name").parquet(path)
    return spark.read.parquet(path).select("file_name", "line_no", "cust_no", "probability", "prediction")
