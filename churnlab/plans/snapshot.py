"""The current customer snapshot, which most analyses start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlab.operators.snapshot import current_snapshot, upsert_snapshot
from churnlab import __version__
from churnlab.session import output_path
from churnlab.sources.materialized import fingerprint, materialized
from churnlab.sources.tables import customer_records, table_path
from churnlab.sources.versioned import VersionedTable

# Latest row per customer (latest as_of, then latest loaded_at), gender trimmed
# and lower-cased, NaN balance as null.
CURRENT_SNAPSHOT_SQL = r"""
SELECT customer_id, as_of, loaded_at, source, surname,
       lower(regexp_replace(gender, '^\s+|\s+$', '', 'g')) AS gender,
       age, credit_score, branch_id, tenure_years,
       CASE WHEN isnan(balance) THEN NULL ELSE balance END AS balance,
       num_products, has_card, is_active, salary, churn
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                   ORDER BY as_of DESC, loaded_at DESC) AS rn
      FROM customer_records)
WHERE rn = 1
"""

CUSTOMER_SNAPSHOT_UPSERT_SQL = CURRENT_SNAPSHOT_SQL


def snapshot(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The current snapshot of every delivered record; with ``columns``, only
    customer_id, as_of, loaded_at and those columns.

    It is computed once per version of the records files and stored below the
    shared storage folder (see ``churnlab.sources.materialized``); jobs then
    read that copy, with column pruning, instead of aggregating all records
    again.
    """
    records_path = table_path(data_dir, "customer_records")
    base = output_path(spark, data_dir, f"snapshot-{__version__}", fingerprint(spark, records_path))
    snap = materialized(spark, base, lambda: current_snapshot(
        customer_records(spark, data_dir)).sortWithinPartitions("customer_id"))
    if columns is None:
        return snap
    keep = ["customer_id", "as_of", "loaded_at"]
    return snap.select(*keep, *[c for c in columns if c not in keep])


def snapshot_table(spark: SparkSession, data_dir: str) -> VersionedTable:
    return VersionedTable(spark, output_path(spark, data_dir, "current_customers"))


def customer_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered records into the stored current-customer table and
    return the new version.

    The table is kept as numbered versions below the shared storage folder.
    Each run reads the latest version, merges every delivered record into it
    and writes the next version, clustered and sorted by customer_id. The merge
    is idempotent, so a rerun, or a restart after a failed write, gives an
    identical table.
    """
    table = snapshot_table(spark, data_dir)
    records = customer_records(spark, data_dir)
    current = table.read()
    merged = current_snapshot(records) if current is None else upsert_snapshot(current, records)
    table.commit(merged.sortWithinPartitions("customer_id"))
    return table.read()
