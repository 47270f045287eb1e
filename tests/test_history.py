import pytest
from churnlab.plans import reconciliation as R
from churnlab.plans.models import churn_batch_scoring, churn_forest
from churnlab.plans.snapshot import snapshot
from churnlab.session import output_path
from churnlab.sources.versioned import VersionedTable


def test_reconciliation_lists_every_disagreement(spark, odd_dir):
    counts = R.crm_reconciliation(spark, odd_dir).collect()
    found = VersionedTable(spark, output_path(spark, odd_dir, "crm_reconciliation", "differences")).read()
    listed = {r["field"]: r["count"] for r in found.groupBy("field").count().collect()}
    assert len(counts) == 12 and len({sum(r[k] for k in R.OUTCOMES) for r in counts}) == 1
    assert all(listed.get(r["field"], 0) == r["different"] + r["only_crm"] + r["only_core"] for r in counts)
