import datetime as dt

from churnlab.operators import snapshot as S


def records(spark, n=400):
    """Made-up records: each customer has several months, some of them delivered twice."""
    at = lambda i: dt.datetime(2024, 5, 1 + i % 3)
    rows = [(i % 50, dt.date(2024, 1 + i // 50 % 4, 28), at(i), f"name{i}", " Female ", float(i)) for i in range(n)]
    return spark.createDataFrame(rows, "customer_id long, as_of date, loaded_at timestamp, surname string, gender string, balance double"), rows


def test_a_task_sorts_a_bounded_number_of_records(spark, monkeypatch):
    monkeypatch.setattr(S, "TASK_ROWS", 20)
    table, rows = records(spark)
    current = S.current_snapshot(table)
    latest = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[3])):
        latest[r[0]] = r[3]
    assert {r.customer_id: r.surname for r in current.collect()} == latest
    # Nothing is aggregated, and so nothing sorted, before the records are dealt into 20 parts.
    plan = S.current_snapshot(table)._jdf.queryExecution().executedPlan().toString()
    scanned = plan.split("Exchange hashpartitioning(customer_id")[-1]
    assert "hashpartitioning(customer_id" in plan and ", 20)" in plan
    assert "Aggregate" not in scanned and "Sort" not in scanned
