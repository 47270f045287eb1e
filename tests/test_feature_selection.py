"""Dropping and selecting features, against the same rules in numpy on a made-up table."""

import numpy as np
import pytest

from churnlab.operators import features as X

COLS = ["a", "twice_a", "b", "minus_b", "noise", "constant"]


@pytest.fixture(scope="module")
def values():
    rng = np.random.default_rng(5)
    label = rng.integers(0, 2, 300)
    a, b = rng.normal(size=300) + label, rng.normal(size=300) - 2 * label
    return np.stack([a, 2 * a + 0.1 * rng.normal(size=300), b, 0.05 * rng.normal(size=300) - b, rng.normal(size=300), np.ones(300)], 1), label


@pytest.fixture(scope="module")
def table(spark, values):
    x, label = values
    rows = [(*map(float, row), int(y)) for row, y in zip(x, label)]
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in COLS) + ", churn int")


def test_features_that_follow_an_earlier_one_are_dropped(table, values):
    r = np.corrcoef(values[0][:, :5].T)
    assert abs(r[0, 1]) > 0.9 and abs(r[2, 3]) > 0.9 and abs(r[0, 2]) < 0.9
    got = X.drop_correlated(X.correlation_matrix(table, COLS), COLS, 0.9)
    assert got == [("a", True, None), ("twice_a", False, "a"), ("b", True, None), ("minus_b", False, "b"),
                   ("noise", True, None), ("constant", True, None)]


def test_features_are_selected_by_their_f_score(table, values):
    x, label = values
    groups = [x[label == k] for k in (0, 1)]
    between = sum(len(g) * (g.mean(0) - x.mean(0)) ** 2 for g in groups)
    within = sum(((g - g.mean(0)) ** 2).sum(0) for g in groups)
    f = between[:5] / (within[:5] / (len(x) - 2))
    got = {r.feature: r for r in X.select_by_f_score(table, COLS, "churn", 3).collect()}
    for place, i in enumerate(np.argsort(-f), 1):
        row = got[COLS[i]]
        assert np.isclose(row.f_score, f[i]) and np.isclose(row.variance, x[:, i].var(ddof=1))
        assert (row["rank"], row.selected) == (place, place <= 3)
    assert got["constant"]["rank"] is None and not got["constant"].selected
