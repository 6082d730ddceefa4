import numpy as np
import pytest

from riskframe.operators.correlation import correlation_matrix


def test_correlations(spark):
    rng = np.random.default_rng(1)
    a = rng.normal(size=200)
    b = 0.5 * a + rng.normal(size=200)
    rows = [(float(x), float(y), 2.0 * float(x), 3.0, (None if i % 7 == 0 else float(y))) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "a double, b double, relief double, const double, holes double")
    m = {(r.column_a, r.column_b): r for r in correlation_matrix(df, ["a", "b", "relief", "const", "holes"]).collect()}
    assert len(m) == 25
    assert m[("a", "b")].correlation == pytest.approx(np.corrcoef(a, b)[0, 1])
    assert m[("a", "relief")].correlation == pytest.approx(1.0)
    assert m[("a", "a")].correlation == pytest.approx(1.0)
    assert m[("const", "a")].correlation is None and m[("const", "const")].correlation is None
    keep = np.array([i % 7 != 0 for i in range(200)])
    assert m[("a", "holes")].n == keep.sum()
    assert m[("a", "holes")].correlation == pytest.approx(np.corrcoef(a[keep], b[keep])[0, 1])
    for (x, y), r in m.items():
        assert m[(y, x)].correlation == r.correlation
