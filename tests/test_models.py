import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler

from marquee.models.linear import least_squares, penalised, require_independent


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 3)) * np.array([1.0, 10.0, 0.1]) + np.array([5.0, 0.0, 1.0])
    y = 2.0 + x @ np.array([0.5, -0.03, 4.0]) + rng.normal(scale=0.3, size=300)
    rows = [(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, label double")
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df), x, y


def test_least_squares_matches_closed_form(data):
    df, x, y = data
    m = least_squares().fit(df)
    design = np.column_stack([np.ones(len(y)), x])
    beta = np.linalg.lstsq(design, y, rcond=None)[0]
    assert m.intercept == pytest.approx(beta[0], abs=1e-6)
    assert m.coefficients.toArray() == pytest.approx(beta[1:], abs=1e-6)


def test_ridge_matches_closed_form(data):
    df, x, y = data
    m = penalised("ridge", df).fit(df)
    xc, yc = x - x.mean(axis=0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + 1.0 * np.eye(3), xc.T @ yc)
    assert m.coefficients.toArray() == pytest.approx(w, abs=1e-5)
    assert m.intercept == pytest.approx(y.mean() - x.mean(axis=0) @ w, abs=1e-5)


def _objective(kind, w0, w, x, y, alpha=1.0, l1=0.5):
    r = y - w0 - x @ w
    n = len(y)
    if kind == "lasso":
        return r @ r / (2 * n) + alpha * np.abs(w).sum()
    return r @ r / (2 * n) + alpha * l1 * np.abs(w).sum() + 0.5 * alpha * (1 - l1) * w @ w


@pytest.mark.parametrize("kind", ["lasso", "elastic_net"])
def test_penalised_solution_is_a_minimum(data, kind):
    df, x, y = data
    m = penalised(kind, df).fit(df)
    w0, w = m.intercept, m.coefficients.toArray()
    best = _objective(kind, w0, w, x, y)
    rng = np.random.default_rng(0)
    for _ in range(200):
        step = rng.normal(scale=1e-3, size=4)
        assert _objective(kind, w0 + step[0], w + step[1:], x, y) >= best - 1e-9


@pytest.mark.parametrize("third", ["2 * a - b", "7"])
def test_dependent_features_are_refused(data, third):
    df = data[0].select("a", "b").selectExpr("a", "b", f"cast({third} as double) as c")
    require_independent(data[0])
    with pytest.raises(ValueError, match="independent"):
        require_independent(VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(df))
