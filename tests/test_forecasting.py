import math

import pytest

from marquee.plans.features import FEATURE_COLUMNS
from marquee.plans.forecasting import feature_drift, run_forecast_ranges


def _table(spark, values):
    """Rows whose year takes the given values; every other feature is 1, but star_power is unknown."""
    rows = [tuple(v if c == "year" else None if c == "star_power" else 1.0 for c in FEATURE_COLUMNS) for v in values]
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in FEATURE_COLUMNS))


def _apart(a, b):
    a, b = [x for x in a if x is not None], [x for x in b if x is not None]
    return max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in a + b)


def test_drift_is_the_greatest_distance_of_shares(spark):
    old, new = [1.0, 2.0, 2.0, 5.0, None, 9.0], [2.0, 3.0, 3.0, None]
    got = {r["feature"]: r for r in feature_drift(_table(spark, old), _table(spark, new)).collect()}
    assert set(got) == set(FEATURE_COLUMNS)
    year, star = got["year"], got["star_power"]
    assert year["drift"] == pytest.approx(_apart(old, new)) and year["missing_share"] == 0.25
    assert (year["training_mean"], year["candidate_mean"]) == (pytest.approx(3.8), pytest.approx(8 / 3))
    assert (star["drift"], star["missing_share"], star["training_mean"], star["candidate_mean"]) == (None, 1.0, None, None)
    assert got["duration"]["drift"] == 0


def test_drift_without_candidates(spark):
    got = feature_drift(_table(spark, [1.0]), _table(spark, [])).collect()
    assert len(got) == 35 and all(r["drift"] is None and r["missing_share"] is None and r["candidate_mean"] is None for r in got)


def test_ranges_hold_for_unseen_films(spark, sf_medium):
    rows = run_forecast_ranges(spark, sf_medium).collect()
    films = [r for r in rows if r["kind"] == "film"]
    candidates = {r["id"]: r for r in rows if r["kind"] == "candidate"}
    assert all(0 < r["low"] < r["high"] < math.inf for r in rows if r["low"] is not None)
    inside = sum(r["low"] <= r["actual"] <= r["high"] for r in films) / len(films)
    # A few hundred films measure the share less closely than the thousands of a full catalogue.
    assert 0.85 < inside < 0.95
    grosses = sorted(math.log10(r["actual"]) for r in films)
    width = sum(math.log10(r["high"] / r["low"]) for r in films) / len(films)
    assert width < grosses[int(0.95 * len(films))] - grosses[int(0.05 * len(films))]
    budgets = {str(r["candidate_id"]): r["budget"] for r in spark.read.parquet(f"{sf_medium}/candidates.parquet").collect()}
    assert set(candidates) == set(budgets)
    assert all((candidates[i]["forecast"] is None) == (b is None or b < 1) for i, b in budgets.items())
