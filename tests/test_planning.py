import math
import tempfile
from itertools import combinations

import pytest
from pyspark.ml.linalg import Vectors

from marquee.models import revenue as R
from marquee.models.explanations import explain_forecasts
from marquee.plans.planning import release_rivals, run_forecast_explanations, run_release_months

COLUMNS = ["year", "budget", "duration", "unused"]


def test_effects_are_shapley_values(spark):
    """Made-up films, explained by trying every set of replaced features on every training film."""
    films = [(float(i % 7), float(i * i % 11), float(i % 3), 1.0, i % 7 * (i * i % 11) / 9 + i % 3) for i in range(40)]
    table = spark.createDataFrame(films, ", ".join(f"{c} double" for c in [*COLUMNS, R.LABEL]))
    model = R.revenue_pipeline(R.Boosting(0.3, 6, 3), COLUMNS).fit(table)
    path = tempfile.mkdtemp(prefix="run-") + "/model"
    model.write().save(path)
    asked = {1: (2.0, 9.0, 1.0, 5.0), 2: (6.0, None, 0.0, None), 3: (2.0, 9.0, 1.0, 5.0)}
    rows = spark.createDataFrame([(i, *f) for i, f in asked.items()], "film long, " + ", ".join(f"{c} double" for c in COLUMNS))
    got = {(r["film"], r["feature"]): r for r in explain_forecasts(model, path, table, rows, "film", COLUMNS).collect()}
    assert len(got) == 12
    outputs = {}

    def worth(film, replaced):
        total = 0.0
        for z in films:
            mixed = tuple((film[i] or 0.0) if i in replaced else z[i] for i in range(4))
            if mixed not in outputs:
                outputs[mixed] = model.stages[-1].predict(Vectors.dense(mixed))
            total += outputs[mixed]
        return total / len(films)

    for i, film in asked.items():
        for f, name in enumerate(COLUMNS):
            others = [x for x in range(4) if x != f]
            effect = sum((worth(film, {*s, f}) - worth(film, set(s))) / (4 * math.comb(3, n)) for n in range(4) for s in combinations(others, n))
            row = got[i, name]
            assert row["effect"] == pytest.approx(effect, abs=1e-9) and row["value"] == film[f]
            assert row["baseline"] == pytest.approx(worth(film, set())) and row["forecast"] == pytest.approx(10 ** worth(film, {0, 1, 2, 3}))
        assert got[i, "unused"]["effect"] == 0


def test_effects_add_up_to_the_served_forecast(spark, sf_medium):
    films = {}
    for r in run_forecast_explanations(spark, sf_medium).collect():
        films.setdefault(r["candidate_id"], []).append(r)
    assert films and all(len(rows) == 35 for rows in films.values())
    for rows in films.values():
        assert sum(r["effect"] for r in rows) + rows[0]["baseline"] == pytest.approx(math.log10(rows[0]["forecast"]), abs=1e-6)


def test_rivals_share_month_and_genre(spark):
    """Made-up candidates: shared and unknown genres, unknown budgets, incomplete and invalid dates."""
    films = [(1, "2023-05-01", "Drama, Comedy", 1.5), (2, "2023-05-20", "Comedy", None), (3, "2023-5-2", "Drama, Comedy", 0.1),
             (4, "2023-07", "Drama", 7.0), (5, "2024-05-01", "Drama", 7.0), (6, "soon", "Drama", 7.0), (7, "2023-05-01", "Cooking", 3.0),
             (8, "2023", "Comedy, Drama, Comedy", 2.0), (9, "2023-05-01", None, 2.0)]
    months = {1: 5, 2: 5, 3: 5, 4: 7, 5: 5, 7: 5, 8: 1, 9: 5}
    known = {i: {g.strip() for g in (genre or "").split(",")} & {"Drama", "Comedy"} for i, _, genre, _ in films}
    budgets, years = {i: b for i, _, _, b in films}, {i: d[:4] for i, d, _, _ in films}
    got = release_rivals(spark.createDataFrame(films, "candidate_id long, date_published string, genre string, budget double")).collect()
    assert len(got) == 12 * len(months)
    for r in got:
        i = r["candidate_id"]
        rivals = [j for j, m in months.items() if j != i and m == r["month"] and years[i] == years[j] and known[i] & known[j]]
        assert (r["planned"], r["rivals"]) == (months[i] == r["month"], len(rivals))
        assert r["rival_budget"] == pytest.approx(sum((budgets[j] or 0) * 1e6 for j in rivals))


def test_best_month_follows_from_the_forecasts(spark, sf_medium):
    films = {}
    for r in run_release_months(spark, sf_medium).collect():
        films.setdefault(r["candidate_id"], []).append(r)
    assert films
    for rows in films.values():
        best = min(rows, key=lambda r: (-r["forecast"], r["rivals"], r["month"]))
        assert [r["month"] for r in rows if r["best"]] == [best["month"]] and len(rows) == 12 and sum(r["planned"] for r in rows) == 1
