"""Model and catalogue jobs over the test tables, against what their inputs and their own columns imply."""

import pytest

from marquee.plans import features, modeling, search


@pytest.fixture(scope="module")
def films(spark, sf_small):
    return {r["imdb_title_id"]: r for r in features.run_film_features(spark, sf_small).collect()}


def test_model_matrix_has_no_descriptors(spark, sf_small, films):
    got = features.run_drop_rename_columns(spark, sf_small)
    assert set(features.FEATURE_COLUMNS) <= set(got.columns) and not {"title", "actors", "description"} & set(got.columns)
    assert got.count() == len(films)


def test_lookup_finds_exactly_the_served_titles(spark, sf_small, films):
    asked = {r["query_text"].strip() for r in spark.read.parquet(f"{sf_small}/lookups.parquet").collect()
             if r["kind"] == "title" and r["query_text"] is not None}
    last = {f["title"]: f for f in sorted(films.values(), key=lambda f: f["pos"])}
    got = {r["title"]: r for r in search.run_movie_lookup(spark, sf_small, start=0, length=len(films)).collect()}
    assert set(got) == asked & set(last)
    assert all(r["imdb_title_id"] == last[t]["imdb_title_id"] and r["gross"] == pytest.approx(10 ** last[t]["gross"], abs=0.01)
               for t, r in got.items())


def test_residuals_are_predicted_minus_actual(spark, sf_small, films):
    rows = modeling.run_residuals(spark, sf_small).collect()
    assert {r["imdb_title_id"] for r in rows} == set(films)
    for r in rows:
        film = films[r["imdb_title_id"]]
        assert (r["label"], r["budget"]) == (film["gross"], film["budget"]) and r["residual"] == r["prediction"] - r["label"]


def test_grid_search_picks_the_lowest_error(spark, sf_small, monkeypatch):
    monkeypatch.setattr(modeling, "GRID_TREES", [3, 6])
    rows = modeling.run_grid_search(spark, sf_small).collect()
    assert {(r["learning_rate"], r["trees"]) for r in rows} == {(0.01, 3), (0.01, 6), (0.1, 3), (0.1, 6)}
    best = min(rows, key=lambda r: (r["mean_mae"], r["learning_rate"], r["trees"]))
    assert [r for r in rows if r["best"]] == [best]


def test_segments_are_the_budget_halves(spark, sf_small, films):
    rows = {r["segment"]: r for r in modeling.run_segment_scores(spark, sf_small).collect()}
    assert (rows["lower"]["rows"], rows["upper"]["rows"]) == (len(films) // 2, len(films) - len(films) // 2)
    assert all(r["mae"] > 0 and r["mae"] == round(r["mae"], 3) for r in rows.values())
