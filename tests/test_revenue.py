"""Invariants of the served revenue model on the sf0.01 feature table."""

import os
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from marquee.models import revenue as R
from marquee.plans.features import FEATURE_COLUMNS, LABEL, film_features
from marquee.plans.modeling import score_with_saved
from marquee.sources.catalog import TableSet


@pytest.fixture(scope="module")
def fitted(spark, sf_medium):
    t = TableSet(spark, sf_medium)
    table = R.persist(film_features(t.movies, t.credits, t.currencies, t.price_index))
    model = R.fit_served(table)
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "model")
    model.write().save(path)
    return table, model, path


def test_beats_the_mean_on_training_rows(fitted):
    table, model, _ = fitted
    upper = R.upper_half(table)
    mean = upper.agg(F.avg(LABEL)).first()[0]
    model_mae = R.mae(model.transform(upper))
    mean_mae = upper.agg(F.avg(F.abs(F.col(LABEL) - F.lit(mean)))).first()[0]
    assert model_mae < mean_mae


def test_reloaded_model_scores_identically(spark, fitted):
    table, model, path = fitted
    a = {r["imdb_title_id"]: r["prediction"] for r in model.transform(table).collect()}
    b = {r["imdb_title_id"]: r["prediction"] for r in PipelineModel.load(path).transform(table).collect()}
    assert a == b


def test_importances_and_splits_agree(spark, fitted):
    _, model, path = fitted
    rows = {r["feature"]: r for r in R.importance_table(model, path, spark).collect()}
    assert set(rows) == set(FEATURE_COLUMNS)
    assert sum(r["importance"] for r in rows.values()) == pytest.approx(1.0)
    for r in rows.values():
        assert r["splits"] >= 0
        if r["splits"] == 0:
            assert r["importance"] == 0


def test_permutation_of_unused_feature_changes_nothing(spark, fitted):
    table, model, path = fitted
    splits = {r["feature"]: r["splits"] for r in R.importance_table(model, path, spark).collect()}
    perm = {r["feature"]: r for r in R.permutation_importance(model, R.upper_half(table), repeats=2).collect()}
    assert set(perm) == set(FEATURE_COLUMNS)
    for name, n in splits.items():
        if n == 0:
            assert perm[name]["importance_mean"] == 0 and perm[name]["importance_std"] == 0


def test_what_if_keeps_rows_and_positivity(fitted):
    table, model, _ = fitted
    out = R.what_if(model, table.drop(LABEL)).collect()
    assert len(out) == table.count()
    assert all(r["predicted_before"] > 0 and r["predicted_after"] > 0 for r in out)


def test_cross_validated_error_beats_the_mean(spark, fitted):
    table, _, _ = fitted
    errors = R.fold_errors(table)
    folded = R.with_fold_column(table)
    baseline = []
    for i in range(5):
        mean = folded.where(F.col("fold") != i).agg(F.avg(LABEL)).first()[0]
        baseline.append(folded.where(F.col("fold") == i).agg(F.avg(F.abs(F.col(LABEL) - F.lit(mean)))).first()[0])
    assert sum(errors) / 5 < sum(baseline) / 5


def test_scoring_with_a_saved_model_only_reads_it(fitted):
    table, model, path = fitted
    want = {r["imdb_title_id"]: 10 ** r["prediction"] for r in model.transform(table).collect()}
    got = {r["imdb_title_id"]: r["predicted_gross"] for r in score_with_saved(table, path).collect()}
    assert got == pytest.approx(want)


def test_a_training_set_has_no_more_parts_than_its_rows_need(spark):
    kept = R.training_set(spark.range(0, R.ROWS_PER_TASK + 1, 1, 40))
    assert kept.rdd.getNumPartitions() == 2
    assert kept.distinct().count() == R.ROWS_PER_TASK + 1
    kept.unpersist()


def test_parts_of_a_large_training_set_follow_the_cores():
    assert [R.training_parts(rows, 12) for rows in (100, 45_000, 5_000_000, 100_000_000)] == [1, 3, 12, 201]
