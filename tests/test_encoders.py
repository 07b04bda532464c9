import pytest
from pyspark.sql import functions as F

from marquee.functions.genres import GENRE_COLUMNS
from marquee.operators.crew import TIER_EDGES, tier_of
from marquee.operators.encoders import (FrequencyCounter, FrequencyCounterModel, FrequencyTier, FrequencyTierModel,
                                        MultiHotFixed, MultiHotLearned, MultiHotLearnedModel, RobustScaler,
                                        RobustScalerModel)


def test_multi_hot_fixed_exact_tokens(spark):
    df = spark.createDataFrame([(1, "Musical"), (2, "NA"), (3, "News"), (4, None), (5, "Drama, Sci-Fi,Comedy")],
                               "id int, genre string")
    rows = {r["id"]: r for r in MultiHotFixed().transform(df).collect()}
    assert rows[1]["genre_musical"] == 1 and rows[1]["genre_music"] == 0
    for i in (2, 3, 4):
        assert sum(rows[i][c] for c in GENRE_COLUMNS) == 0
    assert rows[5]["genre_drama"] == rows[5]["genre_sci_fi"] == rows[5]["genre_comedy"] == 1
    assert "genre" not in rows[1]


def test_multi_hot_learned_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "b, a"), (2, "NA, c"), (3, None), (4, "a, a")], "id int, genre string")
    model = MultiHotLearned().fit(df)
    path = str(tmp_path / "vocab")
    model.write().save(path)
    loaded = MultiHotLearnedModel.load(path)
    assert loaded.getOrDefault(loaded.vocabulary) == ["a", "b", "c"]
    rows = {r["id"]: r["flags"] for r in loaded.transform(df).collect()}
    assert rows == {1: [1, 1, 0], 2: [0, 0, 1], 3: [0, 0, 0], 4: [1, 0, 0]}


def test_robust_scaler_interpolates(spark, tmp_path):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    model = RobustScaler(inputCols=["x"]).fit(df)
    model.write().save(str(tmp_path / "rs"))
    got = [r["x_scaled"] for r in RobustScalerModel.load(str(tmp_path / "rs")).transform(df).collect()]
    assert got[:4] == pytest.approx([-0.5, -1 / 6, 1 / 6, 2.5]) and got[4] is None


def test_constant_column_divides_by_one(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (7.0,)], "x double")
    got = [r["x_scaled"] for r in RobustScaler(inputCols=["x"]).fit(df).transform(df).collect()]
    assert got == pytest.approx([0.0, 0.0, 2.0])


def test_director_tiers(spark):
    df = spark.createDataFrame([(c,) for c in [2, 3, 10, 11, 50, 51]], "n int")
    assert [r[0] for r in df.select(tier_of("n", TIER_EDGES["director"])).collect()] == [1, 2, 2, 3, 3, None]


def test_fitted_tiers_and_counts_round_trip(spark, tmp_path):
    train = spark.createDataFrame([("S1",)] * 3 + [("S2",)] + [(None,)], "production_company string")
    every = spark.createDataFrame([("S1",), ("S2",), ("S3",), (None,)], "production_company string")
    FrequencyTier().fit(train).write().save(str(tmp_path / "tier"))
    got = {r[0]: (r[1], r[2]) for r in FrequencyTierModel.load(str(tmp_path / "tier")).transform(every).collect()}
    assert got == {"S1": (3, 2), "S2": (1, 1), "S3": (None, None), None: (None, None)}
    FrequencyCounter(inputCols=["production_company"], outputCols=["c"]).fit(train).write().save(
        str(tmp_path / "cnt"))
    counts = {r[0]: r[1] for r in FrequencyCounterModel.load(str(tmp_path / "cnt")).transform(every).collect()}
    assert counts == {"S1": 3.0, "S2": 1.0, "S3": 0.0, None: 0.0}
    assert F is not None


def test_sparse_multi_hot_marks_each_distinct_item(spark):
    from marquee.operators.encoders import sparse_multi_hot
    df = spark.createDataFrame([(1, "Al, Bo"), (2, "Bo, Bo"), (3, None), (4, "NA, Cy")], "id int, director string")
    model, out = sparse_multi_hot(df, "director", "director_vec")
    vocab = model.vocabulary
    assert sorted(vocab) == ["Al", "Bo", "Cy"]
    rows = {r["id"]: r["director_vec"] for r in out.collect()}
    assert {vocab[i] for i in rows[1].indices} == {"Al", "Bo"} and rows[2].values.tolist() == [1.0]
    assert rows[3].numNonzeros() == 0 and {vocab[i] for i in rows[4].indices} == {"Cy"}


def test_sparse_multi_hot_refuses_to_drop_items_that_qualify(spark):
    from marquee.operators.encoders import sparse_multi_hot
    df = spark.createDataFrame([(1, "Al, Bo, Cy"), (2, "Bo, Al, Cy"), (3, "Di")], "id int, director string")
    with pytest.raises(ValueError, match="3 items"):
        sparse_multi_hot(df, "director", "v", min_df=2.0, vocab_size=2)
    assert len(sparse_multi_hot(df, "director", "v", min_df=2.0, vocab_size=3)[0].vocabulary) == 3
