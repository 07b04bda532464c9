import pytest

from marquee.operators.currency import fx_convert, fx_convert_fallback
from marquee.operators.inflation import inflation_adjust


@pytest.fixture(scope="module")
def rates(spark):
    return spark.createDataFrame([("$", 1.0), ("EUR", 1.25), ("PLN", None)], "`in` string, value double")


def test_fx_convert_truncates_and_zeroes_unknown(spark, rates):
    df = spark.createDataFrame([(1, "EUR 101"), (2, "XXX 500"), (3, "PLN 10"), (4, "$1000"), (5, None)],
                               "id int, budget string")
    got = {r["id"]: r["budget_usd"] for r in fx_convert(df, rates).collect()}
    assert got == {1: 126, 2: 0, 3: 0, 4: None, 5: None}


def test_fallback_keeps_unknown_amounts(spark, rates):
    df = spark.createDataFrame([(1, "DEM 1000"), (2, "FRF 1000"), (3, "XXX 500"), (4, "$ 7")], "id int, budget string")
    got = {r["id"]: r["budget_usd"] for r in fx_convert_fallback(df, rates).collect()}
    assert got == pytest.approx({1: 576.0, 2: 172.0, 3: 500.0, 4: 7.0})


def test_duplicate_rate_fails(spark):
    dup = spark.createDataFrame([("EUR", 1.0), ("EUR", 1.1)], "`in` string, value double")
    df = spark.createDataFrame([(1, "EUR 5")], "id int, budget string")
    with pytest.raises(ValueError):
        fx_convert(df, dup)


def test_inflation_caps_the_base_year(spark):
    index = spark.createDataFrame([(2000, 50.0), (2018, 100.0), (2021, 125.0)], "year int, cpi double")
    df = spark.createDataFrame([(1, 2000, 100.0), (2, 2020, 100.0), (3, 1999, 100.0), (4, None, 100.0)],
                               "id int, year int, v double")
    got = {r["id"]: r["v_adj"] for r in inflation_adjust(df, index, {"v": "v_adj"}).collect()}
    assert got == {1: 250.0, 2: 125.0, 3: None, 4: None}


def test_strict_cleaning_fails_on_unparsable_text(spark, rates):
    from marquee.plans.cleaning import clean_movie_rows
    from marquee.sources.catalog import MODEL_COLUMNS
    good = ["tt1", "A", "2000", "2000-01-02", "Drama", "90", "US", "D", "W", "C", "X, Y", "$ 10", "$ 20"]
    bad = ["tt2", "B", "2000", "2000-01-02", "Drama", "95.0", "US", "D", "W", "C", "X, Y", "$1000", "$ 20"]
    df = spark.createDataFrame([good, bad], ", ".join(f"{c} string" for c in MODEL_COLUMNS))
    lenient = {r["imdb_title_id"]: r for r in clean_movie_rows(df, rates).collect()}
    assert lenient["tt2"]["duration"] is None and lenient["tt2"]["budget_usd"] is None
    assert lenient["tt1"]["budget_usd"] == 10
    with pytest.raises(ValueError):
        clean_movie_rows(df, rates, strict=True)
    assert clean_movie_rows(df.where("imdb_title_id = 'tt1'"), rates, strict=True).count() == 1


def test_unknown_currency_policies(spark, rates):
    df = spark.createDataFrame([(1, "XXX 500"), (2, "EUR 4")], "id int, budget string")
    for policy, expected in (("zero", 0), ("keep", 500), ("null", None)):
        got = {r["id"]: r["budget_usd"] for r in fx_convert(df, rates, on_unknown=policy).collect()}
        assert got == {1: expected, 2: 5}
