import os

from pyspark.sql import functions as F

from marquee.operators import careers
from marquee.plans import features
from marquee.plans.features import FEATURE_COLUMNS, LABEL, film_features
from marquee.sources.catalog import SCHEMAS, TableSet


def test_a_finished_table_does_not_read_the_catalogue_again(spark, tmp_path):
    # A film and its cast, made up for this test.
    rows = {
        "movies": [("tt1", "Night Ferry", "2001", "2001-05-02", "Drama, Crime", "101", "Italy", "A. Reyes", "B. Holm", "Pier Films",
                    "C. One, D. Two, E. Three", "A ferry is late.", 6.5, "$ 2000000", None, "$ 9000000")],
        "credits": [(i, name, "Night Ferry", 2001, 2e6, 9e6, 0.0) for i, name in enumerate(["E. Three", "D. Two", "C. One"])],
        "currencies": [("$", 1.0)], "price_index": [(2001, 50.0), (2018, 100.0)]}
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    t = TableSet(spark, str(tmp_path))
    table = film_features(t.movies, t.credits, t.currencies, t.price_index)
    assert table.inputFiles() == []
    assert [(r["pos"], r["title"], r["description"], r["genre_crime"], r["genre_war"]) for r in table.collect()] == [
        (0, "Night Ferry", "A ferry is late.", 1, 0)]


def test_catalog_slice_keeps_last_position_per_title(spark, sf_medium):
    from marquee.plans.search import catalog_records
    t = TableSet(spark, sf_medium)
    table = film_features(t.movies, t.credits, t.currencies, t.price_index).cache()
    got = {r["title"]: r["pos"] for r in catalog_records(table, 100, 400).collect()}
    expected = {}
    for r in table.where((F.col("pos") >= 100) & (F.col("pos") < 500)).select("title", "pos").collect():
        expected[r["title"]] = max(expected.get(r["title"], -1), r["pos"])
    assert got == expected and got


def test_only_credits_of_complete_films_are_summarised(spark, sf_small, monkeypatch):
    t = TableSet(spark, sf_small)
    given = []
    summarise = features.title_cast_features
    monkeypatch.setattr(features, "title_cast_features", lambda credits, careers=None: given.append(
        {r["title"] for r in careers.select("title").collect()}) or summarise(credits, careers))
    table = features.film_features(t.movies, t.credits, t.currencies, t.price_index)
    complete = {r["title"] for r in t.movies.na.drop("any", subset=["budget", "worlwide_gross_income"]).collect()}
    assert {r["title"] for r in table.collect()} <= given[0] <= complete


def test_leaving_texts_out_changes_no_row(spark, sf_small):
    t = TableSet(spark, sf_small)
    tables = [features.film_features(t.movies, t.credits, t.currencies, t.price_index, columns=c)
              for c in (None, features.MODEL_TABLE_COLUMNS)]
    assert tables[1].columns == features.MODEL_TABLE_COLUMNS
    full, narrow = (sorted(map(tuple, x.select(features.MODEL_TABLE_COLUMNS).collect())) for x in tables)
    assert full and narrow == full
