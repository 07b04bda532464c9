"""Candidate features from a small hand-built feature table (names are made up for the test)."""

import json
import math

import pytest
from marquee.plans.features import FEATURE_COLUMNS
from marquee.plans.search import json_records

FT_COLS = ["imdb_title_id", "actors", "director", "writer", "production_company", "pos"] + FEATURE_COLUMNS


def _feature_table(spark):
    def row(i, actors, director, writer, company, year, star, a1, prev, cf, df, wf):
        feats = {c: 0.0 for c in FEATURE_COLUMNS}
        feats.update(year=float(year), star_power=star, actor1_films=a1, prev_income=prev,
                     company_films=cf, director_films=df, writer_films=wf)
        return (f"t{i}", actors, director, writer, company, i, *[feats[c] for c in FEATURE_COLUMNS])
    rows = [row(0, "Ann, Bob", "Dee", "Wes, Wyn", "Co", 2000, 1.0, 2.0, 10.0, 1.0, 1.0, 1.0),
            row(1, "Ann", "Dee", "Wes", "Co", 2001, 3.0, 5.0, 20.0, 2.0, 2.0, 2.0),
            row(2, "Bob, Cat", "Dan", "Wyn", "Co, Two", 2002, 0.0, 7.0, 30.0, 1.0, 1.0, 2.0)]
    schema = "imdb_title_id string, actors string, director string, writer string, production_company string, " \
             "pos bigint, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS)
    return spark.createDataFrame(rows, schema)


def _candidates(spark):
    return spark.createDataFrame(
        [(1, "Dee", "Ann", "Bob", "Ann", "Wes", "Co", "2022-03-01", "Drama", "x", 2022, 100, 2.7),
         (2, "Nobody", "Cat", None, "Bob", "Wyn", "Two", "2023-06-10", "Comedy", "y", 2023, None, 0.5)],
        "candidate_id bigint, director string, main_actor string, second_actor string, third_actor string, "
        "writer string, production_company string, date_published string, genre string, title string, "
        "year int, duration int, budget double")


def test_json_records_round_trip(spark):
    movies = spark.createDataFrame(
        [("tt1", "Same", "A, B", "US", "$ 5", None, 'He said "hi",\nthen left', float("nan"), "Co", "Di"),
         ("tt2", "Same", "C", None, None, "$ 9", "x", 7.5, None, "Dj"),
         ("tt2", "Same", "C", None, None, "$ 9", "x", 7.5, None, "Dj")],
        "imdb_title_id string, title string, actors string, country string, budget string, "
        "worlwide_gross_income string, description string, avg_vote double, production_company string, "
        "director string")
    rows = json_records(movies).collect()
    assert len(rows) == 1
    rec = json.loads(rows[0]["record"])
    assert rec == {"imdb_title_id": "tt2", "actors": "C", "country": None, "budget": None,
                   "worlwide_gross_income": "$ 9", "description": "x", "avg_vote": 7.5,
                   "production_company": None, "director": "Dj"}
