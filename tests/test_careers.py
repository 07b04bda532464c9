"""The worked career example: casts listed lead last, money in millions."""

import pytest

from marquee.operators.careers import actor_careers, cast_experience, cast_previous_income, title_cast_features

M = 1e6
FILMS = [("A", 2000, 100, 300, ["Cy", "Bo", "Al"]), ("B", 2001, 50, 500, ["Di", "Bo", "Al"]),
         ("C", 2002, 200, 800, ["Di", "Cy", "Al"]), ("D", 2003, 100, 299, ["Ed", "Al"])]


@pytest.fixture(scope="module")
def credits(spark):
    rows, seq = [], 0
    for title, year, budget, income, cast in FILMS:
        for name in cast:
            seq += 1
            rows.append((seq, name, title, year, budget * M, income * M, 0.0))
    return spark.createDataFrame(rows, "credit_seq bigint, acteur_name string, title string, year int, "
                                       "budget double, income double, shifted double")


def test_cast_experience(credits):
    got = {r["title"]: (r["actor1_films"], r["actor2_films"], r["actor3_films"])
           for r in cast_experience(actor_careers(credits)).collect()}
    assert got == {"A": (1, 1, 1), "B": (2, 2, 1), "C": (3, 2, 2), "D": (4, 1, None)}


def test_previous_income_mean(credits):
    got = {r["title"]: r["prev_income_mean"] / M for r in cast_previous_income(actor_careers(credits)).collect()}
    assert got["A"] == 0 and got["B"] == 200 and abs(got["C"] - 1300 / 3) < 1e-9 and got["D"] == 400


def test_hits_and_star_power(credits):
    careers = {r["credit_seq"]: r for r in actor_careers(credits).collect()}
    # Film A is a hit (budget 100M, gross 3x); Al's later credits have one prior hit.
    al = sorted((r for r in careers.values() if r["acteur_name"] == "Al"), key=lambda r: r["year"])
    assert [r["prior_hits"] for r in al] == [0, 1, 1, 2]
    assert [r["hits_so_far"] for r in al] == [1, 1, 2, 2]
    assert [r["known"] for r in al] == [1, 1, 1, 1]
    feats = {r["title"]: r for r in title_cast_features(credits).collect()}
    assert feats["D"]["actor3_films"] is None and feats["A"]["star_power"] == 0.0


def test_a_later_credit_never_changes_earlier_values(spark, credits):
    cols = ["films_so_far", "hits_so_far", "prior_hits", "prev_income"]
    before = {r["credit_seq"]: tuple(r[c] for c in cols) for r in actor_careers(credits).collect()}
    # A made-up later blockbuster for an existing actor.
    extra = spark.createDataFrame([(100, "Al", "E", 2010, 2e8, 9e8, 0.0)], credits.schema)
    after = {r["credit_seq"]: tuple(r[c] for c in cols) for r in actor_careers(credits.unionByName(extra)).collect()}
    assert {s: after[s] for s in before} == before
    assert after[100][0] == 5 and after[100][2] == 2 and after[100][3] == 299 * M


def test_single_statistics_equal_those_of_the_full_scan(credits):
    full = {r["credit_seq"]: r for r in actor_careers(credits).collect()}
    narrow = credits.select("credit_seq", "acteur_name", "year", "income")
    for columns, wanted in ((["films_so_far"], {"hits": False, "income": False}),
                            (["prev_income"], {"films": False, "hits": False})):
        got = actor_careers(narrow, **wanted).collect()
        assert len(got) == len(full)
        assert all(r[c] == full[r["credit_seq"]][c] for r in got for c in columns)
