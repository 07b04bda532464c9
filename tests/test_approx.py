"""Approximate profiles against exact values on the sf0.01 tables."""

import os

import duckdb

from marquee.plans.encoding import run_robust_scale_approx
from marquee.plans.profiling import run_table_profile, run_table_profile_approx
from marquee.plans import duckdb_sql as Q


def test_approx_quantiles_within_one_percent_rank(spark, sf_medium):
    path = os.path.join(sf_medium, "movies.parquet")
    values = {
        "year": f"SELECT {Q.parse_int('year')} AS v FROM (SELECT DISTINCT ON (imdb_title_id) * FROM '{path}')",
        "duration": f"SELECT {Q.parse_int('duration')} AS v FROM (SELECT DISTINCT ON (imdb_title_id) * FROM '{path}')",
        "avg_vote": f"SELECT CASE WHEN isnan(avg_vote) THEN NULL ELSE avg_vote END AS v "
                    f"FROM (SELECT DISTINCT ON (imdb_title_id) * FROM '{path}')",
    }
    for row in run_robust_scale_approx(spark, sf_medium).collect():
        xs = sorted(r[0] for r in duckdb.sql(values[row["column_name"]]).fetchall() if r[0] is not None)
        m = len(xs)
        for p, q in ((0.25, row["q25"]), (0.5, row["median"]), (0.75, row["q75"])):
            assert q in xs
            lo, hi = xs.index(q), m - 1 - xs[::-1].index(q)
            target = p * m
            error = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert error <= 0.01 * m + 1


def test_approx_distinct_within_five_percent(spark, sf_medium):
    exact = {r["column_name"]: r["distinct_values"] for r in run_table_profile(spark, sf_medium).collect()}
    for r in run_table_profile_approx(spark, sf_medium).collect():
        e = exact[r["column_name"]]
        assert abs(r["approx_distinct"] - e) <= 0.05 * e + 1
