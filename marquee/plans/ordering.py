"""Ordering jobs: positions in budget or publication order, slices, halves, folds, top-k."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.parsing import parse_gross
from marquee.operators import ordering as O
from marquee.operators.currency import fx_convert
from marquee.operators.dedupe import distinct_films
from marquee.plans import duckdb_sql as Q
from marquee.plans.cleaning import chronological_rows
from marquee.sources.catalog import MODEL_COLUMNS, TableSet

def budget_order():
    return [F.col("budget_usd").asc_nulls_first(), F.col("imdb_title_id").asc()]


def budget_indexed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct films with a dollar budget, numbered ``pos`` 0..n-1 by (budget_usd, id), with ``n``."""
    t = TableSet(spark, tables_dir)
    films = distinct_films(t.movies.select("imdb_title_id", "title", "budget"))
    films = fx_convert(films, t.currencies).where(F.col("budget_usd").isNotNull())
    return O.global_index(films.select("imdb_title_id", "title", "budget_usd"), budget_order(), "pos", total="n")


def run_sort_and_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films numbered 0..n-1 in ascending dollar-budget order."""
    return budget_indexed(spark, tables_dir).select("pos", "imdb_title_id", "title", "budget_usd")


_BUDGET_FILMS = f"""
SELECT f.imdb_title_id, f.title, {Q.fx_usd('f.budget', 'c.value')} AS budget_usd
FROM (SELECT DISTINCT ON (imdb_title_id) * FROM movies) f
LEFT JOIN currencies c ON c."in" = {Q.money_currency('f.budget')}
"""
_BUDGET_INDEXED = f"""
SELECT row_number() OVER (ORDER BY budget_usd, imdb_title_id) - 1 AS pos, count(*) OVER () AS n, *
FROM ({_BUDGET_FILMS}) WHERE budget_usd IS NOT NULL
"""

SORT_AND_INDEX_SQL = f"SELECT pos, imdb_title_id, title, budget_usd FROM ({_BUDGET_INDEXED})"


def run_position_slice(spark: SparkSession, tables_dir: str, start: int = 7000, length: int = 1000) -> DataFrame:
    """A window of positions in the budget-ordered film list."""
    return O.position_slice(run_sort_and_index(spark, tables_dir), start, length)


POSITION_SLICE_SQL = f"SELECT * FROM ({SORT_AND_INDEX_SQL}) WHERE pos >= 7000 AND pos < 8000"


def run_split_halves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget-ordered films labelled lower or upper half."""
    idx = budget_indexed(spark, tables_dir)
    return idx.select("pos", "imdb_title_id", O.half_label(F.col("pos"), F.col("n")).alias("half"))


SPLIT_HALVES_SQL = f"""
SELECT pos, imdb_title_id, CASE WHEN pos < n // 2 THEN 'lower' ELSE 'upper' END AS half FROM ({_BUDGET_INDEXED})
"""


def run_contiguous_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget-ordered films cut into five contiguous folds."""
    idx = budget_indexed(spark, tables_dir)
    return idx.select("pos", "imdb_title_id", O.contiguous_fold(F.col("pos"), F.col("n")).alias("fold"))


CONTIGUOUS_FOLDS_SQL = f"""
SELECT pos, imdb_title_id,
  CAST(CASE WHEN pos < (n % 5) * (n // 5 + 1) THEN pos // (n // 5 + 1)
       ELSE (n % 5) + (pos - (n % 5) * (n // 5 + 1)) // greatest(n // 5, 1) END AS INTEGER) AS fold
FROM ({_BUDGET_INDEXED})
"""


def run_last_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title, the film that comes last in budget order."""
    idx = budget_indexed(spark, tables_dir)
    best = idx.groupBy("title").agg(F.max_by(F.struct("imdb_title_id", "pos", "budget_usd"), "pos").alias("b"))
    return best.select("title", "b.imdb_title_id", "b.pos", "b.budget_usd")


LAST_PER_KEY_SQL = f"""
SELECT title, imdb_title_id, pos, budget_usd FROM (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY pos DESC) AS r FROM ({_BUDGET_INDEXED})) WHERE r = 1
"""


def run_time_series_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films assigned to five expanding-window folds in publication order."""
    rows = chronological_rows(TableSet(spark, tables_dir).movies)
    n = rows.agg(F.count(F.lit(1))).first()[0]
    pos, nn = F.col("pos"), F.lit(n)
    return rows.select("pos", "imdb_title_id",
                       O.time_series_test_fold(pos, nn).alias("test_fold"),
                       O.time_series_first_train_fold(pos, nn).alias("first_train_fold"))


TIME_SERIES_FOLDS_SQL = ("""
WITH r AS (
  SELECT row_number() OVER (ORDER BY d ASC NULLS FIRST, imdb_title_id) - 1 AS pos, imdb_title_id,
         count(*) OVER () AS n FROM (SELECT imdb_title_id, DATE_SLOT AS d FROM movies WHERE NOT_NULL)),
f AS (SELECT *, n // 6 AS t, n - 5 * (n // 6) AS s0 FROM r)
SELECT pos, imdb_title_id,
  CAST(CASE WHEN t > 0 AND pos >= s0 THEN (pos - s0) // t END AS INTEGER) AS test_fold,
  CAST(CASE WHEN t > 0 AND pos < s0 THEN 0
            WHEN t > 0 AND (pos - s0) // t + 1 < 5 THEN (pos - s0) // t + 1 END AS INTEGER) AS first_train_fold
FROM f
""".replace("DATE_SLOT", Q.parse_date("date_published"))
   .replace("NOT_NULL", " AND ".join(c + " IS NOT NULL" for c in MODEL_COLUMNS)))


def run_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k highest-grossing films with their rank."""
    films = distinct_films(TableSet(spark, tables_dir).movies.select("imdb_title_id", "title", "worlwide_gross_income"))
    g = films.select("imdb_title_id", "title", parse_gross("worlwide_gross_income").alias("gross"))
    order = [F.col("gross").desc(), F.col("imdb_title_id").asc()]
    # limit() after orderBy becomes a per-task top-k merged once; the rank window sees k rows.
    top = g.where(F.col("gross").isNotNull()).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "imdb_title_id", "title", "gross")


TOP_K_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY gross DESC, imdb_title_id) AS INTEGER) AS rank, imdb_title_id, title, gross
  FROM (SELECT imdb_title_id, title, {Q.money_amount('worlwide_gross_income')} AS gross
        FROM (SELECT DISTINCT ON (imdb_title_id) * FROM movies)) WHERE gross IS NOT NULL) WHERE rank <= 10
"""
