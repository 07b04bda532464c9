"""Summary reports over the catalogue and the credits: genre-by-year gross and actor careers.

Both are single aggregates that Spark combines inside each task before the
shuffle, so a genre or an actor holding a large share of rows costs one
partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import parsing as P
from marquee.operators.careers import with_hits
from marquee.operators.dedupe import distinct_films
from marquee.operators.inflation import inflation_adjust
from marquee.plans import duckdb_sql as Q
from marquee.plans.popularity import genre_tokens
from marquee.sources.catalog import TableSet


def genre_year_summary(movies: DataFrame, price_index: DataFrame) -> DataFrame:
    """Per (genre token, release year): films, films with a gross, and their total and mean
    worldwide gross restated in dollars of the index's latest year (base year capped at 2018)."""
    films = distinct_films(movies.select("imdb_title_id", "genre", "year", "worlwide_gross_income"))
    films = films.select("imdb_title_id", "genre", P.parse_int("year").alias("year"),
                         P.parse_gross("worlwide_gross_income").alias("gross")).where(F.col("year").isNotNull())
    films = inflation_adjust(films, price_index, {"gross": "gross_adj"})
    tokens = genre_tokens(films.where(F.col("genre").isNotNull()).select("imdb_title_id", "genre"))
    joined = tokens.join(films.select("imdb_title_id", "year", "gross_adj"), "imdb_title_id")
    return joined.groupBy(F.col("token").alias("genre"), "year").agg(
        F.count(F.lit(1)).alias("films"), F.count("gross_adj").alias("films_with_gross"),
        F.sum("gross_adj").alias("total_gross_adj"), F.avg("gross_adj").alias("mean_gross_adj"))


def run_genre_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre and year, film counts and total and mean inflation-adjusted gross."""
    t = TableSet(spark, tables_dir)
    return genre_year_summary(t.movies, t.price_index)


GENRE_YEAR_SUMMARY_SQL = f"""
WITH f AS (SELECT imdb_title_id, genre, {Q.parse_int('year')} AS year,
                  {Q.money_amount('worlwide_gross_income')} AS gross
           FROM (SELECT DISTINCT ON (imdb_title_id) * FROM movies)),
a AS (SELECT f.*, f.gross * t.cpi / p.cpi AS gross_adj FROM f
      CROSS JOIN (SELECT cpi FROM price_index ORDER BY year DESC LIMIT 1) t
      LEFT JOIN price_index p ON p.year = least(f.year, 2018) WHERE f.year IS NOT NULL),
g AS (SELECT DISTINCT imdb_title_id, {Q.strip('item')} AS genre FROM (
        SELECT imdb_title_id, unnest(string_split(genre, ',')) AS item FROM a WHERE genre IS NOT NULL))
SELECT g.genre, a.year, count(*) AS films, count(a.gross_adj) AS films_with_gross,
       sum(a.gross_adj) AS total_gross_adj, avg(a.gross_adj) AS mean_gross_adj
FROM g JOIN a USING (imdb_title_id) WHERE g.genre <> '' AND g.genre <> 'NA' GROUP BY g.genre, a.year
"""


def actor_career_summary(credits: DataFrame) -> DataFrame:
    """Per actor: credits, first and last credited year, blockbusters, total and mean gross of their films."""
    return with_hits(credits).groupBy("acteur_name").agg(
        F.count(F.lit(1)).alias("credits"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.sum("hit").cast("bigint").alias("blockbusters"), F.sum("income").alias("total_income"),
        F.avg("income").alias("mean_income"))


def run_actor_career_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per actor, credits, first and last year, blockbusters and gross totals."""
    return actor_career_summary(TableSet(spark, tables_dir).credits)


ACTOR_CAREER_SUMMARY_SQL = """
SELECT acteur_name, count(*) AS credits, min(year) AS first_year, max(year) AS last_year,
       sum(CASE WHEN budget >= 100000000 AND income / nullif(budget, 0) >= 3 THEN 1 ELSE 0 END) AS blockbusters,
       sum(income) AS total_income, avg(income) AS mean_income
FROM credits GROUP BY acteur_name
"""
