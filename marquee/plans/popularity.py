"""Crew and company popularity jobs over the de-duplicated catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.parsing import split_tokens
from marquee.operators.crew import CREW_ROLES, TIER_EDGES, add_tiers, crew_running_count, frequency_encode
from marquee.operators.currency import fx_convert
from marquee.operators.dedupe import distinct_films
from marquee.plans import duckdb_sql as Q
from marquee.sources.catalog import TableSet

_FILMS = "(SELECT DISTINCT ON (imdb_title_id) * FROM movies)"


def run_crew_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film, films so far for its company, director and writer cells in release order."""
    films = distinct_films(TableSet(spark, tables_dir).movies.select(
        "imdb_title_id", "year", *CREW_ROLES.values()))
    return crew_running_count(films).select("imdb_title_id", "company_films", "director_films", "writer_films")


def _running_sql(col: str) -> str:
    return (f"CASE WHEN {col} IS NOT NULL THEN count(*) OVER (PARTITION BY {col} "
            f"ORDER BY {Q.parse_int('year')} ASC NULLS FIRST, imdb_title_id "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END")


CREW_RUNNING_COUNT_SQL = f"""
SELECT imdb_title_id, {_running_sql('production_company')} AS company_films,
       {_running_sql('director')} AS director_films, {_running_sql('writer')} AS writer_films
FROM {_FILMS}
"""


def _counted(spark: SparkSession, tables_dir: str) -> DataFrame:
    films = distinct_films(TableSet(spark, tables_dir).movies.select("imdb_title_id", *CREW_ROLES.values()))
    return frequency_encode(films)


def run_frequency_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film, how many films share its company, director and writer cells."""
    return _counted(spark, tables_dir).select("imdb_title_id", "company_count", "director_count", "writer_count")


def _count_sql(col: str) -> str:
    return f"CASE WHEN {col} IS NOT NULL THEN count(*) OVER (PARTITION BY {col}) END"


FREQUENCY_ENCODE_SQL = f"""
SELECT imdb_title_id, {_count_sql('production_company')} AS company_count,
       {_count_sql('director')} AS director_count, {_count_sql('writer')} AS writer_count
FROM {_FILMS}
"""


def run_frequency_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film, popularity tiers of its director, company and writer counts."""
    return add_tiers(_counted(spark, tables_dir)).select(
        "imdb_title_id", "director_tier", "company_tier", "writer_tier")


FREQUENCY_TIER_SQL = f"""
SELECT imdb_title_id, {Q.tier('director_count', TIER_EDGES['director'])} AS director_tier,
       {Q.tier('company_count', TIER_EDGES['company'])} AS company_tier,
       {Q.tier('writer_count', TIER_EDGES['writer'])} AS writer_tier
FROM ({FREQUENCY_ENCODE_SQL})
"""


def run_group_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film, its production company's total dollar budget."""
    t = TableSet(spark, tables_dir)
    films = distinct_films(t.movies.select("imdb_title_id", "production_company", "budget"))
    films = fx_convert(films, t.currencies)
    totals = (films.where(F.col("production_company").isNotNull()).groupBy("production_company")
              .agg(F.sum("budget_usd").cast("bigint").alias("company_budget")))
    return films.join(totals, "production_company", "left").select(
        "imdb_title_id", "production_company", "company_budget")


GROUP_TOTAL_SQL = f"""
SELECT imdb_title_id, production_company,
       CASE WHEN production_company IS NOT NULL THEN CAST(sum(budget_usd) OVER (PARTITION BY production_company)
            AS BIGINT) END AS company_budget
FROM (SELECT f.imdb_title_id, f.production_company, {Q.fx_usd('f.budget', 'c.value')} AS budget_usd
      FROM {_FILMS} f LEFT JOIN currencies c ON c."in" = {Q.money_currency('f.budget')})
"""


def genre_tokens(films: DataFrame, col: str = "genre", sep: str = ",") -> DataFrame:
    """``(imdb_title_id, token)`` per distinct trimmed non-empty genre item other than NA."""
    tokens = films.select("imdb_title_id", F.explode(split_tokens(col, sep)).alias("token"))
    return tokens.where((F.col("token") != "") & (F.col("token") != "NA")).distinct()


def run_token_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct genre tokens with the number of films carrying each."""
    films = TableSet(spark, tables_dir).movies.select("imdb_title_id", "genre").where(F.col("genre").isNotNull())
    return genre_tokens(films, sep=", ").groupBy("token").agg(F.countDistinct("imdb_title_id").alias("films"))


_GENRE_ITEM = "unnest(string_split(genre, ', '))"
TOKEN_VOCABULARY_SQL = f"""
SELECT token, count(DISTINCT imdb_title_id) AS films FROM (
  SELECT imdb_title_id, {Q.strip('item')} AS token FROM (
    SELECT imdb_title_id, {_GENRE_ITEM} AS item FROM movies WHERE genre IS NOT NULL))
WHERE token <> '' AND token <> 'NA' GROUP BY token
"""
