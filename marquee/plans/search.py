"""Catalogue search jobs: name lookups in token and pattern modes, filmographies, served records."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.parsing import nan_to_null, strip_ws, unlog10
from marquee.operators.currency import fx_convert
from marquee.operators.dedupe import distinct_films
from marquee.operators.matching import pattern_matches, searched_names, token_matches
from marquee.operators.ordering import position_slice
from marquee.operators.running import running_by_key
from marquee.plans import duckdb_sql as Q
from marquee.plans.features import film_features
from marquee.plans.output import fresh_output_path
from marquee.sources.catalog import TableSet

_FILMS = "(SELECT DISTINCT ON (imdb_title_id) * FROM movies)"
_NAMES = f"""(SELECT DISTINCT kind, {Q.strip('query_text')} AS name FROM lookups
             WHERE kind IN ('actor', 'director', 'writer', 'company') AND query_text IS NOT NULL
               AND {Q.strip('query_text')} <> '')"""
_ROLE = ("CASE n.kind WHEN 'actor' THEN f.actors WHEN 'director' THEN f.director "
         "WHEN 'writer' THEN f.writer ELSE f.production_company END")


def run_name_history_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per searched name, every film whose cast, crew or company cell names it (exact items)."""
    t = TableSet(spark, tables_dir)
    films = distinct_films(t.movies.select("imdb_title_id", "title", "year", "actors", "director", "writer",
                                           "production_company"))
    matches = token_matches(searched_names(t.lookups), films)
    return matches.join(films.select("imdb_title_id", "title", "year"), "imdb_title_id").select(
        "kind", "name", "imdb_title_id", "title", "year")


NAME_HISTORY_JOIN_SQL = f"""
SELECT DISTINCT n.kind, n.name, f.imdb_title_id, f.title, f.year FROM {_NAMES} n JOIN {_FILMS} f
ON CASE WHEN n.kind = 'company' THEN f.production_company = n.name
        ELSE list_contains(string_split({_ROLE}, ', '), n.name) END
"""


def run_filter_contains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per searched name read as a regular expression, every film whose role cell matches it."""
    t = TableSet(spark, tables_dir)
    films = distinct_films(t.movies.select("imdb_title_id", "actors", "director", "writer", "production_company"))
    return pattern_matches(searched_names(t.lookups), films)


FILTER_CONTAINS_SQL = f"""
SELECT DISTINCT n.kind, n.name, f.imdb_title_id FROM {_NAMES} n JOIN {_FILMS} f
ON coalesce(TRY(regexp_matches({_ROLE}, n.name)), false)
"""


def run_actor_filmography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per searched actor, matching films numbered from 0 by (budget_usd, id), unknown budgets first.

    The per-name numbering uses the segmented scan, so a short name matching a
    large share of the catalogue is spread over many tasks.
    """
    t = TableSet(spark, tables_dir)
    films = distinct_films(t.movies.select("imdb_title_id", "title", "actors", "budget"))
    films = fx_convert(films, t.currencies).persist(StorageLevel.MEMORY_AND_DISK)
    names = searched_names(t.lookups, kinds=("actor",))
    matches = pattern_matches(names, films.select("imdb_title_id", "actors"))
    rows = matches.join(films.select("imdb_title_id", "title", "budget_usd"), "imdb_title_id")
    numbered = running_by_key(rows, ["name"], [F.col("budget_usd").asc_nulls_first(), F.col("imdb_title_id").asc()],
                              count="_n")
    films.unpersist(blocking=False)
    return numbered.select("name", (F.col("_n") - 1).alias("pos"), "imdb_title_id", "title")


ACTOR_FILMOGRAPHY_SQL = f"""
WITH f AS (SELECT f.imdb_title_id, f.title, f.actors, {Q.fx_usd('f.budget', 'c.value')} AS budget_usd
           FROM {_FILMS} f LEFT JOIN currencies c ON c."in" = {Q.money_currency('f.budget')}),
n AS (SELECT DISTINCT {Q.strip('query_text')} AS name FROM lookups
      WHERE kind = 'actor' AND query_text IS NOT NULL AND {Q.strip('query_text')} <> '')
SELECT n.name, row_number() OVER (PARTITION BY n.name ORDER BY f.budget_usd ASC NULLS FIRST, f.imdb_title_id) - 1
       AS pos, f.imdb_title_id, f.title
FROM n JOIN f ON coalesce(TRY(regexp_matches(f.actors, n.name)), false)
"""


def catalog_records(features: DataFrame, start: int = 7000, length: int = 1000) -> DataFrame:
    """Served catalogue: a slice of the budget-ordered feature table, one record per title, last position wins."""
    sliced = position_slice(features, start, length)
    rec = F.struct("imdb_title_id", "pos", "actors", "country", unlog10(F.col("gross")).alias("gross"),
                   unlog10(F.col("budget")).alias("budget"), "description", "avg_vote", "production_company",
                   "director")
    best = sliced.groupBy("title").agg(F.max_by(rec, "pos").alias("r"))
    return best.select("title", "r.*")


def run_movie_catalog(spark: SparkSession, tables_dir: str, start: int = 7000, length: int = 1000) -> DataFrame:
    """The served catalogue: a slice of the budget-ordered feature table, one record per title."""
    t = TableSet(spark, tables_dir)
    return catalog_records(film_features(t.movies, t.credits, t.currencies, t.price_index), start, length)


def run_movie_lookup(spark: SparkSession, tables_dir: str, start: int = 7000, length: int = 1000) -> DataFrame:
    """Requested titles (exact text after trimming) found in the served catalogue; a miss gives no row."""
    t = TableSet(spark, tables_dir)
    catalog = catalog_records(film_features(t.movies, t.credits, t.currencies, t.price_index), start, length)
    requests = (t.lookups.where(F.col("kind") == "title").select(strip_ws("query_text").alias("title"))
                .where(F.col("title").isNotNull()).distinct())
    return requests.join(catalog, "title")


JSON_FIELDS = ["imdb_title_id", "actors", "country", "budget", "worlwide_gross_income", "description",
               "avg_vote", "production_company", "director"]


def title_records(movies: DataFrame) -> DataFrame:
    """``(title, record)``: the attributes of each title's film with the greatest id, as a struct."""
    films = distinct_films(movies.select("title", *JSON_FIELDS))
    rec = F.struct(*[nan_to_null(c).alias(c) if c == "avg_vote" else F.col(c) for c in JSON_FIELDS])
    best = films.groupBy("title").agg(F.max_by(rec, "imdb_title_id").alias("record"))
    return best


def _as_text(records: DataFrame) -> DataFrame:
    return records.select("title", F.to_json("record", {"ignoreNullFields": "false"}).alias("record"))


def json_records(movies: DataFrame) -> DataFrame:
    """``(title, record)``: one JSON object per title from its film with the greatest id; nulls kept as null."""
    return _as_text(title_records(movies))


def run_json_export(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the title records as a JSON-lines folder and return them as read back."""
    records = title_records(TableSet(spark, tables_dir).movies)
    path = output_dir or fresh_output_path(spark, "json_export")
    records.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return _as_text(spark.read.schema(records.schema).json(path))
