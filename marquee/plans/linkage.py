"""Find the catalogue film of each credit, although titles repeat or are spelt differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.parsing import parse_int, strip_ws
from marquee.operators.dedupe import distinct_films
from marquee.plans import duckdb_sql as Q
from marquee.plans.output import fresh_output_path, write_and_read
from marquee.sources.catalog import TableSet


def credit_film_links(credits: DataFrame, movies: DataFrame) -> DataFrame:
    """The film that fits each credit best: ``imdb_title_id``, whether its cast names the actor, how many films fit.

    Titles are compared without outer white space and case.  A film fits if it also names the actor or has the
    credit's year.  Films that name the actor come first, then the nearest year, an exactly equal title and the
    smallest id.  Each way to fit is an equality join of its own, so films of a common title don't all meet.
    """
    def title_key(c: str) -> Column:
        return F.lower(strip_ws(c)).alias("key")

    films = distinct_films(movies.select("imdb_title_id", "title", "year", "actors")).select(
        "imdb_title_id", F.col("title").alias("film_title"), parse_int("year").alias("film_year"), title_key("title"),
        F.coalesce(F.split("actors", ", "), F.array().cast("array<string>")).alias("cast"))
    asked = credits.select("credit_seq", "acteur_name", "title", "year", title_key("title"))
    by_actor = (films.withColumn("acteur_name", F.explode(F.array_distinct("cast"))).drop("cast")
                .join(asked, ["key", "acteur_name"]).withColumn("in_cast", F.lit(True)))
    by_year = (films.join(asked.where("year is not null"), (films.key == asked.key) & (films.film_year == asked.year))
               .where(~F.array_contains("cast", F.col("acteur_name"))).withColumn("in_cast", F.lit(False)))
    columns = ["credit_seq", "imdb_title_id", "film_title", "film_year", "title", "year", "in_cast"]
    fits = by_actor.select(*columns).unionByName(by_year.select(*columns))
    rank = F.struct(~F.col("in_cast"), F.isnull(F.col("year") - F.col("film_year")), F.abs(F.col("year") - F.col("film_year")),
                    F.col("title") != F.col("film_title"), "imdb_title_id")
    best = fits.groupBy("credit_seq").agg(F.min_by(F.struct("imdb_title_id", "in_cast"), rank).alias("film"),
                                          F.count(F.lit(1)).alias("fitting_films"))
    return credits.select("credit_seq").join(best, "credit_seq", "left").select(
        "credit_seq", "film.imdb_title_id", "film.in_cast", F.coalesce("fitting_films", F.lit(0)).cast("bigint").alias("fitting_films"))


def run_credit_film_links(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the link of every credit to its film as a table that later jobs can join; returns it."""
    t = TableSet(spark, tables_dir)
    return write_and_read(credit_film_links(t.credits, t.movies), output or fresh_output_path(spark, "credit_film_links"))


CREDIT_FILM_LINKS_SQL = f"""
WITH f AS (SELECT DISTINCT imdb_title_id, title, actors, {Q.parse_int('year')} AS year, lower({Q.strip('title')}) AS key FROM movies),
p AS (SELECT c.credit_seq, f.imdb_title_id, coalesce(list_contains(string_split(f.actors, ', '), c.acteur_name), false) AS in_cast,
             abs(c.year - f.year) AS gap, f.title <> c.title AS other_title, f.year = c.year AS same_year
      FROM credits c JOIN f ON lower({Q.strip('c.title')}) = f.key),
r AS (SELECT *, row_number() OVER (PARTITION BY credit_seq ORDER BY NOT in_cast, gap NULLS LAST, other_title, imdb_title_id) AS place,
             count(*) OVER (PARTITION BY credit_seq) AS fitting_films FROM p WHERE in_cast OR coalesce(same_year, false))
SELECT c.credit_seq, r.imdb_title_id, r.in_cast, coalesce(r.fitting_films, 0) AS fitting_films
FROM credits c LEFT JOIN r ON r.credit_seq = c.credit_seq AND r.place = 1
"""
