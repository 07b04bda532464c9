"""Career-history jobs over the credits table: running counts, hits, previous gross, cast slots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import careers as C
from marquee.operators.crew import CREW_ROLES
from marquee.operators.dedupe import distinct_films
from marquee.sources.catalog import TableSet

# Career order used by the expected-result queries below: year (null first), then credit_seq.
_CAREER = "PARTITION BY acteur_name ORDER BY year ASC NULLS FIRST, credit_seq"
_HIT = ("CASE WHEN budget >= 100000000 AND income / nullif(budget, 0) >= 3 THEN 1 ELSE 0 END")


def run_actor_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per credit, the actor's number of credits so far in career order, this one included."""
    careers = C.actor_careers(TableSet(spark, tables_dir).credits.select(C.ACTOR, "year", C.SEQ),
                              hits=False, income=False)
    return careers.select("credit_seq", "acteur_name", "films_so_far")


ACTOR_RUNNING_COUNT_SQL = f"""
SELECT credit_seq, acteur_name, row_number() OVER ({_CAREER}) AS films_so_far FROM credits
"""


def run_actor_running_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per credit, the actor's blockbusters so far (this one included) and whether they have any."""
    careers = C.actor_careers(TableSet(spark, tables_dir).credits.select(C.ACTOR, "year", C.SEQ, "budget", "income"),
                              films=False, income=False)
    return careers.select("credit_seq", "hits_so_far", "known")


ACTOR_RUNNING_HITS_SQL = f"""
SELECT credit_seq, hits_so_far, CASE WHEN hits_so_far >= 1 THEN 1 ELSE 0 END AS known FROM (
  SELECT credit_seq, sum({_HIT}) OVER ({_CAREER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS hits_so_far FROM credits)
"""


def run_actor_prior_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per credit, the actor's blockbusters strictly before it: the star power at that point."""
    careers = C.actor_careers(TableSet(spark, tables_dir).credits.select(C.ACTOR, "year", C.SEQ, "budget", "income"),
                              films=False, income=False)
    return careers.select("credit_seq", "prior_hits")


ACTOR_PRIOR_HITS_SQL = f"""
SELECT credit_seq, coalesce(sum({_HIT}) OVER ({_CAREER} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
       AS prior_hits FROM credits
"""


def run_actor_previous_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per credit, the gross of the actor's preceding credit (0 at debut)."""
    careers = C.actor_careers(TableSet(spark, tables_dir).credits.select(C.ACTOR, "year", C.SEQ, "income"),
                              films=False, hits=False)
    return careers.select("credit_seq", "prev_income")


_PREV_INCOME = f"""
SELECT *, CASE WHEN row_number() OVER ({_CAREER}) = 1 THEN 0.0 ELSE lag(income) OVER ({_CAREER}) END
          AS prev_income FROM credits
"""

ACTOR_PREVIOUS_INCOME_SQL = f"SELECT credit_seq, prev_income FROM ({_PREV_INCOME})"


def run_title_running_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per credit, the running total of supplied star power within its title."""
    out = C.title_running_hits(TableSet(spark, tables_dir).credits)
    return out.select("credit_seq", "title_total")


TITLE_RUNNING_HITS_SQL = """
SELECT credit_seq, CASE WHEN shifted IS NOT NULL THEN sum(shifted) OVER (
  PARTITION BY title ORDER BY year ASC NULLS FIRST, credit_seq
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS title_total FROM credits
"""


def run_latest_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per actor, the title and gross of their latest credit."""
    return C.latest_value(TableSet(spark, tables_dir).credits)


LATEST_VALUE_SQL = """
SELECT acteur_name, title AS latest_title, income AS latest_income FROM (
  SELECT *, row_number() OVER (PARTITION BY acteur_name ORDER BY year DESC NULLS LAST, credit_seq DESC) AS r
  FROM credits) WHERE r = 1
"""


def run_cast_star_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title, the highest supplied star power among its credits."""
    return C.cast_star_power(TableSet(spark, tables_dir).credits)


CAST_STAR_POWER_SQL = "SELECT title, max(shifted) AS star_power FROM credits GROUP BY title"


def run_cast_previous_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title, the mean previous-film gross of its credited actors."""
    careers = C.actor_careers(TableSet(spark, tables_dir).credits.select(C.ACTOR, "year", C.SEQ, "title", "income"),
                              films=False, hits=False)
    return C.cast_previous_income(careers)


CAST_PREVIOUS_INCOME_SQL = f"""
SELECT title, avg(prev_income) AS prev_income_mean FROM ({_PREV_INCOME}) GROUP BY title
"""


def run_cast_experience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title, the career film counts of its three last-billed (lead) credits."""
    careers = C.actor_careers(TableSet(spark, tables_dir).credits.select(C.ACTOR, "year", C.SEQ, "title"),
                              hits=False, income=False)
    return C.cast_experience(careers)


_FILMS = f"SELECT *, row_number() OVER ({_CAREER}) AS films_so_far FROM credits"
_SLOTS = f"""
SELECT title, max(CASE WHEN s = 1 THEN films_so_far END) AS actor1_films,
       max(CASE WHEN s = 2 THEN films_so_far END) AS actor2_films,
       max(CASE WHEN s = 3 THEN films_so_far END) AS actor3_films
FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY credit_seq DESC) AS s FROM ({_FILMS}))
GROUP BY title
"""

CAST_EXPERIENCE_SQL = _SLOTS


def run_recent_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per actor, the truncated mean lead experience over the titles of their five latest credits."""
    return C.recent_mean(TableSet(spark, tables_dir).credits)


RECENT_MEAN_SQL = f"""
WITH slots AS ({_SLOTS}),
recent AS (SELECT acteur_name, title FROM (
  SELECT *, row_number() OVER (PARTITION BY acteur_name ORDER BY year DESC NULLS LAST, credit_seq DESC) AS r
  FROM credits) WHERE r <= 5)
SELECT acteur_name, CAST(trunc(avg(actor1_films)) AS BIGINT) AS recent_mean
FROM recent LEFT JOIN slots USING (title) GROUP BY acteur_name
"""


def run_entity_peak_any_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per actor, the highest cast-experience value of any slot of any title they are credited in."""
    return C.entity_peak_any_slot(TableSet(spark, tables_dir).credits)


ENTITY_PEAK_ANY_SLOT_SQL = f"""
WITH slots AS ({_SLOTS})
SELECT c.acteur_name, max(greatest(s.actor1_films, s.actor2_films, s.actor3_films)) AS peak_experience
FROM (SELECT DISTINCT acteur_name, title FROM credits) c LEFT JOIN slots s USING (title)
GROUP BY c.acteur_name
"""


def entity_peak(credits: DataFrame, movies: DataFrame) -> DataFrame:
    """Peak star power per actor and catalogue film count per crew member or company."""
    actors = credits.groupBy("acteur_name").agg(F.max("shifted").alias("peak")).select(
        F.lit("actor").alias("kind"), F.col("acteur_name").alias("name"), "peak")
    films = distinct_films(movies.select("imdb_title_id", *CREW_ROLES.values()))
    stacked = films.select(F.explode(F.array(*[
        F.struct(F.lit(role).alias("kind"), F.col(col).alias("name")) for role, col in CREW_ROLES.items()
    ])).alias("e")).select("e.kind", "e.name").where(F.col("name").isNotNull())
    crew = stacked.groupBy("kind", "name").agg(F.count(F.lit(1)).cast("double").alias("peak"))
    return actors.unionByName(crew)


def run_entity_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per actor the peak supplied star power; per crew member or company the number of films."""
    t = TableSet(spark, tables_dir)
    return entity_peak(t.credits, t.movies)


ENTITY_PEAK_SQL = """
WITH films AS (SELECT DISTINCT imdb_title_id, production_company, director, writer FROM movies)
SELECT 'actor' AS kind, acteur_name AS name, max(shifted) AS peak FROM credits GROUP BY acteur_name
UNION ALL SELECT 'company', production_company, CAST(count(*) AS DOUBLE) FROM films
  WHERE production_company IS NOT NULL GROUP BY production_company
UNION ALL SELECT 'director', director, CAST(count(*) AS DOUBLE) FROM films
  WHERE director IS NOT NULL GROUP BY director
UNION ALL SELECT 'writer', writer, CAST(count(*) AS DOUBLE) FROM films WHERE writer IS NOT NULL GROUP BY writer
"""
