"""The training feature table of films, the films left out of it, and cast features attached to catalogue films.

The feature table has one row per film of which every input is known: a full three-actor cast history, parsable
dates and numbers and a budget above 100 dollars.  It holds the film's texts, the 35 model features
(``FEATURE_COLUMNS``), the label ``gross`` (log10 of the inflation-adjusted worldwide gross) and ``pos``, the
film's 0-based position in ascending (budget, id) order.  ``excluded_films`` reads the same typed rows, so a film
is either in the table or listed there with everything that it lacks.

The catalogue and the credits are each read once for all features (the credits' order is sampled first), and every
text is parsed once per film; the film side is joined to one row per title; crew timelines are counted over the
surviving films only.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import parsing as P
from marquee.functions.genres import GENRE_COLUMNS
from marquee.operators.careers import SEQ, cast_careers, title_cast_features
from marquee.operators.crew import crew_running_count
from marquee.operators.currency import fx_convert
from marquee.operators.dedupe import distinct_films
from marquee.operators.encoders import MultiHotFixed
from marquee.operators.inflation import inflation_adjust
from marquee.operators.ordering import global_index
from marquee.plans import duckdb_sql as Q
from marquee.plans.encoding import MULTI_HOT_FIXED_SQL
from marquee.plans.output import fresh_output_path, write_and_read
from marquee.sources.catalog import MODEL_COLUMNS, TableSet

CAST_COLUMNS = ["star_power", "actor1_films", "actor2_films", "actor3_films", "prev_income"]
CREW_COUNT_COLUMNS = ["company_films", "director_films", "writer_films"]
LABEL = "gross"
# The feature table's columns in order.
TABLE_COLUMNS = ["pos", LABEL, "year", "duration", "budget", "production_company", "director", "writer", *CAST_COLUMNS,
                 "imdb_title_id", "actors", "description", "avg_vote", "country", "title", "month_sin", "month_cos",
                 *GENRE_COLUMNS, *CREW_COUNT_COLUMNS]
# The table without the texts that neither the revenue model nor the profiles of people use.
MODEL_TABLE_COLUMNS = [c for c in TABLE_COLUMNS if c not in ("description", "avg_vote", "country", "title")]
DESCRIPTOR_COLUMNS = ["imdb_title_id", "title", "production_company", "director", "writer", "actors",
                      "description", "avg_vote", "country"]
# The model's inputs in model order.
FEATURE_COLUMNS = ["year", "duration", "budget", *CAST_COLUMNS, "month_sin", "month_cos", *GENRE_COLUMNS, *CREW_COUNT_COLUMNS]
_WHOLE_NUMBERS = {**{c: "int" for c in ["year", "duration", *GENRE_COLUMNS]},
                  **{c: "bigint" for c in ["actor1_films", "actor2_films", "actor3_films", *CREW_COUNT_COLUMNS]}}
# Cell texts read as missing values, as a CSV reader of the raw catalogue would.
MISSING_TOKENS = ["NA", "N/A", "NaN", "null"]
MIN_BUDGET = 100

# Wide descriptor text carried beside the features but not used to compute them.
_WIDE = ["actors", "avg_vote", "country", "description"]
_NARROW = ["imdb_title_id", "title", "year", "date_published", "genre", "duration", "director", "writer",
           "production_company", "budget", "worlwide_gross_income"]
# What a film needs beside its wide text; each is null in the typed rows where it is missing or can't be computed.
_NEEDED = ["title", "year", "date_published", "genre", "duration", "director", "writer", "production_company", "budget",
           LABEL, *CAST_COLUMNS]


def _missing_as_null(c: str) -> F.Column:
    if c == "avg_vote":
        return P.nan_to_null(c).alias(c)
    return F.when(~F.col(c).isin(*MISSING_TOKENS), F.col(c)).alias(c)


def _names_of_nulls(columns: list[str]) -> F.Column:
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))


def _cleaned(movies: DataFrame) -> DataFrame:
    return movies.select(*[_missing_as_null(c) for c in [*_NARROW, *_WIDE]])


def _parsed_films(films: DataFrame, currencies: DataFrame) -> DataFrame:
    """Films with what their own texts give: numbers, dates, genre flags and dollars, null where unknown."""
    typed = films.withColumns({
        "year": P.parse_int("year"), "duration": P.parse_int("duration"), "date_published": P.parse_date("date_published"),
        "gross_usd": P.parse_gross("worlwide_gross_income"),
    })
    month = F.month("date_published")
    typed = typed.withColumns({"month_sin": P.month_sin(month), "month_cos": P.month_cos(month), "genres": F.col("genre")})
    return fx_convert(MultiHotFixed(inputCol="genre").transform(typed), currencies, "budget",
                      "budget_usd").withColumnRenamed("genres", "genre")


def _typed_films(parsed: DataFrame, per_title: DataFrame, price_index: DataFrame) -> DataFrame:
    """Parsed films with all their model inputs, null where unknown; ``per_title`` are the ``title_cast_features``."""
    per_title = per_title.withColumnRenamed("prev_income_mean", "prev_income")
    typed = parsed.join(per_title, "title", "left").withColumns({c: P.nan_to_null(c) for c in ("star_power", "prev_income")})
    money = inflation_adjust(typed, price_index, {"budget_usd": "_budget_adj", "gross_usd": "_gross_adj"})
    return money.withColumns({"budget": F.when(F.col("budget_usd") > MIN_BUDGET, P.log10_positive("_budget_adj")),
                              LABEL: P.log10_positive("_gross_adj")})


def film_features(movies: DataFrame, credits: DataFrame, currencies: DataFrame,
                  price_index: DataFrame, careers: DataFrame | None = None, columns: list[str] | None = None) -> DataFrame:
    """Build the feature table (see the module docstring).

    ``columns`` names those to return, all ``TABLE_COLUMNS`` by default.  The rows are the same for any choice, but
    texts that aren't asked for needn't be shuffled and stored.

    A film with an empty cell can't be in the table, so it is left out before
    anything is shuffled or parsed.  The others are few beside the catalogue:
    they carry their descriptor text along, which costs less than reading the
    catalogue again for it.  They are kept once parsed, since a filter on a
    parsed value would otherwise parse its text again.  ``careers`` is the
    ``cast_careers`` of ``credits``, if already known.
    """
    columns = columns or TABLE_COLUMNS
    filled = distinct_films(_cleaned(movies).na.drop("any").drop(*[c for c in _WIDE if c not in columns]))
    parsed = _parsed_films(filled, currencies).persist(StorageLevel.MEMORY_AND_DISK)
    careers = careers or cast_careers(credits)
    # Two summaries per title read these credits.
    careers = careers.select("title", SEQ, "shifted", "films_so_far", "prev_income")
    credited = careers.join(parsed.select("title"), "title", "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
    typed = _typed_films(parsed, title_cast_features(credits, credited), price_index)
    # The surviving films feed both the crew timelines and the final table.
    films = (typed.na.drop("any", subset=_NEEDED).drop("genre", "date_published").persist(StorageLevel.MEMORY_AND_DISK))
    counts = crew_running_count(films.select("imdb_title_id", "year", "production_company", "director", "writer"),
                                stored=True)
    table = films.join(counts, "imdb_title_id").select(*dict.fromkeys(["budget", "imdb_title_id", *[c for c in columns if c != "pos"]]))
    indexed = global_index(table, [F.col("budget").asc(), F.col("imdb_title_id").asc()], "pos")
    for kept in (films, credited, parsed):
        kept.unpersist(blocking=False)
    return indexed.select(
        *[F.col(c).cast(_WHOLE_NUMBERS[c]).alias(c) if c in _WHOLE_NUMBERS else F.col(c) for c in columns])


def excluded_films(movies: DataFrame, credits: DataFrame, currencies: DataFrame, price_index: DataFrame) -> DataFrame:
    """Every film that the feature table leaves out: its raw columns and ``reasons``, all that it lacks in name order.

    A reason names the column of the feature table (or ``date_published``, ``genre``) that is missing or can't be
    computed; ``budget`` also stands for one of 100 dollars or less.
    """
    films = distinct_films(_cleaned(movies).select(*_NARROW, _names_of_nulls(_WIDE).alias("missing_text")))
    typed = _typed_films(_parsed_films(films, currencies), title_cast_features(credits), price_index)
    reasons = F.array_sort(F.concat("missing_text", _names_of_nulls(_NEEDED)))
    found = typed.select("imdb_title_id", reasons.alias("reasons")).where(F.size("reasons") > 0)
    return distinct_films(movies).join(found, "imdb_title_id")


def run_film_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship training table: cast history, crew timelines, genres, season and money per film."""
    t = TableSet(spark, tables_dir)
    return film_features(t.movies, t.credits, t.currencies, t.price_index)


def run_excluded_films(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the films that the feature table leaves out, with their raw values, to a quarantine table; list the reasons."""
    t = TableSet(spark, tables_dir)
    excluded = excluded_films(t.movies, t.credits, t.currencies, t.price_index)
    written = write_and_read(excluded, output or fresh_output_path(spark, "excluded_films"))
    return written.select("imdb_title_id", "title", "reasons")


def cast_features(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Credited titles with their cast features, attached to every catalogue film of that title.

    A credited title with no film keeps one row with a null film id; films whose
    title has no credits are left out.
    """
    per_title = title_cast_features(credits)
    films = distinct_films(movies.select("imdb_title_id", "title"))
    return per_title.join(films, "title", "left").select(
        "title", "imdb_title_id", "star_power", "actor1_films", "actor2_films", "actor3_films",
        "prev_income_mean")


def run_cast_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credited titles with their cast features, attached to the catalogue films of that title."""
    t = TableSet(spark, tables_dir)
    return cast_features(t.movies, t.credits)


CAST_FEATURES_SQL = """
WITH f AS (SELECT *, row_number() OVER (PARTITION BY acteur_name ORDER BY year ASC NULLS FIRST, credit_seq)
                  AS films_so_far,
                  CASE WHEN row_number() OVER (PARTITION BY acteur_name ORDER BY year ASC NULLS FIRST, credit_seq) = 1
                       THEN 0.0 ELSE lag(income) OVER (PARTITION BY acteur_name
                                                      ORDER BY year ASC NULLS FIRST, credit_seq) END AS prev_income
           FROM credits),
s AS (SELECT *, row_number() OVER (PARTITION BY title ORDER BY credit_seq DESC) AS slot FROM f),
t AS (SELECT title, max(shifted) AS star_power,
             max(CASE WHEN slot = 1 THEN films_so_far END) AS actor1_films,
             max(CASE WHEN slot = 2 THEN films_so_far END) AS actor2_films,
             max(CASE WHEN slot = 3 THEN films_so_far END) AS actor3_films,
             avg(prev_income) AS prev_income_mean FROM s GROUP BY title),
m AS (SELECT DISTINCT imdb_title_id, title FROM movies)
SELECT t.title, m.imdb_title_id, t.star_power, t.actor1_films, t.actor2_films, t.actor3_films, t.prev_income_mean
FROM t LEFT JOIN m ON m.title = t.title
"""


_TEXTS = ["title", "year", "date_published", "genre", "duration", "country", "director", "writer", "production_company",
          "actors", "description", "budget", "worlwide_gross_income"]
_TYPED_FILMS_SQL = f"""
WITH m AS (SELECT DISTINCT ON (imdb_title_id) imdb_title_id, CASE WHEN NOT isnan(avg_vote) THEN avg_vote END AS avg_vote,
                  {', '.join(f"CASE WHEN {c} NOT IN ('NA', 'N/A', 'NaN', 'null') THEN {c} END AS {c}" for c in _TEXTS)}
           FROM movies),
c AS (SELECT DISTINCT title, star_power, actor1_films, actor2_films, actor3_films, prev_income_mean AS prev_income
      FROM ({CAST_FEATURES_SQL})),
u AS (SELECT m.* EXCLUDE (year, duration, date_published, budget, worlwide_gross_income), c.* EXCLUDE (title),
             {Q.parse_int('m.year')} AS year, {Q.parse_int('m.duration')} AS duration, {Q.parse_date('m.date_published')} AS date_published,
             {Q.fx_usd('m.budget', 'x.value')} AS usd, {Q.money_amount('m.worlwide_gross_income')} AS raw_gross
      FROM m LEFT JOIN c ON c.title = m.title LEFT JOIN currencies x ON x."in" = {Q.money_currency('m.budget')}),
a AS (SELECT u.* EXCLUDE (usd, raw_gross), CASE WHEN usd > 100 THEN log10(usd * t.cpi / p.cpi) END AS budget,
             CASE WHEN raw_gross > 0 THEN log10(raw_gross * t.cpi / p.cpi) END AS gross
      FROM u LEFT JOIN price_index p ON u.year IS NOT NULL AND p.year = least(u.year, 2018)
      CROSS JOIN (SELECT cpi FROM price_index ORDER BY year DESC LIMIT 1) t)
"""
_REASONS = sorted([*_NEEDED, *_WIDE])

FILM_FEATURES_SQL = f"""{_TYPED_FILMS_SQL},
k AS (SELECT * FROM a WHERE {' AND '.join(c + ' IS NOT NULL' for c in _REASONS)}),
n AS (SELECT k.* EXCLUDE (genre, date_published), g.* EXCLUDE (imdb_title_id), sin(2 * pi() * month(date_published) / 12) AS month_sin,
             cos(2 * pi() * month(date_published) / 12) AS month_cos,
             row_number() OVER (ORDER BY budget, k.imdb_title_id) - 1 AS pos,
             row_number() OVER (PARTITION BY production_company ORDER BY year, k.imdb_title_id) AS company_films,
             row_number() OVER (PARTITION BY director ORDER BY year, k.imdb_title_id) AS director_films,
             row_number() OVER (PARTITION BY writer ORDER BY year, k.imdb_title_id) AS writer_films
      FROM k JOIN ({MULTI_HOT_FIXED_SQL}) g ON g.imdb_title_id = k.imdb_title_id)
SELECT {', '.join(TABLE_COLUMNS)} FROM n
"""

EXCLUDED_FILMS_SQL = f"""{_TYPED_FILMS_SQL},
r AS (SELECT imdb_title_id, list_filter([{', '.join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in _REASONS)}],
                                        lambda x: x IS NOT NULL) AS reasons FROM a)
SELECT r.imdb_title_id, m.title, r.reasons FROM r JOIN (SELECT DISTINCT imdb_title_id, title FROM movies) m
ON m.imdb_title_id = r.imdb_title_id WHERE len(r.reasons) > 0
"""


def select_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Ordered projection; a name the table lacks is an error rather than silently skipped."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"columns not in the table: {missing}")
    return df.select(*names)


def drop_rename_columns(df: DataFrame, drop: list[str], rename: dict[str, str]) -> DataFrame:
    """Drop and rename columns, failing on names the table lacks (Spark would ignore them)."""
    unknown = [n for n in [*drop, *rename] if n not in df.columns]
    if unknown:
        raise ValueError(f"columns not in the table: {unknown}")
    return df.drop(*drop).withColumnsRenamed(rename)


def run_select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thirteen modelling columns of the raw catalogue, in order."""
    return select_columns(TableSet(spark, tables_dir).movies, MODEL_COLUMNS)


SELECT_COLUMNS_SQL = ("SELECT imdb_title_id, title, year, date_published, genre, duration, country, director, "
                      "writer, production_company, actors, budget, worlwide_gross_income FROM movies")


def run_drop_rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model matrix of the feature table: descriptors and position dropped, the label renamed ``label``."""
    table = run_film_features(spark, tables_dir)
    return drop_rename_columns(table, [*DESCRIPTOR_COLUMNS, "pos"], {LABEL: "label"})


def run_attach_right(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title star power attached to films keeping every credited title (films without credits drop out)."""
    t = TableSet(spark, tables_dir)
    star = t.credits.groupBy("title").agg(F.max("shifted").alias("star_power"))
    films = distinct_films(t.movies.select("imdb_title_id", "title"))
    return films.join(star, "title", "right").select("title", "imdb_title_id", "star_power")


ATTACH_RIGHT_SQL = """
SELECT s.title, m.imdb_title_id, s.star_power
FROM (SELECT DISTINCT imdb_title_id, title FROM movies) m
RIGHT JOIN (SELECT title, max(shifted) AS star_power FROM credits GROUP BY title) s ON m.title = s.title
"""


def run_attach_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-title cast experience and mean previous gross attached to every film (nulls when uncredited)."""
    t = TableSet(spark, tables_dir)
    per_title = title_cast_features(t.credits).drop("star_power")
    films = distinct_films(t.movies.select("imdb_title_id", "title"))
    return films.join(per_title, "title", "left").select(
        "imdb_title_id", "title", "actor1_films", "actor2_films", "actor3_films", "prev_income_mean")


ATTACH_LEFT_SQL = """
WITH f AS (SELECT *, row_number() OVER (PARTITION BY acteur_name ORDER BY year ASC NULLS FIRST, credit_seq)
                  AS films_so_far,
                  CASE WHEN row_number() OVER (PARTITION BY acteur_name ORDER BY year ASC NULLS FIRST, credit_seq) = 1
                       THEN 0.0 ELSE lag(income) OVER (PARTITION BY acteur_name
                                                      ORDER BY year ASC NULLS FIRST, credit_seq) END AS prev_income
           FROM credits),
s AS (SELECT *, row_number() OVER (PARTITION BY title ORDER BY credit_seq DESC) AS slot FROM f),
t AS (SELECT title, max(CASE WHEN slot = 1 THEN films_so_far END) AS actor1_films,
             max(CASE WHEN slot = 2 THEN films_so_far END) AS actor2_films,
             max(CASE WHEN slot = 3 THEN films_so_far END) AS actor3_films,
             avg(prev_income) AS prev_income_mean FROM s GROUP BY title)
SELECT m.imdb_title_id, m.title, t.actor1_films, t.actor2_films, t.actor3_films, t.prev_income_mean
FROM (SELECT DISTINCT imdb_title_id, title FROM movies) m LEFT JOIN t ON m.title = t.title
"""
