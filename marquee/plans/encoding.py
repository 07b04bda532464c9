"""Encoding jobs: genre flags, learned vocabularies, whole-cell indices, robust scaling, tiers."""

from __future__ import annotations

from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.genres import GENRE_COLUMNS, GENRES
from marquee.functions.parsing import nan_to_null, parse_int
from marquee.operators.dedupe import distinct_films
from marquee.operators.encoders import (FrequencyTier, FrequencyTierModel, MultiHotFixed, MultiHotLearned,
                                        MultiHotLearnedModel, RobustScaler, quantile_table)
from marquee.plans import duckdb_sql as Q
from marquee.plans.output import fresh_output_path
from marquee.sources.catalog import TableSet

_FILMS = "(SELECT DISTINCT ON (imdb_title_id) * FROM movies)"


def _films(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return distinct_films(TableSet(spark, tables_dir).movies.select("imdb_title_id", *cols))


def run_multi_hot_fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film, 22 zero-one genre columns over the fixed genre vocabulary."""
    films = _films(spark, tables_dir, "genre")
    return MultiHotFixed(inputCol="genre").transform(films).select("imdb_title_id", *GENRE_COLUMNS)


_GENRE_LIST = f"list_transform(string_split(genre, ','), lambda x: {Q.strip('x')})"
MULTI_HOT_FIXED_SQL = "SELECT imdb_title_id, " + ", ".join(
    f"CASE WHEN genre IS NOT NULL AND list_contains({_GENRE_LIST}, '{g}') THEN 1 ELSE 0 END AS {c}"
    for g, c in zip(GENRES, GENRE_COLUMNS)) + f" FROM {_FILMS}"


def run_multi_hot_learned(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the vocabulary, save the fitted stage, reload it and encode every film."""
    films = _films(spark, tables_dir, "genre")
    path = model_dir or fresh_output_path(spark, "multi_hot_learned_model")
    MultiHotLearned(inputCol="genre", outputCol="flags").fit(films).write().overwrite().save(path)
    model = MultiHotLearnedModel.load(path)
    return model.transform(films).select("imdb_title_id", "flags")


def run_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index whole genre cells in code-point order; the indicator vector keeps every category."""
    films = _films(spark, tables_dir, "genre")
    indexer = StringIndexer(inputCol="genre", outputCol="_idx", stringOrderType="alphabetAsc",
                            handleInvalid="keep").fit(films.where(F.col("genre").isNotNull()))
    indexed = indexer.transform(films)
    encoded = OneHotEncoder(inputCol="_idx", outputCol="genre_vector", dropLast=False,
                            handleInvalid="keep").fit(indexed).transform(indexed)
    return encoded.select("imdb_title_id", F.col("genre").alias("category"),
                          F.when(F.col("genre").isNotNull(), F.col("_idx").cast("int")).alias("category_index"))


ONE_HOT_SQL = f"""
SELECT imdb_title_id, genre AS category,
  CASE WHEN genre IS NOT NULL THEN CAST(dense_rank() OVER (ORDER BY genre) - 1 AS INTEGER) END AS category_index
FROM (SELECT imdb_title_id, genre FROM {_FILMS})
"""


def _numeric_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    films = _films(spark, tables_dir, "year", "duration", "avg_vote")
    return films.select("imdb_title_id", parse_int("year").alias("year"), parse_int("duration").alias("duration"),
                        nan_to_null("avg_vote").alias("avg_vote"))


def run_robust_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year, duration and rating centred on medians and divided by interquartile ranges."""
    films = _numeric_films(spark, tables_dir)
    model = RobustScaler(inputCols=["year", "duration", "avg_vote"]).fit(films)
    return model.transform(films).select("imdb_title_id", "year_scaled", "duration_scaled", "avg_vote_scaled")


def _scaled_sql(col: str) -> str:
    return (f"({col} - q.{col}_m) / CASE WHEN q.{col}_hi - q.{col}_lo = 0 THEN 1 "
            f"ELSE q.{col}_hi - q.{col}_lo END AS {col}_scaled")


_NUMERIC = f"""SELECT imdb_title_id, {Q.parse_int('year')} AS year, {Q.parse_int('duration')} AS duration,
  CASE WHEN isnan(avg_vote) THEN NULL ELSE avg_vote END AS avg_vote FROM {_FILMS}"""
ROBUST_SCALE_SQL = f"""
WITH f AS ({_NUMERIC}),
q AS (SELECT {', '.join(f"quantile_cont({c}, 0.25) AS {c}_lo, quantile_cont({c}, 0.5) AS {c}_m, "
                        f"quantile_cont({c}, 0.75) AS {c}_hi" for c in ['year', 'duration', 'avg_vote'])} FROM f)
SELECT f.imdb_title_id, {', '.join(_scaled_sql(c) for c in ['year', 'duration', 'avg_vote'])}
FROM f, q
"""


def run_robust_scale_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (rank error about 1/accuracy of the values) per numeric column."""
    films = _numeric_films(spark, tables_dir)
    cols = ["year", "duration", "avg_vote"]
    stats = quantile_table(films, cols, exact=False, accuracy=accuracy)
    rows = stats.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__q").alias("q")) for c in cols])).alias("r"))
    return rows.select("r.column_name", F.col("r.q")[0].alias("q25"), F.col("r.q")[1].alias("median"),
                       F.col("r.q")[2].alias("q75"))


def run_frequency_tier_fitted(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                              train_before_year: int = 2018) -> DataFrame:
    """Fit company tiers on films released before ``train_before_year``, save the stage, apply to all."""
    films = _films(spark, tables_dir, "year", "production_company").withColumn("year", parse_int("year"))
    train = films.where(F.col("year") < train_before_year)
    path = model_dir or fresh_output_path(spark, "frequency_tier_model")
    FrequencyTier(inputCol="production_company").fit(train).write().save(path)
    model = FrequencyTierModel.load(path)
    return model.transform(films).select("imdb_title_id", "company_train_count", "company_tier")


FREQUENCY_TIER_FITTED_SQL = f"""
WITH f AS (SELECT imdb_title_id, production_company, {Q.parse_int('year')} AS year FROM {_FILMS}),
c AS (SELECT production_company, count(*) AS n FROM f WHERE year < 2018 AND production_company IS NOT NULL
      GROUP BY production_company)
SELECT f.imdb_title_id, c.n AS company_train_count, {Q.tier('c.n', [0, 1, 5, 20, 50, 500])} AS company_tier
FROM f LEFT JOIN c USING (production_company)
"""

_TOKENS = f"list_distinct(list_filter({_GENRE_LIST}, lambda x: x <> '' AND x <> 'NA'))"
MULTI_HOT_LEARNED_SQL = f"""
WITH f AS (SELECT imdb_title_id, CASE WHEN genre IS NULL THEN [] ELSE {_TOKENS} END AS tokens FROM {_FILMS}),
v AS (SELECT list(t ORDER BY t) AS vocab FROM (SELECT DISTINCT unnest(tokens) AS t FROM f))
SELECT f.imdb_title_id, list_transform(v.vocab, lambda t: CASE WHEN list_contains(f.tokens, t) THEN 1 ELSE 0 END)
       AS flags FROM f, v
"""
