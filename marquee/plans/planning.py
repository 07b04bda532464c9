"""Help with planning unreleased films: what drives a forecast, and which month to release in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import parsing as P
from marquee.functions.genres import GENRES
from marquee.models import revenue as R
from marquee.models.explanations import explain_forecasts
from marquee.operators.encoders import token_array
from marquee.plans.candidates import candidate_features
from marquee.plans.features import FEATURE_COLUMNS, MODEL_TABLE_COLUMNS, film_features
from marquee.plans.modeling import train_and_save
from marquee.sources.catalog import TableSet


def run_forecast_explanations(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """What each of the 35 model features adds to or takes from every candidate film's forecast."""
    t = TableSet(spark, tables_dir)
    table = R.persist(film_features(t.movies, t.credits, t.currencies, t.price_index, columns=MODEL_TABLE_COLUMNS))
    model, path = train_and_save(spark, table, model_dir)
    return explain_forecasts(model, path, R.upper_half(table), candidate_features(t.candidates, table), "candidate_id", FEATURE_COLUMNS)


def release_rivals(candidates: DataFrame) -> DataFrame:
    """For each candidate and month of its planned year, the other candidates that open then and share a genre with it.

    Columns: ``candidate_id``, ``month``, ``planned`` (its own month), ``rivals`` and ``rival_budget`` in dollars.
    Candidates without a valid date have no rows and are nobody's rivals.  Films are first counted per month and set
    of genres, so sets meet instead of films, and their number does not grow with the films.
    """
    genres = F.array_sort(F.array_intersect(token_array("genre"), F.array(*[F.lit(g) for g in GENRES])))
    date = P.parse_date("date_published")
    # Decimals keep the sums exact, so a film's own budget can be taken out again.
    dollars = F.coalesce((F.col("budget") * 1_000_000).cast("decimal(28,4)"), F.lit(0))
    films = candidates.select("candidate_id", F.coalesce(genres, F.array().cast("array<string>")).alias("genres"), F.year(date).alias("year"),
                              F.month(date).alias("own_month"), dollars.alias("dollars")).where("year is not null")
    openings = films.groupBy("year", F.col("own_month").alias("month"), F.col("genres").alias("theirs")).agg(
        F.count(F.lit(1)).alias("films"), F.sum("dollars").alias("dollars"))
    sets = films.select("year", "genres").distinct()
    shared = (sets.withColumn("genre", F.explode("genres"))
              .join(openings.select("year", "month", "theirs", F.explode("theirs").alias("genre")), ["year", "genre"])
              .select("year", "genres", "month", "theirs").distinct())
    met = (shared.join(openings, ["year", "month", "theirs"]).groupBy("year", "genres", "month")
           .agg(F.sum("films").alias("films"), F.sum("dollars").alias("met_dollars")))
    months = films.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12)))).join(met, ["year", "genres", "month"], "left")
    planned = F.col("month") == F.col("own_month")
    itself = planned & (F.size("genres") > 0)
    return months.select(
        "candidate_id", "month", planned.alias("planned"),
        (F.coalesce("films", F.lit(0)) - itself.cast("int")).cast("bigint").alias("rivals"),
        (F.coalesce("met_dollars", F.lit(0)) - F.when(itself, F.col("dollars")).otherwise(0)).cast("double").alias("rival_budget"))


def run_release_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every candidate's forecast for each release month of its planned year, with the rivals it would meet.

    ``best`` marks the month of the highest forecast; ties go to fewer rivals, then to the earlier month.
    """
    t = TableSet(spark, tables_dir)
    table = R.persist(film_features(t.movies, t.credits, t.currencies, t.price_index, columns=MODEL_TABLE_COLUMNS))
    model = R.fit_served(table)
    known = candidate_features(t.candidates, table).na.fill(0.0, subset=FEATURE_COLUMNS)
    months = release_rivals(t.candidates).join(known, "candidate_id")
    scored = model.transform(months.withColumns({"month_sin": P.month_sin("month"), "month_cos": P.month_cos("month")}))
    forecasts = scored.withColumn("forecast", F.pow(F.lit(10.0), F.col("prediction")))
    first = Window.partitionBy("candidate_id").orderBy(F.desc("forecast"), "rivals", "month")
    return forecasts.select("candidate_id", "month", "planned", "forecast", "rivals", "rival_budget",
                            (F.row_number().over(first) == 1).alias("best"))
