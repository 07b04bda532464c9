"""Forecasts of released films as the service would have made them before their release.

A film's people are looked up only in films of earlier years.  What a name has done is first summed up per year, so
a film meets one row per earlier year of each of its names, however many films the busiest of them made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.models import revenue as R
from marquee.operators.ordering import global_index
from marquee.plans.candidates import CREW, SEP
from marquee.plans.features import FEATURE_COLUMNS, LABEL, film_features
from marquee.plans.timeline import time_folds
from marquee.sources.catalog import TableSet

RECENT = 5
HISTORY_COLUMNS = ["star_power", "actor1_films", "actor2_films", "actor3_films", "prev_income", "company_films", "director_films",
                   "writer_films"]


def _latest(rows: DataFrame, per: list[str]) -> DataFrame:
    order = Window.partitionBy(*per).orderBy(F.desc("year"), F.desc("pos"))
    return rows.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= RECENT).drop("_r")


def _cast_history(asked: DataFrame, features: DataFrame) -> DataFrame:
    """Per ``name`` and ``asked`` year: peak star power, recent lead experience and latest previous income before it."""
    items = features.select(F.explode(F.array_distinct(F.split("actors", SEP))).alias("name"), "year", "pos", "star_power",
                            "actor1_films", "prev_income")
    yearly = items.groupBy("name", "year").agg(F.max("star_power").alias("star"), F.max_by("prev_income", "pos").alias("income"))
    earlier = F.col("year") < F.col("asked")
    summary = asked.join(yearly, "name").where(earlier).groupBy("name", "asked").agg(
        F.max("star").alias("star"), F.max_by("income", "year").alias("income"))
    recent = _latest(asked.join(_latest(items, ["name", "year"]), "name").where(earlier), ["name", "asked"])
    return summary.join(recent.groupBy("name", "asked").agg(F.avg("actor1_films").cast("bigint").alias("lead")), ["name", "asked"])


def _crew_history(asked: DataFrame, features: DataFrame) -> DataFrame:
    """Per ``role``, ``name`` and ``asked`` year: the highest running film count before it."""
    people = F.array(*[F.struct(F.lit(role).alias("role"), (F.array(column) if role == "company" else F.split(column, SEP)).alias("names"),
                                F.col(count).cast("bigint").alias("films")) for role, (column, count) in CREW.items()])
    yearly = (features.select("year", F.inline(people)).select("year", "role", "films", F.explode("names").alias("name"))
              .groupBy("role", "name", "year").agg(F.max("films").alias("films")))
    return (asked.join(yearly, ["role", "name"]).where(F.col("year") < F.col("asked"))
            .groupBy("role", "name", "asked").agg(F.max("films").alias("films")))


def history_before_release(films: DataFrame, features: DataFrame) -> DataFrame:
    """The eight features that depend on people's history, for each of ``films``, from ``features`` of earlier years only.

    The first three actors lead a film, and its first director and writer count.  Star power and previous income are
    null unless all three leads have a history, other features where their own name has none.
    """
    first = lambda column, i=0: F.get(F.split(column, SEP), i)
    leads = films.select("imdb_title_id", F.col("year").alias("asked"), F.posexplode(F.array(*[first("actors", i) for i in range(3)])).alias("slot", "name"))
    known = leads.join(_cast_history(leads.select("name", "asked").distinct(), features), ["name", "asked"], "left")
    all_three = lambda column, value: F.when(F.count(column) == 3, value(column))
    cast = known.groupBy("imdb_title_id").agg(
        all_three("star", F.sum).cast("double").alias("star_power"),
        *[F.max(F.when(F.col("slot") == i, F.col("lead"))).alias(f"actor{i + 1}_films") for i in range(3)],
        all_three("income", F.avg).alias("prev_income"))
    people = F.array(*[F.struct(F.lit(role).alias("role"), (F.col(column) if role == "company" else first(column)).alias("name"))
                       for role, (column, _) in CREW.items()])
    crew = films.select("imdb_title_id", F.col("year").alias("asked"), F.inline(people))
    counted = crew.join(_crew_history(crew.select("role", "name", "asked").distinct(), features), ["role", "name", "asked"], "left")
    return cast.join(counted.groupBy("imdb_title_id").agg(*[
        F.max(F.when(F.col("role") == role, F.col("films"))).alias(count) for role, (_, count) in CREW.items()]), "imdb_title_id")


def replay_forecasts(features: DataFrame) -> DataFrame:
    """Per film of five time folds: its history before release, its forecast by a model of earlier films, and its gross.

    Unknown features count as 0 for the model, as in the served forecast.
    """
    table = R.persist(global_index(features, [F.col("year").asc(), F.col("imdb_title_id").asc()], "place"))
    folds = time_folds(table.count())
    fold = F.coalesce(*[F.when((F.col("place") >= start) & (F.col("place") < end), i) for i, start, end in folds])
    tested = table.withColumn("fold", fold.cast("int")).where("fold is not null")
    history = history_before_release(tested, table)
    planned = R.persist(tested.drop(*HISTORY_COLUMNS).join(history, "imdb_title_id"))
    known = planned.select("imdb_title_id", "fold", F.struct(*HISTORY_COLUMNS).alias("history"), LABEL, *FEATURE_COLUMNS).na.fill(
        0, subset=FEATURE_COLUMNS)

    def forecast(job: tuple[int, int, int]) -> DataFrame:
        i, start, _ = job
        return R.revenue_pipeline().fit(table.where(F.col("place") < start)).transform(known.where(F.col("fold") == i))

    scored, *more = R.parallel(forecast, folds)
    for part in more:
        scored = scored.unionByName(part)
    return scored.select("imdb_title_id", "fold", "history.*", F.pow(F.lit(10.0), F.col("prediction")).alias("forecast"),
                         F.pow(F.lit(10.0), F.col(LABEL)).alias("actual"))


def run_forecast_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Released films forecast as the service would have done before their release."""
    t = TableSet(spark, tables_dir)
    return replay_forecasts(film_features(t.movies, t.credits, t.currencies, t.price_index))
