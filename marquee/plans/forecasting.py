"""How far forecasts of unreleased films can be trusted: drift of their features, and ranges proven on released films."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.models import revenue as R
from marquee.operators.running import running_by_key
from marquee.plans.candidates import candidate_features
from marquee.plans.features import FEATURE_COLUMNS, LABEL, film_features
from marquee.sources.catalog import TableSet

COVERAGE = 0.9
PARTS = 5


def feature_drift(training: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per model feature, the greatest distance between the shares of films at or below a value in the two tables.

    ``drift`` is 0 for equal distributions and 1 for tables without overlap; nulls are left out, and it is null
    where a side has no values.  Equal values are counted first, so only distinct ones are put in order.
    """
    def values(table: DataFrame, side: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in FEATURE_COLUMNS])
        return table.select(F.explode(pairs).alias("v")).select("v.*", F.lit(side).alias("side"))

    rows = values(training, "training").unionByName(values(candidates, "candidate"))
    of = {s: F.col("side") == s for s in ("training", "candidate")}
    counts = rows.groupBy("feature", "value").agg(*[F.count(F.when(of[s], 1)).alias(s) for s in of]).persist()
    n = {s: F.sum(F.when(F.col("value").isNotNull(), F.col(s))) for s in of}
    totals = counts.groupBy("feature").agg(
        *[n[s].alias(f"{s}_n") for s in of], *[F.try_divide(F.sum(F.col("value") * F.col(s)), n[s]).alias(f"{s}_mean") for s in of],
        F.try_divide(F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("candidate"))), F.lit(0)), F.sum("candidate")).alias("missing_share"))
    below = running_by_key(counts.where("value is not null"), ["feature"], [F.col("value").asc()],
                           sums={f"{s}_below": F.col(s) for s in of})
    apart = F.abs(F.try_divide("training_below", "training_n") - F.try_divide("candidate_below", "candidate_n"))
    drift = below.join(F.broadcast(totals), "feature").groupBy("feature").agg(F.max(apart).alias("drift"))
    names = training.sparkSession.createDataFrame([(c,) for c in FEATURE_COLUMNS], "feature string")
    return names.join(totals, "feature", "left").join(drift, "feature", "left").select(
        "feature", "drift", "missing_share", "training_mean", "candidate_mean")


def run_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model feature, how far the candidate films differ from the films the served model learnt from."""
    t = TableSet(spark, tables_dir)
    table = R.persist(film_features(t.movies, t.credits, t.currencies, t.price_index))
    return feature_drift(R.upper_half(table), candidate_features(t.candidates, table))


def forecast_ranges(training: DataFrame, candidates: DataFrame, coverage: float = COVERAGE, parts: int = PARTS) -> DataFrame:
    """Forecast gross with a range that holds for ``coverage`` of films, per released film and per candidate.

    Released films are dealt into ``parts`` by their id.  The model for one part is fitted without it and without
    the next part, and the errors on that next part set the range, so neither has seen the films they judge.
    Candidates take the model of all released films and the errors of all parts.  A candidate without a budget has
    no forecast; its other unknown features count as 0, as in the served forecast.
    """
    part = F.pmod(F.xxhash64("imdb_title_id"), F.lit(parts)).cast("int")
    rows = R.training_set(training.select("imdb_title_id", LABEL, *FEATURE_COLUMNS, part.alias("part")))
    tail = (1 - coverage) / 2
    error = F.col(LABEL) - F.col("prediction")

    def held_out(i: int) -> tuple[DataFrame, DataFrame]:
        judged = (i + 1) % parts
        model = R.revenue_pipeline().fit(rows.where(~F.col("part").isin(i, judged)))
        errors = model.transform(rows.where(F.col("part") == judged)).select(error.alias("error"))
        scored = model.transform(rows.where(F.col("part") == i))
        return scored.select("imdb_title_id", LABEL, "prediction", F.lit(judged).alias("judge")), errors.withColumn("judge", F.lit(judged))

    found = R.parallel(held_out, range(parts))
    films, errors = found[0]
    for more_films, more_errors in found[1:]:
        films, errors = films.unionByName(more_films), errors.unionByName(more_errors)

    errors = errors.persist()
    bounds = [F.percentile_approx("error", share, 100_000).alias(name) for name, share in (("under", tail), ("over", 1 - tail))]
    per_part = errors.groupBy("judge").agg(*bounds)
    released = films.join(F.broadcast(per_part), "judge").select(
        F.lit("film").alias("kind"), F.col("imdb_title_id").alias("id"), "prediction", "under", "over",
        F.pow(F.lit(10.0), F.col(LABEL)).alias("actual"))
    served = R.revenue_pipeline().fit(rows)
    known = candidates.withColumn("no_budget", F.isnull("budget")).na.fill(0.0, subset=FEATURE_COLUMNS)
    planned = served.transform(known).crossJoin(F.broadcast(errors.agg(*bounds))).select(
        F.lit("candidate").alias("kind"), F.col("candidate_id").cast("string").alias("id"),
        *[F.when(~F.col("no_budget"), F.col(c)).alias(c) for c in ("prediction", "under", "over")], F.lit(None).cast("double").alias("actual"))

    def dollars(log: Column) -> Column:
        return F.pow(F.lit(10.0), log)

    # A hair of width keeps the ends apart where all errors are equal.
    return released.unionByName(planned).select(
        "kind", "id", dollars(F.col("prediction")).alias("forecast"), dollars(F.col("prediction") + F.col("under") - 1e-6).alias("low"),
        dollars(F.col("prediction") + F.col("over") + 1e-6).alias("high"), "actual")


def run_forecast_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A range for the gross of every candidate film that holds nine times in ten, and the same for released films."""
    t = TableSet(spark, tables_dir)
    table = R.persist(film_features(t.movies, t.credits, t.currencies, t.price_index))
    return forecast_ranges(R.upper_half(table), candidate_features(t.candidates, table))
