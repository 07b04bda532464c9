"""Revenue-model jobs over the film feature table: training, fold errors, tuning, scoring, explanations."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.parsing import log10_positive, parse_gross
from marquee.models import revenue as R
from marquee.operators.currency import fx_convert
from marquee.operators.dedupe import distinct_films
from marquee.operators.ordering import contiguous_fold, global_index
from marquee.plans import duckdb_sql as Q
from marquee.plans.candidates import candidate_features
from marquee.plans.features import FEATURE_COLUMNS, LABEL, MODEL_TABLE_COLUMNS, film_features
from marquee.plans.output import fresh_output_path
from marquee.sources.catalog import TableSet

GRID_RATES = [0.01, 0.1]
GRID_TREES = [100, 200, 300]
GRID_DEPTH = 2


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TableSet(spark, tables_dir)
    return R.persist(film_features(t.movies, t.credits, t.currencies, t.price_index, columns=MODEL_TABLE_COLUMNS))


def train_and_save(spark: SparkSession, table: DataFrame, model_dir: str | None = None) -> tuple[PipelineModel, str]:
    """Fit the served model on the upper half and save it; returns the model and its folder."""
    model = R.fit_served(table)
    path = model_dir or fresh_output_path(spark, "revenue_model")
    model.write().save(path)
    return model, path


def run_fit_revenue_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Build the feature table, fit the served model on its upper half and save it; report
    the five-fold contiguous MAE of the same settings on that half."""
    table = _features(spark, tables_dir)
    train_and_save(spark, table, model_dir)
    errors = R.fold_errors(R.upper_half(table))
    table.unpersist()
    return spark.createDataFrame([(i, float(e)) for i, e in enumerate(errors)], "fold int, mae double")


def run_cross_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five contiguous budget-band folds over the whole feature table; MAE per fold and the mean."""
    table = _features(spark, tables_dir)
    errors = R.fold_errors(table)
    table.unpersist()
    mean = round(sum(errors) / len(errors), 2)
    return spark.createDataFrame([(i, float(e), mean) for i, e in enumerate(errors)],
                                 "fold int, mae double, mean_mae double")


def run_segment_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold MAE of the served settings on each budget half separately, to three decimals."""
    table = _features(spark, tables_dir)

    def score(segment: tuple[str, DataFrame]) -> tuple[str, int, float]:
        name, half = segment
        errors = R.fold_errors(half)
        return name, half.count(), round(sum(errors) / len(errors), 3)

    rows = R.parallel(score, [("lower", R.lower_half(table)), ("upper", R.upper_half(table))])
    table.unpersist()
    return spark.createDataFrame(rows, "segment string, rows bigint, mae double")


def run_grid_search(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Rate x trees grid at depth 2 by mean contiguous-fold MAE; the best setting is refitted on all rows."""
    table = _features(spark, tables_dir)
    rows = []
    for rate in GRID_RATES:
        by_trees = R.fold_errors_by_trees(table, rate, GRID_DEPTH, GRID_TREES)
        rows += [(rate, t, GRID_DEPTH, sum(e) / len(e)) for t, e in by_trees.items()]
    best = min(rows, key=lambda r: (r[3], r[0], r[1]))
    rows_to_fit = R.training_set(table.select(LABEL, *FEATURE_COLUMNS))
    refit = R.revenue_pipeline(R.Boosting(best[0], best[1], best[2])).fit(rows_to_fit)
    rows_to_fit.unpersist()
    refit.write().save(model_dir or fresh_output_path(spark, "grid_search_model"))
    table.unpersist()
    return spark.createDataFrame([(r[0], r[1], r[2], float(r[3]), r == best) for r in rows],
                                 "learning_rate double, trees int, depth int, mean_mae double, best boolean")


def predicted_gross(model: PipelineModel, table: DataFrame) -> DataFrame:
    return model.transform(table).select("imdb_title_id", F.pow(F.lit(10.0), F.col("prediction"))
                                         .alias("predicted_gross"))


def score_with_saved(table: DataFrame, model_dir: str) -> DataFrame:
    """Forecast gross for every row of a feature table with the model kept in ``model_dir``; trains nothing."""
    return predicted_gross(PipelineModel.load(model_dir), table)


def run_score_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast gross in dollars for every feature-table row with the served model."""
    table = _features(spark, tables_dir)
    return predicted_gross(R.fit_served(table), table)


def run_score_saved_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train and save the served model, then load it back from its folder and score the table."""
    table = _features(spark, tables_dir)
    _, path = train_and_save(spark, table, model_dir)
    return score_with_saved(table, path)


def run_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature-table film, the served model's log10 residual (predicted minus actual)."""
    table = _features(spark, tables_dir)
    scored = R.fit_served(table).transform(table)
    return scored.select("imdb_title_id", F.col(LABEL).alias("label"), "budget", "prediction",
                         (F.col("prediction") - F.col(LABEL)).alias("residual"))


def run_what_if(spark: SparkSession, tables_dir: str, value: float = 3e9) -> DataFrame:
    """Per film, predicted gross before and after forcing star power to an extreme value."""
    table = _features(spark, tables_dir)
    return R.what_if(R.fit_served(table), table.drop(LABEL), "star_power", value)


def run_tree_importance(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Per model feature, its share of split gain and its number of splitting nodes."""
    table = _features(spark, tables_dir)
    model, path = train_and_save(spark, table, model_dir)
    return R.importance_table(model, path, spark)


def run_permutation_importance(spark: SparkSession, tables_dir: str, repeats: int = 10) -> DataFrame:
    """Per model feature, the mean and deviation of the R^2 drop when it is shuffled."""
    table = _features(spark, tables_dir)
    model = R.fit_served(table)
    return R.permutation_importance(model, R.upper_half(table), repeats)


def run_candidate_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted worldwide gross of every candidate; features unknown for a candidate are scored as 0
    and counted in ``missing_features``."""
    t = TableSet(spark, tables_dir)
    table = _features(spark, tables_dir)
    model = R.fit_served(table)
    feats = candidate_features(t.candidates, table).na.fill(0.0, subset=FEATURE_COLUMNS)
    scored = model.transform(feats)
    return scored.select("candidate_id", F.pow(F.lit(10.0), F.col("prediction")).alias("predicted_gross"),
                         "missing_features")


def run_regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE and R^2 per contiguous budget fold of the stand-in prediction log10(budget) for log10(gross)."""
    t = TableSet(spark, tables_dir)
    films = distinct_films(t.movies.select("imdb_title_id", "budget", "worlwide_gross_income"))
    films = fx_convert(films, t.currencies).withColumn("gross", parse_gross("worlwide_gross_income"))
    films = films.where((F.col("gross") > 0) & (F.col("budget_usd") > 0))
    idx = global_index(films, [F.col("budget_usd").asc(), F.col("imdb_title_id").asc()], "pos", total="n")
    rows = idx.select(contiguous_fold(F.col("pos"), F.col("n")).alias("fold"),
                      log10_positive("gross").alias("label"), log10_positive("budget_usd").alias("prediction"))
    stats = rows.groupBy("fold").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("mae"),
        F.sum(F.pow(F.col("prediction") - F.col("label"), 2)).alias("sse"),
        (F.var_pop("label") * F.count(F.lit(1))).alias("sst"))
    return stats.select("fold", "rows", "mae",
                        F.when(F.col("sst") != 0, F.lit(1.0) - F.col("sse") / F.col("sst")).alias("r2"))


REGRESSION_METRICS_SQL = f"""
WITH f AS (SELECT f.imdb_title_id, {Q.fx_usd('f.budget', 'c.value')} AS budget_usd,
                  {Q.money_amount('f.worlwide_gross_income')} AS gross
           FROM (SELECT DISTINCT ON (imdb_title_id) * FROM movies) f
           LEFT JOIN currencies c ON c."in" = {Q.money_currency('f.budget')}),
i AS (SELECT row_number() OVER (ORDER BY budget_usd, imdb_title_id) - 1 AS pos, count(*) OVER () AS n,
             log10(gross) AS label, log10(budget_usd) AS prediction FROM f WHERE gross > 0 AND budget_usd > 0),
k AS (SELECT CAST(CASE WHEN pos < (n % 5) * (n // 5 + 1) THEN pos // (n // 5 + 1)
                  ELSE (n % 5) + (pos - (n % 5) * (n // 5 + 1)) // greatest(n // 5, 1) END AS INTEGER) AS fold,
             label, prediction FROM i)
SELECT fold, count(*) AS rows, avg(abs(prediction - label)) AS mae,
       CASE WHEN var_pop(label) * count(*) <> 0
            THEN 1 - sum(pow(prediction - label, 2)) / (var_pop(label) * count(*)) END AS r2
FROM k GROUP BY fold
"""
