"""The gradient-boosted revenue model over the film feature table, and its evaluation.

All fitting is distributed ``pyspark.ml``; the driver only loops over folds and
settings.  Independent fits run from a small thread pool so the cluster sees
several training jobs at once, and training sets are persisted before fitting.

Learning rates are given as the additive shrinkage of each tree on the
residual.  Spark's squared-loss trees are fitted to the negative gradient,
twice the residual, so the ``stepSize`` passed to Spark is half that rate.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.ordering import contiguous_fold, global_index, permuted_position
from marquee.plans.features import FEATURE_COLUMNS, LABEL

SEED = 20220101
PARALLEL_FITS = 8
# Rows of a training set that one task takes: at least, and at most once every core has a task.
ROWS_PER_TASK, MOST_ROWS_PER_TASK = 20_000, 500_000


@dataclass(frozen=True)
class Boosting:
    learning_rate: float = 0.1
    trees: int = 100
    depth: int = 2


SERVED = Boosting(0.1, 100, 2)


def gbt(setting: Boosting, features: str = "features", label: str = LABEL) -> GBTRegressor:
    return GBTRegressor(featuresCol=features, labelCol=label, maxIter=setting.trees, maxDepth=setting.depth,
                        stepSize=setting.learning_rate / 2.0, lossType="squared", seed=SEED,
                        subsamplingRate=1.0, featureSubsetStrategy="all", cacheNodeIds=setting.depth >= 5,
                        checkpointInterval=25)


def assembler(cols: list[str] | None = None, out: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=cols or FEATURE_COLUMNS, outputCol=out, handleInvalid="error")


def revenue_pipeline(setting: Boosting = SERVED, cols: list[str] | None = None) -> Pipeline:
    return Pipeline(stages=[assembler(cols), gbt(setting)])


def parallel(fn, items, workers: int = PARALLEL_FITS):
    """Run independent Spark fits from a thread pool, keeping the input order."""
    items = list(items)
    if len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(workers, len(items))) as pool:
        return list(pool.map(fn, items))


def mae(pred: DataFrame, label: str = LABEL, prediction: str = "prediction") -> float:
    return pred.agg(F.avg(F.abs(F.col(prediction) - F.col(label)))).first()[0]


def mae_r2(pred: DataFrame, label: str = LABEL, prediction: str = "prediction") -> tuple[float, float | None]:
    row = pred.agg(F.avg(F.abs(F.col(prediction) - F.col(label))).alias("mae"),
                   F.sum(F.pow(F.col(prediction) - F.col(label), 2)).alias("sse"),
                   F.var_pop(label).alias("v"), F.count(F.lit(1)).alias("n")).first()
    sst = (row["v"] or 0.0) * row["n"]
    return row["mae"], (1.0 - row["sse"] / sst) if sst else None


def with_fold_column(table: DataFrame, k: int = 5, pos: str = "pos", fold: str = "fold") -> DataFrame:
    """Contiguous folds over a table that already carries 0-based positions ``pos``."""
    n = table.agg(F.count(F.lit(1))).first()[0]
    if n < k:
        raise ValueError(f"{n} rows cannot be cut into {k} folds")
    return table.withColumn(fold, contiguous_fold(F.col(pos), F.lit(n), k))


def upper_half(table: DataFrame, pos: str = "pos") -> DataFrame:
    """Rows at or above floor(n/2) in ``pos`` order, renumbered from 0 (an odd row goes up)."""
    n = table.agg(F.count(F.lit(1))).first()[0]
    half = n // 2
    return table.where(F.col(pos) >= half).withColumn(pos, F.col(pos) - half)


def lower_half(table: DataFrame, pos: str = "pos") -> DataFrame:
    n = table.agg(F.count(F.lit(1))).first()[0]
    return table.where(F.col(pos) < n // 2)


def persist(df: DataFrame) -> DataFrame:
    """Keep a training set in memory (spilling to disk) across the many jobs of iterative fits."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def training_set(df: DataFrame) -> DataFrame:
    """Keep a training set in memory, in as few even parts as its rows and the cluster's cores need.

    A boosted fit runs several short jobs per tree level, and each starts two tasks per part and shuffles the split
    statistics of every node from each part.  More parts than cores would only add to both, so they come
    only when parts would grow too large for a task's memory.
    """
    return persist(df.repartition(training_parts(df.count(), df.sparkSession.sparkContext.defaultParallelism)))


def training_parts(rows: int, cores: int) -> int:
    return max(min(rows // ROWS_PER_TASK + 1, cores), rows // MOST_ROWS_PER_TASK + 1)


def fold_errors(table: DataFrame, setting: Boosting = SERVED, k: int = 5) -> list[float]:
    """MAE of each contiguous fold when the model is fitted on the other folds."""
    data = training_set(with_fold_column(table, k).select("fold", LABEL, *FEATURE_COLUMNS))

    def one(i: int) -> float:
        model = revenue_pipeline(setting).fit(data.where(F.col("fold") != i))
        return mae(model.transform(data.where(F.col("fold") == i)))

    try:
        return parallel(one, range(k))
    finally:
        data.unpersist()


def fold_errors_by_trees(table: DataFrame, learning_rate: float, depth: int, tree_counts: list[int],
                         k: int = 5) -> dict[int, list[float]]:
    """Fold MAEs for several ensemble sizes from one fit of the largest ensemble per fold.

    Boosting is sequential, so the first t trees of a longer ensemble are the
    t-tree model; ``evaluateEachIteration`` scores every prefix in one pass.
    """
    data = training_set(assembler().transform(with_fold_column(table, k)).select("fold", LABEL, "features"))
    longest = max(tree_counts)

    def one(i: int) -> list[float]:
        model = gbt(Boosting(learning_rate, longest, depth)).fit(data.where(F.col("fold") != i))
        errors = model.evaluateEachIteration(data.where(F.col("fold") == i), "absolute")
        return [errors[t - 1] for t in tree_counts]

    try:
        per_fold = parallel(one, range(k))
    finally:
        data.unpersist()
    return {t: [f[j] for f in per_fold] for j, t in enumerate(tree_counts)}


def fit_served(table: DataFrame, setting: Boosting = SERVED) -> PipelineModel:
    """The served model: fitted on the upper (high-budget) half of the feature table."""
    train = training_set(upper_half(table).select(LABEL, *FEATURE_COLUMNS))
    try:
        return revenue_pipeline(setting).fit(train)
    finally:
        train.unpersist()


def tree_split_counts(model_dir: str, spark) -> DataFrame:
    """``(feature_index, splits)`` from a saved pipeline's boosted-tree data (internal nodes only)."""
    trees = spark.read.parquet(f"{model_dir}/stages/1_*/data")
    internal = trees.where(F.col("nodeData.leftChild") >= 0)
    return internal.groupBy(F.col("nodeData.split.featureIndex").alias("feature_index")).agg(
        F.count(F.lit(1)).alias("splits"))


def importance_table(model: PipelineModel, model_dir: str, spark) -> DataFrame:
    """Per model feature: share of split gain and number of splitting nodes."""
    gains = model.stages[-1].featureImportances.toArray().tolist()
    names = spark.createDataFrame([(i, n, float(g)) for i, (n, g) in enumerate(zip(FEATURE_COLUMNS, gains))],
                                  "feature_index int, feature string, importance double")
    splits = tree_split_counts(model_dir, spark)
    return (names.join(splits, "feature_index", "left")
            .select("feature", "importance", F.coalesce(F.col("splits"), F.lit(0)).cast("bigint").alias("splits")))


def permutation_importance(model: PipelineModel, rows: DataFrame, repeats: int = 10,
                           seed: int = SEED) -> DataFrame:
    """Mean and population deviation over ``repeats`` of the drop in R^2 when one feature is shuffled.

    The rows are numbered once.  Each repeat permutes the numbers with its own key, and a row takes the
    shuffled feature's value from the row whose number its own turns into.  Features that no tree splits on
    can't change a prediction: they score 0 without being tried.
    """
    gains = model.stages[-1].featureImportances.toArray()
    used = [i for i, gain in enumerate(gains) if gain > 0]
    base = model.transform(global_index(rows, [F.col("imdb_title_id").asc()], "_p", total="_n"))
    base = persist(base.select("_p", "_n", LABEL, *FEATURE_COLUMNS, F.col("prediction").alias("_base")))
    donors = base.select(F.col("_p").alias("_donor"), *[F.col(FEATURE_COLUMNS[i]).alias(f"_d_{i}") for i in used])
    drawn = base.withColumn("_rep", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    drawn = drawn.withColumn("_donor", permuted_position(F.col("_p"), F.col("_n"), F.xxhash64(F.lit(seed), F.col("_rep"))))
    tried = drawn.join(donors, "_donor").withColumn("_j", F.explode(F.lit(used).cast("array<int>")))
    swapped = tried.select("_rep", "_j", LABEL, "_base", *[
        F.when(F.col("_j") == i, F.col(f"_d_{i}")).otherwise(F.col(c)).alias(c) if i in used else F.col(c)
        for i, c in enumerate(FEATURE_COLUMNS)])
    # Each row keeps its own baseline prediction, so a permutation that leaves the
    # predictions unchanged gives a drop of exactly zero.
    delta = F.pow(F.col("prediction") - F.col(LABEL), 2) - F.pow(F.col("_base") - F.col(LABEL), 2)
    per = model.transform(swapped).groupBy("_rep", "_j").agg(F.sum(delta).alias("dsse"))
    total = base.agg(F.var_pop(LABEL) * F.count(F.lit(1))).first()[0]
    drop = F.col("dsse") / F.lit(total) if total else F.lit(0.0)
    stats = per.groupBy("_j").agg(F.avg(drop).alias("mean"), F.stddev_pop(drop).alias("std"))
    names = rows.sparkSession.createDataFrame(list(enumerate(FEATURE_COLUMNS)), "_j int, feature string")
    return names.join(stats, "_j", "left").select(
        "feature", F.coalesce("mean", F.lit(0.0)).alias("importance_mean"), F.coalesce("std", F.lit(0.0)).alias("importance_std"))


def what_if(model: PipelineModel, table: DataFrame, column: str = "star_power", value: float = 3e9) -> DataFrame:
    """Predicted gross before and after forcing ``column`` to ``value``, from one transform."""
    scen = table.select("imdb_title_id", *FEATURE_COLUMNS).withColumn("_s", F.explode(F.array(F.lit(0), F.lit(1))))
    scen = scen.withColumn(column, F.when(F.col("_s") == 1, F.lit(float(value))).otherwise(F.col(column)))
    scored = model.transform(scen).withColumn("g", F.pow(F.lit(10.0), F.col("prediction")))
    return scored.groupBy("imdb_title_id").agg(
        F.max(F.when(F.col("_s") == 0, F.col("g"))).alias("predicted_before"),
        F.max(F.when(F.col("_s") == 1, F.col("g"))).alias("predicted_after"))
