"""What every feature adds to a forecast of the boosted revenue model: exact Shapley values.

A tree's output is a sum over its leaves, and a leaf asks for few features.  The worth of a set of features is
the mean output over the training films once these features are replaced, so per leaf it needs only the share of
training films that meet the leaf's other conditions.  One pass over the training films counts those shares for
all leaves; explaining a film then takes no other film and no sampling of feature orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb, inf

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Leaf:
    """A leaf's weighted output, and the range (above, at most) that it asks of each feature."""

    output: float
    ranges: dict[int, tuple[float, float]]

    def subsets(self) -> Iterator[tuple[int, ...]]:
        """All sets of the features it asks for."""
        for size in range(len(self.ranges) + 1):
            yield from combinations(sorted(self.ranges), size)

    def met(self, rows: np.ndarray) -> dict[int, np.ndarray]:
        """By feature, which rows of a feature matrix are in its range."""
        return {f: (rows[:, f] > low) & (rows[:, f] <= high) for f, (low, high) in self.ranges.items()}


def read_leaves(model: PipelineModel, model_dir: str, spark) -> list[Leaf]:
    """Leaves of all trees of a saved model; their number depends on the model's settings, not on the data."""
    nodes = {(r["treeID"], r["id"]): r for r in spark.read.parquet(f"{model_dir}/stages/1_*/data").select("treeID", "nodeData.*").collect()}
    leaves = []
    for tree, weight in enumerate(model.stages[-1].treeWeights):
        open_nodes = [(0, {})]
        while open_nodes:
            at, ranges = open_nodes.pop()
            node = nodes[tree, at]
            if node["leftChild"] < 0:
                leaves.append(Leaf(weight * node["prediction"], ranges))
                continue
            feature, cut = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"][0]
            low, high = ranges.get(feature, (-inf, inf))
            open_nodes += [(node["leftChild"], ranges | {feature: (low, min(high, cut))}),
                           (node["rightChild"], ranges | {feature: (max(low, cut), high)})]
    return leaves


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def condition_shares(leaves: list[Leaf], training: DataFrame, columns: list[str]) -> list[dict[tuple[int, ...], float]]:
    """Per leaf and set of its features, the share of training films that meet its conditions on them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            rows = _matrix(batch.column("x"), len(columns))
            found = []
            for leaf in leaves:
                met = leaf.met(rows)
                found += [np.logical_and.reduce([met[f] for f in s]).sum() if s else len(rows) for s in leaf.subsets()]
            total = np.array(found, dtype=np.int64) + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "films"])

    rows = training.select(F.array(*[F.col(c).cast("double") for c in columns]).alias("x"))
    counts = dict(rows.mapInArrow(count, "place bigint, films bigint").groupBy("place").agg(F.sum("films")).collect())
    if not counts.get(0):
        raise ValueError("forecasts can't be explained without training films")
    places = iter(range(len(counts)))
    return [{s: counts[next(places)] / counts[0] for s in leaf.subsets()} for leaf in leaves]


def feature_effects(leaves: list[Leaf], shares: list[dict[tuple[int, ...], float]], rows: np.ndarray) -> np.ndarray:
    """Shapley value of each feature (column) for each row of a feature matrix."""
    effects = np.zeros(rows.shape)
    for leaf, share in zip(leaves, shares):
        met, asked = leaf.met(rows), set(leaf.ranges)
        # Worth of each set of replaced features: all of them must be in range, and the other conditions hold by chance.
        worth = {s: leaf.output * share[tuple(sorted(asked - set(s)))] * np.logical_and.reduce([met[f] for f in s] or [np.ones(len(rows), bool)])
                 for s in leaf.subsets()}
        for s in worth:
            for f in asked - set(s):
                gain = worth[tuple(sorted({*s, f}))] - worth[s]
                effects[:, f] += gain / (len(asked) * comb(len(asked) - 1, len(s)))
    return effects


def explain_forecasts(model: PipelineModel, model_dir: str, training: DataFrame, films: DataFrame, id_column: str,
                      columns: list[str]) -> DataFrame:
    """Per film and feature: ``value``, ``effect`` on the model's output, ``baseline`` (the mean output over the
    training films) and ``forecast`` in dollars.  Unknown features count as 0 for the model and stay null in ``value``.

    The effects of a film and the baseline add up to log10 of its forecast.  ``model_dir`` holds the saved ``model``.
    """
    leaves = read_leaves(model, model_dir, films.sparkSession)
    shares = condition_shares(leaves, training, columns)
    baseline = sum(leaf.output * share[tuple(sorted(leaf.ranges))] for leaf, share in zip(leaves, shares))

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            effects = feature_effects(leaves, shares, _matrix(batch.column("x"), len(columns)))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * len(columns), pa.int32()), pa.array(effects.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("value"), lists, batch.column("prediction")],
                                             names=["id", "value", "effect", "prediction"])

    values = F.array(*[F.col(c).cast("double") for c in columns])
    known = films.select(F.col(id_column).alias("id"), values.alias("value"), *columns).na.fill(0.0, subset=columns)
    scored = model.transform(known).select("id", "value", values.alias("x"), "prediction")
    kind = scored.schema["id"].dataType.simpleString()
    explained = scored.mapInArrow(explain, f"id {kind}, value array<double>, effect array<double>, prediction double")
    names = F.array(*[F.lit(c) for c in columns]).alias("feature")
    rows = explained.select("id", "prediction", F.inline(F.arrays_zip(names, "value", "effect")).alias("feature", "value", "effect"))
    return rows.select(F.col("id").alias(id_column), "feature", "value", "effect", F.lit(float(baseline)).alias("baseline"),
                       F.pow(F.lit(10.0), F.col("prediction")).alias("forecast"))
