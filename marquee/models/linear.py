"""Linear revenue baselines: ordinary least squares and penalised fits with stated objectives.

Spark's ``LinearRegression`` minimises
``RSS / (2n) + regParam * (alpha * |w|_1 + (1 - alpha) / 2 * |w|^2)`` after scaling
the label by its population deviation ``sigma``; written in the original label
units, the L1 weight is ``regParam * alpha`` and the L2 weight is
``regParam * (1 - alpha) / sigma``.  ``penalty_params`` solves for the Spark
parameters that give the requested objective exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Features whose correlation matrix has a smaller eigenvalue count as collinear.
COLLINEAR = 1e-9


def penalty_params(kind: str, n: int, sigma: float, alpha: float = 1.0, l1_ratio: float = 0.5) -> tuple[float, float]:
    """``(regParam, elasticNetParam)`` for

    * ridge: RSS + alpha |w|^2
    * lasso: RSS / (2n) + alpha |w|_1
    * elastic_net: RSS / (2n) + alpha l1_ratio |w|_1 + 0.5 alpha (1 - l1_ratio) |w|^2
    """
    if kind == "ridge":
        return alpha * sigma / n, 0.0
    if kind == "lasso":
        return alpha, 1.0
    if kind == "elastic_net":
        a = alpha * l1_ratio
        b = alpha * (1.0 - l1_ratio) * sigma
        return a + b, a / (a + b)
    raise ValueError(f"unknown penalty {kind!r}")


def require_independent(rows: DataFrame, features: str = "features") -> None:
    """Raise if a column of the vector ``features`` is constant or a linear combination of the others.

    Least squares has no single solution then.  Only the small correlation matrix reaches the driver.
    """
    together = Correlation.corr(rows, features).first()[0].toArray()
    if not np.isfinite(together).all() or np.linalg.eigvalsh(together)[0] < COLLINEAR:
        raise ValueError("least squares needs linearly independent features that vary")


def least_squares(features: str = "features", label: str = "label") -> LinearRegression:
    """Unpenalised least squares solved by the normal equations; Spark solves a singular system iteratively instead."""
    return LinearRegression(featuresCol=features, labelCol=label, solver="normal", regParam=0.0,
                            fitIntercept=True, standardization=True)


def penalised(kind: str, train: DataFrame, features: str = "features", label: str = "label",
              alpha: float = 1.0, l1_ratio: float = 0.5) -> LinearRegression:
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(label).alias("s")).first()
    reg, mix = penalty_params(kind, stats["n"], stats["s"] or 1.0, alpha, l1_ratio)
    return LinearRegression(featuresCol=features, labelCol=label, regParam=reg, elasticNetParam=mix,
                            fitIntercept=True, standardization=False, maxIter=2000, tol=1e-12,
                            solver="auto" if mix == 0.0 else "l-bfgs")
