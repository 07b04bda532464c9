"""Profiling jobs: missing shares, types and distinct counts, histogram and kernel density."""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.parsing import log10_positive, parse_gross
from marquee.plans import duckdb_sql as Q
from marquee.sources.catalog import MOVIES_COLUMNS, TableSet


def _missing(df: DataFrame, c: str) -> F.Column:
    col = F.col(c)
    if dict(df.dtypes)[c] in ("double", "float"):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def _unpivot(stats: DataFrame, cols: list[str], fields: dict[str, str]) -> DataFrame:
    """Turn one wide stats row into one row per column (no shuffle: a single row)."""
    return stats.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{c}__{k}").alias(k) for k in fields]) for c in cols
    ])).alias("r")).select("r.column_name", *[F.col(f"r.{k}").cast(t).alias(k) for k, t in fields.items()])


def run_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of missing values in each catalogue column."""
    m = TableSet(spark, tables_dir).movies
    stats = m.agg(*[F.avg(_missing(m, c).cast("double")).alias(f"{c}__null_share") for c in m.columns])
    return _unpivot(stats, m.columns, {"null_share": "double"})


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, avg(CASE WHEN {c} IS NULL{' OR isnan(' + c + ')' if c == 'avg_vote' else ''} "
    f"THEN 1.0 ELSE 0.0 END) AS null_share FROM movies" for c in MOVIES_COLUMNS)


def _non_missing_value(df: DataFrame, c: str) -> F.Column:
    return F.when(~_missing(df, c), F.col(c))


def run_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, column types and exact distinct counts of the catalogue."""
    m = TableSet(spark, tables_dir).movies
    types = dict(m.dtypes)
    stats = m.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_distinct(_non_missing_value(m, c)).alias(f"{c}__distinct_values") for c in m.columns])
    per_col = _unpivot(stats.select("*", *[F.col("_rows").alias(f"{c}__rows") for c in m.columns]),
                       m.columns, {"rows": "bigint", "distinct_values": "bigint"})
    kinds = F.create_map(*[x for c in m.columns for x in (F.lit(c), F.lit(types[c]))])
    return per_col.select("column_name", "rows", kinds[F.col("column_name")].alias("data_type"), "distinct_values")


TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, '{'double' if c == 'avg_vote' else 'string'}' AS data_type, "
    f"count(DISTINCT CASE WHEN NOT isnan({c}) THEN {c} END) AS distinct_values FROM movies" if c == "avg_vote" else
    f"SELECT '{c}' AS column_name, count(*) AS rows, 'string' AS data_type, "
    f"count(DISTINCT {c}) AS distinct_values FROM movies" for c in MOVIES_COLUMNS)


def run_table_profile_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts (relative standard deviation ``rsd``) and the exact row count."""
    m = TableSet(spark, tables_dir).movies
    stats = m.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.approx_count_distinct(_non_missing_value(m, c), rsd).alias(f"{c}__approx_distinct")
                    for c in m.columns])
    return _unpivot(stats.select("*", *[F.col("_rows").alias(f"{c}__rows") for c in m.columns]),
                    m.columns, {"rows": "bigint", "approx_distinct": "bigint"})


def log_gross_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = TableSet(spark, tables_dir).movies
    g = m.select(parse_gross("worlwide_gross_income").alias("gross"))
    return g.where(F.col("gross") > 0).select(log10_positive("gross").alias("x"))


def histogram(values: DataFrame, col: str = "x", bins: int = 10) -> DataFrame:
    """Equal-width bins between min and max (last bin closed); every bin present, empty ones count 0.

    Min and max come from one aggregate; the bin counts are a partial aggregate
    with at most ``bins`` groups, joined to the generated bin list.
    """
    lo, hi = values.agg(F.min(col), F.max(col)).first()
    spark = values.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return all_bins.select("bin", F.lit(None).cast("double").alias("bin_start"),
                               F.lit(None).cast("double").alias("bin_end"), F.lit(0).cast("bigint").alias("count"))
    w = (hi - lo) / bins
    b = F.lit(1) if w == 0 else F.least(F.floor((F.col(col) - F.lit(lo)) / F.lit(w)).cast("int") + 1, F.lit(bins))
    counts = values.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    return (all_bins.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("bin_start"),
                    (F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_end"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def run_histogram(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Ten equal-width bins of log10 worldwide gross with their counts."""
    return histogram(log_gross_values(spark, tables_dir), "x", bins)


HISTOGRAM_SQL = f"""
WITH v AS (SELECT log10(g) AS x FROM (SELECT {Q.money_amount('worlwide_gross_income')} AS g FROM movies) WHERE g > 0),
s AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 10 AS w FROM v),
b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 11)),
c AS (SELECT CASE WHEN s.w = 0 THEN 1 ELSE least(CAST(floor((v.x - s.lo) / s.w) AS INTEGER) + 1, 10) END AS bin,
             count(*) AS n FROM v, s GROUP BY 1)
SELECT b.bin, s.lo + (b.bin - 1) * s.w AS bin_start, s.lo + b.bin * s.w AS bin_end, coalesce(c.n, 0) AS count
FROM b CROSS JOIN s LEFT JOIN c USING (bin)
"""


def density_curve(values: DataFrame, col: str = "x", points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points with Scott's bandwidth sigma * n^(-1/5).

    Each value becomes a vector of its contributions to every grid point (no
    join, no row per grid point), and Spark ML's summarizer adds the vectors up
    inside each task before the single merge.
    """
    n, sd, lo, hi = values.agg(F.count(col), F.stddev_samp(col), F.min(col), F.max(col)).first()
    spark = values.sparkSession
    if not n or n < 2 or not sd:
        return spark.createDataFrame([], "k int, grid double, density double")
    h = sd * n ** (-0.2)
    start, stop = lo - 3 * h, hi + 3 * h
    step = (stop - start) / (points - 1)
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    contrib = F.transform(grid, lambda k: F.exp(-F.pow((F.lit(start) + k * F.lit(step) - F.col(col)) / F.lit(h), 2) / 2))
    vectors = values.where(F.col(col).isNotNull()).select(array_to_vector(contrib).alias("v"))
    total = vectors.select(Summarizer.sum(F.col("v")).alias("s")).select(vector_to_array("s").alias("s"))
    return total.select(F.posexplode("s").alias("k", "s")).select(
        F.col("k").cast("int").alias("k"), (F.lit(start) + F.col("k") * F.lit(step)).alias("grid"),
        (F.col("s") * F.lit(norm)).alias("density"))


def run_density_curve(spark: SparkSession, tables_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of log10 worldwide gross on a 200-point grid."""
    return density_curve(log_gross_values(spark, tables_dir), "x", points)


DENSITY_CURVE_SQL = f"""
WITH v AS (SELECT log10(g) AS x FROM (SELECT {Q.money_amount('worlwide_gross_income')} AS g FROM movies) WHERE g > 0),
s AS (SELECT count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT CAST(range AS INTEGER) AS k, s.lo - 3 * s.h + range * ((s.hi + 3 * s.h) - (s.lo - 3 * s.h)) / 199 AS grid
      FROM range(0, 200), s WHERE s.n >= 2 AND s.h > 0)
SELECT g.k, g.grid, sum(exp(-pow((g.grid - v.x) / s.h, 2) / 2)) / (s.n * s.h * sqrt(2 * pi())) AS density
FROM g, v, s GROUP BY g.k, g.grid, s.n, s.h
"""
