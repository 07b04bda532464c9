"""Connected components of very large graphs, by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import ensure_checkpoint_dir

# A key with over 1/HEAVY_SHARE of all rows is heavy; at most HEAVY_SHARE keys can be.
HEAVY_SHARE = 1000


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest node reachable from each of ``n`` nodes over the links ``a[i]`` - ``b[i]`` (in memory)."""
    root = np.arange(n)
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            break
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:
            further = root[root]
            if (further == root).all():
                break
            root = further
    return root


def join_facts(rows: DataFrame, facts: DataFrame, key: str, count: str) -> DataFrame:
    """Inner join of ``rows`` with one row of ``facts`` per ``key``; heavy keys do not meet in one task.

    ``facts[count]`` says how many rows each key has.  Keys with over a thousandth of all rows are
    broadcast (there are at most a thousand), so their rows stay where they are; the others shuffle.
    """
    total = facts.agg(F.sum(count)).first()[0] or 0
    heavy = facts.where(F.col(count) * HEAVY_SHARE > total).drop(count)
    light = facts.where(F.col(count) * HEAVY_SHARE <= total).drop(count)
    if total <= HEAVY_SHARE:
        return rows.join(facts.drop(count), key)
    near = rows.join(F.broadcast(heavy), key)
    far = rows.join(F.broadcast(heavy.select(key)), key, "left_anti").join(light, key)
    return near.unionByName(far)


def _small_first(links: DataFrame) -> DataFrame:
    return (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .where("a != b").distinct())


def connected_components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every node of ``links`` (two columns of comparable node ids) with its component's smallest node.

    Returns ``node`` and ``root``, one row per node.  Links to itself, repeated links and links with a
    null end are ignored; no links give an empty table.  Each round hangs neighbours on the smallest
    neighbour (first those above a node, then those below), which ends with one star per component
    after a logarithmic number of rounds; every round is checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = links.columns
    links = _small_first(links.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()).checkpoint()
    before = None
    for _ in range(max_rounds):
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"), F.count(F.lit(1)).alias("n")).checkpoint()
        lowest = lowest.withColumn("low", F.least("a", "low"))
        # Neighbours above a node move to its smallest neighbour.
        links = _small_first(join_facts(both, lowest, "a", "n").where("b > a").select("b", "low").toDF("a", "b")).checkpoint()
        # Then a node and its neighbours below it move to the smallest of them.
        lowest = links.groupBy("a").agg(F.min("b").alias("low"), F.count(F.lit(1)).alias("n")).checkpoint()
        moved = join_facts(links, lowest, "a", "n").select("b", "low").toDF("a", "b")
        links = _small_first(moved.union(lowest.select("a", F.col("low").alias("b")))).checkpoint()
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
