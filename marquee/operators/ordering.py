"""Global positions, slices, halves and folds over an ordered table.

Positions 0..n-1 in a sort order are computed without a single-partition window:
the table is range-sorted (balanced even when the leading key has many ties,
because the order ends in a unique key), each row gets its partition id and
in-partition rank from ``monotonically_increasing_id``, the sorted table is
checkpointed so those ids are fixed, and a table of per-partition offsets (one
row per partition) is broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import ensure_checkpoint_dir

_LOCAL_BITS = 33


def global_index(df: DataFrame, order: Sequence[Column], name: str = "pos",
                 total: str | None = None) -> DataFrame:
    """Add ``name`` = 0-based position in ``order`` (which should be total); optionally ``total`` = n."""
    ensure_checkpoint_dir(df.sparkSession)
    # The sort samples range bounds in one pass and shuffles in another.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    tagged = (source.orderBy(*order).withColumn("_gi_mid", F.monotonically_increasing_id())
              .withColumns({"_gi_part": F.shiftright("_gi_mid", _LOCAL_BITS),
                            "_gi_local": F.col("_gi_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)})
              .checkpoint(eager=True))
    source.unpersist(blocking=False)
    sizes = tagged.groupBy("_gi_part").agg(F.count(F.lit(1)).alias("_gi_size"))
    # One row per partition: a tiny table, so a global window over it is cheap.
    offsets = sizes.withColumns({
        "_gi_offset": F.coalesce(F.sum("_gi_size").over(
            Window.orderBy("_gi_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "_gi_total": F.sum("_gi_size").over(Window.partitionBy()),
    })
    out = tagged.join(F.broadcast(offsets), "_gi_part")
    out = out.withColumn(name, (F.col("_gi_offset") + F.col("_gi_local")).cast("bigint"))
    if total:
        out = out.withColumn(total, F.col("_gi_total").cast("bigint"))
    return out.drop("_gi_mid", "_gi_part", "_gi_local", "_gi_size", "_gi_offset", "_gi_total")


def permuted_position(pos: Column, n: Column, key: Column, rounds: int = 6) -> Column:
    """Where a random permutation of 0..n-1, drawn by ``key``, sends ``pos``; computed row by row, without a sort.

    A Feistel network shuffles the square grid of numbers that holds 0..n-1; a result beyond n-1 goes through it
    again until it falls inside, which keeps the map one-to-one.  The grid exceeds n by about two sides at most,
    so hardly any row needs a second pass; 64 passes cover every case below n = 1,000 and all but a
    vanishing share above, where the job fails rather than use a wrong number.
    """
    side = F.ceil(F.sqrt(n.cast("double"))).cast("bigint")

    def shuffle(x: Column) -> Column:
        start = F.struct(F.floor(x / side).cast("bigint").alias("left"), (x % side).cast("bigint").alias("right"))

        def swap(pair: Column, turn: Column) -> Column:
            mixed = F.pmod(pair["left"] + F.pmod(F.xxhash64(pair["right"], key, turn), side), side)
            return F.struct(pair["right"].alias("left"), mixed.cast("bigint").alias("right"))

        return F.reduce(F.sequence(F.lit(1), F.lit(rounds)), start, swap, lambda pair: pair["left"] * side + pair["right"])

    walked = F.reduce(F.sequence(F.lit(1), F.lit(63)), shuffle(pos), lambda x, _: F.when(x < n, x).otherwise(shuffle(x)))
    return F.when(walked < n, walked).otherwise(F.raise_error(F.lit("permutation left the range of positions")).cast("bigint"))


def position_slice(indexed: DataFrame, start: int, length: int, pos: str = "pos") -> DataFrame:
    """Rows with ``start <= pos < start + length``."""
    return indexed.where((F.col(pos) >= start) & (F.col(pos) < start + length))


def half_label(pos: Column, n: Column) -> Column:
    """'lower' below floor(n/2), else 'upper' (an odd row goes to the upper half)."""
    return F.when(pos < F.floor(n / 2), F.lit("lower")).otherwise(F.lit("upper"))


def contiguous_fold(pos: Column, n: Column, k: int = 5) -> Column:
    """Fold of ``pos`` when n rows are cut into k unshuffled blocks, the first n mod k one longer."""
    q = F.floor(n / k)
    r = n - q * k
    big = r * (q + 1)
    return F.when(pos < big, F.floor(pos / (q + 1))).otherwise(
        r + F.floor((pos - big) / F.greatest(q, F.lit(1)))).cast("int")


def time_series_test_fold(pos: Column, n: Column, k: int = 5) -> Column:
    """Expanding-window fold testing ``pos``: with t = n div (k+1), fold i tests [n-(k-i)t, n-(k-1-i)t)."""
    t = F.floor(n / (k + 1))
    start0 = n - k * t
    return F.when((t > 0) & (pos >= start0), F.floor((pos - start0) / t)).cast("int")


def time_series_first_train_fold(pos: Column, n: Column, k: int = 5) -> Column:
    """Smallest fold whose test block starts after ``pos`` (the first fold training on it)."""
    t = F.floor(n / (k + 1))
    start0 = n - k * t
    # test start of fold i is start0 + i t; need smallest i with start0 + i t > pos.
    i = F.when(pos < start0, F.lit(0)).otherwise(F.floor((pos - start0) / t) + 1)
    return F.when((t > 0) & (i < k), i).cast("int")
