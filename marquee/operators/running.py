"""Running aggregates per key in a given order, safe for keys that hold a large share of rows.

``Window.partitionBy(key)`` sends every row of a key to one task, so a single
actor or studio holding a third of the rows would run a third of the job on one
core.  This operator instead computes a *segmented scan*:

1. Range-partition the rows on ``(key, order...)``.  The order ends in a unique
   tie-breaker, so the sampled range bounds split a hot key's career into many
   contiguous chunks of bounded size.  The chunk label is the range partition id.
2. Compute the running values inside each ``(key, chunk)`` with an ordinary window.
   The window's hash exchange spreads the chunks of a hot key over many tasks.
3. Reliably checkpoint that result, so the chunk labels are fixed even if an
   executor is lost and a stage re-runs with newly sampled bounds.
4. Aggregate per ``(key, chunk)`` (count, totals, last value) and carry them
   forward along each key's chunks.  Only the first key of a chunk can continue
   from earlier chunks, so the carry table has at most one row per chunk; it is
   broadcast back when that bound is within the broadcast row limit, else joined
   by a shuffle.

The number of chunks is the session's shuffle parallelism unless given; a hot
key's history is split into roughly (its rows / rows per chunk) pieces.

The scan shuffles and stores every row twice, which only large keys need.  Where
the input is cheap to read again, a sketch of the key frequencies first finds the
keys with more rows than a task's fair share.  Those take the segmented scan, and
all others an ordinary window.  The result is the same whichever way a key goes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.lookup import join_lookup
from marquee.session import ensure_checkpoint_dir, shuffle_partitions

# Upper bound on range chunks, which also bounds the carry table.
MAX_CHUNKS = 100_000
# A key is large when it holds more than one row in (number of chunks), or in so many if there are more chunks.
MAX_LARGE_KEYS = 1_000


@dataclass(frozen=True)
class Lag:
    """Previous row's value within the key; ``default`` at the key's first row."""

    value: Column
    default: object = None


def running_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], *,
                   count: str | None = None,
                   sums: dict[str, Column] | None = None,
                   lags: dict[str, Lag] | None = None,
                   chunks: int | None = None,
                   keep_input: bool = True) -> DataFrame:
    """Add running statistics per ``keys`` along ``order`` (which must be total within a key).

    ``count``: name of the inclusive running row count (1 for the first row).
    ``sums``: name -> value; inclusive running sum ignoring nulls (null while no value seen).
    ``lags``: name -> ``Lag``; the value of the previous row of the key.
    Rows with a null key are kept and get null statistics.
    ``keep_input``: whether to store the input between its passes.  Without it the input is read up to four times, so
    it should be a table or stored, and the result is worked out anew each time it is used.
    """
    # The session's shuffle parallelism, which a cluster sizes to its data (asking
    # the input for its partition count would make adaptive execution run its shuffles).
    n_chunks = min(MAX_CHUNKS, chunks or shuffle_partitions(df.sparkSession))
    keys, order, sums, lags = list(keys), list(order), sums or {}, lags or {}
    if keep_input:
        return _segmented_scan(df, keys, order, count, sums, lags, n_chunks)
    large = large_keys(df, keys, n_chunks)
    if not large:
        return _window_scan(df, keys, order, count, sums, lags)
    is_large = F.xxhash64(*keys).isin(large)
    return _window_scan(df.where(~is_large), keys, order, count, sums, lags).unionByName(
        _segmented_scan(df.where(is_large), keys, order, count, sums, lags, n_chunks))


def large_keys(df: DataFrame, keys: Sequence[str], parts: int) -> list[int]:
    """Hashes (``xxhash64``) of the keys that hold more than about one in ``parts`` rows."""
    most = min(parts, MAX_LARGE_KEYS)
    # The sketch may be off by 3.5 rows in as many as it tracks: at most a quarter of the least large key.
    top = F.expr(f"approx_top_k(_key, {most}, {16 * most})")
    rows, found = df.select(F.xxhash64(*keys).alias("_key")).agg(F.count(F.lit(1)), top).first()
    return [item["item"] for item in found or [] if item["count"] * most > rows]


def _any_null(keys: list[str]) -> Column:
    return reduce(or_, [F.col(k).isNull() for k in keys])


def _window_scan(df: DataFrame, keys: list[str], order: list[Column], count: str | None, sums: dict[str, Column],
                 lags: dict[str, Lag]) -> DataFrame:
    """The running values by a plain window, which takes all rows of a key to one task."""
    window = Window.partitionBy(*keys).orderBy(*order)
    values = {count: F.row_number().over(window).cast("bigint")} if count else {}
    values |= {name: F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
               for name, value in sums.items()}
    values |= {name: F.when(F.row_number().over(window) > 1, F.lag(lag.value, 1).over(window)).otherwise(F.lit(lag.default))
               for name, lag in lags.items()}
    known = ~_any_null(keys)
    return df.select(*keys, *[c for c in df.columns if c not in keys],
                     *[F.when(known, value).alias(name) for name, value in values.items()])


def _segmented_scan(df: DataFrame, keys: list[str], order: list[Column], count: str | None, sums: dict[str, Column],
                    lags: dict[str, Lag], n_chunks: int) -> DataFrame:
    """The running values by the scan over range chunks that the module describes."""
    ensure_checkpoint_dir(df.sparkSession)
    cols = {f"_rs_v_{name}": expr for name, expr in sums.items()}
    cols.update({f"_rs_l_{name}": lag.value for name, lag in lags.items()})
    # Rows with a null key go through the same scan (as one more group) and get
    # null statistics at the end, so the input is not read a second time.
    staged = (df.withColumns(cols) if cols else df).withColumn("_rs_null_key", _any_null(keys))

    # Range bounds are sampled in one pass and the rows shuffled in another; keep
    # the input for both rather than computing it twice.
    staged = staged.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = (staged.repartitionByRange(n_chunks, *[F.col(k).asc_nulls_first() for k in keys], *order)
              .withColumn("_rs_chunk", F.spark_partition_id()))
    local_w = Window.partitionBy(*keys, "_rs_chunk").orderBy(*order)
    upto = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_cols = {"_rs_n": F.row_number().over(local_w)}
    for name in sums:
        local_cols[f"_rs_s_{name}"] = F.sum(f"_rs_v_{name}").over(upto)
    for name in lags:
        local_cols[f"_rs_p_{name}"] = F.lag(f"_rs_l_{name}", 1).over(local_w)
    local = ranged.withColumns(local_cols).checkpoint(eager=True)
    staged.unpersist(blocking=False)

    aggs = [F.count(F.lit(1)).alias("_rs_cnt")]
    aggs += [F.sum(f"_rs_v_{name}").alias(f"_rs_t_{name}") for name in sums]
    aggs += [F.max_by(f"_rs_l_{name}", "_rs_n").alias(f"_rs_e_{name}") for name in lags]
    per_chunk = local.groupBy(*keys, "_rs_chunk").agg(*aggs)
    chain = Window.partitionBy(*keys).orderBy("_rs_chunk")
    before = chain.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = {"_rs_has_prev": F.lag("_rs_chunk", 1).over(chain).isNotNull(),
                  "_rs_c_cnt": F.sum("_rs_cnt").over(before)}
    carry_cols.update({f"_rs_c_{name}": F.sum(f"_rs_t_{name}").over(before) for name in sums})
    carry_cols.update({f"_rs_ce_{name}": F.lag(f"_rs_e_{name}", 1).over(chain) for name in lags})
    carry = (per_chunk.withColumns(carry_cols).where("_rs_has_prev")
             .select(*keys, "_rs_chunk", *carry_cols.keys()))
    # At most one key per chunk continues from an earlier chunk: <= n_chunks rows.
    out = join_lookup(local, carry, [*keys, "_rs_chunk"], "left", rows=n_chunks)

    has_prev = F.coalesce(F.col("_rs_has_prev"), F.lit(False))
    result_cols = {}
    if count:
        result_cols[count] = (F.col("_rs_n") + F.coalesce(F.col("_rs_c_cnt"), F.lit(0))).cast("bigint")
    for name in sums:
        s, c = F.col(f"_rs_s_{name}"), F.col(f"_rs_c_{name}")
        result_cols[name] = F.when(s.isNull() & c.isNull(), F.lit(None)).otherwise(
            F.coalesce(s, F.lit(0)) + F.coalesce(c, F.lit(0)))
    for name, lag in lags.items():
        default = F.lit(lag.default)
        result_cols[name] = (F.when(F.col("_rs_n") > 1, F.col(f"_rs_p_{name}"))
                             .when(has_prev, F.col(f"_rs_ce_{name}"))
                             .otherwise(default))
    out = out.withColumns({name: F.when(~F.col("_rs_null_key"), expr) for name, expr in result_cols.items()})
    return out.drop(*[c for c in out.columns if c.startswith("_rs_")])
