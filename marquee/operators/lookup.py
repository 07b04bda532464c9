"""Joins against small lookup tables, broadcast only behind a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table (rows, and bytes as JSON text) shipped to every executor; larger ones shuffle.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 32 << 20


def join_lookup(df: DataFrame, lookup: DataFrame, on, how: str = "left",
                row_limit: int = BROADCAST_ROW_LIMIT, rows: int | None = None) -> DataFrame:
    """Join ``lookup`` onto ``df``; broadcast it when its rows and bytes are within their limits.

    Both are taken on the lookup side only (a small table such as exchange
    rates or a price index), so the check is cheap; beyond a limit the join
    falls back to a regular shuffle join chosen by Catalyst, whose skewed
    partitions adaptive execution splits.  ``rows`` is the row count of a table
    of short rows that the caller already knows (it saves the measuring job).
    """
    if rows is None:
        width = F.octet_length(F.to_json(F.struct("*")))
        rows, size = lookup.limit(row_limit + 1).agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    else:
        size = 0
    small = rows <= row_limit and size <= BROADCAST_BYTE_LIMIT
    right = F.broadcast(lookup) if small else lookup
    return df.join(right, on, how)


def require_unique(df: DataFrame, key: str, what: str) -> int:
    """Fail when ``key`` repeats in ``df`` (for example a currency with two rates); return the row count."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    row = counts.agg(F.sum("_n").alias("rows"), F.max_by(key, "_n").alias("k"), F.max("_n").alias("m")).first()
    if row["m"] is not None and row["m"] > 1:
        raise ValueError(f"{what}: value {row['k']!r} of {key!r} appears more than once")
    return int(row["rows"] or 0)
