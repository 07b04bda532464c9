"""Restating money in dollars of a target year with a caller-supplied price index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.lookup import join_lookup

CAP_YEAR = 2018


def inflation_adjust(df: DataFrame, price_index: DataFrame, columns: dict[str, str],
                     year_col: str = "year", cap_year: int = CAP_YEAR,
                     target_year: int | None = None) -> DataFrame:
    """Add ``out = value * cpi(target) / cpi(least(year, cap_year))`` for each ``value -> out``.

    ``target_year`` defaults to the latest year of the index.  A null value or
    year, or a base year missing from the index, gives null.
    """
    # One small job validates the index and finds its size, latest year and that year's level.
    per_year = price_index.groupBy("year").agg(F.count(F.lit(1)).alias("_n"), F.max("cpi").alias("_cpi"))
    stats = per_year.agg(F.sum("_n").alias("rows"), F.max("_n").alias("dup"), F.max_by("year", "_n").alias("dup_year"),
                         F.max("year").alias("last"), F.max_by("_cpi", "year").alias("last_cpi")).first()
    if stats["dup"] is not None and stats["dup"] > 1:
        raise ValueError(f"price index: year {stats['dup_year']!r} appears more than once")
    n_years = int(stats["rows"] or 0)
    if target_year is None:
        target_year, target_cpi = stats["last"], stats["last_cpi"]
    else:
        found = price_index.where(F.col("year") == target_year).select("cpi").first()
        target_cpi = None if found is None else found[0]
    idx = price_index.select(F.col("year").alias("_pi_year"), F.col("cpi").alias("_pi_cpi"))
    # least() skips nulls, so an unknown year is kept null explicitly.
    base = df.withColumn("_pi_base", F.when(F.col(year_col).isNotNull(), F.least(F.col(year_col), F.lit(cap_year))))
    joined = join_lookup(base, idx, base["_pi_base"] == idx["_pi_year"], "left", rows=n_years)
    factor = F.lit(target_cpi).cast("double") / F.col("_pi_cpi")
    return (joined.withColumns({out: F.col(src).cast("double") * factor for src, out in columns.items()})
            .drop("_pi_base", "_pi_year", "_pi_cpi"))
