"""Crew and company popularity: running film counts, frequency counts, tiers, totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.parsing import parse_int
from marquee.operators.running import running_by_key

# Role name -> catalogue column holding the whole (possibly co-credited) cell.
CREW_ROLES = {"company": "production_company", "director": "director", "writer": "writer"}

# Right-closed popularity tier edges: tier t covers (edge[t-1], edge[t]].
TIER_EDGES = {
    "director": [0, 2, 10, 50],
    "company": [0, 1, 5, 20, 50, 500],
    "writer": [0, 1, 5, 40],
}


def tier_of(count_col: str, edges: list[int]) -> F.Column:
    """Tier number from 1 for a count in (edges[t-1], edges[t]]; null above the top edge."""
    c = F.col(count_col)
    expr = None
    for t in range(1, len(edges)):
        cond = (c > edges[t - 1]) & (c <= edges[t])
        expr = F.when(cond, F.lit(t)) if expr is None else expr.when(cond, F.lit(t))
    return expr.cast("int")


def crew_running_count(films: DataFrame, year_col: str = "year", id_col: str = "imdb_title_id",
                       roles: dict[str, str] | None = None, suffix: str = "_films", stored: bool = False) -> DataFrame:
    """Films so far (including this one) per whole company, director and writer cell.

    Order is ascending year (unknown first) then film id.  The three roles are
    unpivoted into one ``(role, cell)`` keyed scan so the catalogue is shuffled
    once, then pivoted back per film.  A null cell gives null.  ``stored`` says
    that ``films`` is persisted, so reading it again costs little.
    """
    roles = roles or CREW_ROLES
    year = F.col(year_col) if dict(films.dtypes).get(year_col) == "int" else parse_int(year_col)
    base = films.select(F.col(id_col), year.alias("_cr_year"),
                        *[F.col(c).alias(f"_cr_{r}") for r, c in roles.items()])
    stacked = base.select(id_col, "_cr_year", F.explode(F.array(*[
        F.struct(F.lit(r).alias("role"), F.col(f"_cr_{r}").alias("cell")) for r in roles])).alias("_cr"))
    stacked = stacked.select(id_col, "_cr_year", F.col("_cr.role").alias("_cr_role"),
                             F.col("_cr.cell").alias("_cr_cell"))
    scanned = running_by_key(stacked, ["_cr_role", "_cr_cell"],
                             [F.col("_cr_year").asc_nulls_first(), F.col(id_col).asc()],
                             count="_cr_n", keep_input=not stored)
    return scanned.groupBy(id_col).agg(*[
        F.max(F.when(F.col("_cr_role") == r, F.col("_cr_n"))).cast("bigint").alias(f"{r}{suffix}")
        for r in roles])


def frequency_encode(films: DataFrame, roles: dict[str, str] | None = None,
                     suffix: str = "_count") -> DataFrame:
    """Add, per role, the number of rows sharing the identical whole cell (null cell -> null).

    Each count is a map-side combined aggregate joined back on the cell, so a
    hot company costs one partial-aggregate row per task and adaptive execution
    splits its side of the join.
    """
    out = films
    for role, col in (roles or CREW_ROLES).items():
        counts = (films.where(F.col(col).isNotNull()).groupBy(col)
                  .agg(F.count(F.lit(1)).alias(f"{role}{suffix}")))
        out = out.join(counts, col, "left")
    return out


def add_tiers(df: DataFrame, roles=("director", "company", "writer"), suffix: str = "_count") -> DataFrame:
    return df.withColumns({f"{r}_tier": tier_of(f"{r}{suffix}", TIER_EDGES[r]) for r in roles})


def group_total(df: DataFrame, group_col: str, value_col: str, out: str) -> DataFrame:
    """Put the group's total of ``value_col`` (nulls ignored) on each of its rows."""
    totals = df.where(F.col(group_col).isNotNull()).groupBy(group_col).agg(F.sum(value_col).alias(out))
    return df.join(totals, group_col, "left")
