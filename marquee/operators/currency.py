"""Money conversion: exchange-rate joins and the older fixed-rate fallback rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.parsing import money_amount, money_currency, strip_ws
from marquee.operators.lookup import join_lookup, require_unique

# Fixed US-dollar rates the older conversion applies to two retired currencies.
LEGACY_RATES = {"DEM": 0.576, "FRF": 0.172}
US_DOLLAR = "$"


def rates_table(currencies: DataFrame, token_col: str = "in", rate_col: str = "value") -> tuple[DataFrame, int]:
    """Validated ``(_fx_token, _fx_rate)`` table and its row count; a token with two rates fails the job."""
    rows = require_unique(currencies, token_col, "currency table")
    return currencies.select(F.col(token_col).alias("_fx_token"), F.col(rate_col).alias("_fx_rate")), rows


def split_money(df: DataFrame, col: str = "budget", currency: str = "currency",
                amount: str = "amount") -> DataFrame:
    """Add the currency token and bigint amount of a raw money column."""
    return df.withColumns({currency: money_currency(col), amount: money_amount(col)})


def fx_convert(df: DataFrame, currencies: DataFrame, col: str = "budget",
               out: str = "budget_usd", keep_parts: bool = False, on_unknown: str = "zero") -> DataFrame:
    """Convert raw money text to whole US dollars.

    ``out`` = rate x amount in double precision, truncated toward zero; unparsable
    text gives null.  A token with no rate (or a null rate) gives 0 by default;
    ``on_unknown="keep"`` keeps the amount and ``on_unknown="null"`` gives null.
    """
    if on_unknown not in ("zero", "keep", "null"):
        raise ValueError(f"unknown on_unknown {on_unknown!r}")
    unknown = {"zero": F.lit(0).cast("bigint"), "keep": F.col("_fx_amt"),
               "null": F.lit(None).cast("bigint")}[on_unknown]
    rates, n_rates = rates_table(currencies)
    parted = df.withColumns({"_fx_cur": money_currency(col), "_fx_amt": money_amount(col)})
    joined = join_lookup(parted, rates, parted["_fx_cur"] == rates["_fx_token"], "left", rows=n_rates)
    value = (F.when(F.col("_fx_amt").isNull(), F.lit(None).cast("bigint"))
             .when(F.col("_fx_rate").isNull(), unknown)
             .otherwise((F.col("_fx_rate") * F.col("_fx_amt").cast("double")).try_cast("bigint")))
    result = joined.withColumn(out, value)
    if keep_parts:
        result = result.withColumnsRenamed({"_fx_cur": "currency", "_fx_amt": "amount"})
    return result.drop("_fx_cur", "_fx_amt", "_fx_token", "_fx_rate")


def fx_convert_fallback(df: DataFrame, currencies: DataFrame, col: str = "budget",
                        out: str = "budget_usd", keep_parts: bool = False) -> DataFrame:
    """Older conversion: dollars as is, fixed DEM/FRF rates, table rates otherwise.

    An unknown token (or null rate) keeps its amount; the result is a double and
    is not truncated.
    """
    rates, n_rates = rates_table(currencies)
    parted = df.withColumns({"_fx_cur": money_currency(col), "_fx_amt": money_amount(col)})
    joined = join_lookup(parted, rates, parted["_fx_cur"] == rates["_fx_token"], "left", rows=n_rates)
    amount = F.col("_fx_amt").cast("double")
    cur = F.col("_fx_cur")
    value = F.when(F.col("_fx_amt").isNull(), F.lit(None).cast("double")).when(cur == US_DOLLAR, amount)
    for token, rate in LEGACY_RATES.items():
        value = value.when(cur == token, amount * F.lit(rate))
    value = value.otherwise(amount * F.coalesce(F.col("_fx_rate"), F.lit(1.0)))
    result = joined.withColumn(out, value)
    if keep_parts:
        result = result.withColumnsRenamed({"_fx_cur": "currency", "_fx_amt": "amount"})
    return result.drop("_fx_cur", "_fx_amt", "_fx_token", "_fx_rate")


def leading_token(col: str) -> F.Column:
    """Text before the first white space of the trimmed cell (null for null)."""
    return F.regexp_extract(strip_ws(col), r"^(\S*)", 1)


def filter_frequent_groups(df: DataFrame, group_col: str, min_rows: int = 45) -> DataFrame:
    """Keep rows whose ``group_col`` value occurs in strictly more than ``min_rows`` rows.

    The counts are a map-side combined aggregate (one row per group), joined
    back with a left-semi join; a hot group costs nothing extra.
    """
    counts = (df.where(F.col(group_col).isNotNull()).groupBy(group_col).count()
              .where(F.col("count") > min_rows).select(group_col))
    return df.join(counts, group_col, "left_semi")
