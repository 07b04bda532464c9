"""Parsers for raw catalogue text, as Column expressions.

Bad values become null instead of failing the job; the regular expressions
state exactly which text is accepted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text of a money cell: a currency token, white space, then only ASCII digits.
MONEY_PATTERN = r"^(\S+)\s+([0-9]+)$"
# Dates: four-digit year with one- or two-digit month and day, or shorter forms.
YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
YM_PATTERN = r"^[0-9]{4}-[0-9]{1,2}$"
Y_PATTERN = r"^[0-9]{4}$"
DIGITS_PATTERN = r"^[0-9]+$"
# What a regular expression's \s matches.
WHITE_SPACE = " \t\n\v\f\r"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove outer white space (tabs and line breaks too, unlike ``trim``)."""
    return F.trim(_c(col), F.lit(WHITE_SPACE))


def money_currency(col: Column | str) -> Column:
    """Currency token of a ``"<token> <digits>"`` cell whose amount fits a bigint, else null."""
    t = strip_ws(col)
    return F.when(money_amount(col).isNotNull(), F.regexp_extract(t, MONEY_PATTERN, 1))


def money_amount(col: Column | str) -> Column:
    """Integer amount of a ``"<token> <digits>"`` cell as bigint, else null."""
    t = strip_ws(col)
    return F.when(t.rlike(MONEY_PATTERN),
                  F.regexp_extract(t, MONEY_PATTERN, 2).try_cast("bigint"))


def parse_gross(col: Column | str) -> Column:
    """Gross text to bigint: the digits after the currency token, which is ignored."""
    return money_amount(col)


def parse_int(col: Column | str) -> Column:
    """Trimmed all-digit text as int (null otherwise or beyond int range)."""
    t = strip_ws(_c(col).cast("string"))
    return F.when(t.rlike(DIGITS_PATTERN), t.try_cast("int"))


def parse_date(col: Column | str) -> Column:
    """Date text as a date: y-M-d, else y-M, else y alone; missing parts are 1."""
    t = strip_ws(col)
    return (F.when(t.rlike(YMD_PATTERN), F.try_to_date(t, "yyyy-M-d"))
            .when(t.rlike(YM_PATTERN), F.try_to_date(F.concat(t, F.lit("-1")), "yyyy-M-d"))
            .when(t.rlike(Y_PATTERN), F.try_to_date(F.concat(t, F.lit("-1-1")), "yyyy-M-d")))


def parse_ymd(col: Column | str) -> Column:
    """Date text in y-M-d form only (request fields), else null."""
    t = strip_ws(col)
    return F.when(t.rlike(YMD_PATTERN), F.try_to_date(t, "yyyy-M-d"))


def log10_positive(col: Column | str) -> Column:
    """Base-10 logarithm, null for zero, negative or null input."""
    c = _c(col)
    return F.when(c > 0, F.log10(c))


def unlog10(col: Column | str, scale: int = 2) -> Column:
    """Ten to the power of a logged value, rounded half-even to ``scale`` decimals."""
    return F.bround(F.pow(F.lit(10.0), _c(col)), scale)


def month_sin(month: Column | str) -> Column:
    return F.sin(F.lit(2.0 * math.pi) * _c(month) / F.lit(12.0))


def month_cos(month: Column | str) -> Column:
    return F.cos(F.lit(2.0 * math.pi) * _c(month) / F.lit(12.0))


def truncate_list(col: Column | str, n: int = 5, sep: str = ", ", out_sep: str | None = None) -> Column:
    """Keep the first ``n`` items of a delimited list; items are not trimmed."""
    pattern = "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in sep)
    items = F.split(_c(col), pattern)
    return F.array_join(F.slice(items, 1, n), out_sep if out_sep is not None else sep)


def split_tokens(col: Column | str, sep: str = ",") -> Column:
    """Split a list cell at ``sep`` and trim white space around every item."""
    pattern = "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in sep)
    return F.transform(F.split(_c(col), pattern), lambda x: strip_ws(x))


def nan_to_null(col: Column | str) -> Column:
    c = _c(col)
    return F.when(~F.isnan(c), c)


def blockbuster_ratio(budget: Column | str, income: Column | str) -> Column:
    """income / budget; null when either is null or the budget is zero."""
    b, i = _c(budget), _c(income)
    return F.when(b != 0, i / b)


def blockbuster_hit(budget: Column | str, income: Column | str,
                    min_budget: float = 100_000_000.0, min_ratio: float = 3.0) -> Column:
    """1 for a film with budget >= 100 million and gross >= 3x budget, else 0 (never null)."""
    b = _c(budget)
    ratio = blockbuster_ratio(budget, income)
    return F.when((b >= min_budget) & (ratio >= min_ratio), F.lit(1)).otherwise(F.lit(0))
