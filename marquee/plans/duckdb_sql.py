"""SQL fragments for DuckDB expected-result queries that state what the jobs return.

The fragments spell out the same text rules as ``marquee.functions.parsing`` in
DuckDB's dialect; the expected-result queries in the job modules are built from them.
"""

from __future__ import annotations


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def money_amount(x: str) -> str:
    s = strip(x)
    return (f"(CASE WHEN regexp_matches({s}, '^(\\S+)\\s+([0-9]+)$') "
            f"THEN TRY_CAST(regexp_extract({s}, '^(\\S+)\\s+([0-9]+)$', 2) AS BIGINT) END)")


def money_currency(x: str) -> str:
    s = strip(x)
    return (f"(CASE WHEN {money_amount(x)} IS NOT NULL "
            f"THEN regexp_extract({s}, '^(\\S+)\\s+([0-9]+)$', 1) END)")


def parse_int(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_matches({s}, '^[0-9]+$') THEN TRY_CAST({s} AS INTEGER) END)"


def parse_date(x: str) -> str:
    s = strip(x)

    def part(i: int) -> str:
        return f"CAST(split_part({s}, '-', {i}) AS INTEGER)"

    return (f"(CASE WHEN regexp_matches({s}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') "
            f"THEN TRY(make_date({part(1)}, {part(2)}, {part(3)})) "
            f"WHEN regexp_matches({s}, '^[0-9]{{4}}-[0-9]{{1,2}}$') "
            f"THEN TRY(make_date({part(1)}, {part(2)}, 1)) "
            f"WHEN regexp_matches({s}, '^[0-9]{{4}}$') THEN TRY(make_date({part(1)}, 1, 1)) END)")


def fx_usd(x: str, rate: str) -> str:
    """Truncated exact-token conversion; ``rate`` is the joined currencies.value column."""
    amt = money_amount(x)
    return (f"(CASE WHEN {amt} IS NULL THEN NULL WHEN {rate} IS NULL THEN 0 "
            f"ELSE CAST(trunc({rate} * CAST({amt} AS DOUBLE)) AS BIGINT) END)")


def tier(count: str, edges: list[int]) -> str:
    whens = " ".join(f"WHEN {count} > {edges[t - 1]} AND {count} <= {edges[t]} THEN {t}"
                     for t in range(1, len(edges)))
    return f"(CASE {whens} END)"
