"""Cleaning jobs: raw catalogue text to typed columns, money in dollars, popularity tiers.

None of these jobs needs a shuffle except where a count or total per group is
attached (tiers, company totals) or rows are numbered in an order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import parsing as P
from marquee.operators.careers import with_hits
from marquee.operators.crew import add_tiers, frequency_encode, group_total
from marquee.operators.currency import (filter_frequent_groups, fx_convert, fx_convert_fallback,
                                        leading_token)
from marquee.operators.inflation import inflation_adjust
from marquee.operators.ordering import global_index
from marquee.plans import duckdb_sql as Q
from marquee.plans.output import fresh_output_path, write_and_read
from marquee.sources.catalog import MODEL_COLUMNS, TableSet

CANDIDATE_SCORING_SCHEMA = [
    ("candidate_id", "bigint"), ("year", "int"), ("duration", "int"), ("budget", "double"),
    ("genre", "string"), ("date_published", "string"), ("avg_vote", "double"), ("country", "string"),
]


def model_rows(movies: DataFrame) -> DataFrame:
    """The thirteen modelling columns, rows with a null in any of them dropped."""
    return movies.select(*MODEL_COLUMNS).na.drop("any", subset=MODEL_COLUMNS)


def require_parsed(df: DataFrame, pairs: dict[str, str]) -> None:
    """Fail when a non-null raw value (key) produced a null parsed value (value); one aggregate job."""
    bad = df.agg(*[F.sum((F.col(raw).isNotNull() & F.col(out).isNull()).cast("int")).alias(raw)
                   for raw, out in pairs.items()]).first()
    failed = {raw: bad[raw] for raw in pairs if bad[raw]}
    if failed:
        raise ValueError(f"values that do not parse, per column: {failed}")


def clean_movie_rows(movies: DataFrame, currencies: DataFrame, strict: bool = False) -> DataFrame:
    """Typed catalogue rows: dollar budget, bigint gross and its log10, int year and duration, a date.

    Text that does not parse becomes null; with ``strict=True`` the job fails instead.
    """
    rows = fx_convert(model_rows(movies), currencies, "budget", "budget_usd")
    typed = rows.withColumns({
        "_raw_year": F.col("year"), "_raw_duration": F.col("duration"), "_raw_date": F.col("date_published"),
        "year": P.parse_int("year"),
        "duration": P.parse_int("duration"),
        "date_published": P.parse_date("date_published"),
        "gross": P.parse_gross("worlwide_gross_income"),
    }).withColumn("log_gross", P.log10_positive("gross"))
    if strict:
        require_parsed(typed, {"_raw_year": "year", "_raw_duration": "duration", "_raw_date": "date_published",
                               "worlwide_gross_income": "gross", "budget": "budget_usd"})
    return typed.select("imdb_title_id", "title", "year", "date_published", "genre", "duration",
                        "country", "director", "writer", "production_company", "actors",
                        "budget_usd", "gross", "log_gross")


# ---------------------------------------------------------------- column cleaning jobs

def run_split_money(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw budget text split into its currency token and integer amount."""
    m = TableSet(spark, tables_dir).movies
    return m.select("imdb_title_id", "budget", P.money_currency("budget").alias("currency"),
                    P.money_amount("budget").alias("amount"))


SPLIT_MONEY_SQL = f"""
SELECT imdb_title_id, budget, {Q.money_currency('budget')} AS currency,
       {Q.money_amount('budget')} AS amount FROM movies
"""


def run_clean_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worldwide gross text parsed to an integer amount (currency token ignored)."""
    m = TableSet(spark, tables_dir).movies
    return m.select("imdb_title_id", "worlwide_gross_income",
                    P.parse_gross("worlwide_gross_income").alias("gross"))


CLEAN_INCOME_SQL = f"""
SELECT imdb_title_id, worlwide_gross_income, {Q.money_amount('worlwide_gross_income')} AS gross
FROM movies
"""


def run_clean_integers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year and duration text as integers; anything but plain digits is null."""
    m = TableSet(spark, tables_dir).movies
    return m.select("imdb_title_id", P.parse_int("year").alias("year"),
                    P.parse_int("duration").alias("duration"))


CLEAN_INTEGERS_SQL = f"""
SELECT imdb_title_id, {Q.parse_int('year')} AS year, {Q.parse_int('duration')} AS duration FROM movies
"""


def run_clean_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publication date text as dates (y-M-d, y-M or y)."""
    m = TableSet(spark, tables_dir).movies
    return m.select("imdb_title_id", P.parse_date("date_published").alias("date_published"))


CLEAN_DATES_SQL = f"""
SELECT imdb_title_id, {Q.parse_date('date_published')} AS date_published FROM movies
"""


def run_log_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base-10 logarithm of the parsed worldwide gross."""
    m = TableSet(spark, tables_dir).movies
    g = m.select("imdb_title_id", P.parse_gross("worlwide_gross_income").alias("gross"))
    return g.withColumn("log_gross", P.log10_positive("gross"))


LOG_SCALE_SQL = f"""
SELECT imdb_title_id, gross, CASE WHEN gross > 0 THEN log10(gross) END AS log_gross
FROM (SELECT imdb_title_id, {Q.money_amount('worlwide_gross_income')} AS gross FROM movies)
"""


def run_unlog_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged gross turned back into dollars rounded to cents."""
    logged = run_log_scale(spark, tables_dir).where(F.col("gross") > 0)
    return logged.select("imdb_title_id", "log_gross", P.unlog10("log_gross").alias("dollars"))


def run_month_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publication month encoded as a point on the unit circle."""
    m = TableSet(spark, tables_dir).movies
    d = m.select("imdb_title_id", F.month(P.parse_date("date_published")).alias("month"))
    return d.withColumns({"month_sin": P.month_sin("month"), "month_cos": P.month_cos("month")})


MONTH_CYCLE_SQL = f"""
SELECT imdb_title_id, month, sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos
FROM (SELECT imdb_title_id, month({Q.parse_date('date_published')}) AS month FROM movies)
"""


def run_truncate_list(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Cast lists cut to their first n names."""
    m = TableSet(spark, tables_dir).movies
    return m.select("imdb_title_id", P.truncate_list("actors", n).alias("actors"))


TRUNCATE_LIST_SQL = """
SELECT imdb_title_id, array_to_string(string_split(actors, ', ')[1:5], ', ') AS actors FROM movies
"""


# ---------------------------------------------------------------- money and filters

def run_fx_convert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw budgets converted to whole US dollars; unknown currencies give zero."""
    t = TableSet(spark, tables_dir)
    out = fx_convert(t.movies.select("imdb_title_id", "budget"), t.currencies, keep_parts=True)
    return out.select("imdb_title_id", "currency", "amount", "budget_usd")


FX_CONVERT_SQL = f"""
SELECT m.imdb_title_id, {Q.money_currency('m.budget')} AS currency, {Q.money_amount('m.budget')} AS amount,
       {Q.fx_usd('m.budget', 'c.value')} AS budget_usd
FROM movies m LEFT JOIN currencies c ON c."in" = {Q.money_currency('m.budget')}
"""


def run_fx_convert_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw budgets converted with the older rules; unknown currencies keep their amount."""
    t = TableSet(spark, tables_dir)
    out = fx_convert_fallback(t.movies.select("imdb_title_id", "budget"), t.currencies, keep_parts=True)
    return out.select("imdb_title_id", "currency", "amount", "budget_usd")


FX_CONVERT_FALLBACK_SQL = f"""
SELECT imdb_title_id, currency, amount,
  CASE WHEN amount IS NULL THEN NULL WHEN currency = '$' THEN CAST(amount AS DOUBLE)
       WHEN currency = 'DEM' THEN amount * 0.576 WHEN currency = 'FRF' THEN amount * 0.172
       ELSE amount * coalesce(rate, 1.0) END AS budget_usd
FROM (SELECT m.imdb_title_id, {Q.money_currency('m.budget')} AS currency,
             {Q.money_amount('m.budget')} AS amount, c.value AS rate
      FROM movies m LEFT JOIN currencies c ON c."in" = {Q.money_currency('m.budget')})
"""


def run_inflation_adjust(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit budgets and incomes restated in dollars of the price index's latest year."""
    t = TableSet(spark, tables_dir)
    c = t.credits.select("credit_seq", "year", "budget", "income")
    out = inflation_adjust(c, t.price_index, {"budget": "budget_adj", "income": "income_adj"})
    return out.select("credit_seq", "year", "budget_adj", "income_adj")


INFLATION_ADJUST_SQL = """
SELECT c.credit_seq, c.year, c.budget * t.cpi / p.cpi AS budget_adj, c.income * t.cpi / p.cpi AS income_adj
FROM credits c
LEFT JOIN price_index p ON c.year IS NOT NULL AND p.year = least(c.year, 2018)
CROSS JOIN (SELECT cpi FROM price_index ORDER BY year DESC LIMIT 1) t
"""


def run_drop_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thirteen modelling columns with incomplete rows dropped."""
    return model_rows(TableSet(spark, tables_dir).movies)


DROP_NULL_ROWS_SQL = f"""
SELECT {', '.join(MODEL_COLUMNS)} FROM movies
WHERE {' AND '.join(c + ' IS NOT NULL' for c in MODEL_COLUMNS)}
"""


def run_filter_budget(spark: SparkSession, tables_dir: str, floor: int = 100) -> DataFrame:
    """Films whose dollar budget exceeds a floor (100 by default)."""
    t = TableSet(spark, tables_dir)
    out = fx_convert(t.movies.select("imdb_title_id", "budget"), t.currencies)
    return out.where(F.col("budget_usd") > floor)


FILTER_BUDGET_SQL = f"""
SELECT * FROM (
  SELECT m.imdb_title_id, m.budget, {Q.fx_usd('m.budget', 'c.value')} AS budget_usd
  FROM movies m LEFT JOIN currencies c ON c."in" = {Q.money_currency('m.budget')})
WHERE budget_usd > 100
"""


def run_filter_equals(spark: SparkSession, tables_dir: str, value: str = "USA") -> DataFrame:
    """Films whose whole country cell equals a value (USA by default)."""
    m = TableSet(spark, tables_dir).movies
    return m.where(F.col("country") == F.lit(value)).select("imdb_title_id", "title", "country")


FILTER_EQUALS_SQL = "SELECT imdb_title_id, title, country FROM movies WHERE country = 'USA'"


def run_filter_frequent_groups(spark: SparkSession, tables_dir: str, min_rows: int = 45) -> DataFrame:
    """Films whose budget currency occurs in more than ``min_rows`` rows."""
    m = TableSet(spark, tables_dir).movies.select("imdb_title_id", "budget")
    with_cur = m.withColumn("currency", leading_token("budget"))
    return filter_frequent_groups(with_cur, "currency", min_rows).select("imdb_title_id", "budget", "currency")


FILTER_FREQUENT_GROUPS_SQL = f"""
WITH m AS (SELECT imdb_title_id, budget, regexp_extract({Q.strip('budget')}, '^(\\S*)', 1) AS currency
           FROM movies)
SELECT imdb_title_id, budget, currency FROM m
WHERE currency IN (SELECT currency FROM m WHERE currency IS NOT NULL GROUP BY currency HAVING count(*) > 45)
"""


def run_align_to_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate rows reshaped to the fixed scoring schema."""
    return align_to_schema(TableSet(spark, tables_dir).candidates, CANDIDATE_SCORING_SCHEMA)


def align_to_schema(df: DataFrame, schema: list[tuple[str, str]]) -> DataFrame:
    """Select ``schema`` columns in order; missing ones become typed nulls, extras are dropped."""
    present = set(df.columns)
    return df.select(*[(F.col(n).cast(t) if n in present else F.lit(None).cast(t)).alias(n)
                       for n, t in schema])


ALIGN_TO_SCHEMA_SQL = """
SELECT candidate_id, year, duration, budget, genre, date_published,
       CAST(NULL AS DOUBLE) AS avg_vote, CAST(NULL AS VARCHAR) AS country FROM candidates
"""


# ---------------------------------------------------------------- whole cleaning jobs

def run_clean_movies(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean the catalogue and write it as Parquet; returns the written table."""
    t = TableSet(spark, tables_dir)
    cleaned = clean_movie_rows(t.movies, t.currencies)
    return write_and_read(cleaned, output_dir or fresh_output_path(spark, "clean_movies"))


CLEAN_MOVIES_SQL = f"""
SELECT m.imdb_title_id, m.title, {Q.parse_int('m.year')} AS year, {Q.parse_date('m.date_published')} AS date_published,
       m.genre, {Q.parse_int('m.duration')} AS duration, m.country, m.director, m.writer, m.production_company,
       m.actors, {Q.fx_usd('m.budget', 'c.value')} AS budget_usd,
       {Q.money_amount('m.worlwide_gross_income')} AS gross,
       CASE WHEN {Q.money_amount('m.worlwide_gross_income')} > 0
            THEN log10({Q.money_amount('m.worlwide_gross_income')}) END AS log_gross
FROM movies m LEFT JOIN currencies c ON c."in" = {Q.money_currency('m.budget')}
WHERE {' AND '.join('m.' + c + ' IS NOT NULL' for c in MODEL_COLUMNS)}
"""


def chronological_rows(movies: DataFrame) -> DataFrame:
    """Modelling rows with bigint gross and a date, numbered 0..n-1 by (date, id); text year and budget kept."""
    rows = model_rows(movies).withColumns({
        "gross": P.parse_gross("worlwide_gross_income"),
        "date_published": P.parse_date("date_published"),
    })
    indexed = global_index(rows, [F.col("date_published").asc_nulls_first(), F.col("imdb_title_id").asc()])
    return indexed.select("pos", "imdb_title_id", "title", "year", "date_published", "genre", "duration",
                          "country", "director", "writer", "production_company", "actors", "budget", "gross")


def run_clean_chronological(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean the catalogue for time-ordered modelling and write it; returns the written table."""
    ordered = chronological_rows(TableSet(spark, tables_dir).movies)
    return write_and_read(ordered, output_dir or fresh_output_path(spark, "clean_chronological"))


CLEAN_CHRONOLOGICAL_SQL = f"""
SELECT row_number() OVER (ORDER BY date_published ASC NULLS FIRST, imdb_title_id) - 1 AS pos, *
FROM (SELECT imdb_title_id, title, year, {Q.parse_date('date_published')} AS date_published, genre, duration,
             country, director, writer, production_company, actors, budget,
             {Q.money_amount('worlwide_gross_income')} AS gross
      FROM movies WHERE {' AND '.join(c + ' IS NOT NULL' for c in MODEL_COLUMNS)})
"""


def run_tiered_movies(spark: SparkSession, tables_dir: str, min_rows: int = 45) -> DataFrame:
    """Older cleaning rules: frequent currencies, fallback conversion, two-actor casts, tiers."""
    t = TableSet(spark, tables_dir)
    rows = model_rows(t.movies).withColumn("_cur", leading_token("budget"))
    rows = filter_frequent_groups(rows, "_cur", min_rows).drop("_cur")
    rows = fx_convert_fallback(rows, t.currencies, "budget", "budget_usd")
    date = P.parse_date("date_published")
    typed = rows.withColumns({
        "actors": P.truncate_list("actors", 2),
        "gross": P.parse_gross("worlwide_gross_income"),
        "year": P.parse_int("year"),
        "duration": P.parse_int("duration"),
        "date_published": date,
    }).withColumn("month", F.month("date_published"))
    typed = typed.withColumns({"month_sin": P.month_sin("month"), "month_cos": P.month_cos("month")})
    tiered = add_tiers(frequency_encode(typed))
    return tiered.select("imdb_title_id", "title", "year", "date_published", "month", "month_sin", "month_cos",
                         "genre", "duration", "country", "director", "writer", "production_company", "actors",
                         "budget_usd", "gross", "director_tier", "company_tier", "writer_tier")


def run_crew_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonality, crew popularity counts and tiers, company budget total, inflation-adjusted money."""
    t = TableSet(spark, tables_dir)
    rows = clean_movie_rows(t.movies, t.currencies)
    month = F.month("date_published")
    rows = rows.withColumns({"month_sin": P.month_sin(month), "month_cos": P.month_cos(month)})
    counted = add_tiers(frequency_encode(rows))
    totals = group_total(counted, "production_company", "budget_usd", "company_budget")
    adjusted = inflation_adjust(totals, t.price_index, {"budget_usd": "budget_adj", "gross": "gross_adj"})
    return adjusted.select("imdb_title_id", "title", "year", "month_sin", "month_cos", "director_count",
                           "writer_count", "company_count", "director_tier", "writer_tier", "company_tier",
                           F.col("company_budget").cast("bigint").alias("company_budget"),
                           "budget_adj", "gross_adj")


def run_blockbuster_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per credit, the gross-to-budget ratio and the blockbuster flag."""
    c = TableSet(spark, tables_dir).credits
    return with_hits(c).select("credit_seq", "ratio", "hit")


BLOCKBUSTER_FLAG_SQL = """
SELECT credit_seq, CASE WHEN budget <> 0 THEN income / budget END AS ratio,
       CASE WHEN budget >= 100000000 AND income / nullif(budget, 0) >= 3 THEN 1 ELSE 0 END AS hit
FROM credits
"""


_NOT_NULL_13 = " AND ".join(c + " IS NOT NULL" for c in MODEL_COLUMNS)

TIERED_MOVIES_SQL = f"""
WITH r AS (SELECT *, regexp_extract({Q.strip('budget')}, '^(\\S*)', 1) AS tok FROM movies WHERE {_NOT_NULL_13}),
f AS (SELECT * FROM r WHERE tok IN (SELECT tok FROM r GROUP BY tok HAVING count(*) > 45)),
m AS (SELECT f.*, {Q.money_currency('f.budget')} AS cur, {Q.money_amount('f.budget')} AS amt, c.value AS rate,
             {Q.parse_date('f.date_published')} AS d
      FROM f LEFT JOIN currencies c ON c."in" = {Q.money_currency('f.budget')}),
t AS (SELECT imdb_title_id, title, {Q.parse_int('year')} AS year, d AS date_published, month(d) AS month,
             sin(2 * pi() * month(d) / 12) AS month_sin, cos(2 * pi() * month(d) / 12) AS month_cos, genre,
             {Q.parse_int('duration')} AS duration, country, director, writer, production_company,
             array_to_string(string_split(actors, ', ')[1:2], ', ') AS actors,
             CASE WHEN amt IS NULL THEN NULL WHEN cur = '$' THEN CAST(amt AS DOUBLE)
                  WHEN cur = 'DEM' THEN amt * 0.576 WHEN cur = 'FRF' THEN amt * 0.172
                  ELSE amt * coalesce(rate, 1.0) END AS budget_usd,
             {Q.money_amount('worlwide_gross_income')} AS gross,
             count(*) OVER (PARTITION BY director) AS dc, count(*) OVER (PARTITION BY production_company) AS cc,
             count(*) OVER (PARTITION BY writer) AS wc
      FROM m)
SELECT imdb_title_id, title, year, date_published, month, month_sin, month_cos, genre, duration, country, director,
       writer, production_company, actors, budget_usd, gross, {Q.tier('dc', [0, 2, 10, 50])} AS director_tier,
       {Q.tier('cc', [0, 1, 5, 20, 50, 500])} AS company_tier, {Q.tier('wc', [0, 1, 5, 40])} AS writer_tier
FROM t
"""

CREW_FEATURES_SQL = f"""
WITH c AS ({CLEAN_MOVIES_SQL}),
k AS (SELECT *, count(*) OVER (PARTITION BY director) AS director_count,
             count(*) OVER (PARTITION BY writer) AS writer_count,
             count(*) OVER (PARTITION BY production_company) AS company_count,
             CAST(sum(budget_usd) OVER (PARTITION BY production_company) AS BIGINT) AS company_budget FROM c),
p AS (SELECT cpi FROM price_index ORDER BY year DESC LIMIT 1)
SELECT k.imdb_title_id, k.title, k.year, sin(2 * pi() * month(k.date_published) / 12) AS month_sin,
       cos(2 * pi() * month(k.date_published) / 12) AS month_cos, director_count, writer_count, company_count,
       {Q.tier('director_count', [0, 2, 10, 50])} AS director_tier, {Q.tier('writer_count', [0, 1, 5, 40])} AS writer_tier,
       {Q.tier('company_count', [0, 1, 5, 20, 50, 500])} AS company_tier, company_budget,
       k.budget_usd * p.cpi / i.cpi AS budget_adj, k.gross * p.cpi / i.cpi AS gross_adj
FROM k CROSS JOIN p LEFT JOIN price_index i ON k.year IS NOT NULL AND i.year = least(k.year, 2018)
"""

UNLOG_SCALE_SQL = f"""
SELECT imdb_title_id, log10(gross) AS log_gross, round_even(pow(10, log10(gross)), 2) AS dollars
FROM (SELECT imdb_title_id, {Q.money_amount('worlwide_gross_income')} AS gross FROM movies) WHERE gross > 0
"""
