"""Declared schemas of the raw film tables and a loader for a folder of Parquet tables.

Raw catalogue values arrive as text (money, years, dates, durations, lists), so the
schemas keep them as strings; the cleaning functions type them.  Reading with a
declared schema means no inference pass over the data and lets Catalyst prune
columns and push filters straight into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()

MOVIES_COLUMNS = [
    "imdb_title_id", "title", "year", "date_published", "genre", "duration",
    "country", "director", "writer", "production_company", "actors",
    "description", "avg_vote", "budget", "usa_gross_income", "worlwide_gross_income",
]

MOVIES_SCHEMA = T.StructType([
    T.StructField(c, T.DoubleType() if c == "avg_vote" else _S, True)
    for c in MOVIES_COLUMNS
])

# The thirteen catalogue columns the modelling jobs keep (in this order).
MODEL_COLUMNS = [
    "imdb_title_id", "title", "year", "date_published", "genre", "duration",
    "country", "director", "writer", "production_company", "actors", "budget",
    "worlwide_gross_income",
]

CREDITS_SCHEMA = T.StructType([
    T.StructField("credit_seq", T.LongType(), True),
    T.StructField("acteur_name", _S, True),
    T.StructField("title", _S, True),
    T.StructField("year", T.IntegerType(), True),
    T.StructField("budget", T.DoubleType(), True),
    T.StructField("income", T.DoubleType(), True),
    T.StructField("shifted", T.DoubleType(), True),
])

CANDIDATES_SCHEMA = T.StructType([
    T.StructField("candidate_id", T.LongType(), True),
    T.StructField("director", _S, True),
    T.StructField("main_actor", _S, True),
    T.StructField("second_actor", _S, True),
    T.StructField("third_actor", _S, True),
    T.StructField("writer", _S, True),
    T.StructField("production_company", _S, True),
    T.StructField("date_published", _S, True),
    T.StructField("genre", _S, True),
    T.StructField("title", _S, True),
    T.StructField("year", T.IntegerType(), True),
    T.StructField("duration", T.IntegerType(), True),
    T.StructField("budget", T.DoubleType(), True),
])

LOOKUPS_SCHEMA = T.StructType([
    T.StructField("lookup_id", T.LongType(), True),
    T.StructField("kind", _S, True),
    T.StructField("query_text", _S, True),
    T.StructField("requested_at", T.TimestampNTZType(), True),
])

CURRENCIES_SCHEMA = T.StructType([
    T.StructField("in", _S, True),
    T.StructField("value", T.DoubleType(), True),
])

PRICE_INDEX_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType(), True),
    T.StructField("cpi", T.DoubleType(), True),
])

SCHEMAS = {
    "movies": MOVIES_SCHEMA,
    "credits": CREDITS_SCHEMA,
    "candidates": CANDIDATES_SCHEMA,
    "lookups": LOOKUPS_SCHEMA,
    "currencies": CURRENCIES_SCHEMA,
    "price_index": PRICE_INDEX_SCHEMA,
}


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


@dataclass
class TableSet:
    """The film tables of one folder, read lazily on first use."""

    spark: SparkSession
    base_dir: str

    def _get(self, name: str) -> DataFrame:
        return load_table(self.spark, self.base_dir, name)

    @property
    def movies(self) -> DataFrame:
        return self._get("movies")

    @property
    def credits(self) -> DataFrame:
        return self._get("credits")

    @property
    def candidates(self) -> DataFrame:
        return self._get("candidates")

    @property
    def lookups(self) -> DataFrame:
        return self._get("lookups")

    @property
    def currencies(self) -> DataFrame:
        return self._get("currencies")

    @property
    def price_index(self) -> DataFrame:
        return self._get("price_index")
