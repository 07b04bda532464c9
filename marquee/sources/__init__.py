"""Readers and writers for the film tables (Parquet, CSV, JSON lines)."""

from marquee.sources.catalog import (
    CANDIDATES_SCHEMA, CREDITS_SCHEMA, CURRENCIES_SCHEMA, LOOKUPS_SCHEMA,
    MOVIES_SCHEMA, PRICE_INDEX_SCHEMA, TableSet, load_table,
)
