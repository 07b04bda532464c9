"""Collapsing exact repeated catalogue rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_films(movies: DataFrame, key: str = "imdb_title_id") -> DataFrame:
    """One row per film id.

    Rows that share a film id are exact copies, so keeping any one of them is
    the same as a full-row distinct, but only the id is hashed and columns that
    later steps do not use are pruned from the shuffle.
    """
    return movies.dropDuplicates([key])
