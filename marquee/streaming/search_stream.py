"""Answering catalogue search requests that arrive as a stream.

Requests are read with Structured Streaming from the folder that receives the
request files.  Repeated deliveries of a request id are dropped with streaming
de-duplication state (no watermark, so a request that arrives late, with an
earlier request time, is still answered once).  Each request is answered from a
static table of per-name film counts that each start builds from the catalogue in
a folder of its own beside the answers, so micro-batches join against files rather
than recomputing it, and a start that was cut short leaves nothing in the way.  Answers go to a Parquet table; the checkpoint folder holds the
progress, so a stopped job restarts where it left off without losing or
repeating answers.  For very many distinct request ids, run the session with
the RocksDB state store provider.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.parsing import strip_ws
from marquee.operators.dedupe import distinct_films
from marquee.operators.matching import LIST_KINDS, ROLE_COLUMNS, role_cells
from marquee.plans.output import fresh_output_path, write_and_read
from marquee.sources.catalog import LOOKUPS_SCHEMA, TableSet

SEARCH_KINDS = list(ROLE_COLUMNS)
FILMS_PER_TASK = 25_000


def name_film_counts(movies: DataFrame) -> DataFrame:
    """``(kind, name, films)``: distinct films naming each person or company (token mode).

    The films are dealt into parts of ``FILMS_PER_TASK``, so the names that one task gathers don't grow with the catalogue.
    """
    texts = movies.select("imdb_title_id", *ROLE_COLUMNS.values())
    films = distinct_films(texts.repartition(movies.count() // FILMS_PER_TASK + 1, "imdb_title_id"))
    items = F.when(F.col("kind").isin(*LIST_KINDS), F.split("text", ", ")).otherwise(F.array("text"))
    # Films are distinct, so a name only has to be distinct within its cell.
    pairs = role_cells(films).select("kind", F.explode(F.array_distinct(items)).alias("name")).where("name != ''")
    return pairs.groupBy("kind", "name").agg(F.count(F.lit(1)).alias("films"))


def answer_requests(requests: DataFrame, counts: DataFrame) -> DataFrame:
    """Streaming plan: searchable requests, one per id, with their film counts (0 when none)."""
    wanted = requests.where(F.col("kind").isin(*SEARCH_KINDS)).dropDuplicates(["lookup_id"])
    named = wanted.select("lookup_id", "kind", strip_ws("query_text").alias("name"), "requested_at")
    joined = named.join(counts, ["kind", "name"], "left")
    return joined.select("lookup_id", "kind", "name", "requested_at",
                         F.coalesce(F.col("films"), F.lit(0)).cast("bigint").alias("films"))


def run_search_stream(spark: SparkSession, requests_dir: str, movies: DataFrame, output_dir: str,
                      file_pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every request file available now, append answers under ``output_dir``, return the answers.

    Calling it again with the same ``output_dir`` resumes from the saved progress.
    """
    counts = write_and_read(name_film_counts(movies), f"{output_dir}/name_counts/{uuid.uuid4().hex}")
    reader = spark.readStream.schema(LOOKUPS_SCHEMA).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    answers = answer_requests(reader.parquet(requests_dir), counts)
    query = (answers.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{output_dir}/checkpoint").option("path", f"{output_dir}/answers")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(answers.schema).parquet(f"{output_dir}/answers")


def run_search_request_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Answer the ``lookups`` requests of a tables folder as a stream against its catalogue."""
    out = output_dir or fresh_output_path(spark, "search_request_stream")
    # The table may be one file or a folder of files; as a pattern its path covers both.
    return run_search_stream(spark, f"{tables_dir}/lookups.parque[t]", TableSet(spark, tables_dir).movies, out)


SEARCH_REQUEST_STREAM_SQL = """
WITH films AS (SELECT DISTINCT ON (imdb_title_id) * FROM movies),
pairs AS (
  SELECT DISTINCT 'actor' AS kind, unnest(string_split(actors, ', ')) AS name, imdb_title_id FROM films
  WHERE actors IS NOT NULL
  UNION SELECT DISTINCT 'director', unnest(string_split(director, ', ')), imdb_title_id FROM films
  WHERE director IS NOT NULL
  UNION SELECT DISTINCT 'writer', unnest(string_split(writer, ', ')), imdb_title_id FROM films
  WHERE writer IS NOT NULL
  UNION SELECT DISTINCT 'company', production_company, imdb_title_id FROM films WHERE production_company IS NOT NULL),
counts AS (SELECT kind, name, count(DISTINCT imdb_title_id) AS films FROM pairs GROUP BY kind, name),
req AS (SELECT DISTINCT ON (lookup_id) lookup_id, kind,
               regexp_replace(query_text, '^\\s+|\\s+$', '', 'g') AS name, requested_at
        FROM lookups WHERE kind IN ('actor', 'director', 'writer', 'company'))
SELECT r.lookup_id, r.kind, r.name, r.requested_at, coalesce(c.films, 0) AS films
FROM req r LEFT JOIN counts c ON c.kind = r.kind AND c.name = r.name
"""
