"""Weekly interest in the people and companies behind unreleased films, from the stream of search requests.

The stream drops repeated deliveries and keeps what each request asked for, and when, in a table; its checkpoint
lets a stopped job go on without losing or repeating requests.  The weekly counts are then made from that table,
so late requests count in their own week, and films planned later find the interest of earlier weeks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.parsing import strip_ws
from marquee.plans.output import fresh_output_path, write_and_read
from marquee.sources.catalog import LOOKUPS_SCHEMA, TableSet

# Columns of a candidate film that each kind of search can name.
NAMED_BY = {"actor": ["main_actor", "second_actor", "third_actor"], "director": ["director"], "writer": ["writer"],
            "company": ["production_company"]}


def _plain(name: str) -> Column:
    return F.lower(strip_ws(name))


def weekly_interest(searches: DataFrame, candidates: DataFrame) -> DataFrame:
    """Searches per candidate and week (its Monday), with the distinct names searched for.

    ``searches`` holds ``kind``, ``name`` and ``week`` of each request.  They are counted per name before they
    meet the films, so a name that everyone searches for stays one row a week.
    """
    counts = searches.groupBy("kind", "name", "week").agg(F.count(F.lit(1)).alias("searches"))
    people = F.array(*[F.struct(F.lit(kind).alias("kind"), _plain(c).alias("name")) for kind, columns in NAMED_BY.items() for c in columns])
    named = candidates.select("candidate_id", F.explode(people).alias("p")).select("candidate_id", "p.*").where("name != ''").distinct()
    return counts.join(named, ["kind", "name"]).groupBy("candidate_id", "week").agg(
        F.sum("searches").alias("searches"), F.array_sort(F.collect_set("name")).alias("names"))


def follow_interest(spark: SparkSession, requests_dir: str, candidates: DataFrame, output_dir: str,
                    file_pattern: str = "*.parquet") -> DataFrame:
    """Take in every request file available now and return the weekly counts, written to a table under ``output_dir``.

    Calling it again with the same ``output_dir`` resumes from the saved progress.  Requests without a text or a
    time, and title searches, concern nobody.
    """
    requests = spark.readStream.schema(LOOKUPS_SCHEMA).option("pathGlobFilter", file_pattern).parquet(requests_dir)
    day = F.to_date("requested_at")
    asked = (requests.where(F.col("kind").isin(*NAMED_BY)).dropDuplicates(["lookup_id"])
             .select("kind", _plain("query_text").alias("name"), F.date_sub(day, F.weekday(day)).alias("week"))
             .where("name != '' and week is not null"))
    query = (asked.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{output_dir}/checkpoint")
             .option("path", f"{output_dir}/searches").trigger(availableNow=True).start())
    query.awaitTermination()
    searches = spark.read.schema(asked.schema).parquet(f"{output_dir}/searches")
    return write_and_read(weekly_interest(searches, candidates), f"{output_dir}/weeks/{uuid.uuid4().hex}")


def run_candidate_interest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Week by week, how often users search for the people and companies behind each candidate film."""
    out = output_dir or fresh_output_path(spark, "candidate_interest")
    # The table may be one file or a folder of files; as a pattern its path covers both.
    return follow_interest(spark, f"{tables_dir}/lookups.parque[t]", TableSet(spark, tables_dir).candidates, out)


CANDIDATE_INTEREST_SQL = """
WITH requests AS (SELECT DISTINCT ON (lookup_id) kind, lower(regexp_replace(query_text, '^\\s+|\\s+$', '', 'g')) AS name,
                         CAST(date_trunc('week', requested_at) AS DATE) AS week FROM lookups),
people AS (SELECT candidate_id, 'actor' AS kind, unnest([main_actor, second_actor, third_actor]) AS name FROM candidates
  UNION ALL SELECT candidate_id, 'director', director FROM candidates
  UNION ALL SELECT candidate_id, 'writer', writer FROM candidates
  UNION ALL SELECT candidate_id, 'company', production_company FROM candidates),
named AS (SELECT DISTINCT candidate_id, kind, lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS name FROM people)
SELECT candidate_id, week, count(*) AS searches, list_sort(list(DISTINCT name)) AS names
FROM requests JOIN named USING (kind, name) WHERE name <> '' GROUP BY candidate_id, week
"""
