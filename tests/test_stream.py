import datetime as dt
import os
import tempfile

from marquee.streaming import search_stream
from marquee.streaming.search_stream import run_search_request_stream, run_search_stream

# Requests and films are made up for the test.
FILMS = [("t1", "Al, Bo", "Di", "Wr", "Studio"), ("t1", "Al, Bo", "Di", "Wr", "Studio"),
         ("t2", "Al", "Di, Ed", None, "Studio")]
T = dt.datetime(2022, 3, 1)
FIRST = [(1, "actor", " Al ", T), (2, "director", "Di", T), (3, "title", "x", T), (4, "actor", None, T),
         (1, "actor", " Al ", T)]
SECOND = [(5, "company", "Studio", T), (2, "director", "Di", T),
          (6, "writer", "Wr", T - dt.timedelta(days=30))]  # a late request still counts


def _write(spark, rows, folder, name):
    df = spark.createDataFrame(rows, "lookup_id bigint, kind string, query_text string, requested_at timestamp_ntz")
    df.coalesce(1).write.parquet(f"{folder}/{name}")


def test_stream_restarts_without_losing_or_repeating(spark):
    movies = spark.createDataFrame(FILMS, "imdb_title_id string, actors string, director string, writer string, "
                                          "production_company string")
    inbox = tempfile.mkdtemp(prefix="run-")
    out = tempfile.mkdtemp(prefix="run-") + "/answers"
    _write(spark, FIRST, inbox, "lookups_1")
    first = run_search_stream(spark, inbox + "/*", movies, out, file_pattern="*.parquet")
    assert {r["lookup_id"] for r in first.collect()} == {1, 2, 4}
    _write(spark, SECOND, inbox, "lookups_2")
    again = run_search_stream(spark, inbox + "/*", movies, out, file_pattern="*.parquet").collect()
    got = {r["lookup_id"]: (r["name"], r["films"]) for r in again}
    assert len(again) == len(got)
    assert got == {1: ("Al", 2), 2: ("Di", 2), 4: (None, 0), 5: ("Studio", 2), 6: ("Wr", 1)}


def test_tables_may_be_folders_and_an_interrupted_start_is_harmless(spark):
    movies = spark.createDataFrame(FILMS, "imdb_title_id string, actors string, director string, writer string, "
                                          "production_company string")
    tables, out = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    _write(spark, FIRST + SECOND, tables, "lookups.parquet")
    movies.write.parquet(f"{tables}/movies.parquet")
    # What a start leaves that is stopped while it counts the names.
    os.makedirs(f"{out}/name_counts/_temporary/0")
    for _ in range(2):
        got = {r["lookup_id"]: r["films"] for r in run_search_request_stream(spark, tables, out).collect()}
        assert got == {1: 2, 2: 2, 4: 0, 5: 2, 6: 1}


def test_parts_of_the_name_counts_grow_with_the_catalogue(spark, monkeypatch):
    monkeypatch.setattr(search_stream, "FILMS_PER_TASK", 10)
    films = spark.createDataFrame([(f"t{i}", "Al, Bo, Al", None, None, "Studio") for i in range(100)],
                                  "imdb_title_id string, actors string, director string, writer string, production_company string")
    counts = search_stream.name_film_counts(films)
    assert {tuple(r) for r in counts.collect()} == {("actor", "Al", 100), ("actor", "Bo", 100), ("company", "Studio", 100)}
    assert ", 11), REPARTITION_BY_NUM" in counts._jdf.queryExecution().executedPlan().toString()
