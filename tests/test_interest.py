import datetime as dt
import tempfile

from marquee.streaming.interest_stream import follow_interest

MONDAY = dt.date(2022, 2, 28)
PEOPLE = "candidate_id long, main_actor string, second_actor string, third_actor string, director string, writer string, production_company string"


def test_requests_count_once_in_their_own_week(spark):
    """Made-up films and requests, delivered in two parts with repeats and a late one."""
    films = spark.createDataFrame([(1, "Al", "al ", "Bo", "Al", None, ""), (2, "Bo", None, None, None, "Wr", "Co")], PEOPLE)
    at = dt.datetime(2022, 3, 1, 23, 59)
    first = [(1, "actor", " AL", at), (1, "actor", " AL", at), (2, "actor", "bo", at), (3, "title", "Al", at), (4, "actor", None, at),
             (5, "company", " ", at), (6, "writer", "Al", at)]
    second = [(2, "actor", "bo", at), (7, "director", "Al", at + dt.timedelta(days=5)), (8, "company", "CO", at - dt.timedelta(days=30)),
              (9, "actor", "Al", dt.datetime(2022, 3, 7))]
    inbox, out = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")

    def deliver(rows, name):
        requests = spark.createDataFrame(rows, "lookup_id long, kind string, query_text string, requested_at timestamp_ntz")
        requests.coalesce(1).write.parquet(f"{inbox}/{name}")
        return {(r["candidate_id"], r["week"]): (r["searches"], r["names"]) for r in follow_interest(spark, f"{inbox}/*", films, out).collect()}

    assert deliver(first, "a") == {(1, MONDAY): (2, ["al", "bo"]), (2, MONDAY): (1, ["bo"])}
    assert deliver(second, "b") == {(1, MONDAY): (3, ["al", "bo"]), (2, MONDAY): (1, ["bo"]), (1, MONDAY + dt.timedelta(7)): (1, ["al"]),
                                    (2, dt.date(2022, 1, 24)): (1, ["co"])}
