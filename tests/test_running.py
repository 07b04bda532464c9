"""The skew-safe segmented scan and global positions against brute-force pandas versions."""

import random

import pandas as pd
from pyspark.sql import functions as F

from marquee.operators.ordering import contiguous_fold, global_index, time_series_first_train_fold, \
    time_series_test_fold
from marquee.operators.running import Lag, large_keys, running_by_key


def _rows(n=400, seed=3):
    rnd = random.Random(seed)
    rows = []
    for seq in rnd.sample(range(10_000), n):
        # One hot key holds about a third of the rows; a few keys are null.
        key = "hot" if rnd.random() < 0.35 else (None if rnd.random() < 0.03 else f"k{rnd.randint(0, 30)}")
        year = None if rnd.random() < 0.1 else rnd.randint(1990, 1995)
        value = None if rnd.random() < 0.2 else float(rnd.randint(0, 5))
        rows.append((seq, key, year, value))
    return rows


def _brute(rows):
    df = pd.DataFrame(rows, columns=["seq", "key", "year", "v"])
    df["ysort"] = df["year"].fillna(-1)
    out = {}
    for key, g in df[df.key.notna()].groupby("key"):
        g = g.sort_values(["ysort", "seq"])
        prev = 0.0
        total = None
        for i, (_, r) in enumerate(g.iterrows()):
            if not pd.isna(r.v):
                total = (total or 0.0) + r.v
            out[r.seq] = (i + 1, total, prev if i == 0 else prev_v)
            prev_v = None if pd.isna(r.v) else r.v
    return out


def test_running_by_key_matches_brute_force_with_many_chunks(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "seq bigint, key string, year int, v double")
    got = running_by_key(df, ["key"], [F.col("year").asc_nulls_first(), F.col("seq").asc()], count="n",
                         sums={"s": F.col("v")}, lags={"p": Lag(F.col("v"), 0.0)}, chunks=16).collect()
    expected = _brute(rows)
    assert len(got) == len(rows)
    for r in got:
        if r["key"] is None:
            assert r["n"] is None and r["s"] is None and r["p"] is None
            continue
        n, s, p = expected[r["seq"]]
        assert r["n"] == n
        assert (r["s"] is None and s is None) or abs(r["s"] - s) < 1e-9
        assert (r["p"] is None and p is None) or abs(r["p"] - p) < 1e-9


def test_running_by_key_is_independent_of_chunk_count(spark):
    rows = _rows(200, seed=9)
    df = spark.createDataFrame(rows, "seq bigint, key string, year int, v double")
    order = [F.col("year").asc_nulls_first(), F.col("seq").asc()]
    a = {r["seq"]: r["n"] for r in running_by_key(df, ["key"], order, count="n", chunks=1).collect()}
    b = {r["seq"]: r["n"] for r in running_by_key(df.repartition(7), ["key"], order, count="n", chunks=32).collect()}
    assert a == b


def test_large_and_other_keys_get_the_same_running_values(spark):
    df = spark.createDataFrame(_rows(seed=5), "seq bigint, key string, year int, v double").persist()
    found = df.where(F.xxhash64("key").isin(large_keys(df, ["key"], 10))).select("key").distinct().collect()
    assert [r["key"] for r in found] == ["hot"]

    def run(**options):
        got = running_by_key(df, ["key"], [F.col("year").asc_nulls_first(), F.col("seq").asc()], count="n",
                             sums={"s": F.col("v")}, lags={"p": Lag(F.col("v"), 0.0)}, **options)
        return got.dtypes, sorted(map(tuple, got.collect()), key=lambda r: r[1])

    whole = run(chunks=10)
    assert run(chunks=10, keep_input=False) == whole
    # No key can hold more than all rows, so all take the plain window.
    assert run(chunks=1, keep_input=False) == whole


def test_global_index_is_dense_and_ordered(spark):
    rnd = random.Random(1)
    rows = [(i, rnd.choice([0, 0, 0, 5, 7, None])) for i in range(500)]  # many ties on the leading key
    df = spark.createDataFrame(rows, "id int, b int").repartition(5)
    got = global_index(df, [F.col("b").asc_nulls_first(), F.col("id").asc()], "pos", total="n").collect()
    expected = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[0]))
    by_pos = sorted(got, key=lambda r: r["pos"])
    assert [r["pos"] for r in by_pos] == list(range(500))
    assert [r["id"] for r in by_pos] == [r[0] for r in expected]
    assert {r["n"] for r in got} == {500}


def test_fold_rules(spark):
    df = spark.range(20).select(F.col("id").alias("pos"))
    rows = df.select("pos", contiguous_fold(F.col("pos"), F.lit(12)).alias("c"),
                     time_series_test_fold(F.col("pos"), F.lit(20)).alias("t"),
                     time_series_first_train_fold(F.col("pos"), F.lit(20)).alias("f")).orderBy("pos").collect()
    sizes = pd.Series([r["c"] for r in rows[:12]]).value_counts().sort_index().tolist()
    assert sizes == [3, 3, 2, 2, 2]
    starts = [next(r["pos"] for r in rows if r["t"] == i) for i in range(5)]
    assert starts == [5, 8, 11, 14, 17]
    assert rows[4]["f"] == 0 and rows[5]["f"] == 1 and rows[17]["f"] is None
