import random

import pytest
from pyspark.sql import functions as F

from marquee.llm import mixing


def brute_targets(sizes, weights=(3, 1, 2), share=1.5, cap=2):
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, fixed = share * sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in fixed]
        rest = total - sum(fixed.values())
        over = [s for s in free if rest * weight[s] / sum(weight[x] for x in free) > cap * sizes[s]]
        if not over:
            return fixed | {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        fixed |= {s: cap * sizes[s] for s in over}


def made_up_rows(seed=4):
    rng = random.Random(seed)
    sources = ["b", "a", None, "é", "Z", "tiny", "zz"]
    rows = [(i, "w " * rng.randrange(200), rng.choice(sources[:5] + ["zz"] * 20)) for i in range(3000)]
    return rows + [(9000, "x y z", "tiny"), (9001, None, "none"), (5, rows[5][1], rows[5][2]), (None, "a b", "a")]


def test_targets_and_taken_words(make):
    rows = made_up_rows()
    table = make(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(table)
    out = mixed.join(table.select("source", *mixing.row_hash("doc_id", "source", "text")).distinct(),
                     ["row_hash_1", "row_hash_2"]).collect()
    sizes, taken = {}, {}
    for r in out:
        assert 0 <= r["copies"] <= 2
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"] * r["repeats"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["repeats"] * r["copies"]
    assert sum(r["repeats"] for r in out) == len(rows)
    expected = brute_targets(sizes)
    for r in out:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(expected[r["source"]])
    for s, target in expected.items():
        assert abs(taken[s] - target) <= 3, (s, taken[s], target)
    again = mixing.mix_sources(table.repartition(5)).select(mixed.columns)
    assert again.exceptAll(mixing.mix_sources(table)).count() == 0


def test_prior_rates_tilt_documents(make):
    sizes = make([("=a", 100.0, 1.0), ("=a", 100.0, 3.0), ("=b", 50.0, 1.0)], "key string, size double, prior double")
    targets = make([("=a", 250.0, 2), ("=b", 0.0, 1)], "key string, target double, documents long")
    tilts = {r["key"]: r["tilt"] for r in mixing.source_tilts(sizes, targets).collect()}
    rate = 2.718281828459045 ** tilts["=a"]
    assert set(tilts) == {"=a"} and 100 * min(2, rate) + 100 * min(2, 3 * rate) == pytest.approx(250)


def test_mix_repeats_rows(make):
    rows = [(i, "one two", "a" if i % 2 else "b") for i in range(100)]
    table = make(rows, "copies long, text string, source string")
    taken = mixing.take_mix(table, id_column="copies")
    assert taken.columns == table.columns
    assert {r["source"]: r["n"] for r in taken.groupBy("source").agg(F.count("*").alias("n")).collect()} == {"a": 100, "b": 50}


def test_empty_table(make):
    assert mixing.mix_sources(make([], "doc_id long, text string, source string")).count() == 0


def test_nulls_in_different_columns_make_different_rows(make):
    rows = [(1, None, "a"), (1, "a", None), (2, "b", "b")]
    table = make(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(table).collect()
    assert len(mixed) == 3 and len({(r["row_hash_1"], r["row_hash_2"]) for r in mixed}) == 3
    taken = [tuple(r) for r in mixing.take_mix(table).collect()]
    assert len(taken) == sum(r["copies"] for r in mixed) and set(taken) <= set(rows)
