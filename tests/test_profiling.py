import math

from marquee.plans.profiling import density_curve, histogram


def test_histogram_bins_cover_all_values(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 2, 3, 10]], "x double")
    rows = sorted(histogram(df, "x", 10).collect(), key=lambda r: r["bin"])
    assert [r["bin"] for r in rows] == list(range(1, 11))
    assert sum(r["count"] for r in rows) == 5 and rows[-1]["count"] == 1
    assert [r["count"] for r in rows[:3]] == [1, 2, 1]


def test_histogram_single_value(spark):
    df = spark.createDataFrame([(4.0,), (4.0,)], "x double")
    rows = sorted(histogram(df, "x", 10).collect(), key=lambda r: r["bin"])
    assert rows[0]["count"] == 2 and sum(r["count"] for r in rows) == 2


def test_density_integrates_to_one(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 2.5, 3, 7, 8]], "x double")
    rows = sorted(density_curve(df, "x", 200).collect(), key=lambda r: r["k"])
    step = rows[1]["grid"] - rows[0]["grid"]
    assert all(r["density"] > 0 for r in rows)
    assert math.isclose(sum(r["density"] for r in rows) * step, 1.0, abs_tol=0.02)
    assert density_curve(spark.createDataFrame([(1.0,)], "x double"), "x").count() == 0
