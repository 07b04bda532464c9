import math

import pytest
from pyspark.sql import functions as F

from marquee.functions import parsing as P


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_money_amount_and_currency(spark):
    values = ["$ 1000", "GBP 500", "$1000", "  EUR  2000 ", "1000", "$ 1 000", "$ 12.5", None,
              "$ 99999999999999999999", "\tXAU 7\n"]
    assert _one(spark, values, P.money_amount) == [1000, 500, None, 2000, None, None, None, None, None, 7]
    assert _one(spark, values, P.money_currency) == ["$", "GBP", None, "EUR", None, None, None, None, None, "XAU"]


def test_parse_int(spark):
    assert _one(spark, [" 90 ", "90.0", "TV Movie 2019", "", None, "0042", "99999999999"], P.parse_int) == [
        90, None, None, None, None, 42, None]


def test_parse_date(spark):
    import datetime as d
    got = _one(spark, ["2021-12-12", "2021-1-5", "2019", "2021-13-01", "2021-02-30", "2021-3", " 2020-02-29 ",
                       "12/12/2021", None], P.parse_date)
    assert got == [d.date(2021, 12, 12), d.date(2021, 1, 5), d.date(2019, 1, 1), None, None, d.date(2021, 3, 1),
                   d.date(2020, 2, 29), None, None]


def test_log_scale_and_unlog(spark):
    assert _one(spark, [1000, 0, -1, None], P.log10_positive, "bigint") == [3.0, None, None, None]
    assert _one(spark, [3.0, 2.0], P.unlog10, "double") == [1000.0, 100.0]


def test_month_cycle(spark):
    sins = _one(spark, [3, 6, 12], P.month_sin, "int")
    coss = _one(spark, [3, 6, 12], P.month_cos, "int")
    for (s, c), (es, ec) in zip(zip(sins, coss), [(1, 0), (0, -1), (0, 1)]):
        assert abs(s - es) < 1e-12 and abs(c - ec) < 1e-12
        assert math.isclose(s * s + c * c, 1.0)


def test_truncate_list(spark):
    got = _one(spark, ["A, B, C", "A, B", None, "A,B, C"], lambda c: P.truncate_list(c, 2))
    assert got == ["A, B", "A, B", None, "A,B, C"]


@pytest.mark.parametrize("budget,income,hit", [(1e8, 3e8, 1), (1e8, 3e8 - 1, 0), (1e8 - 1, 9e8, 0), (0.0, 5.0, 0),
                                               (None, 5.0, 0), (1e8, None, 0)])
def test_blockbuster(spark, budget, income, hit):
    df = spark.createDataFrame([(budget, income)], "b double, i double")
    assert df.select(P.blockbuster_hit("b", "i")).first()[0] == hit
