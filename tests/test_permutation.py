import pytest
from pyspark.sql import functions as F

from marquee.operators.ordering import permuted_position


@pytest.mark.parametrize("n", [1, 2, 3, 7, 100, 1001])
def test_positions_are_permuted_one_to_one(spark, n):
    rows = spark.range(n).crossJoin(spark.range(5).withColumnRenamed("id", "key"))
    got = rows.select("key", "id", permuted_position(F.col("id"), F.lit(n).cast("bigint"), F.col("key")).alias("to")).collect()
    orders = [[r["to"] for r in sorted(got, key=lambda r: r["id"]) if r["key"] == k] for k in range(5)]
    assert all(sorted(o) == list(range(n)) for o in orders)
    if n >= 100:
        assert len({tuple(o) for o in orders}) == 5
        moved = [abs(a - b) for o in orders for a, b in enumerate(o)]
        assert 0.28 < sum(moved) / len(moved) / n < 0.38
