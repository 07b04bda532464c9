import pytest


@pytest.fixture(scope="session")
def make(spark):
    """Small tables from tuples; texts are made up for the tests."""
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)
    return table
