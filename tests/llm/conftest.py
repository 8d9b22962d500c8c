import pytest


@pytest.fixture
def rows(spark):
    """Builds a DataFrame from tuples, also from none."""
    return lambda values, schema: spark.createDataFrame(values, schema)
