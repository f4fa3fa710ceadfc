import pytest


@pytest.fixture(autouse=True)
def default_batches(spark):
    """Reset the pipeline's Arrow batch size limit so it does not leak into later tests."""
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
