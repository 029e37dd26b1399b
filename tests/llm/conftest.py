"""Fixtures for the corpus operator tests."""

import pytest

from changewell.session import overridden


@pytest.fixture
def small_batches(spark, many_tasks):
    """Simulate a large corpus by spreading a few documents across many tasks and Arrow batches."""
    with overridden(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
            "spark.sql.shuffle.partitions": "4",
        },
    ):
        yield
