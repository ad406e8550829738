"""Fixtures for the corpus operator tests."""

import pytest

from rowmend.llm.vocabulary import load_vocabulary
from tests.support import session_settings


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Use few shuffle partitions, since these jobs have many small stages."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def vocabulary(spark):
    return load_vocabulary(spark)
