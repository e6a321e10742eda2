"""Fixtures for the corpus operators."""

import pytest
from hypothesis import HealthCheck, settings

from tests.llm.corpora import EDGE_CASE_ROWS, documents, add_conflicting_columns

# Keep Hypothesis examples deterministic across runs, regardless of machine load.
settings.register_profile(
    "steady",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("steady")


@pytest.fixture(scope="session")
def odd_docs(spark):
    return add_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def corpus_folder(data_dir) -> str:
    return str(data_dir / "sf0.01")
