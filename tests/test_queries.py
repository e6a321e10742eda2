"""Test that every query with reference SQL returns the same result as that SQL."""

import itertools

import pytest

from barovane import scratch
from barovane.queries import catalog
from tests.comparison import assert_matches_sql
from tests.concurrency import run_cases

QUERIES = {name: query for name, query in catalog().items() if query.sql}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, awkward):
    def compare_with_sql(name: str, snapshot: str) -> None:
        snapshot_dir = awkward if snapshot == "awkward" else str(data_dir / snapshot)
        with scratch.cleanup(spark):
            assert_matches_sql(
                QUERIES[name].run(spark, snapshot_dir), QUERIES[name].sql, snapshot_dir
            )

    return run_cases(request, test_query_matches_its_sql, compare_with_sql)


@pytest.mark.parametrize(
    "name, snapshot", list(itertools.product(QUERIES, ["sf0.001", "awkward"]))
)
def test_query_matches_its_sql(comparisons, name, snapshot):
    comparisons[name, snapshot].result()


def test_every_query_has_description():
    assert all(query.purpose.endswith(".") for query in catalog().values())
