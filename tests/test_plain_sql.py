"""Check that every query with a plain SQL equivalent returns the same results as that SQL."""

import pytest

from rollbook.plain_sql import has_statement, statement
from rollbook.queries import available_queries
from tests.support import ComparisonRunner

QUERIES = {
    name: query for name, query in available_queries().items() if has_statement(name)
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    with ComparisonRunner(spark, request, QUERIES, statement) as runner:
        yield runner


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["awkward_data"])
def test_query_on_corrupted_registers(comparisons, data, name):
    comparisons.check(data, name)


@pytest.mark.parametrize(
    "name",
    [
        "node_panel",
        "location_nodes",
        "municipality_codebook",
        "household_lineages",
        "publish_node_files",
        "stored_network",
        "area_outlines_in_degrees",
        "residence_at_death",
    ],
)
@pytest.mark.parametrize("data", ["small_data", "no_data"])
def test_query_on_realistic_and_empty_registers(comparisons, data, name):
    comparisons.check(data, name)
