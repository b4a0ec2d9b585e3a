import duckdb
import pytest

from rollbook.llm import queries
from rollbook.plain_sql import statement
from tests.support import rows

QUERIES_WITH_SQL = [
    "substring_dedup",
    "warc_archive",
    "top_k_search",
    "jaccard_join",
    "url_filter",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, medium_data, name):
    connection = duckdb.connect()
    for table in ("documents", "pages", "embeddings"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{medium_data}/{table}.parquet'"
        )
    expected = connection.execute(statement(name))
    actual_df = getattr(queries, name)(spark, medium_data)
    assert actual_df.columns == [column[0] for column in expected.description]
    assert rows(actual_df) == sorted(expected.fetchall())
