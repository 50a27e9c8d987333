"""Test that queries expressible in SQL return the same results as their reference SQL definitions."""

import duckdb
import pytest

from tests.comparison import DEFINITIONS, assert_same_rows
from tillhouse.llm.queries import (
    benchmark_contamination,
    jaccard_components,
    nearest_vectors,
)


@pytest.mark.parametrize(
    "query", [benchmark_contamination, jaccard_components, nearest_vectors]
)
def test_query_matches_sql_definition(spark, medium, query):
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{medium}/{table}.parquet").create_view(table)
        expected = connection.sql(DEFINITIONS[query.__name__])
        actual_df = query(spark, medium)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df.collect(), expected.fetchall())
