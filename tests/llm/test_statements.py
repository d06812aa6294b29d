"""Test queries that can be expressed in SQL against their DuckDB equivalents."""

import duckdb
import pyarrow as pa
import pytest

from platewise.llm import queries
from tests.support.compare import assert_same_table


@pytest.mark.parametrize(
    "name",
    ["benchmark_overlap", "filter_interactions", "near_duplicates", "ranked_search"],
)
def test_query_matches_reference_sql(spark, data_dirs, name):
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in ("documents", "benchmark", "labels"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dirs['medium']}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(queries.load_duckdb_sql(name)))
    assert_same_table(
        getattr(queries, name)(spark, data_dirs["medium"]).toArrow(), expected
    )
