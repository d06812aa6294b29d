"""Helpers for running the built-in queries and comparing their results."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from platewise.plans.catalog import load_sql_statements

TABLES = ["dishes", "menus", "prices", "price_lists", "carbon_factors", "dish_sales"]
STATEMENTS = load_sql_statements()


@dataclass
class QueryResult:
    name: str
    table: pa.Table
    data_dir: str

    @property
    def rows(self) -> list[tuple]:
        return table_to_rows(self.table)

    @property
    def records(self) -> list[dict]:
        return self.table.to_pylist()

    def stored(self, table_name: str) -> list[dict]:
        """Read the rows of an input table."""
        return pq.read_table(f"{self.data_dir}/{table_name}.parquet").to_pylist()

    def stated(self, query_name: str) -> list[dict]:
        """Run a query's reference SQL on the same input data and return the rows."""
        return run_sql(STATEMENTS[query_name], self.data_dir).to_pylist()


def running(queries: str | Iterable[str], *datasets: str):
    """Parametrize a test over each query and dataset, passing the result through the ``outcome`` fixture."""
    cases = [
        (name, dataset)
        for name in ([queries] if isinstance(queries, str) else queries)
        for dataset in datasets
    ]
    return pytest.mark.parametrize("outcome", cases, indirect=True, ids="-".join)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{Path(data_dir) / table}.parquet'"
            )
        return pa.table(connection.sql(statement))


def table_to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(table_to_rows(actual), table_to_rows(expected))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    actual = sorted(map(tuple, actual), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _row_sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
