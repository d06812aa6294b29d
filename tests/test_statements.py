"""Tests that every query expressible in SQL matches its reference SQL statement."""

import math

from tests.support.compare import STATEMENTS, assert_same_table, run_sql, running


@running(STATEMENTS, "small", "awkward")
def test_query_matches_reference_sql(outcome):
    assert outcome.table.num_rows > 0
    assert_same_table(
        outcome.table, run_sql(STATEMENTS[outcome.name], outcome.data_dir)
    )


@running(
    ["analyze_dishes", "costed_lines", "profit_share", "round_measures"], "awkward"
)
def test_no_negative_zero(outcome):
    zeros = [
        value
        for row in outcome.rows
        for value in row
        if isinstance(value, float) and value == 0
    ]
    assert zeros and all(math.copysign(1, zero) > 0 for zero in zeros)
