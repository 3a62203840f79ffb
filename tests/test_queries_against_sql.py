"""Tests that every query with a SQL equivalent returns the same rows as DuckDB."""

import pytest

from tests.comparing import assert_same_rows, run_sql
from tickflow.plans import (
    bars,
    bars_sql,
    daily,
    daily_sql,
    feed,
    feed_sql,
    predictions,
    predictions_sql,
    scoring,
    scoring_sql,
    snapshots,
    snapshots_sql,
    trades,
    trades_sql,
)

SQL_MODULES = {
    bars: bars_sql,
    daily: daily_sql,
    feed: feed_sql,
    predictions: predictions_sql,
    scoring: scoring_sql,
    snapshots: snapshots_sql,
    trades: trades_sql,
}

QUERY_SQL_CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for query_module, sql_module in SQL_MODULES.items()
    for name, query in vars(query_module).items()
    if getattr(query, "__module__", None) == query_module.__name__
    and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("query", "statement"), QUERY_SQL_CASES)
def test_query_matches_reference_sql(spark, tables, small_tables, query, statement):
    # Evaluating the network as a recursive CTE is slow, so those statements use the smaller tables.
    data_dir = small_tables if "RECURSIVE" in statement else tables
    expected = run_sql(statement, data_dir)
    assert len(expected) > 0
    assert_same_rows(query(spark, data_dir).toArrow(), expected)
