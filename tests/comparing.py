"""Helpers for comparing Spark results with DuckDB results or hand-computed expected rows."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickflow.schemas import TABLE_SCHEMAS
from tickflow.sources.tables import table_path

TOLERANCE = 1e-9


def run_sql(statement: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB SQL statement with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'; SET enable_progress_bar = false")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        for name, table in extra_tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(statement))


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by the non-float columns first, then by the float columns rounded to float32."""
    exact_cols = {
        field.name: table[field.name]
        for field in table.schema
        if not pa.types.is_floating(field.type)
    }
    rounded_cols = {
        name: table[name].to_numpy().astype(np.float32)
        for name in table.column_names
        if name not in exact_cols
    }
    sort_keys = pa.table(exact_cols | rounded_cols)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and comparing floats within ``TOLERANCE``."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                TOLERANCE,
                TOLERANCE,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), field.name
