"""Helpers for comparing results against DuckDB reference queries over the same files."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from revisit.plans.statements import statement
from revisit.sources.warehouse import TABLES


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the warehouse tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in TABLES:
            path = Path(data_dir, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def stated(data_dir: str, name: str) -> pa.Table:
    """Run the named reference SQL statement and return the expected result."""
    return run_sql(data_dir, statement(name))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal schemas and rows, including duplicates, in any row order (tolerance 1e-9)."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for name in expected.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_floating(expected_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), name


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    """Sort by non-float columns first, then by floats cast to float32 to ignore rounding error."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = {
        field.name: (
            table[field.name].cast(pa.float32(), safe=False)
            if pa.types.is_floating(field.type)
            else table[field.name]
        )
        for field in fields
    }
    key_table = pa.table(sort_keys).append_column(
        "_row", pa.array(range(table.num_rows), pa.int64())
    )
    return table.take(
        key_table.sort_by([(name, "ascending") for name in sort_keys])["_row"]
    )
