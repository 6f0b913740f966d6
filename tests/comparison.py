"""Helpers for running SQL over a data directory and comparing results regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOLERANCE = 1e-9


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{pattern}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = TOLERANCE
) -> None:
    """Assert equal schemas and rows, ignoring row order. ``tolerance`` applies only to doubles."""
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        mismatches = np.flatnonzero(
            ~_compare_with_tolerance(actual[name], expected[name], tolerance)
        )
        assert len(mismatches) == 0, (
            f"{len(mismatches)} rows differ in {name}:\n"
            f"actual   {actual.take(mismatches[:3]).to_pylist()}\n"
            f"expected {expected.take(mismatches[:3]).to_pylist()}"
        )


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    fields_doubles_last = sorted(
        table.schema, key=lambda field: pa.types.is_float64(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_doubles_last])


def _compare_with_tolerance(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, tolerance: float
) -> np.ndarray:
    nulls_match = pc.equal(actual.is_null(), expected.is_null()).to_numpy()
    if not pa.types.is_floating(actual.type):
        return nulls_match & pc.equal(actual, expected).fill_null(True).to_numpy()
    atol = tolerance if pa.types.is_float64(actual.type) else 0
    is_close = np.isclose(
        actual.to_numpy(), expected.to_numpy(), rtol=0, atol=atol, equal_nan=True
    )
    return nulls_match & is_close
