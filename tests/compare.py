"""Helpers for comparing query results with each other and with DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from wickline.schemas import INPUT_TABLES


def run_sql(query: str, input_dir: str) -> pa.Table:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = Path(input_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection.sql(query).to_arrow_table()


def sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    """Return an Arrow table sorted by all columns, with floating-point columns as the last sort keys."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def to_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    return sort_rows(data).to_pandas()


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared within ``tolerance``."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.schema.names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(
                right.is_null()
            ), f"{name} is null in other rows"
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            mismatches = (
                []
                if left.equals(right)
                else [pair for pair in zip(left, right) if pair[0] != pair[1]]
            )
            assert (
                not mismatches
            ), f"{name} differs in {len(mismatches)} rows, first {mismatches[0]}"
