"""Helpers for comparing a DataFrame with DuckDB's result for the same input tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.plans import Plan
from skyledger.plans.expected import load_expected_sql
from skyledger.schemas import TABLE_SCHEMAS
from skyledger.sources.tables import table_path


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(str(data_dir), name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def _normalize_table(table: pa.Table) -> pa.Table:
    """Strip time zones and sort rows, by non-float columns first so that rounding errors do not affect the order."""
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same schema and rows, ignoring row order."""
    left = _normalize_table(actual)
    right = _normalize_table(expected)
    assert left.schema == right.schema
    assert left.num_rows == right.num_rows
    for name in left.column_names:
        if pa.types.is_floating(left[name].type):
            assert left[name].is_null().equals(right[name].is_null()), name
            np.testing.assert_allclose(
                left[name].to_numpy(), right[name].to_numpy(), 1e-12, 1e-9, err_msg=name
            )
        elif not left[name].equals(right[name]):
            row_index = next(
                i for i, (a, b) in enumerate(zip(left[name], right[name])) if a != b
            )
            raise AssertionError(
                f"{left.slice(row_index, 1).to_pylist()} != {right.slice(row_index, 1).to_pylist()}"
            )


def assert_matches_sql(actual: DataFrame, plan: Plan, data_dir: str | Path) -> None:
    """Assert that ``actual`` matches the result of the reference SQL for ``plan`` on the tables in ``data_dir``."""
    assert_same_rows(actual.toArrow(), run_sql(load_expected_sql(plan), data_dir))
