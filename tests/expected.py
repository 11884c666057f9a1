"""Compare a DataFrame with a DuckDB reference query over the same data directory."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from newsgauge.sources.inputs import TABLES, input_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(input_path(data_dir, name))
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.sql(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')"
                )
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in run_sql(sql, data_dir).columns]))


def assert_matches_sql(actual_df, sql: str, data_dir: str) -> None:
    assert_tables_equal(actual_df.toArrow(), run_sql(sql, data_dir))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    tolerances = [
        2e-7 if dtype == pa.float32() else 1e-9 for dtype in actual.schema.types
    ]
    for actual_row, expected_row in zip(
        _get_sorted_rows(actual), _get_sorted_rows(expected)
    ):
        assert all(
            map(_is_close, actual_row, expected_row, tolerances)
        ), f"{actual_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(dtype: pa.DataType) -> str:
        if pa.types.is_list(dtype):
            return f"list of {normalize_type(dtype.value_type)}"
        return (
            "timestamp"
            if pa.types.is_timestamp(dtype)
            else str(dtype).removeprefix("large_")
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _get_sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]

    def get_sort_key(row: tuple) -> tuple:
        non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
        return non_float_keys, [
            f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
        ]

    return sorted(zip(*[column.to_pylist() for column in columns]), key=get_sort_key)


def _is_close(got, wanted, tolerance: float) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=tolerance, abs_tol=1e-12)
    return got == wanted
