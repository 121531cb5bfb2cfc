"""Helpers for comparing a Spark result with DuckDB's result on the same export."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TOLERANCE = 1e-9


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with every table of an export registered as a view."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_glob = f"{path}/*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_glob}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point error."""
    assert_same_table(actual_df.toArrow(), run_sql(sql, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert _types(actual) == _types(expected), f"{_types(actual)} != {_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def _types(table: pa.Table) -> list[tuple[str, str]]:
    def get_type_name(data_type: pa.DataType) -> str:
        if pa.types.is_timestamp(data_type):
            return "instant" if data_type.tz else "wall clock"
        return "list" if pa.types.is_list(data_type) else str(data_type)

    return [(field.name, get_type_name(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so rounding error cannot reorder them."""
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    columns = table.sort_by([(field.name, "ascending") for field in sort_keys]).columns
    arrays = (
        col.cast(pa.int64()) if pa.types.is_timestamp(col.type) else col
        for col in columns
    )
    return list(zip(*(array.to_pylist() for array in arrays)))


def _values_match(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        both_nan = math.isnan(actual) and math.isnan(wanted)
        return both_nan or math.isclose(
            actual, wanted, rel_tol=TOLERANCE, abs_tol=TOLERANCE
        )
    return actual == wanted
