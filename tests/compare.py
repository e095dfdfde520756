"""Compare Spark results with expected rows, with each other and with DuckDB results, ignoring row order."""

import datetime
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (default: all) as sorted tuples, nulls last. Passing one column returns scalars."""
    rows = [tuple(row) for row in df.select(*columns or "*").collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime.datetime) else value


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    is_float = [pa.types.is_floating(column.type) for column in columns]
    indices_floats_last = sorted(range(len(columns)), key=is_float.__getitem__)

    def sort_key(row):
        return [
            (1,) if row[i] is None else (0, round(row[i], 6) if is_float[i] else row[i])
            for i in indices_floats_last
        ]

    return sorted(
        zip(
            *(
                [_strip_timezone(value) for value in column.to_pylist()]
                for column in columns
            )
        ),
        key=sort_key,
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-10)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns and rows, including duplicates, in any row order."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual.column_names}\n   got {actual_row}\nwanted {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir) -> None:
    """Assert that ``actual`` matches the DuckDB result of ``sql``, ignoring free-text columns the query omits."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    ignored_columns = {"details", "raw_record"} - set(expected.column_names)
    assert_same_rows(actual.drop(*ignored_columns), expected)
