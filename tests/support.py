"""Shared test helpers for locating sample tables, running SQL in DuckDB and comparing results."""

from __future__ import annotations

import csv
import hashlib
import inspect
import math
import os
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def sample_tables_path(scale_factor: str) -> str:
    """Return the sample table directory for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def sql_file(job: Callable) -> Path:
    """Return the path to a job's reference SQL file, which may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted in ascending order with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def read_output_lines(output_dir: Path) -> list[str]:
    """Return the sorted lines of all part files in ``output_dir``."""
    return sorted(
        line
        for part in output_dir.glob("part-*")
        for line in part.read_text().splitlines()
    )


def read_output_csv(output_dir: Path) -> tuple[str, list[list[str]]]:
    """Return the shared header and sorted records of all CSV part files in ``output_dir``."""
    parts = [
        list(csv.reader(part.read_text().splitlines()))
        for part in output_dir.glob("part-*")
    ]
    [header] = {",".join(part[0]) for part in parts}
    return header, sorted(record for part in parts for record in part[1:])


def md5(value: object) -> str:
    return hashlib.md5(str(value).encode()).hexdigest()


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type) or pa.types.is_large_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return (
            "timestamp"
            if pa.types.is_timestamp(data_type)
            else str(data_type).removeprefix("large_")
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table
    ]
    non_float_indices = [
        index
        for index, column in enumerate(columns)
        if not pa.types.is_floating(column.type)
    ]
    return sorted(
        zip(*(column.to_pylist() for column in columns)),
        key=lambda row: repr([row[i] for i in non_float_indices]),
    )


def _close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
