"""Test helpers for comparing results and reading raw tables without Spark."""

import math
import os
from contextlib import contextmanager
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tapehouse.sources.inputs import SCHEMAS, table_path
from tapehouse.sources.table import Table


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def fail_before_publish(path_suffix):
    """Return a patch that simulates a job crash just before publishing a table whose path ends with `path_suffix`."""
    original_publish = Table.publish

    def publish_or_fail(table, *args):
        if table.path.endswith(path_suffix):
            raise InterruptedError(f"stopped before {table.path}")
        return original_publish(table, *args)

    return mock.patch.object(Table, "publish", publish_or_fail)


def read_raw_rows(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def query_duckdb(data_dir, query):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            if os.path.exists(table_path(data_dir, table_name)):
                connection.register(
                    table_name, pq.read_table(table_path(data_dir, table_name))
                )
        return pa.table(connection.sql(query)).to_pylist()


def collect_rows(data):
    """Collect rows as dicts with UTC-aware timestamps, regardless of the session and system time zones."""
    return data.toArrow().to_pylist() if isinstance(data, DataFrame) else list(data)


def values(data, *columns):
    """Return the selected columns as a sorted list of tuples, or of scalars if only one column is given."""
    selected = sorted(
        (tuple(row[name] for name in columns) for row in collect_rows(data)),
        key=_sort_key,
    )
    return [row[0] for row in selected] if len(columns) == 1 else selected


def _sort_key(cells):
    return [
        (0, 0) if cell is None else (2, 0) if cell != cell else (1, cell)
        for cell in cells
    ]


def _values_equal(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that both inputs are equal as multisets of rows, with a tolerance for floating-point columns."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    assert len(actual) == len(expected)
    if not expected:
        return
    assert sorted(actual[0]) == sorted(expected[0])
    float_columns = {
        name
        for row in expected
        for name, cell in row.items()
        if isinstance(cell, float)
    }
    columns = sorted(expected[0], key=lambda name: name in float_columns)

    def sort_rows(rows):
        return sorted(rows, key=lambda row: _sort_key(row[name] for name in columns))

    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        mismatches = {
            name: actual_row[name]
            for name in columns
            if not _values_equal(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"got {mismatches} for {expected_row}"
