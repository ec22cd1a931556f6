"""Assertion helpers for comparing a job's output with its SQL definition."""

from __future__ import annotations

from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillhouse.sql_definitions import sql_definitions
from tillhouse.storage.tables import Table

SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}

get_sql_definitions = cache(sql_definitions)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_equals_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that columns, types and rows (including duplicates) match the query result, ignoring row order."""
    with connect(data_dir) as connection:
        connection.sql(f"CREATE TABLE expected AS {sql}")
        expected = connection.table("expected")
        expected_types = [
            SPARK_TYPE_NAMES.get(str(sql_type), str(sql_type).lower())
            for sql_type in expected.types
        ]
        assert actual_df.dtypes == list(
            zip(expected.columns, expected_types, strict=True)
        ), actual_df.dtypes
        connection.register("actual", actual_df.toArrow())
        missing = connection.sql(
            "FROM expected EXCEPT ALL FROM actual ORDER BY ALL LIMIT 3"
        ).fetchall()
        unexpected = connection.sql(
            "FROM actual EXCEPT ALL FROM expected ORDER BY ALL LIMIT 3"
        ).fetchall()
    assert (
        not missing and not unexpected
    ), f"in {data_dir}\nmissing: {missing}\nunexpected: {unexpected}"


def assert_matches_definition(actual_df: DataFrame, data_dir: str, name: str) -> None:
    assert_equals_sql(actual_df, data_dir, get_sql_definitions()[name])


def assert_merge_matches_definition(
    actual_df: DataFrame, data_dir: str, name: str, table: Table
) -> None:
    """Like ``assert_matches_definition``, but new rows may have any unique surrogate keys above the stored maximum."""
    with connect(data_dir) as connection:
        [(max_key,)] = connection.sql(
            f"SELECT greatest(max({table.surrogate_key}), 0) FROM {table.name}"
        ).fetchall()
    key = col(table.surrogate_key)
    assert_matches_definition(
        actual_df.withColumn(table.surrogate_key, when(key <= max_key, key)),
        data_dir,
        name,
    )
    new_keys = actual_df.where(key > max_key).select(key).toArrow().column(0)
    assert len(new_keys.unique()) == len(new_keys)


def rows_of(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples, with nulls first."""
    collected = [
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )
