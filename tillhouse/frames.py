"""Helpers for creating, casting, repartitioning and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]  # column name to SQL type, in column order


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            for name, sql_type in schema.items()
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to ``spark.sql.shuffle.partitions`` before a step that multiplies rows.

    Based on input size alone, Spark would use too few partitions.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as checkpoints or counters. Missing fields are null.

    Using Arrow gives a relation with known size statistics that can be read without a Python worker.
    """
    columns = {name: [row.get(name) for row in rows] for name in schema}
    return spark.createDataFrame(pa.table(columns), to_ddl(schema))


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    return create_local_df(spark, [], schema)
