"""Small helpers for composing column expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    nullif,
    transform,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark may otherwise recompute it per reference or element."""
    return transform(array(value), func)[0]


def or_default(value: ColumnOrName, default: object) -> Column:
    return coalesce(value, lit(default))


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition, treating null as false."""
    return or_default(condition, False)


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if there are none."""
    return or_default(F.sum(when(condition, as_column(value))), 0)


def failed_rule_names(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of rules that evaluate to false or null, in rule order; null if all pass."""
    failures = (
        when(condition, None).otherwise(name) for name, condition in rules.items()
    )
    return nullif(concat_ws(",", *failures), lit(""))
