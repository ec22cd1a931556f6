"""Row counts and sums of stored tables, for reconciling a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillhouse.functions.columns import or_default
from tillhouse.functions.money import to_money, total


def control_total(
    name: str, df: DataFrame, column: str | None, rows_each: Column | None = None
) -> DataFrame:
    """Return one row with ``name``, the row count (``table_rows``) and the sum of ``column``, if any (``control_total``).

    If ``df`` is pre-aggregated, ``rows_each`` gives the number of table rows that each of its rows represents.
    """
    return df.agg(
        lit(name).alias("name"),
        (count("*") if rows_each is None else or_default(F.sum(rows_each), 0)).alias(
            "table_rows"
        ),
        (total(column) if column else to_money(lit(None))).alias("control_total"),
    )
