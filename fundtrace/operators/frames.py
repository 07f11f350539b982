"""Small DataFrame building blocks used across operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_row(values: dict[str, DataFrame], cast: str = "long") -> DataFrame:
    """Combine single-value, single-row DataFrames into one row of named columns.

    Each input's first column is its value.  The inputs are unioned as
    ``(name, value)`` pairs and pivoted on a fixed list of names, so the
    result is planned as one job without any cross join.
    """
    names = list(values)
    pairs = [
        df.select(F.lit(name).alias("name"), F.col(df.columns[0]).cast(cast).alias("value"))
        for name, df in values.items()
    ]
    unioned = reduce(DataFrame.unionByName, pairs)
    return unioned.groupBy().pivot("name", names).agg(F.first("value")).select(*names)


def row_count(df: DataFrame, name: str = "n") -> DataFrame:
    """The row count of ``df`` as a one-row DataFrame (not collected)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def laundering_flag(label: Column) -> Column:
    """1 when a label is exactly 1, else 0; a missing label counts as 0."""
    return F.when(label == 1, 1).otherwise(0)
