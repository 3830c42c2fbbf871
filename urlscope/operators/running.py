"""Aggregates over everything that came before a row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hour_number(at: str) -> Column:
    """Hours since 1970 of a time without zone, a fine cut of any history into stretches."""
    return (F.unix_date(F.to_date(at)) * 24 + F.hour(at)).cast("int")


def add_earlier(df: DataFrame, key: str, stretch: str, order: list[str], wanted: dict[str, tuple[Callable, str]]) -> DataFrame:
    """Add ``name: (F.sum or F.max, column)`` over the rows of the same ``key`` before each row in ``order``.

    ``stretch`` is a number that never falls along ``order``, such as the hour.
    Each stretch of a key is summed up on its own and only those totals are
    carried along the key, so a key with a large share of all rows is spread
    over as many tasks as it has stretches. Without earlier rows, or without a
    key, the new columns are NULL.
    """
    totals = df.groupBy(key, stretch).agg(*[f(c).alias(name) for name, (f, c) in wanted.items()])
    before = Window.partitionBy(key).orderBy(stretch).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(F.col(key).alias("_key"), F.col(stretch).alias("_stretch"),
                           *[f(name).over(before).alias(f"_{name}") for name, (f, _) in wanted.items()])
    within = Window.partitionBy(key, stretch).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = df.select("*", *[f(c).over(within).alias(name) for name, (f, c) in wanted.items()])
    joined = inner.join(totals, (F.col(key) == F.col("_key")) & (F.col(stretch) == F.col("_stretch")), "left")

    def both(name: str, f: Callable) -> Column:
        a, b = F.col(name), F.col(f"_{name}")
        return F.greatest(a, b) if f is F.max else F.coalesce(a + b, a, b)

    return joined.select(*df.columns, *[both(name, f).alias(name) for name, (f, _) in wanted.items()])
