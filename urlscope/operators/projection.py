"""Column selection, derived ratios and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_features(df: DataFrame, cols: list[str], label: str | None = "label") -> DataFrame:
    """The given feature columns (and the label), in order; the scan reads only these."""
    return df.select(*cols, *([label] if label else []))


def with_ratio(df: DataFrame, num: str, den: str, name: str) -> DataFrame:
    """Add ``name = num / den``; NULL where the denominator is 0 or NULL."""
    return df.withColumn(name, F.try_divide(F.col(num).cast("double"), F.col(den).cast("double")))


def preview(df: DataFrame, cols: list[str], n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows of ``cols``; ordered (a top-n sort) when ``order_by`` is given."""
    out = df.select(*cols)
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(n)
