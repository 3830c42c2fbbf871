"""Running totals within groups of any size, without putting a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Each group is cut into 2 ** CUT_BITS runs of its order.
CUT_BITS = 12


def running_total(rows: DataFrame, group: str, order: str, size: Column, name: str) -> DataFrame:
    """``rows`` with the column ``name``: the sum of ``size`` over the earlier rows of the same ``group`` in ``order``.

    ``order`` is a long column of evenly spread hashes. Its leading bits cut each group into runs that tasks total side
    by side; only one row per run is then added up in order. Rows equal in ``order`` are told apart by all their
    columns. A null group is a group. With a size of 1, the totals number each group's rows from 0 without gaps.
    """
    rows = rows.withColumn("_run", F.shiftright(order, 64 - CUT_BITS)).withColumn("_size", size)
    ties = [F.col(c) for c, kind in rows.dtypes if "map" not in kind and "variant" not in kind]
    totals = rows.groupBy(F.col(group).alias("_group"), F.col("_run").alias("_at")).agg(F.sum("_size").alias("_total"))
    before = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_base", F.coalesce(F.sum("_total").over(before), F.lit(0))).drop("_total")
    within = Window.partitionBy(group, "_run").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn(name, F.coalesce(F.sum("_size").over(within), F.lit(0)))
    rows = rows.join(totals, rows[group].eqNullSafe(totals["_group"]) & (rows["_run"] == totals["_at"]))
    return rows.withColumn(name, (F.col(name) + F.col("_base")).cast("long")).drop("_run", "_size", "_group", "_at", "_base")
