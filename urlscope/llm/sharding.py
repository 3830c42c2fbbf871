"""A uniform shuffle of rows into shards of exact sizes, planned by a communication matrix.

Rows lie in blocks. How many rows each block sends to each shard is drawn first, from the multivariate hypergeometric
distribution that a perfect shuffle of all rows would give. Then each block permutes its own rows and cuts them up by
its line of the matrix, the rows are exchanged, and each shard permutes what it has received. Only the matrix, not the
rows, is made in one place.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urlscope.llm.numbering import running_total

#: Rows in a block, on average.
BLOCK_ROWS = 100_000


def communication_matrix(sizes: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each block (of ``sizes``) sends to each shard: exact sums both ways, shard sizes at most one apart."""
    random, total = np.random.default_rng(seed), sum(sizes)
    left = np.full(shards, total // shards, np.int64)
    left[: total % shards] += 1
    lines = np.zeros((len(sizes), shards), np.int64)
    for line, size in zip(lines, sizes):
        line[:] = random.multivariate_hypergeometric(left, size, method="marginals")
        left -= line
    return lines


def shard(rows: DataFrame, key: str, shards: int, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (from 0 in each shard, without gaps); columns of these names go.

    Every row is kept once. Shards differ by one row at most. The same rows and seed give the same shards however the
    input is partitioned. Null and repeated keys are allowed: rows that are equal in all columns are interchangeable.
    Pass only the columns that the order needs and join wide ones later: rows are exchanged twice.
    """
    rows = rows.drop("shard", "slot")
    whole = [F.col(c) for c, kind in rows.dtypes if "map" not in kind and "variant" not in kind]
    order = lambda salt: F.xxhash64(F.lit(f"{seed} {salt}"), F.col(key), *whole)
    blocks = max(1, -(-rows.count() // block_rows))
    rows = rows.withColumn("_order", order("deal")).withColumn("_block", F.pmod(order("block"), F.lit(blocks)))
    sizes = rows.groupBy("_block").count().orderBy("_block").collect()
    lines = np.cumsum(communication_matrix([r["count"] for r in sizes], shards, seed), axis=1)
    matrix = rows.sparkSession.createDataFrame(
        [(r["_block"], line.tolist()) for r, line in zip(sizes, lines)], "_from long, _ends array<long>"
    )
    place = F.row_number().over(Window.partitionBy("_block").orderBy("_order", *whole))
    dealt = rows.withColumn("_place", place).join(matrix, F.col("_block") == F.col("_from"))
    dealt = dealt.withColumn("shard", F.size(F.filter("_ends", lambda end: end < F.col("_place"))))
    dealt = dealt.drop("_from", "_ends", "_place", "_block").withColumn("_order", order("slot"))
    return running_total(dealt, "shard", "_order", F.lit(1), "slot").drop("_order")
