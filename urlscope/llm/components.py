"""Groups of linked rows: connected components, and the cutting of large groups into blocks of pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urlscope.session import fresh_path, shared_dir


def saved(rows: DataFrame) -> DataFrame:
    """``rows`` written to the shared checkpoint folder, so that nothing before them is ever run again."""
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


def tabled(rows: DataFrame) -> DataFrame:
    """``rows`` written as a table, whose size Spark knows before it chooses how to join it."""
    path = fresh_path(rows.sparkSession, "tables")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for each node of ``links`` (a, b): the smallest node it is linked to, over any steps.

    Two moves alternate until nothing changes: each node links its larger neighbours, and then its smaller ones, to the
    smallest node it sees. The number of rounds grows with the logarithm of the longest chain, and the number of links
    never grows. Each round is saved, so that a lost executor costs one round at most. Links of a node with itself and
    nulls are left out.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while True:
        both = links.union(links.select("b", "a")).toDF("a", "b")
        least = both.groupBy(F.col("a").alias("c")).agg(F.min("b").alias("low")).withColumn("low", F.least("c", "low"))
        larger = both.where("b > a").join(least, F.col("a") == F.col("c"))
        larger = larger.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = larger.groupBy(F.col("a").alias("c")).agg(F.min("b").alias("low"))
        moved = F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a")
        smaller = larger.join(least, F.col("a") == F.col("c")).select(moved, F.col("low").alias("b"))
        links = saved(smaller.distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(nodes.select("component", "component").distinct())


def in_chunks(members: DataFrame, group: str, key: str, rows: int) -> DataFrame:
    """``members`` with the number of their ``chunk`` and of all ``chunks`` of their group, about ``rows`` in each."""
    sizes = members.groupBy(F.col(group).alias("_group")).agg(F.ceil(F.count("*") / rows).cast("int").alias("chunks"))
    dealt = members.join(sizes, F.col(group) == F.col("_group")).drop("_group")
    return dealt.withColumn("chunk", F.pmod(F.xxhash64(key), F.col("chunks")).cast("int"))


def in_pairs(members: DataFrame) -> DataFrame:
    """Members dealt into blocks (low, high) of their group, so that any two meet in exactly one block.

    Chunk i is to be compared with chunk j in block (i, j), and with itself in (i, i). So no task gets more than two
    chunks, however large the group is.
    """
    dealt = members.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    return dealt.withColumns({"low": F.least("chunk", "_other"), "high": F.greatest("chunk", "_other")}).drop("chunks", "_other")
