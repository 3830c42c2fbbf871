"""Bottom-k fingerprints of texts: the k smallest hashes of their distinct word shingles.

Fingerprints of parts merge into that of the whole. From two of them follow estimates of resemblance (shared shingles
among all), containment (share of the first's shingles that the second has) and the number of distinct shingles. They
are exact while there are fewer than k shingles. All are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urlscope.llm.components import saved

#: Hashes in a fingerprint.
SIZE = 64
#: Words in a shingle.
WORDS = 5


def fingerprint(text: Column, size: int = SIZE, words: int = WORDS) -> Column:
    """Array of the smallest hashes, ascending; empty for a text that is null or has no words.

    A text with fewer words than a shingle has is one shingle. Letters A-Z count as a-z.
    """
    found = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\x0B]+"), lambda w: w != "")
    hashes = F.transform(found, lambda w: F.xxhash64(w))
    return F.transform(F.array(hashes), lambda own: _smallest(own, size, words))[0]


def _smallest(hashes: Column, size: int, words: int) -> Column:
    runs = F.transform(
        F.sequence(F.lit(1), F.size(hashes) - words + 1),
        lambda i: F.xxhash64(*[F.element_at(hashes, i + k) for k in range(words)]),
    )
    all_in_one = F.array(F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: F.xxhash64(total, h)))
    runs = F.when(F.size(hashes) >= words, runs).when(F.size(hashes) > 0, all_in_one)
    return F.slice(F.sort_array(F.array_distinct(F.coalesce(runs, F.array().cast("array<bigint>")))), 1, size)


def merged(first: Column, second: Column, size: int = SIZE) -> Column:
    """Fingerprint of two parts together."""
    return F.slice(F.sort_array(F.array_union(first, second)), 1, size)


def resemblance(first: Column, second: Column, size: int = SIZE) -> Column:
    """Estimated Jaccard similarity, 0 to 1; two texts without words are alike."""
    both = merged(first, second, size)
    shared = F.size(F.array_intersect(F.array_intersect(both, first), second))
    return F.when(F.size(both) == 0, 1.0).otherwise(shared / F.size(both))


def distinct_shingles(of: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles, from how densely the smallest hashes lie."""
    reach = (F.element_at(of, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(of) < size, F.size(of).cast("double")).otherwise((size - 1) / reach)


def containment(first: Column, second: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too, 0 to 1; 1 if the first has none."""
    alike = resemblance(first, second, size)
    shared = alike * distinct_shingles(merged(first, second, size), size)
    return F.when(F.size(first) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(first, size)))


def with_next(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, n_chars), the doc_id that follows in ascending order; after the last, the first.

    Ids are sorted by range over many tasks and written to the checkpoint folder, so that each range looks only to the
    first id of the next one. Null ids come first; repeated ids count once.
    """
    ids = docs.select("doc_id", "n_chars").dropDuplicates(["doc_id"])
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = ids.repartitionByRange(parts, "doc_id").withColumn("_part", F.spark_partition_id())
    ids = saved(ids)
    heads = ids.groupBy("_part").agg(F.min_by("doc_id", F.struct(F.col("doc_id").isNotNull(), "doc_id")).alias("_head"))
    first = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = heads.select(
        F.col("_part").alias("_range"),
        F.lead(F.struct("_head")).over(Window.orderBy("_part")).alias("_later"),
        F.first(F.struct("_head")).over(first).alias("_first"),
    )
    following = F.lead(F.struct(F.col("doc_id").alias("_head"))).over(Window.partitionBy("_part").orderBy("doc_id"))
    ids = ids.withColumn("_next", following).join(F.broadcast(heads), F.col("_part") == F.col("_range"))
    return ids.select("doc_id", "n_chars", F.coalesce("_next", "_later", "_first")["_head"].alias("next_id"))
