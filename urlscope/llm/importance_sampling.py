"""Importance resampling: draw the documents whose words look most like those of a target collection.

Words and runs of words fall into buckets by checksum. A bucket's gain says how much more often the target uses it than
the documents do; a document's weight is the sum of the gains of its features. Noise from a Gumbel distribution, fixed by
the document's id, turns taking the highest scores into drawing without replacement in proportion to ``exp(weight)``.

Texts are handled as UTF-8 bytes: one table lower-cases A-Z and blanks every other ASCII character but digits, so that
splitting at blanks yields the words. A run's checksum continues that of the run without its last word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urlscope.llm.batches import in_small_batches
from urlscope.llm.components import tabled

BUCKETS = 10_000
#: Weights and scores are whole thousandths of a natural logarithm.
SCALE = 1000
#: Runs of the score order that are ranked side by side.
RANK_RUNS = 1000
CLEANED = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words(text: str | None) -> list[bytes]:
    """Words of a text in order; none for a null text."""
    return (text or "").encode("utf-8", "surrogatepass").translate(CLEANED).split()


def feature_hashes(words: list[bytes], runs: int) -> Iterator[int]:
    """Checksum of each run of 1 to ``runs`` consecutive words, joined by a blank; repeated runs are repeated."""
    hashes = [crc32(w) for w in words]
    yield from hashes
    for n in range(1, runs):
        hashes = [crc32(w, crc32(b" ", h)) for h, w in zip(hashes, words[n:])]
        yield from hashes


def bucket_counts(texts: DataFrame, runs: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """Features per bucket in all of ``texts`` (column ``text``). A task sends at most one row a bucket."""

    def count(batches):
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            held = Counter()
            for text in batch["text"]:
                held.update(feature_hashes(words(text), runs))
            places = np.fromiter(held, np.int64, len(held)) % buckets
            found += np.bincount(places, np.fromiter(held.values(), np.int64, len(held)), buckets).astype(np.int64)
        used = np.flatnonzero(found)
        yield pd.DataFrame({"bucket": used, "n": found[used]})

    counts = in_small_batches(texts).select("text").where("text is not null").mapInPandas(count, "bucket long, n long")
    rows = counts.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(buckets, np.int64)
    out[rows["bucket"].to_numpy(np.int64)] = rows["n"]
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log-ratio of each bucket's share in the target to its share in the source, one added to every count."""
    s, t, size = source.astype(float), target.astype(float), len(source)
    return np.floor(SCALE * np.log((t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size)))).astype(np.int64)


def weigh(text: Column, gain: np.ndarray, runs: int = 1) -> Column:
    """Struct column (n_words, n_features, weight) of whole texts; zeros without words."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weights(texts: pd.Series) -> pd.DataFrame:
        table, out = gain.tolist(), np.zeros((len(texts), 3), np.int64)
        for row, text in zip(out, texts):
            found = words(text)
            own = [table[h % len(table)] for h in feature_hashes(found, runs)]
            row[:] = len(found), len(own), sum(own)
        return pd.DataFrame(out, columns=["n_words", "n_features", "weight"])

    return weights(text)


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in the scale of the weights, from a digest of the seed and the key (null: as empty)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def draw(
    docs: DataFrame, target: DataFrame, key: str = "doc_id", percent: int = 10, runs: int = 1, least_words: int = 20, seed: int = 2024
) -> DataFrame:
    """One row per row of ``docs``: (key, n_features, weight, score, rank), with ranks 1, 2, 3, ... for those drawn.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are drawn, rounded down: those with the
    highest scores, and of equal scores those with smaller keys. All other ranks are null. ``docs`` and ``target`` need a
    column ``text``; other columns are ignored. Rows with a null text count as texts without words. Null keys rank before
    others of the same score. Repeated rows are documents of their own, with the same score and neighbouring ranks. An
    empty ``target`` makes rare features weigh most; an empty ``docs`` gives no rows.
    """
    gain = gains(bucket_counts(docs, runs), bucket_counts(target, runs))
    found = in_small_batches(docs).select(F.col(key), weigh(F.col("text"), gain, runs).alias("own"))
    scored = found.select(key, "own.*", (F.col("own.weight") + noise(F.col(key), seed)).alias("score"))
    scored = tabled(scored)
    fit = scored.where(F.col("n_words") >= least_words)
    drawn = top_ranks(fit, "score", key, fit.count() * percent // 100)
    return drawn.unionByName(scored.where(F.col("n_words") < least_words), allowMissingColumns=True).select(
        key, "n_features", "weight", "score", "rank"
    )


def top_ranks(rows: DataFrame, score: str, key: str, n: int) -> DataFrame:
    """``rows`` with ``rank`` from 1 to ``n`` by falling ``score`` and rising ``key``; null for all others.

    Rows are cut at approximate quantiles of the score and ranked within each run; the rows in higher runs are added. The
    cuts only share out the work, so ranks are exact.
    """
    cuts = sorted(set(rows.approxQuantile(score, [i / RANK_RUNS for i in range(1, RANK_RUNS)], 0.2 / RANK_RUNS)))
    runs = Bucketizer(splits=[-np.inf, *(cuts or [0.0]), np.inf], inputCol=score, outputCol="_run").transform(rows)
    before, above = 0, []
    for run in runs.groupBy("_run").count().orderBy(F.desc("_run")).collect():
        if before < n:
            above.append((run["_run"], before))
        before += run["count"]
    if not above:
        return rows.withColumn("rank", F.lit(None).cast("long"))
    higher = F.broadcast(rows.sparkSession.createDataFrame(pd.DataFrame(above, columns=["_top", "_before"])))
    place = F.row_number().over(Window.partitionBy("_run").orderBy(F.desc(score), key)) + F.col("_before")
    near = runs.join(higher, F.col("_run") == F.col("_top")).withColumn("rank", place)
    near = near.withColumn("rank", F.when(F.col("rank") <= n, F.col("rank")))
    rest = runs.where(F.col("_run") < above[-1][0])
    return near.drop("_run", "_top", "_before").unionByName(rest.drop("_run"), allowMissingColumns=True)
