"""A quality score of whole texts: random-indexing word vectors, pooled, then a small network.

Random indexing gives each word a fixed sparse random vector and sums, over the whole corpus, the vectors of its
neighbours: words used alike get like vectors. A text's features are the mean and the spread of its words' vectors. A
two-layer network, fitted with numpy on a bounded sample of labelled texts, turns them into a probability, whose
temperature is set on texts it was not fitted on.

Words share ``BUCKETS`` rows by hash, so that memory is bounded however large the vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urlscope.llm.batches import in_small_batches
from urlscope.llm.words import mix, word_hashes

BUCKETS = 1 << 15
DIMENSIONS = 32
#: Labelled texts the network is fitted on at most; the first by a hash of doc_id.
FITTED_ROWS = 20_000
#: Words that a task gathers before it adds them to its sums.
GATHERED = 1_000_000
WORKING = [f"d{i}" for i in range(DIMENSIONS)]


def buckets(text: str | None) -> np.ndarray:
    """Row of the word table for each word of a text."""
    return (word_hashes(text) >> np.uint64(64 - 15)).astype(np.int64)


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Each row's sparse random vector: two dimensions and their signs."""
    bits = mix(np.arange(1, BUCKETS + 1, dtype=np.uint64))
    places = np.stack([bits % np.uint64(DIMENSIONS), (bits >> np.uint64(20)) % np.uint64(DIMENSIONS)]).astype(np.int64)
    signs = np.stack([bits >> np.uint64(40) & np.uint64(1), bits >> np.uint64(41) & np.uint64(1)]).astype(np.float64) * 2 - 1
    return places, signs


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vector of each row of the word table, from the words next to it in every text of ``docs``; unit length.

    Each task sends at most one row per bucket to the shuffle. The table itself, of a fixed size, reaches the driver.
    """

    def gather(batches):
        places, signs = index_vectors()
        sums = np.zeros(BUCKETS * DIMENSIONS)

        def add(held):
            words = np.concatenate(held)
            for word, near in ((words[1:], words[:-1]), (words[:-1], words[1:])):
                apart = (word >= 0) & (near >= 0)
                word, near = word[apart], near[apart]
                for place, sign in zip(places, signs):
                    sums[:] += np.bincount(word * DIMENSIONS + place[near], sign[near], len(sums))

        held, size = [], 0
        for batch in batches:
            for text in batch["text"]:
                held += [buckets(text), np.array([-1])]
                size += len(held[-2])
                if size > GATHERED:
                    add(held)
                    held, size = [], 0
        if held:
            add(held)
        table = sums.reshape(BUCKETS, DIMENSIONS)
        used = np.flatnonzero(table.any(axis=1))
        yield pd.DataFrame(table[used], columns=WORKING).assign(bucket=used)

    schema = ", ".join(f"{c} double" for c in WORKING) + ", bucket long"
    sums = in_small_batches(docs).select("text").where("text is not null").mapInPandas(gather, schema)
    rows = sums.groupBy("bucket").agg(*[F.sum(c).alias(c) for c in WORKING]).toPandas()
    table = np.zeros((BUCKETS, DIMENSIONS))
    table[rows["bucket"].to_numpy(np.int64)] = rows[WORKING].to_numpy()
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of a text's word vectors, and the length of the mean; zeros without words."""
    own = buckets(text)
    if not len(own):
        return np.zeros(2 * DIMENSIONS + 1, np.float32)
    rows, counts = np.unique(own, return_counts=True)
    found, share = vectors[rows], (counts / len(own)).astype(np.float32)
    mean = share @ found
    spread = np.sqrt(np.maximum(share @ found**2 - mean**2, 0))
    return np.concatenate([mean, spread, [np.linalg.norm(mean)]]).astype(np.float32)


@dataclass
class Network:
    """Two layers over standardised features; ``temperature`` divides the output before it becomes a probability."""

    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward((features - self.centre) / self.scale, self.hidden, self.output)[1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -30, 30)))


def _forward(x: np.ndarray, hidden: np.ndarray, output: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inner = np.tanh(x @ hidden[:-1] + hidden[-1])
    return inner, inner @ output[:-1] + output[-1]


def fit(features: np.ndarray, labels: np.ndarray, units: int = 24, steps: int = 1500, decay: float = 1e-3) -> Network:
    """Fit the network with Adam on four fifths of the rows and its temperature on the rest; the same rows give the same
    network. With no rows at all every score is 0.5; with one label only, scores lean to it."""
    random = np.random.default_rng(7)
    width = features.shape[1]
    if not len(labels):
        return Network(np.zeros(width), np.ones(width), np.zeros((width + 1, units)), np.zeros(units + 1))
    features = features.astype(np.float64)
    late = np.arange(len(labels)) % 5 == 4
    centre, scale = features[~late].mean(axis=0), features[~late].std(axis=0) + 1e-6
    x, y = (features[~late] - centre) / scale, labels[~late].astype(float)
    weights = [random.normal(0, width**-0.5, (width + 1, units)), np.zeros(units + 1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        rows = random.integers(0, len(y), min(len(y), 512))
        inner, logits = _forward(x[rows], *weights)
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - y[rows]) / len(rows)
        back = np.outer(error, weights[1][:-1]) * (1 - inner**2)
        slopes = [np.vstack([x[rows].T @ back, back.sum(axis=0)]), np.append(inner.T @ error, error.sum())]
        for i, slope in enumerate(slopes):
            slope = slope + decay * weights[i]
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            weights[i] = weights[i] - 0.01 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    network = Network(centre, scale, *weights)
    if late.any():
        logits, y = network.logits(features[late]), labels[late]
        loss = lambda t: np.logaddexp(0, np.where(y == 1, -logits, logits) / t).mean()
        network.temperature = float(min(np.geomspace(0.25, 8, 60), key=loss))
    return network


def features(text: Column, vectors: np.ndarray) -> Column:
    """Column of pooled word vectors of whole texts."""

    @F.pandas_udf("array<float>")
    def pool(texts: pd.Series) -> pd.Series:
        return pd.Series([pooled(x, vectors) for x in texts], dtype=object)

    return pool(text)


def train(docs: DataFrame, labels: DataFrame, vectors: np.ndarray, rows: int = FITTED_ROWS) -> Network:
    """Fit the network on ``docs`` joined to ``labels`` (doc_id, label 0 or 1), on ``rows`` texts at most.

    Rows with a null label teach nothing. Of more than ``rows`` labelled texts, those first by a hash of doc_id are
    used, so that a rerun takes the same.
    """
    chosen = labels.select("doc_id", "label").where("label is not null and doc_id is not null").dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = sample.select("doc_id", "label", features(F.col("text"), vectors).alias("x")).toPandas().sort_values("doc_id")
    x = np.stack(found["x"].to_list()) if len(found) else np.zeros((0, 2 * DIMENSIONS + 1))
    return fit(x, found["label"].to_numpy())


def quality(text: Column, vectors: np.ndarray, network: Network) -> Column:
    """Column of the probability that a whole text has label 1; texts that are null or empty get one too."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype=float)
        return pd.Series(network.probabilities(np.stack([pooled(x, vectors) for x in texts])))

    return score(text)
