"""A log-bilinear language model over words, trained by noise-contrastive estimation.

Each of the two words before a token has a vector for its place; their sum, multiplied by a token's own vector, says how
well the token fits there. Training asks the model to tell real tokens from noise, so that it needs no normalisation.
Scoring normalises: the sums over all units for every pair of words before are one product of two matrices.

The most frequent tokens are units of their own. All others share a unit with the tokens of like endings, in which each
has the probability that its count gives it. So the model covers every token of the corpus, however many there are, and
its vectors stay small. Probabilities add up to 1 over all known tokens and one unknown token for each ending.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from urlscope.llm.batches import in_small_batches
from urlscope.llm.components import tabled

#: Tokens with a unit of their own, and units for the endings of all others.
WORDS, ENDINGS = 1024, 512
UNITS = WORDS + ENDINGS
DIMENSIONS = 24
#: Tokens whose counts every task knows. The others are counted by a join.
COMMON = 1 << 16
#: Different tokens that a task counts before it passes them on.
HELD = 400_000
#: The token after the last word of each text.
END = b""
#: A training step takes BATCH tokens and tells them from NOISE drawn ones.
BATCH, NOISE, RATE = 4096, 64, 0.03
VALUES = [f"v{i}" for i in range(3 * DIMENSIONS + 1)]


def tokens(text: str | None) -> list[bytes]:
    """Words of a text between white space, with A-Z in lower case, and the end; only the end for a null text."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def digest(token: bytes) -> int:
    """A 64-bit number for a token, as a signed one. Different tokens share one with a chance of 1 in 2**64."""
    return xxh3_64_intdigest(token) - (1 << 63)


def ending(token: bytes) -> int:
    return crc32(token[-3:]) % ENDINGS


def count_tokens(docs: DataFrame) -> DataFrame:
    """One row per different token of all texts: (token, ending, n). Tasks add up what they hold before the shuffle."""

    def count(batches):
        held: Counter = Counter()

        def rows() -> pd.DataFrame:
            found = pd.DataFrame({"token": map(digest, held), "ending": map(ending, held), "n": held.values()})
            held.clear()
            return found

        for batch in batches:
            for text in batch["text"]:
                held.update(tokens(text))
                if len(held) > HELD:
                    yield rows()
        if held:
            yield rows()

    counts = in_small_batches(docs).select("text").mapInPandas(count, "token long, ending int, n long")
    return tabled(counts.groupBy("token", "ending").agg(F.sum("n").alias("n")))


def common_tokens(counts: DataFrame) -> pd.DataFrame:
    """The most frequent tokens: at most COMMON, all of those whose count reaches one of a row of levels.

    Only they reach the driver, where an ordered limit would send it as many from every task.
    """
    level = F.floor(4 * F.log2("n"))
    levels = counts.groupBy(level.alias("level")).count().toPandas().sort_values("level", ascending=False)
    least = levels["level"][levels["count"].cumsum() <= COMMON].min()
    return counts.where(level >= int(least) if least == least else F.lit(False)).toPandas()


@dataclass
class Vocabulary:
    """What every task knows of the tokens: the common ones, by rising digest, and totals of all."""

    digests: np.ndarray
    counts: np.ndarray
    #: Unit of a common token, or -1 if it has none of its own.
    own: np.ndarray
    tokens: int
    different: int
    #: Tokens and different tokens of each ending, without those that have a unit of their own.
    sizes: np.ndarray
    #: Share of each unit in all tokens.
    shares: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        top = common_tokens(counts).sort_values(["n", "token"], ascending=[False, True], ignore_index=True)
        totals = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("different")).toPandas()
        sizes = np.zeros((2, ENDINGS), np.int64)
        sizes[:, totals["ending"]] = totals["n"], totals["different"]
        tokens, different = sizes.sum(axis=1).tolist()
        first = top[:WORDS]
        np.subtract.at(sizes[0], first["ending"], first["n"])
        np.subtract.at(sizes[1], first["ending"], 1)
        shares = np.concatenate([first["n"], np.zeros(WORDS - len(first)), sizes[0]]) + 0.5
        top["unit"] = np.where(np.arange(len(top)) < WORDS, np.arange(len(top)), -1)
        top = top.sort_values("token")
        return cls(*(top[c].to_numpy(np.int64) for c in ("token", "n", "unit")), tokens, different, sizes, shares / shares.sum())

    def read(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Number of tokens of each text; and unit, count (-1 if it isn't common) and digest of each token in order."""
        found, numbers = [tokens(text) for text in texts], {}
        sizes = np.array([len(f) for f in found])
        places = np.fromiter((numbers.setdefault(t, len(numbers)) for f in found for t in f), np.int64, sizes.sum())
        digests = np.fromiter(map(digest, numbers), np.int64, len(numbers))
        units = np.fromiter(map(ending, numbers), np.int64, len(numbers)) + WORDS
        counts = np.full(len(numbers), -1)
        at = np.searchsorted(self.digests, digests)
        common = np.flatnonzero(at < len(self.digests))
        common = common[self.digests[at[common]] == digests[common]]
        counts[common], own = self.counts[at[common]], self.own[at[common]]
        units[common[own >= 0]] = own[own >= 0]
        return sizes, units[places], counts[places], digests[places]


def contexts(units: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The units one and two places before each of ``units``, in which every text ends with ``end``."""
    last = np.concatenate([[end], units[:-1]])
    return last, np.where(last == end, end, np.concatenate([[end], last[:-1]]))


@dataclass
class Model:
    """A row for each unit: its vectors one and two places before a token, its vector as the token, and its bias."""

    rows: np.ndarray
    #: Logarithm of the sum over all units, for each pair of units before.
    sums: np.ndarray | None = field(default=None)

    @classmethod
    def untrained(cls, shares: np.ndarray, seed: int = 0) -> Model:
        rows = np.random.default_rng(seed).normal(0, 0.1, (UNITS, len(VALUES))).astype(np.float32)
        rows[:, -1] = np.log(shares)
        return cls(rows)

    def parts(self) -> list[np.ndarray]:
        return np.split(self.rows, [DIMENSIONS, 2 * DIMENSIONS, 3 * DIMENSIONS], axis=1)

    def normalise(self) -> Model:
        near, far, own, bias = (p.astype(np.float64) for p in self.parts())
        left, right = near @ own.T + bias.T, far @ own.T
        tops = left.max(axis=1, keepdims=True), right.max(axis=1, keepdims=True)
        sums = np.exp(left - tops[0]) @ np.exp(right - tops[1]).T
        self.sums = (np.log(np.maximum(sums, 1e-300)) + tops[0] + tops[1].T).astype(np.float32)
        return self

    def log_probabilities(self, units: np.ndarray, end: int) -> np.ndarray:
        """Natural logarithm of the probability of each of ``units`` after the two before it."""
        near, far, own, bias = self.parts()
        last, second = contexts(units, end)
        fit = np.einsum("ij,ij->i", near[last] + far[second], own[units])
        return fit + bias[units, 0] - self.sums[last, second]


class Trainer:
    """Steps of noise-contrastive estimation, each scaled by the size of the earlier ones."""

    def __init__(self, model: Model, shares: np.ndarray, seed: int):
        self.rows, self.random = model.rows.copy(), np.random.default_rng(seed)
        self.squares = np.ones_like(self.rows)
        self.shares, self.offsets = np.cumsum(shares), np.log(NOISE * shares).astype(np.float32)

    def learn(self, units: np.ndarray, end: int) -> None:
        last, second = contexts(units, end)
        order = self.random.permutation(len(units))
        for start in range(0, len(units), BATCH):
            at = order[start : start + BATCH]
            self.step(last[at], second[at], units[at])

    def step(self, last: np.ndarray, second: np.ndarray, units: np.ndarray) -> None:
        near, far, own, bias = np.split(self.rows, [DIMENSIONS, 2 * DIMENSIONS, 3 * DIMENSIONS], axis=1)
        drawn = np.minimum(np.searchsorted(self.shares, self.random.random(NOISE)), UNITS - 1)
        before, true, false = near[last] + far[second], own[units], own[drawn]
        missed = _share(self.offsets[units] - bias[units, 0] - np.einsum("ij,ij->i", before, true))
        fooled = _share(before @ false.T + bias[drawn, 0] - self.offsets[drawn])
        pull = missed[:, None] * true - fooled @ false
        slopes = np.zeros_like(self.rows)
        slopes[:, :DIMENSIONS] = _added(last, pull)
        slopes[:, DIMENSIONS : 2 * DIMENSIONS] = _added(second, pull)
        slopes[:, 2 * DIMENSIONS : -1] = _added(units, missed[:, None] * before)
        slopes[:, -1] = np.bincount(units, missed, UNITS)
        np.subtract.at(slopes[:, 2 * DIMENSIONS :], drawn, np.column_stack([fooled.T @ before, fooled.sum(axis=0)]))
        self.squares += slopes**2
        self.rows += RATE * slopes / np.sqrt(self.squares)


def _share(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _added(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of the ``values`` that belong to each unit."""
    order = np.argsort(rows, kind="stable")
    found, starts = np.unique(rows[order], return_index=True)
    out = np.zeros((UNITS, values.shape[1]), np.float32)
    out[found] = np.add.reduceat(values[order], starts)
    return out


def train(docs: DataFrame, vocabulary: Vocabulary) -> Model:
    """Fit a model to all texts of ``docs``.

    Every task fits its own copy to its texts, starting from the same one, and their mean by number of tokens is the
    model. So all texts are used, no text is moved, and only vectors of a fixed number and size reach the driver.
    """
    start = Model.untrained(vocabulary.shares)

    def fit(batches):
        trainer, seen = Trainer(start, vocabulary.shares, seed=1), 0
        end = vocabulary.read([None])[1][0]
        for batch in batches:
            units = vocabulary.read(batch["text"])[1]
            trainer.learn(units, end)
            seen += len(units)
        if seen:
            yield pd.DataFrame(trainer.rows * float(seen), columns=VALUES).assign(unit=range(UNITS), seen=seen)

    schema = ", ".join(f"{v} double" for v in VALUES) + ", unit int, seen long"
    fitted = in_small_batches(docs).select("text").mapInPandas(fit, schema)
    sums = fitted.groupBy("unit").agg(*[F.sum(c).alias(c) for c in (*VALUES, "seen")]).orderBy("unit").toPandas()
    rows = sums[VALUES].to_numpy() / sums[["seen"]].to_numpy() if len(sums) else start.rows
    return Model(rows.astype(np.float32)).normalise()


def score(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, model: Model) -> DataFrame:
    """``docs`` without ``text`` and with n_tokens, n_known, train_tokens, base_score and score.

    ``base_score`` is the base-10 logarithm of a text's probability by the tokens' counts alone, one added to each;
    ``score`` is that by the model. A null text is scored as an empty one, which has only the end. Repeated rows are
    scored alike; without rows to learn from, every token is unknown. Earlier columns of these names are replaced.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    whole = np.log10(vocabulary.tokens + vocabulary.different + 1)
    classes = np.concatenate([np.zeros(WORDS), np.log10(vocabulary.sizes.sum(axis=0) + 1)])

    @F.pandas_udf("n_tokens long, n_known long, base double, model double, rare array<long>")
    def measure(texts: pd.Series) -> pd.DataFrame:
        sizes, units, counts, digests = vocabulary.read(texts)
        starts, own = np.cumsum(sizes) - sizes, np.log10(np.maximum(counts, 0) + 1)
        fit = model.log_probabilities(units, vocabulary.read([None])[1][0]) / np.log(10)
        fit += np.where(units >= WORDS, own, 0) - classes[units]
        rare = [d[n < 0] for d, n in zip(np.split(digests, starts[1:]), np.split(counts, starts[1:]))]
        add = lambda values: np.add.reduceat(values, starts)
        found = {"n_tokens": sizes, "n_known": add((counts > 0).astype(int)), "base": add(own - whole), "model": add(fit)}
        return pd.DataFrame({**found, "rare": rare})

    rest = docs.drop(*added)
    measured = in_small_batches(rest).withColumn("_own", measure("text")).drop("text")
    measured = tabled(measured.withColumn("_row", F.monotonically_increasing_id()))
    rare = measured.select("_row", F.explode("_own.rare").alias("token")).join(counts.select("token", "n"), "token")
    sums = rare.groupBy(F.col("_row").alias("_at")).agg(F.count("*").alias("_known"), F.sum(F.log10(F.col("n") + 1)).alias("_sum"))
    known, sum_ = F.coalesce("_known", F.lit(0)), F.coalesce("_sum", F.lit(0.0))
    return measured.join(sums, F.col("_row") == F.col("_at"), "left").select(
        *[c for c in rest.columns if c != "text"],
        F.col("_own.n_tokens").alias("n_tokens"),
        (F.col("_own.n_known") + known).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("_own.base") + sum_).alias("base_score"),
        (F.col("_own.model") + sum_).alias("score"),
    )
