"""Near-duplicate vectors by sorted projection passes.

A pass hashes every vector to a row of bits, one for each random plane that it is on this or that side of, and sorts the
vectors by these rows. Near vectors have long beginnings in common and so lie near each other; the order is cut into
windows of bounded size, and each window is compared as a whole. Where vectors lie dense, the next plane goes through
the mean of just those that share all bits so far, so that a large topic is cut up as well as an even spread.

Any pass may part two near vectors. So passes are added until nearly all pairs at the limit would meet in one of them,
as tried out on a sample; their number follows from the table's size and density. A pair that meets in several passes is
counted in the first. A table that fits into one window is compared completely.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urlscope.llm.components import connected_components, in_pairs, saved, tabled

#: Vectors in a window, by estimate. A window that turns out much larger is compared in several tasks.
WINDOW = 8192
#: Numbers that the vectors of a window hold at most, so that they fit into a task's memory.
WINDOW_NUMBERS = 1 << 23
#: Vectors that planes are laid by, about.
SAMPLE = 20_000
#: Share of pairs at the limit that have to meet in some pass.
RECALL = 0.98
#: Cosines computed at a time.
COSINES = 1 << 22


@dataclass
class Order:
    """One pass: planes as a tree, each with the planes for either side or, as ``-1 - window``, the window it ends in."""

    normals: list[np.ndarray] = field(default_factory=list)
    offsets: list[float] = field(default_factory=list)
    next: list[list[int]] = field(default_factory=list)
    windows: int = 0

    @classmethod
    def over(cls, sample: np.ndarray, share: float, random: np.random.Generator) -> Order:
        """Lay planes until no window holds more than ``share`` of the sample."""
        order = cls()

        def lay(members: np.ndarray) -> int:
            if len(members) > max(share * len(sample), 3):
                normal = random.normal(size=sample.shape[1])
                heights = sample[members] @ normal
                above = heights > heights.mean()
                if above.any():
                    at = len(order.normals)
                    order.normals.append(normal)
                    order.offsets.append(heights.mean())
                    order.next.append([0, 0])
                    order.next[at] = [lay(members[~above]), lay(members[above])]
                    return at
            order.windows += 1
            return -order.windows

        lay(np.arange(len(sample)))
        return order

    def window(self, rows: np.ndarray) -> np.ndarray:
        """Number of the window of each row, in the order of the rows' bits."""
        at = np.zeros(len(rows), np.int64) if self.normals else np.full(len(rows), -1)
        normals, offsets, next_ = np.array(self.normals), np.array(self.offsets), np.array(self.next)
        while (open_ := np.flatnonzero(at >= 0)).size:
            node = at[open_]
            above = np.einsum("ij,ij->i", rows[open_], normals[node]) > offsets[node]
            at[open_] = next_[node, above.astype(int)]
        return -1 - at


def passes(sample: np.ndarray, vectors: int, least: float, window: int) -> list[Order]:
    """As many passes over ``vectors`` vectors like those of ``sample`` as it takes to bring near pairs together."""
    random = np.random.default_rng(1)
    one = sample[:4000]
    aside = random.normal(size=one.shape)
    aside -= (aside * one).sum(axis=1, keepdims=True) * one
    other = least * one + np.sqrt(1 - least**2) * aside / np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    orders, met = [], np.zeros(len(one), bool)
    while not orders or met.mean() < RECALL:
        orders.append(Order.over(sample, window / vectors, random))
        met |= orders[-1].window(one) == orders[-1].window(other)
    return orders


def unit(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows of length 1, in double precision."""
    rows = np.stack(vectors.to_list()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def joining_pairs(near: np.ndarray) -> np.ndarray:
    """Pairs (row, column) that join the same rows and columns as all links in ``near``, but are few."""
    group = np.arange(near.shape[1])
    pairs = []
    for i, row in enumerate(near):
        joined = np.unique(group[row])
        pairs += [(i, j) for j in joined]
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    return np.array(pairs, np.int64).reshape(-1, 2)


def compare(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Rows (a, b, n) for one block: ``n`` more vectors linked to a (where b is a), or a and b in one group (n is 0)."""
    first = (rows["chunk"] == rows["low"]).to_numpy()
    inside = rows["low"].iloc[0] == rows["high"].iloc[0]
    one, other = rows[first], rows if inside else rows[~first]
    own, others = [unit(x["embedding"]) if len(x) else np.zeros((0, 1)) for x in (one, other)]
    ids, other_ids = one["vec_id"].to_numpy(), other["vec_id"].to_numpy()
    turn, met = rows["turn"].iloc[0], [np.array(x["windows"].to_list()).reshape(len(x), -1) for x in (one, other)]
    copies, other_copies = one["copies"].to_numpy(np.float64), other["copies"].to_numpy(np.float64)
    found = [np.zeros((0, 3), np.int64)]
    step = max(1, COSINES // max(1, len(others)))
    for start in range(0, len(own) if len(others) else 0, step):
        near = own[start : start + step] @ others.T >= least
        if inside:
            near[np.arange(len(near)), np.arange(start, start + len(near))] = False
        i, j = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        near = near[np.ix_(i, j)]
        for earlier in range(turn):
            near &= met[0][start + i, earlier][:, None] != met[1][j, earlier]
        a, b = ids[start + i], other_ids[j]
        found.append(np.stack([a, a, (near @ other_copies[j]).astype(np.int64)], axis=1))
        if not inside:
            found.append(np.stack([b, b, (copies[start + i] @ near).astype(np.int64)], axis=1))
        pairs = joining_pairs(near)
        found.append(np.stack([a[pairs[:, 0]], b[pairs[:, 1]], np.zeros(len(pairs), np.int64)], axis=1))
    return pd.DataFrame(np.concatenate(found), columns=["a", "b", "n"])


def windows(vectors: DataFrame, least: float) -> Column:
    """Array column: the window of each vector (vec_id, length, embedding) in every pass over those of its length."""
    orders = {}
    for length, count in vectors.groupBy("length").count().where(F.col("count") > WINDOW).collect():
        drawn = F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1 << 30)) < int(min(1, SAMPLE / count) * (1 << 30))
        sample = vectors.where((F.col("length") == length) & drawn).orderBy("vec_id").select("embedding").toPandas()
        orders[length] = passes(unit(sample["embedding"]), count, least, min(WINDOW, max(1, WINDOW_NUMBERS // length)))

    @F.pandas_udf("array<int>")
    def place(lengths: pd.Series, embeddings: pd.Series) -> pd.Series:
        found = pd.Series([[0]] * len(lengths), index=lengths.index)
        for length, rows in embeddings.groupby(lengths):
            if length in orders:
                own = unit(rows)
                found[rows.index] = pd.Series(list(np.stack([o.window(own) for o in orders[length]], axis=1)), index=rows.index)
        return found

    return place("length", "embedding")


def near_duplicates(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Rows (vec_id, n_links, component_id, kept) for ``vectors`` (vec_id, embedding).

    Vectors are linked if their cosine is at least ``least``. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest vec_id reachable, and only that vector is ``kept``. A vector that is null, empty
    or zero, or holds a null or a value that isn't finite, links with nothing, and so do vectors of different lengths.
    Equal vectors are compared once. Other columns are ignored. All links returned are exact. In a table of more than
    ``WINDOW`` distinct vectors, a few pairs just above the limit may be missed. Rows that share a vec_id but not their
    vector are linked by one of their vectors only.
    """
    all_finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(all_finite & F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    rows = vectors.select("vec_id", "embedding", F.when(sound, F.struct(F.xxhash64("embedding"), F.hash("embedding"))).alias("same"))
    ids = saved(rows.select("vec_id", "same"))
    first = saved(ids.where("same is not null").groupBy("same").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")))
    distinct = rows.where("same is not null").join(first.select("first", "copies"), F.col("vec_id") == F.col("first"))
    distinct = distinct.dropDuplicates(["vec_id"]).select("vec_id", "copies", F.col("embedding").cast("array<float>"))

    distinct = tabled(distinct.withColumn("length", F.size("embedding")))
    dealt = tabled(distinct.withColumn("windows", windows(distinct, least)))
    # A pass has at most as many windows as there are sampled vectors, so their sizes can be broadcast.
    turns = dealt.select("*", F.posexplode("windows").alias("turn", "window"))
    group = ["length", "turn", "window"]
    size = F.least(F.lit(1.5 * WINDOW), F.greatest(WINDOW_NUMBERS / F.col("length"), F.lit(1)))
    parts = turns.groupBy(*group).agg(F.ceil(F.count("*") / size).cast("int").alias("chunks"))
    turns = turns.join(F.broadcast(parts), group).withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.col("chunks")).cast("int"))
    blocks = in_pairs(turns).groupBy(*group, "low", "high")
    links = saved(blocks.applyInPandas(lambda rows: compare(rows, least), "a long, b long, n long"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    counts = counts.join(connected_components(links.select("a", "b")), "node", "left")
    known = first.join(counts, F.col("first") == F.col("node"), "left").select(
        "same",
        (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"),
    )
    found = ids.join(known, "same", "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
