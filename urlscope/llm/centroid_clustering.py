"""Clustering of integer vectors around centroids, with most distances bounded rather than computed.

A few pivots are chosen among the vectors. The distances of a vector to them are measured once and turned into the apex of
a simplex that stands on the pivots: a point of few coordinates. The distance of two apexes is never more than that of the
vectors, and the distance after mirroring one apex at the pivots' plane is never less. So a centroid whose lower bound
exceeds another one's upper bound can't be the nearest, and only the others are compared, in exact integers.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urlscope.llm.components import tabled

#: Vectors whose components, once scaled, reach this value can't be compared in 64 bits.
LIMIT = 1 << 26
PIVOTS = 12
#: Vectors that pivots are chosen from.
CANDIDATES = 256
#: Columns of the result beside the key.
RESULT = {"cluster": "int", "distance": "long", "cluster_inertia": "long", "inertia": "long", "centroid_sha256": "string"}


@dataclass
class Simplex:
    """Pivots and their places in the space they span: a triangular matrix, the first pivot being the origin."""

    pivots: np.ndarray
    places: np.ndarray

    @classmethod
    def over(cls, points: np.ndarray, pivots: int = PIVOTS) -> Simplex:
        """Choose pivots among ``points``, each the one farthest from the plane through those before it."""
        chosen, places = [0], np.zeros((0, 0))
        while len(chosen) < min(pivots, len(points)):
            heights = cls(points[chosen], places).apexes(points)
            top = int(heights[:, -1].argmax())
            if heights[top, -1] <= 1e-6 * np.abs(heights).max():
                break
            places = np.vstack([np.pad(places, ((0, 0), (0, 1))), heights[top]])
            chosen.append(top)
        return cls(points[chosen], places)

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """Coordinates of ``points`` from their distances to the pivots; the last one is the height over the pivots."""
        squares = np.stack([((points - p) ** 2).sum(axis=1) for p in self.pivots], axis=1).astype(float)
        sides = (squares[:, :1] + (self.places**2).sum(axis=1) - squares[:, 1:]) / 2
        flat = np.linalg.solve(self.places, sides.T).T if len(self.places) else sides
        return np.column_stack([flat, np.sqrt(np.maximum(squares[:, 0] - (flat**2).sum(axis=1), 0))])


def nearest(points: np.ndarray, apexes: np.ndarray, centres: np.ndarray, simplex: Simplex) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centre of each point, the smallest of equals, and its squared distance."""
    tops = simplex.apexes(centres)
    flat = ((apexes[:, None, :-1] - tops[None, :, :-1]) ** 2).sum(axis=2)
    low = flat + (apexes[:, None, -1] - tops[None, :, -1]) ** 2
    high = flat + (apexes[:, None, -1] + tops[None, :, -1]) ** 2
    slack = 1e-6 * (1 + high.max(axis=1, keepdims=True))
    open_ = low <= high.min(axis=1, keepdims=True) + slack
    best, found = np.full(len(points), np.iinfo(np.int64).max), np.zeros(len(points), np.int64)
    for number, centre in enumerate(centres):
        rows = np.flatnonzero(open_[:, number])
        distance = ((points[rows] - centre) ** 2).sum(axis=1)
        nearer = distance < best[rows]
        best[rows[nearer]], found[rows[nearer]] = distance[nearer], number
    return found, best


def as_matrix(column: pd.Series, kind: type) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(kind)


def usable(vector: str, dimensions: int, scale: int):
    """Whether a vector has the right length and only finite components that can be compared."""
    small = lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LIMIT)
    return F.col(vector).isNotNull() & (F.size(vector) == dimensions) & F.forall(vector, small)


def cluster(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    dimensions: int = 64,
    clusters: int = 16,
    rounds: int = 3,
    scale: int = 64,
    seed: int = 1,
) -> DataFrame:
    """One row per usable vector: (key, cluster, distance, cluster_inertia, inertia, centroid_sha256).

    Components count as ``floor(scale * x)``. The vectors with the smallest digests of seed and key are the first
    centroids. Each round assigns all vectors to their nearest centroid, the smaller number among equals, and moves each
    centroid to the mean of its vectors, rounded down; one without vectors stays. Then vectors are assigned once more.

    Vectors that are null, of another length, with a null, NaN or infinite component, or with one so large that squared
    distances leave 64 bits (2**26 after scaling) are left out. Repeated rows are vectors of their own; with fewer
    vectors than clusters there are fewer centroids. A null key is digested as empty text. Without vectors there are no
    rows. Other columns are ignored.
    """

    def scaled(x: pd.Series) -> np.ndarray:
        return np.floor(as_matrix(x, np.float64) * scale).astype(np.int64)

    kept = vectors.where(usable(vector, dimensions, scale)).select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = kept.select("vector").orderBy(digest, "vector").limit(max(clusters, CANDIDATES)).toPandas()
    if first.empty:
        return vectors.where("false").select(key, *[F.lit(None).cast(kind).alias(name) for name, kind in RESULT.items()])
    sample = scaled(first["vector"])
    centres, simplex = sample[:clusters], Simplex.over(sample)

    @F.pandas_udf("point array<long>, apex array<double>")
    def measure(vector: pd.Series) -> pd.DataFrame:
        points = scaled(vector)
        return pd.DataFrame({"point": list(points), "apex": list(simplex.apexes(points))})

    points = tabled(kept.select("id", measure("vector").alias("own")).select("id", "own.*"))
    for _ in range(rounds):
        centres = moved(points, centres, simplex)

    @F.pandas_udf("cluster int, distance long")
    def assign(point: pd.Series, apex: pd.Series) -> pd.DataFrame:
        found, distance = nearest(as_matrix(point, np.int64), as_matrix(apex, np.float64), centres, simplex)
        return pd.DataFrame({"cluster": found, "distance": distance})

    assigned = tabled(points.select("id", assign("point", "apex").alias("at")).select(F.col("id").alias(key), "at.*"))
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).toPandas()
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centres]
    sums = sums.assign(inertia=sums["cluster_inertia"].sum(), centroid_sha256=[digests[c] for c in sums["cluster"]])
    sums = F.broadcast(vectors.sparkSession.createDataFrame(sums.astype({"cluster": "int32"})))
    return assigned.join(sums, "cluster").select(key, *RESULT)


def moved(points: DataFrame, centres: np.ndarray, simplex: Simplex) -> np.ndarray:
    """Centres after one round. A task sends one row for each cluster and component."""

    def add(batches):
        sums = np.zeros((len(centres), centres.shape[1] + 1), np.int64)
        for batch in batches:
            if len(batch):
                own = as_matrix(batch["point"], np.int64)
                found, _ = nearest(own, as_matrix(batch["apex"], np.float64), centres, simplex)
                for number in np.unique(found):
                    members = own[found == number]
                    sums[number] += [*members.sum(axis=0), len(members)]
        at, place = np.indices(sums.shape)
        yield pd.DataFrame({"cluster": at.ravel(), "place": place.ravel(), "total": sums.ravel()})

    totals = points.select("point", "apex").mapInPandas(add, "cluster long, place long, total long")
    rows = totals.groupBy("cluster", "place").agg(F.sum("total").alias("total")).toPandas()
    sums = np.zeros((len(centres), centres.shape[1] + 1), np.int64)
    sums[rows["cluster"], rows["place"]] = rows["total"]
    size = sums[:, -1:]
    return np.where(size > 0, sums[:, :-1] // np.maximum(size, 1), centres)
