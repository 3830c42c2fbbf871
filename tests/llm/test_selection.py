"""Clustering around centroids and drawing documents by importance, against plain loops over all rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np

from urlscope.llm import centroid_clustering, importance_sampling


def clustered(rows, clusters, rounds):
    """Plain clustering of {key: components}, all distances computed."""
    points = {k: [math.floor(64 * x) for x in v] for k, v in rows.items()}
    first = sorted(points, key=lambda k: hashlib.sha256(f"1:{k}".encode()).hexdigest())
    centres = [points[k] for k in first[:clusters]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: {k: min((distance(p, c), i) for i, c in enumerate(centres)) for k, p in points.items()}
    for _ in range(rounds):
        found = assign()
        for i in range(len(centres)):
            members = [points[k] for k in points if found[k][1] == i]
            if members:
                centres[i] = [sum(x) // len(members) for x in zip(*members)]
    return assign(), centres


def test_clusters_match_plain_distances(spark):
    draw = random.Random(3)
    topics = [[draw.gauss(0, 1) for _ in range(8)] for _ in range(5)]
    rows = {i: [x + draw.gauss(0, 0.3) for x in topics[min(i % 9, 4)]] for i in range(400)}
    rows |= {i: rows[0] for i in range(400, 440)}
    found = centroid_clustering.cluster(
        spark.createDataFrame([(k, v, 1) for k, v in rows.items()], "vec_id long, embedding array<double>, cluster int"), dimensions=8
    ).collect()
    expected, centres = clustered(rows, 16, 3)
    assert {r["vec_id"]: (r["distance"], r["cluster"]) for r in found} == expected
    assert {r["inertia"] for r in found} == {sum(d for d, _ in expected.values())}
    digest = hashlib.sha256(",".join(map(str, centres[found[0]["cluster"]])).encode()).hexdigest()
    assert found[0]["centroid_sha256"] == digest


def test_bounds_hold_for_any_two_points():
    points = np.random.default_rng(1).integers(-99, 99, (60, 6))
    simplex = centroid_clustering.Simplex.over(points, 5)
    apexes, centres = simplex.apexes(points), points[:20]
    true = ((points[:, None] - centres) ** 2).sum(axis=2)
    low = ((apexes[:, None] - apexes[:20]) ** 2).sum(axis=2)
    high = low + 4 * apexes[:, None, -1] * apexes[:20, -1]
    assert (low <= true + 1e-6).all() and (true <= high + 1e-6).all()
    number, distance = centroid_clustering.nearest(points, apexes, centres, simplex)
    assert (number == true.argmin(axis=1)).all() and (distance == true.min(axis=1)).all()


def test_odd_vectors(spark):
    kind = "vec_id long, embedding array<float>"
    odd = [None, [], [1.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0], [1e30, 1.0], [0.0, 0.0], [0.0, 0.0], [-0.01, 0.5]]
    rows = spark.createDataFrame([*enumerate(odd), (None, [3.0, 3.0])], kind)
    found = centroid_clustering.cluster(rows, dimensions=2, clusters=2).collect()
    assert sorted((r["vec_id"] or -1) for r in found) == [-1, 7, 8, 9]
    assert centroid_clustering.cluster(rows.limit(0)).count() == 0
    same = spark.createDataFrame([(i, [0.5, 0.5]) for i in range(5)], kind)
    assert {(r["cluster"], r["distance"]) for r in centroid_clustering.cluster(same, dimensions=2).collect()} == {(0, 0)}


def drawn(docs, target, runs, percent, least, buckets=10_000):
    """Plain importance resampling of (key, text) pairs."""

    def features(text):
        words = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [" ".join(words[i : i + n]) for n in range(1, runs + 1) for i in range(len(words) - n + 1)]

    place = lambda feature: crc32(feature.encode()) % buckets
    s, t = (Counter(place(f) for text in texts for f in features(text)[1]) for texts in ([d[1] for d in docs], target))
    total = lambda c: sum(c.values()) + buckets
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * total(s) / ((s[b] + 1) * total(t))))
    rows = []
    for key, text in docs:
        n, own = features(text)
        weight = sum(gain(place(f)) for f in own)
        h = int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16)
        rows.append([key, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n])
    fit = sorted((r for r in rows if r[4] >= least), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i for i, r in enumerate(fit[: percent * len(fit) // 100], 1)}
    return sorted((*r[:4], ranks.get(r[0])) for r in rows)


def test_draw_matches_plain_resampling(spark):
    draw = random.Random(7)
    vocabulary = ["Éa", "the", "THE", "x1", "naïve", "don't", "a-b", "\x00", "猫", " ", "b", "c9"]
    text = lambda n: draw.choice([" ", "\n", "."]).join(draw.choices(vocabulary, k=n))
    docs = [(i, text(draw.randint(0, 40))) for i in range(3000)] + [(3000, None), (3001, ""), (3002, "word " * 50_000)]
    target = [text(20) for _ in range(5)] + [None]
    frame = spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, text string, rank int")
    for runs in (1, 3):
        found = importance_sampling.draw(frame, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, runs=runs)
        assert sorted(tuple(r) for r in found.collect()) == drawn(docs, target, runs, 30, 20)


def test_draw_from_odd_tables(spark):
    rows = spark.createDataFrame([(None, "a " * 30), (1, "a " * 30), (1, "a " * 30), (2, None)], "doc_id long, text string")
    found = importance_sampling.draw(rows, rows.limit(0), percent=100).collect()
    assert sorted(r["rank"] or 0 for r in found) == [0, 1, 2, 3]
    assert importance_sampling.draw(rows.limit(0), rows).count() == 0
    assert [r["rank"] for r in importance_sampling.draw(rows, rows, percent=10).collect()] == [None] * 4
