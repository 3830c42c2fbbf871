"""Operators on whole tables, against brute force on small rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from urlscope.llm import embedding_dedup, line_alignment, mixing, ngram_join, sharding, warc_archive
from urlscope.llm.components import connected_components
from urlscope.session import fresh_path


def components(nodes, links):
    """Smallest node reachable from each node."""
    low = {i: i for i in nodes}
    while True:
        before = dict(low)
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
        if low == before:
            return low


def test_connected_components(spark):
    draw = random.Random(3)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(170)] + [(1000 + i, 1001 + i) for i in range(70)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    nodes = {x for a, b in links if a != b for x in (a, b)}
    assert dict(map(tuple, found.collect())) == components(nodes, [x for x in links if x[0] != x[1]])


@pytest.mark.parametrize("weights", [{"a": 1}, {"a": 5, "b": 3, "c": 1}, {"a": 333, "b": 333, "c": 334, "d": 7}])
def test_schedule_stays_within_one_block(weights):
    slots, total = mixing.period(weights), sum(weights.values())
    assert sorted(x for own in slots.values() for x in own) == list(range(total))
    for name, own in slots.items():
        for t in range(1, total + 1):
            assert abs(sum(slot < t for slot in own) - t * weights[name] / total) < 1


def test_mixing_keeps_all_rows_and_weights(spark):
    rows = [(i, None if i % 7 == 0 else "ab"[i % 2], 10 + i % 5, "x") for i in range(900)] + [(5, "b", 10, "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, slot string")
    found = mixing.mix(docs, "source", F.col("size"), {"a": 2, "b": 1}, block_size=60).orderBy("slot", "place").collect()
    assert Counter(r["doc_id"] for r in found) == Counter(r[0] for r in rows)
    early = Counter(r["source"] for r in found[:400])
    assert abs(early["a"] / 400 - 0.5) < 0.06 and abs(early[None] / 400 - 0.25) < 0.06
    assert mixing.mix(docs.limit(0), "source", F.col("size")).count() == 0


def test_shards_are_exact(spark):
    docs = spark.createDataFrame([(None if i < 5 else i, "x") for i in range(1003)], "doc_id long, shard string")
    found = sharding.shard(docs, "doc_id", 10, block_rows=100).toPandas()
    assert sorted(found.groupby("shard").size()) == [100] * 7 + [101] * 3
    assert all(sorted(x) == list(range(len(x))) for _, x in found.groupby("shard")["slot"])
    again = sharding.shard(docs.repartition(7), "doc_id", 10, block_rows=100).toPandas()
    places = [x.dropna().sort_values("doc_id")[["doc_id", "shard", "slot"]].values.tolist() for x in (found, again)]
    assert places[0] == places[1]
    assert sharding.shard(docs.limit(0), "doc_id", 10).count() == 0


def test_communication_matrix_sums():
    lines = sharding.communication_matrix([50, 0, 7, 1000], 6, seed=1)
    assert lines.sum(axis=1).tolist() == [50, 0, 7, 1000] and np.ptp(lines.sum(axis=0)) <= 1


def vectors():
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(40, 16))
    rows = [(i, (centres[i % 40] + draw.normal(size=16) * 0.1 * (i % 3)).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[0][1]) for i in range(30)]
    return rows + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, []), (2005, [1.0, 2.0])]


def test_near_duplicate_vectors(spark):
    rows = vectors()
    schema = "vec_id long, embedding array<float>, label int"
    found = embedding_dedup.near_duplicates(spark.createDataFrame([(*r, 1) for r in rows], schema)).toPandas().set_index("vec_id")
    sound = [(i, np.float32(x).astype(float)) for i, x in rows[:430]]
    own = np.stack([x / np.linalg.norm(x) for _, x in sound])
    near = own @ own.T >= 0.9
    np.fill_diagonal(near, False)
    ids = [i for i, _ in sound]
    low = components(ids, [(ids[a], ids[b]) for a, b in np.argwhere(near)])
    assert len(found) == len(rows)
    assert found.loc[ids, "n_links"].tolist() == near.sum(axis=1).tolist()
    assert found.loc[ids, "component_id"].to_dict() == low
    odd = found.loc[[i for i, _ in rows[430:]]]
    assert odd["n_links"].sum() == 0 and odd["kept"].all()


def test_near_duplicate_vectors_in_a_dense_topic(spark):
    """Pairs that no third vector joins, among many vectors that all point much the same way."""
    draw = np.random.default_rng(5)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    rows = unit(np.sqrt(0.75) * unit(draw.normal(size=64)) + np.sqrt(0.25) * unit(draw.normal(size=(5000, 64))))
    aside = draw.normal(size=(500, 64))
    aside = unit(aside - (aside * rows[:500]).sum(axis=1, keepdims=True) * rows[:500])
    rows = np.concatenate([rows, 0.91 * rows[:500] + np.sqrt(1 - 0.91**2) * aside]).astype(np.float32)
    table = spark.createDataFrame(pd.DataFrame({"vec_id": range(len(rows)), "embedding": list(rows)}))
    found = embedding_dedup.near_duplicates(table).toPandas().set_index("vec_id").sort_index()
    own = unit(rows.astype(float))
    near = own @ own.T >= 0.9
    np.fill_diagonal(near, False)
    assert near.sum() >= 1000
    assert found["n_links"].tolist() == near.sum(axis=1).tolist()
    assert found["component_id"].to_dict() == components(range(len(rows)), np.argwhere(near).tolist())


@pytest.mark.parametrize("count,topic", [(3000, 0.0), (12_000, 0.0), (12_000, 0.75)])
def test_windows_find_most_pairs(spark, monkeypatch, count, topic):
    """Lone pairs at cosine 0.91 in tables of many windows; a third of the vectors may lie in one topic."""
    monkeypatch.setattr(embedding_dedup, "WINDOW", 500)
    draw = np.random.default_rng(count)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    rows = unit(draw.normal(size=(count, 64)))
    rows[: count // 3] = unit(np.sqrt(topic) * unit(draw.normal(size=64)) + np.sqrt(1 - topic) * rows[: count // 3])
    aside = draw.normal(size=(1000, 64))
    aside = unit(aside - (aside * rows[:1000]).sum(axis=1, keepdims=True) * rows[:1000])
    rows = np.concatenate([rows, 0.91 * rows[:1000] + np.sqrt(1 - 0.91**2) * aside]).astype(np.float32)
    table = spark.createDataFrame(pd.DataFrame({"vec_id": range(len(rows)), "embedding": list(rows)}))
    found = embedding_dedup.near_duplicates(table).toPandas().set_index("vec_id").sort_index()["n_links"].to_numpy()
    own = unit(rows.astype(float))
    true = (own @ own.T >= 0.9).sum(axis=1) - 1
    assert (found <= true).all() and found.sum() >= 0.9 * true.sum() >= 1800


def test_near_duplicates_of_no_vectors(spark):
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def shingles(text, n):
    words = (text or "").lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_similar_documents(spark, monkeypatch):
    """Near copies with a few words changed, and a passage that all documents share."""
    monkeypatch.setattr(ngram_join, "CHUNK_SETS", 20)
    draw, texts = random.Random(8), []
    passage = " ".join(f"p{i}" for i in range(30))
    for i in range(220):
        if i % 4 and texts:
            words = draw.choice(texts[-40:]).split()
            for _ in range(draw.randrange(5)):
                words[draw.randrange(len(words))] = f"n{draw.randrange(10**6)}"
            texts.append(" ".join(words))
        else:
            texts.append(passage + " " + " ".join(f"w{draw.randrange(10**6)}" for _ in range(draw.randrange(20, 200))))
    texts += ["a b", "A  B", "", None, "a b c"]
    docs = spark.createDataFrame([(i * 3, x, "z") for i, x in enumerate(texts)], "doc_id long, text string, key string")
    found = ngram_join.similar_groups(docs, words=4, percent=85).toPandas().set_index("doc_id")
    sets = {i * 3: shingles(x, 4) for i, x in enumerate(texts)}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    assert links and found["component_id"].to_dict() == components(sets, links)
    assert found["n_shingles"].to_dict() == {i: len(x) for i, x in sets.items()}
    assert ngram_join.similar_groups(docs.limit(0)).count() == 0


def test_repeated_lines_go_from_later_documents(spark):
    one, two = (" ".join(f"{x}{i}" for i in range(30)) for x in "ab")
    texts = {
        1: f"start here\n{one}\nmiddle of it\n{two}",
        2: f"{two}\nmy own line\n{one}",
        3: f"Some words {one[:8]}. {two}. Other words",
        4: "my own line\nstart here",
        5: f"{one}\n{one}",
        6: None,
        7: "",
    }
    docs = spark.createDataFrame([(i, x, "r") for i, x in texts.items()], "doc_id long, text string, removed string")
    found = {r["doc_id"]: r["text"] for r in line_alignment.remove_repeated_lines(docs).collect()}
    assert found == texts | {2: "my own line", 3: f"Some words {one[:8]}. Other words", 5: ""}


@pytest.mark.parametrize(
    "before, passage, after",
    [
        ("My own start? ", " ".join(f"Is w{i} x{i} y{i} here{'?!'[i % 2]}" for i in range(12)), " My own end!"),
        ("我的开头。", "".join(chr(0x4E00 + 7 * i) + "。" * (i % 12 == 11) for i in range(60)), "我的结尾。"),
        ("เริ่มต้น ", " ".join("".join(chr(0x0E01 + (i * j) % 40) for j in range(1, 20)) for i in range(1, 9)), " ตอนจบ"),
    ],
    ids=["questions", "ideographs", "clauses"],
)
def test_repeated_passages_inside_a_line(spark, before, passage, after):
    """Passages made up for the test, in scripts with and without spaces."""
    docs = spark.createDataFrame([(1, f"{passage}"), (2, before + passage + after)], "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in line_alignment.remove_repeated_lines(docs).collect()}
    assert found == {1: passage, 2: before + after.lstrip()}


def test_archive_gives_back_every_page(spark):
    big = "<p>é</p>" * 50
    pages = [(4, "http://a/", big), (2, None, big), (9, "http://b/\r\nX: y", big), (5, "u", "small"), (6, "u", "small"), (7, "u", None), (None, "u", big)]
    path = fresh_path(spark, "tests", "warc")
    warc_archive.write_archive(spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int"), path)
    found = defaultdict(list)
    for r in warc_archive.read_archive(spark, path).collect():
        found[r["page_id"]].append(r)
    assert {i: bytes(r[0]["payload"]).decode() for i, r in found.items()} == {i: x or "" for i, _, x in pages}
    assert {i: (r[0]["record_type"], r[0]["refers_to"]) for i, r in found.items() if i} == {
        2: ("response", None), 4: ("revisit", 2), 9: ("revisit", 2), 5: ("response", None), 6: ("response", None), 7: ("response", None)
    }
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    head, body = bytes(found[2][0]["record"]).split(b"\r\n\r\n", 1)
    assert f"Content-Length: {len(big.encode())}".encode() in head and body == big.encode() + b"\r\n\r\n"


def test_documents_that_share_passages_are_not_gathered_in_one_cluster(spark, monkeypatch):
    # Made-up texts: each shares a passage with the one before and another with the next, and none is similar to another.
    passage = lambda name, words: " ".join(f"{name}w{j}" for j in range(words))
    rows = [(i, " ".join([passage(f"p{i}", 60), passage(f"own{i}", 30), passage(f"p{i + 1}", 60)])) for i in range(60)]
    rows += [(60, rows[0][1] + " end")]
    largest = []

    def watched(members, group, key, size):
        largest.append(members.groupBy(group).count().agg({"count": "max"}).first()[0])
        return in_chunks(members, group, key, size)

    in_chunks = ngram_join.in_chunks
    monkeypatch.setattr(ngram_join, "in_chunks", watched)
    found = ngram_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=4, percent=85).toPandas()
    assert found.loc[found["doc_id"] != found["component_id"], ["doc_id", "component_id"]].values.tolist() == [[60, 0]]
    assert largest == [2]


def test_similar_documents_are_joined_with_few_texts(spark, monkeypatch):
    """Made-up words: 2 of 400 documents are alike, so hardly any other text is needed to compare them."""
    draw = random.Random(8)
    rows = [(i, " ".join(f"w{draw.randrange(10**6)}" for _ in range(40))) for i in range(399)]
    docs = spark.createDataFrame([*rows, (399, rows[7][1] + " more")], "doc_id long, text string")
    joined, perhaps_wanted = [], ngram_join.perhaps_wanted

    def watched(docs, wanted):
        found = perhaps_wanted(docs, wanted)
        joined.extend(r["doc_id"] for r in found.select("doc_id").collect())
        return found

    monkeypatch.setattr(ngram_join, "perhaps_wanted", watched)
    found = ngram_join.similar_groups(docs).toPandas().set_index("doc_id")["component_id"]
    assert found[399] == 7 and found.nunique() == 399
    assert {7, 399} <= set(joined) and len(joined) < 20
