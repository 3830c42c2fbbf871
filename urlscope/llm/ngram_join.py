"""A self-join of documents by the Jaccard similarity of their word n-grams, with prefix trees.

A document is the set of its n-grams, in one global order (of their hashes). Two sets that are similar enough share some
of their first n-grams; those tell which sets can have a partner at all. How often each n-gram of these sets occurs tells
which of them may belong together. Each such cluster is joined by a prefix tree: sets with the same beginning share a
path, so their overlap with another set is counted once for all, and a branch is left as soon as the n-grams that remain
can't make up for those that are missing.

The result is exact: no similar pair is missed, however common its n-grams are.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urlscope.llm.batches import in_small_batches
from urlscope.llm.components import connected_components, in_chunks, in_pairs, tabled
from urlscope.llm.words import distinct, ngram_hashes, word_hashes

#: Sets that a task holds in a prefix tree.
CHUNK_SETS = 500
#: Of a set's first n-grams, this share of the whole is looked at beyond the share that may be missing in a partner.
SPARE = 0.12
#: N-grams by which a path is followed before its branch is first judged; later steps are longer.
STEP = 48
#: Bits in which wanted documents are marked, 64 to a row. They bound what is broadcast, however many documents there are.
MARKS = 1 << 25


def ngram_set(text: str | None, words: int) -> np.ndarray:
    """Distinct word n-grams of a whole text as ascending hashes; a shorter text is one n-gram, one without words none."""
    return distinct(ngram_hashes(word_hashes(text), words).view(np.int64))


def set_key(ngrams: np.ndarray) -> int:
    """A 64-bit name for a set, the same for equal sets."""
    mixed = ngrams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return int((mixed ^ (mixed >> np.uint64(32))).sum(dtype=np.uint64).astype(np.int64))


@dataclass
class Node:
    """A stretch of n-grams that the sets below have in common."""

    ngrams: np.ndarray
    children: dict[int, "Node"] = field(default_factory=dict)
    smallest: int = 1 << 62
    largest: int = 0
    member: int = -1
    #: A set below if all of them are known to be linked, else -1.
    joined: int = -2


class PrefixTree:
    """Sets that are looked up by similarity, as long as they aren't linked to the one that asks.

    Their n-grams are ascending numbers below ``values``.
    """

    def __init__(self, percent: int, values: int):
        self.percent, self.root, self.parent = percent, Node(np.zeros(0, np.int64)), {}
        self.wanted = np.zeros(values, bool)

    def find(self, i: int) -> int:
        while self.parent.setdefault(i, i) != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def link(self, i: int, own: np.ndarray) -> list[int]:
        """Sets similar to ``own``, one at least from each group of linked sets that has any; they are linked to ``i``."""
        found, order, size = [], own.tolist(), len(own)
        waiting = [(self.root, 0, 0)]
        self.wanted[own] = True
        while waiting:
            node, shared, depth = waiting.pop()
            if node.joined >= 0 and self.find(node.joined) == self.find(i):
                continue
            start, step = 0, STEP
            while start < len(node.ngrams):
                part = node.ngrams[start : start + step]
                shared += int(np.count_nonzero(self.wanted.take(part)))
                depth += len(part)
                most = shared + min(size - bisect_right(order, int(part[-1])), node.largest - depth)
                if (100 + self.percent) * most < self.percent * (size + node.smallest):
                    break
                start, step = start + step, 4 * step
            else:
                if node.member >= 0 and 100 * shared >= self.percent * (size + depth - shared):
                    self.parent[self.find(node.member)] = self.find(i)
                    found.append(node.member)
                waiting += [(child, shared, depth) for child in node.children.values()]
        self.wanted[own] = False
        return found

    def add(self, i: int, own: np.ndarray) -> None:
        """Store a set, which must differ from all that are stored."""
        node, at = self.root, 0
        while True:
            node.smallest, node.largest = min(node.smallest, len(own)), max(node.largest, len(own))
            if node.joined == -2:
                node.joined = i
            elif node.joined >= 0 and self.find(node.joined) != self.find(i):
                node.joined = -1
            if at == len(own):
                node.member = i
                return
            begin = int(own[at])
            child = node.children.get(begin)
            if child is None:
                node.children[begin] = child = Node(own[at:])
            most = min(len(child.ngrams), len(own) - at)
            other = np.flatnonzero(child.ngrams[:most] != own[at : at + most])
            same = int(other[0]) if len(other) else most
            if same < len(child.ngrams):
                lower = {int(child.ngrams[same]): child}
                upper = Node(child.ngrams[:same], lower, child.smallest, child.largest, -1, child.joined)
                child.ngrams = child.ngrams[same:]
                node.children[begin] = child = upper
            node, at = child, at + same


def block_links(stored: list[np.ndarray], asking: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Links that join all similar sets of a block: among ``stored``, or between ``asking`` and ``stored``.

    Sets are ascending arrays, named by their place in ``stored`` followed by ``asking``.
    """
    sets = [*stored, *(asking or [])]
    if not sets:
        return []
    values, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(numbers, np.cumsum([len(own) for own in sets])[:-1])
    tree, links = PrefixTree(percent, len(values)), []
    for i, own in enumerate(sets):
        if asking is None or i >= len(stored):
            links += [(i, j) for j in tree.link(i, own)]
        if i < len(stored):
            tree.add(i, own)
    return links


def in_several_sets(ngrams: DataFrame) -> DataFrame:
    """Those of ``ngrams`` (key, ngram) that more than one set has, with the number of ``rows`` of each n-gram.

    If they come from a table, they are exchanged once, both to count them and to find them again.
    """
    # Joins leave out nulls. Doing so before the exchange keeps both of its uses alike, so that Spark runs it once.
    ngrams = ngrams.where("key is not null and ngram is not null").repartition("ngram")
    counts = ngrams.groupBy("ngram").agg(F.min("key").alias("low"), F.max("key").alias("high"), F.count("*").alias("rows"))
    return ngrams.join(counts.where("low < high"), "ngram")


def perhaps_wanted(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is in ``wanted``, and a few others, found where they lie.

    A join with what is left then exchanges few texts, even if ``wanted`` is too large to be broadcast itself.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(MARKS))
    row, bit = F.shiftright(place, 6), place.bitwiseAND(F.lit(63)).cast("int")
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    marks = wanted.where("doc_id is not null").groupBy(row.alias("_row")).agg(F.bit_or(mark).alias("_bits"))
    return docs.join(F.broadcast(marks), (row == F.col("_row")) & (F.getbit("_bits", bit) == 1), "left_semi")


def neighbourhoods(sets: DataFrame, percent: int) -> DataFrame:
    """Rows (key, cluster) for those of ``sets`` (key, ngrams) that can have a partner; partners share a cluster.

    A partner has ``percent`` of a set's n-grams. So a set that has fewer in common with all others together is left out,
    and of those in common it may do without its commonest. Each n-gram that is left leads to the cluster of the first set
    that has it. A set may be in several clusters, but clusters that overlap don't grow together, however many sets there are.
    """
    shared = in_several_sets(sets.select("key", F.explode("ngrams").alias("ngram")))
    shared = shared.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("rows", "low"))).alias("found"))
    # A set that was given several times has each of its n-grams as many times.
    sizes = sets.groupBy("key").agg(F.max(F.size("ngrams")).alias("n"), F.count("*").alias("times"))
    left = F.size("found") - (F.ceil(F.col("n") * percent / 100) - 1) * F.col("times")
    rare = shared.join(sizes, "key").withColumn("_left", left.cast("int")).where("_left > 0")
    return rare.select("key", F.explode(F.array_distinct(F.slice("found", F.lit(1), F.col("_left"))["low"])).alias("cluster"))


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id) for ``docs`` (doc_id, text): the smallest doc_id reachable by links.

    Documents are linked if ``100 * shared >= percent * all`` of their distinct n-grams. A null or empty text has none
    and is linked with nothing. Rows without a doc_id are kept, but join a component only through another document with
    the same n-grams. Repeated rows are documents with equal sets. Other columns are ignored. Equal sets are compared
    once, and no group of documents is gathered in one task.
    """
    missing = lambda n: (100 - percent) * n // 100
    spare = lambda n: int(SPARE * n) + 1

    def begin(batches):
        seen = set()
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                own = ngram_set(text, words)
                key = set_key(own)
                first = own[: 0 if key in seen else missing(len(own)) + spare(len(own))]
                seen.add(key)
                out.append((doc_id, key, len(own), first))
            yield pd.DataFrame(out, columns=["doc_id", "key", "n", "first"]).astype({"doc_id": "Int64"})

    sets = tabled(in_small_batches(docs).select("doc_id", "text").mapInPandas(begin, "doc_id long, key long, n long, first array<long>"))
    times = F.count_if(F.size("first") > 0).alias("times")
    keys = sets.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.max("n").alias("n"), times)

    # A partner has at least percent / 100 of the set's n-grams, and so many of its own to spare.
    needed = F.floor(F.lit(SPARE) * F.floor(F.col("n") * percent / 100)) + 1
    found = in_several_sets(sets.select("key", F.explode("first").alias("ngram"))).groupBy("key").agg(F.count("*").alias("found"))
    likely = tabled(found.join(keys, "key").where(F.col("found") >= needed * F.col("times")).select("doc_id", "key"))

    def whole(batches):
        for batch in batches:
            batch["ngrams"] = [ngram_set(x, words) for x in batch.pop("text")]
            yield batch[[set_key(x) == key for x, key in zip(batch["ngrams"], batch["key"])]]

    texts = perhaps_wanted(docs.select("doc_id", "text"), likely).join(likely, "doc_id").drop("doc_id")
    likely = tabled(texts.mapInPandas(whole, "key long, ngrams array<long>"))
    near = tabled(neighbourhoods(likely, percent))
    members = likely.join(tabled(in_chunks(near, "cluster", "key", CHUNK_SETS)), "key")

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("key").sort_values("key")
        first = (rows["chunk"] == rows["low"]).to_numpy()
        stored, asking = rows[first], rows[~first]
        key = np.concatenate([stored["key"], asking["key"]])
        inside = rows["low"].iloc[0] == rows["high"].iloc[0]
        links = np.array(block_links([*stored["ngrams"]], None if inside else [*asking["ngrams"]], percent), np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": key[links[:, 0]], "b": key[links[:, 1]]})

    links = in_pairs(members).groupBy("cluster", "low", "high").applyInPandas(join, "a long, b long")
    groups = keys.join(connected_components(links), F.col("key") == F.col("node"), "left")
    groups = groups.select("key", "doc_id", F.coalesce("component", "key").alias("component"))
    first = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = groups.join(first, "component").select("key", "component_id")
    found = sets.join(groups, "key")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
