"""Removal of passages that an earlier document has already, by aligning pairs of documents line by line.

Long lines are cut up at the ends of sentences first, so that a passage in the middle of one is found. A passage is a
run of such lines with at least ``words`` words in all; in scripts without spaces, characters count instead. Each place where one can begin is hashed up to the line that
completes it. Documents that share such a hash overlap, and each is aligned with the first document that has it: the
hashes that occur once in both are matched in order, as patience diff does, and each match grows over the equal lines
around it. The common blocks go from the later document. Alignment is repeated on what is left, so that passages in
another order are found too.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urlscope.llm.batches import in_small_batches
from urlscope.llm.components import saved
from urlscope.llm.words import BASE, INVERSE, mix, powers

#: Words that a passage has at least.
WORDS = 15


#: Marks that end a sentence if white space follows, and marks that always do.
SPACED_ENDS, ENDS = ".!?…؟۔।॥։።", "。！？｡．។៕။།"
CLOSING = "\"'”’»)\\]」』）"
#: Letters of Thai, Lao, Burmese and Khmer, where a space ends a clause, not a word; and ideographs and kana.
CLAUSED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff"
IDEOGRAPHS = "\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
SENTENCE_END = re.compile(f"[{SPACED_ENDS}{ENDS}{CLAUSED}](?:(?<=[{ENDS}])[{ENDS}{CLOSING}]*\\s*|[{CLOSING}]*\\s+)")
UNSPACED = re.compile(f"[{CLAUSED}{IDEOGRAPHS}]")
#: A word, or as many characters as a word has on average where no spaces part them.
WORD = re.compile(f"[{IDEOGRAPHS}]{{1,2}}|[{CLAUSED}]{{1,4}}|[^\\s{CLAUSED}{IDEOGRAPHS}\u3000-\u303f\uff00-\uff0f\uff1a-\uff20]+")


def sentences(line: str) -> list[str]:
    """The sentences of a line, each with the marks and spaces that end it."""
    ends = [m.end() for m in SENTENCE_END.finditer(line)]
    if not ends or ends[-1] < len(line):
        ends.append(len(line))
    return [line[i:j] for i, j in zip([0, *ends], ends)]


def cut(text: str) -> list[list[str]]:
    """The lines of a text, each as a list of its sentences."""
    return [sentences(line) for line in text.split("\n")]


def without(text: str, removed: set[int]) -> str:
    """A text without the sentences of these numbers; a line that loses all of them goes as well."""
    out, at = [], 0
    for line in cut(text):
        kept = [i for i in range(len(line)) if at + i not in removed]
        if kept:
            left = "".join(line[i] for i in kept)
            out.append(left if kept[-1] == len(line) - 1 else left.rstrip())
        at += len(line)
    return "\n".join(out)


def line_hashes(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hash and word count of each sentence; spaces around it and its last full stop don't matter."""
    lines = [x.strip(" .。｡．\r\t\u3000") for line in cut(text or "") for x in line]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64, len(lines))
    split = WORD.findall if text and not text.isascii() and UNSPACED.search(text) else str.split
    return hashes, np.array([len(split(x)) for x in lines], np.int32)


def passage_hashes(lines: np.ndarray, words: np.ndarray, least: int) -> np.ndarray:
    """For each line, the hash of the shortest passage that begins there; 0 if the rest is too short or it is blank."""
    total = np.concatenate([[0], np.cumsum(words)])
    ends = np.searchsorted(total, total[:-1] + least)
    whole = (ends < len(total)) & (words > 0)
    starts, ends = np.flatnonzero(whole), ends[whole]
    up, down = powers(BASE, len(lines) + 1), powers(INVERSE, len(lines) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(lines) * up[:-1], dtype=np.uint64)])
    out = np.zeros(len(lines), np.uint64)
    out[starts] = mix((sums[ends] - sums[starts]) * down[starts]) | np.uint64(1)
    return out


def in_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs``, which ascend in the first place, that ascends in the second too."""
    ends, at, before = [], [], []
    for i, (_, j) in enumerate(pairs):
        k = bisect_left(ends, j)
        ends[k : k + 1], at[k : k + 1] = [j], [i]
        before.append(at[k - 1] if k else -1)
    out, i = [], at[-1] if at else -1
    while i >= 0:
        out.append(pairs[i])
        i = before[i]
    return out[::-1]


def common_lines(own: list[int], own_passages: list[int], other: list[int], other_passages: list[int]) -> list[int]:
    """Lines of ``own`` that lie in passages which ``other`` has too."""
    gone = [False] * len(own)
    other_counts = Counter(other_passages)
    first = {hashed: j for j, hashed in reversed([*enumerate(other_passages)])}
    while True:
        left = [(i, h) for i, h in enumerate(own_passages) if h and h in first and not gone[i]]
        counts = Counter(h for _, h in left)
        single = [(i, first[h]) for i, h in left if counts[h] == other_counts[h] == 1]
        matches = in_order(single or [(i, first[h]) for i, h in left])
        if not matches:
            return [i for i, x in enumerate(gone) if x]
        for i, j in matches:
            start, back = i, j
            while start and back and own[start - 1] == other[back - 1] and not gone[start - 1]:
                start, back = start - 1, back - 1
            while i < len(own) and j < len(other) and own[i] == other[j]:
                i, j = i + 1, j + 1
            gone[start:i] = [True] * (i - start)


def repeated_lines(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Rows (doc_id, text_hash, removed) for each document of ``docs`` (doc_id, text) that repeats an earlier one's passages.

    ``removed`` lists the numbers of the lines to delete, from 0. A document is earlier if its doc_id is smaller. It is
    aligned once with each document that is the first to have one of its passages, so the work grows with the lines,
    not with the number of documents that share one. ``text_hash`` is that of the text the numbers belong to: of rows that
    share a doc_id but not their text, one is aligned.
    """

    def read(batches):
        for batch in batches:
            found = [line_hashes(text) for text in batch["text"]]
            lines, counts = [x.view(np.int64) for x, _ in found], [n for _, n in found]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "lines": lines, "counts": counts})

    def begin(batches):
        for batch in batches:
            passages = [np.unique(passage_hashes(x.view(np.uint64), n, words)) for x, n in zip(batch["lines"], batch["counts"])]
            ids = np.repeat(batch["doc_id"].to_numpy(), [len(x) for x in passages])
            yield pd.DataFrame({"doc_id": ids, "passage": np.concatenate([*passages, np.zeros(0, np.uint64)]).view(np.int64)})

    lined = in_small_batches(docs).select("doc_id", F.xxhash64("text").alias("text_hash"), "text").where("doc_id is not null and text is not null")
    lined = saved(lined.mapInPandas(read, "doc_id long, text_hash long, lines array<long>, counts array<int>"))
    begun = lined.select("doc_id", "lines", "counts").mapInPandas(begin, "doc_id long, passage long").where("passage != 0")
    first = begun.groupBy("passage").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    first = first.where("first_id < last_id").drop("last_id")
    pairs = begun.join(first, "passage").where("first_id < doc_id").select("doc_id", "first_id").distinct()
    lined = lined.join(pairs.select("doc_id").union(pairs.select("first_id")).distinct(), "doc_id").dropDuplicates(["doc_id"])
    earlier = lined.drop("text_hash").toDF("first_id", "first_lines", "first_counts")

    @F.pandas_udf("array<int>")
    def align(own: pd.Series, counts: pd.Series, other: pd.Series, other_counts: pd.Series) -> pd.Series:
        found = []
        for x, n, y, m in zip(own, counts, other, other_counts):
            x, y = x.view(np.uint64), y.view(np.uint64)
            lists = x, passage_hashes(x, n, words), y, passage_hashes(y, m, words)
            found.append(common_lines(*[one.tolist() for one in lists]))
        return pd.Series(found, dtype=object)

    aligned = pairs.join(earlier, "first_id").join(lined, "doc_id")
    aligned = aligned.select("doc_id", "text_hash", align("lines", "counts", "first_lines", "first_counts").alias("removed"))
    return aligned.groupBy("doc_id", "text_hash").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("removed")))).alias("removed"))


def remove_repeated_lines(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``, and the numbers of the ``removed`` lines (null if none).

    The first document to have a passage keeps it, and all rows are kept, if with an empty text. Rows whose text or
    doc_id is null stay as they are. Rows equal in doc_id and text are cut alike; of different texts with the same doc_id,
    one may be cut and the others stay whole. A column named ``removed`` is replaced.
    """

    @F.pandas_udf("string")
    def shorten(texts: pd.Series, removed: pd.Series) -> pd.Series:
        return pd.Series([None if gone is None else without(x, {*gone}) for x, gone in zip(texts, removed)], dtype=object)

    found = repeated_lines(docs, words).withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    own = (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    docs = docs.drop("removed").join(found, own, "left").drop("_id", "_hash")
    changed = shorten(F.when(F.col("removed").isNotNull(), F.col("text")), "removed")
    return docs.withColumn("text", F.coalesce(changed, "text"))
