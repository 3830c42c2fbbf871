"""Language identification by rank-order profiles of letter n-grams.

A language's profile lists its most frequent n-grams of one to three letters, commonest first. A text gets the
language whose profile is nearest by out-of-place distance: for each of the text's own most frequent n-grams, how many
places its rank is off in the profile, or the profile's full length if it is missing there.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urlscope.llm.batches import in_small_batches

UNDETERMINED = "und"
#: N-grams in a profile, of a language or a text.
PROFILE_SIZE = 400
#: N-grams a task gathers before it sums them up.
GATHERED = 1_000_000

#: Letters, with the marks that belong to them, make up words; a text needs one letter at least.
_GAPS, _LETTER = regex.compile(r"[^\p{L}\p{M}]+"), regex.compile(r"\p{L}")
Profile = tuple[np.ndarray, np.ndarray]


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the letter n-grams of a whole text, ascending, with their counts; words are set off by spaces."""
    letters = _GAPS.sub(" ", (text or "").lower()).strip()
    if not _LETTER.search(letters):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    one = np.frombuffer(f" {letters} ".encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    two = one[:-1] << 21 | one[1:]
    three = two[:-1] << 21 | one[2:]
    return np.unique(np.concatenate([one[one != 32], two, three]), return_counts=True)


def summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of several lists of n-grams as one list."""
    codes, where = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
    return codes, np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64)


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> dict[str, Profile]:
    """Profile of each value of ``lang`` from all rows of ``docs`` with text and language.

    Tasks sum up n-grams before the shuffle. Only the profiles, ``size`` n-grams a language, reach the driver. Equal
    counts rank by n-gram code. Rows with a null in ``lang`` or ``text`` teach nothing.
    """

    def count(batches):
        held: dict[str, list] = {}
        gathered = 0
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                held.setdefault(lang, []).append(ngram_counts(text))
                gathered += len(held[lang][-1][0])
                if gathered > GATHERED:
                    held = {k: [summed(v)] for k, v in held.items()}
                    gathered = 0
        for lang, parts in held.items():
            codes, counts = summed(parts)
            yield pd.DataFrame({"lang": lang, "code": codes, "n": counts})

    known = in_small_batches(docs).select("lang", "text").where("lang is not null and text is not null")
    counts = known.mapInPandas(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "code"))
    profiles = {}
    for lang, rows in counts.withColumn("place", place).where(F.col("place") <= size).toPandas().groupby("lang"):
        rows = rows.sort_values("code")
        profiles[lang] = rows["code"].to_numpy(), rows["place"].to_numpy() - 1
    return profiles


def nearest(text: str | None, profiles: dict[str, Profile], size: int = PROFILE_SIZE) -> tuple[str, float]:
    """Language of a text and how near its profile is: 1 if the ranks agree, 0 if no n-gram is shared.

    Equal distances go to the first language by name. A text that is null or has no letter is undetermined, with 0.
    """
    codes, counts = ngram_counts(text)
    if not len(codes) or not profiles:
        return UNDETERMINED, 0.0
    own = codes[np.lexsort((codes, -counts))[:size]]
    found = []
    for lang, (known, places) in profiles.items():
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        off = np.where(known[at] == own, np.minimum(np.abs(places[at] - np.arange(len(own))), size), size)
        found.append((int(off.sum()), lang))
    distance, lang = min(found)
    return lang, 1.0 - distance / (size * len(own))


def language(text: Column, profiles: dict[str, Profile], size: int = PROFILE_SIZE) -> Column:
    """Struct column (lang, score) of whole texts, as :func:`nearest` gives them."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([nearest(x, profiles, size) for x in texts], columns=["lang", "score"])

    return predict(text)
