"""Similarity and probability scores of URLs and page titles.

These complete the upstream feature extraction. The published dataset gives
them without formulas, so the definitions here are our own, chosen to carry
the same meaning:

* char_continuation_rate: (longest run of letters + longest run of digits +
  longest run of other characters) / URL length. Long homogeneous runs are
  typical of readable, legitimate URLs.
* url_similarity_index: 100 x (1 - d / length of the longer host) for the
  well-known host nearest to the URL's, d being their edit distance; 100 for a
  well-known host itself, 0 if none is within two edits. High values below
  100 mark look-alike hosts.
* url_char_prob: the geometric mean of the probabilities with which each
  character of the host follows the one before it in well-known hosts, start
  and end included. With n(ab) and n(a) counted over those hosts and k
  different characters (the end is one), the probability of b after a is
  (n(ab) + 1) / (n(a) + k). Random-looking hosts score low.
* domain_title_match: 100 x the share of the domain's main label (``paypal``
  in ``www.paypal.com``) that words of the page title cover, overlaps included;
  0 without a title.
* url_title_match: 100 x the share of title words (2+ characters) that occur
  in the lower-cased URL; 0 without title words.

Everything runs as JVM column expressions. What is learned from well-known
hosts is small: a map with one entry per pair of characters, passed to every
task as a scalar subquery, and an index of their spellings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_SPLIT = r"[^\p{L}\p{N}]+"


def _longest_run(u: Column, pattern: str) -> Column:
    runs = F.regexp_extract_all(u, F.lit(pattern), 0)
    return F.coalesce(F.array_max(F.transform(runs, lambda r: F.length(r))), F.lit(0))


def char_continuation_rate(u: Column) -> Column:
    """Longest letter, digit and other-character runs, summed, over the URL length."""
    total = (_longest_run(u, "[A-Za-z]+") + _longest_run(u, "[0-9]+") + _longest_run(u, "[^A-Za-z0-9]+"))
    return F.when(F.length(u) > 0, total / F.length(u))


def bare_host(host: Column) -> Column:
    """A lower-cased host without a leading ``www.`` and without a port."""
    return F.regexp_replace(F.lower(host), r"^www\.|:[0-9]*$", "")


def spellings(host: Column, edits: int) -> Column:
    """The host and every text that is left after deleting up to ``edits`` of its characters."""
    found = F.array(host)
    for _ in range(edits):
        shorter = F.transform(found, lambda h: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(h), F.lit(1))),
            lambda i: F.concat(F.substring(h, F.lit(1), i - 1), F.substring(h, i + 1, F.length(h)))))
        found = F.array_distinct(F.concat(found, F.flatten(shorter)))
    return found


def nearest_known_host(hosts: DataFrame, known: DataFrame, edits: int = 2) -> DataFrame:
    """``(host, known_host, distance)``: the known host nearest to each distinct ``host`` within ``edits`` edits.

    ``known`` has the columns ``host`` and ``rank``; the better rank wins among
    equally near hosts. Hosts with no known one in reach are left out. Texts at
    most ``edits`` edits apart have a spelling in common once up to ``edits``
    characters are deleted from each, so an equality join finds all candidates
    and only those are compared.
    """
    index = known.select(F.col("host").alias("known_host"), "rank", F.explode(spellings(F.col("host"), edits)).alias("_key"))
    longest = known.agg(F.max(F.length("host"))).scalar()
    asked = hosts.select("host").where((F.length("host") <= longest + edits) & (F.length("host") > 0)).distinct()
    asked = asked.select("host", F.explode(spellings(F.col("host"), edits)).alias("_key"))
    pairs = asked.join(index, "_key").withColumn("distance", F.levenshtein("host", "known_host"))
    best = pairs.where(F.col("distance") <= edits).groupBy("host").agg(
        F.min(F.struct("distance", "rank", "known_host")).alias("_best"))
    return best.select("host", "_best.known_host", "_best.distance")


def url_similarity_index(host: Column, known_host: Column, distance: Column) -> Column:
    """100 x edit-distance similarity of a host and the known host nearest to it; 0 without one."""
    return F.coalesce(100 * (1 - distance / F.greatest(F.length(host), F.length(known_host))), F.lit(0.0))


def _transitions(host: Column) -> Column:
    """Pairs of neighbouring characters of a host, with a line break before the first and after the last."""
    framed = F.concat(F.lit("\n"), host, F.lit("\n"))
    return F.transform(F.sequence(F.lit(1), F.length(framed) - 1), lambda i: F.substring(framed, i, F.lit(2)))


def char_transitions(known: DataFrame) -> Column:
    """Scalar subquery: counts of character pairs in the column ``host``, of their first characters, and the number of characters."""
    pairs = known.where("host is not null").select(F.explode(_transitions(F.col("host"))).alias("pair"))
    counts = pairs.groupBy("pair").agg(F.count("*").alias("n"))
    as_map = lambda: F.map_from_entries(F.collect_list(F.struct("key", "n")))
    firsts = counts.groupBy(F.substring("pair", 1, 1).alias("key")).agg(F.sum("n").alias("n"))
    firsts = firsts.agg(as_map().alias("firsts"), F.count("*").alias("k"))
    pairs = counts.withColumnRenamed("pair", "key").agg(as_map().alias("pairs"))
    return pairs.join(firsts, F.lit(True)).select(F.struct("pairs", "firsts", "k")).scalar()


def url_char_prob(host: Column, learned: Column) -> Column:
    """Geometric mean of the host's character transitions (``learned`` from :func:`char_transitions`)."""
    n = lambda counts, key: F.coalesce(F.try_element_at(learned[counts], key), F.lit(0))
    pairs = _transitions(host)
    total = F.aggregate(pairs, F.lit(0.0), lambda acc, p: acc + F.log(
        (n("pairs", p) + 1) / (n("firsts", F.substring(p, 1, 1)) + F.greatest(learned["k"], F.lit(1)))))
    return F.exp(total / F.size(pairs))


def domain_label(host: Column) -> Column:
    """The main label of a host: the one before the TLD, skipping a leading www; NULL for an IP address."""
    labels = F.split(F.regexp_replace(host, r"^www\.", ""), r"\.")
    label = F.when(F.size(labels) >= 2, F.element_at(labels, -2)).otherwise(F.element_at(labels, 1))
    return F.when(~host.rlike(r"^[0-9]+(\.[0-9]+){3}$"), label)


def title_words(title: Column) -> Column:
    """Lower-cased words of two or more letters or digits in a title."""
    return F.filter(F.split(F.lower(title), _WORD_SPLIT), lambda w: F.length(w) >= 2)


def covered_share(text: Column, words: Column) -> Column:
    """Share of the characters of ``text`` that lie in an occurrence of one of ``words``; occurrences may overlap.

    For each place the longest word starting there is found; a sweep from left
    to right then counts every covered character once.
    """
    places = F.sequence(F.lit(1), F.length(text))
    reach = F.transform(places, lambda i: F.struct(i.alias("at"), F.coalesce(F.array_max(F.transform(
        words, lambda w: F.when(F.substring(text, i, F.length(w)) == w, i + F.length(w)))), F.lit(0)).alias("end")))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def sweep(acc: Column, place: Column) -> Column:
        end = F.greatest(acc["end"], place["end"])
        return F.struct(end.alias("end"), (acc["n"] + (place["at"] < end).cast("int")).alias("n"))

    return F.when(F.length(text) > 0, F.aggregate(reach, start, sweep)["n"] / F.length(text))


def domain_title_match(host: Column, title: Column) -> Column:
    """100 x the share of the domain's main label that title words cover; 0 without words or label."""
    return 100 * F.coalesce(covered_share(domain_label(host), title_words(title)), F.lit(0.0))


def url_title_match(u: Column, title: Column) -> Column:
    """100 x the share of title words found in the lower-cased URL; 0 without words."""
    words = title_words(title)
    low = F.lower(u)
    hits = F.size(F.filter(words, lambda w: F.instr(low, w) > 0))
    return F.when(F.size(words) > 0, 100 * hits / F.size(words)).otherwise(F.lit(0.0))
