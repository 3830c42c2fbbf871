"""Operators on single texts: against the library they must match, exact round trips and held-out accuracy."""

from __future__ import annotations

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from urlscope.llm import fingerprints, language_profiles, quality_network, queries, sentencepiece_codec
from urlscope.llm.words import ngram_hashes, word_hashes
from pyspark.sql import functions as F

PARTS = ["a", "b", "th", "ing", " ", "   ", "\n", "\t", "é", "ß", "안", "녕", "😀", "▁", "<0x0A>", "</s>", "12", "==", "\x00", "\r\n", "the", "://"]


@pytest.fixture(scope="module")
def model() -> bytes:
    return sentencepiece_codec.read_model()


def test_codec_matches_the_library(model):
    """Random strings of awkward parts, made up for the test."""
    own, library, draw = sentencepiece_codec.Codec(model), SentencePieceProcessor(model_proto=model), random.Random(5)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 30))) for _ in range(5000)]
    for text in [*texts, " " * 77, "x" * 3000, "the " * 20_000, ",." * 4000, "a.\n" * 5000]:
        ids = own.encode(text)
        assert ids.tolist() == library.encode(text, add_eos=True)
        assert own.decode(ids) == library.decode(ids.tolist())


def test_encoding_keeps_rows_and_other_columns(spark, model):
    rows = spark.createDataFrame([(1, "a b", 5), (None, None, 6), (1, "a b", 5), (2, "", 7)], "doc_id long, text string, ids int")
    found = sentencepiece_codec.encode_documents(rows, model).collect()
    assert sorted(r["decoded"] for r in found) == ["", "", "a b", "a b"]
    assert [r["ids"] for r in found if r["text"] is None] == [[2]]
    assert sentencepiece_codec.encode_documents(rows.limit(0), model).count() == 0


def test_word_and_ngram_hashes():
    assert len(word_hashes(None)) == len(word_hashes(" \n\t")) == 0
    assert (word_hashes("Ab cd\x0bÄb") == word_hashes("  ab\nCD Äb ")).all()
    long = "x" * 70_000
    assert word_hashes(f"{long} {long}")[0] == word_hashes(f"a {long}")[1]
    words = word_hashes("a b c d")
    assert len(ngram_hashes(words, 3)) == 2 and len(ngram_hashes(words, 9)) == 1
    assert len({*ngram_hashes(word_hashes("a b a b b a"), 2).tolist()}) == 3


def test_languages_of_held_out_documents(spark, sf001):
    found = queries.identify_languages(spark, sf001).join(queries.documents(spark, sf001).select("doc_id", "lang"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_language_of_odd_texts(spark):
    rows = spark.createDataFrame([("en", "the cat and the dog"), ("de", "der Hund und die Katze"), (None, "x"), ("en", None)], "lang string, text string")
    profiles = language_profiles.learn_profiles(rows)
    assert sorted(profiles) == ["de", "en"]
    assert language_profiles.nearest("THE DOG", profiles)[0] == "en"
    assert {language_profiles.nearest(x, profiles) for x in (None, "", "12 !?")} == {("und", 0.0)}
    assert language_profiles.learn_profiles(rows.limit(0)) == {}


def test_quality_of_held_out_documents(spark, sf001):
    found = queries.score_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out")
    rows = found.select("score", "quality").toPandas()
    good, bad = rows[rows["quality"] == 1]["score"].to_numpy(), rows[rows["quality"] == 0]["score"].to_numpy()
    assert (good[:, None] > bad[None]).mean() > 0.8


def test_network_without_labels_or_words():
    network = quality_network.fit(np.zeros((0, 65)), np.zeros(0))
    empty = quality_network.pooled(None, np.zeros((quality_network.BUCKETS, quality_network.DIMENSIONS)))
    assert network.probabilities(empty[None])[0] == 0.5


def test_fingerprints_estimate_similarity(spark):
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(words[:2000]), " ".join(words[1000:]), " ".join(words[:1000]), "a b", "", None]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, text string")
    prints = dict(map(tuple, rows.select("i", fingerprints.fingerprint(F.col("text"))).collect()))
    own = lambda i: F.array(*map(F.lit, prints[i])).cast("array<bigint>")
    near, held, many, both, none = spark.range(1).select(
        fingerprints.resemblance(own(0), own(1)),
        fingerprints.containment(own(2), own(0)),
        fingerprints.distinct_shingles(own(0)),
        fingerprints.distinct_shingles(fingerprints.merged(own(0), own(1))),
        fingerprints.resemblance(own(4), own(5)),
    ).first()
    assert abs(near - 1 / 3) < 0.2 and held > 0.6 and abs(many / 1996 - 1) < 0.4 and abs(both / 2996 - 1) < 0.4 and none == 1
    assert len(prints[3]) == 1 and prints[4] == prints[5] == []


def test_edited_texts_take_the_next_document(spark, tmp_path):
    texts = {3: "abcdefgh", 10: "XY", 700: None, 900: "äöüß1234"}
    spark.createDataFrame([*texts.items()], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    import hashlib

    found = {r["doc_id"]: r["edited_sha256"] for r in queries.fingerprint_documents(spark, str(tmp_path)).collect()}
    wanted = {3: "abcdefXY", 10: "XY", 700: "", 900: "äöüß12ab"}
    assert found == {i: hashlib.sha256(x.encode()).hexdigest() for i, x in wanted.items()}
