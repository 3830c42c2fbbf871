"""Odd rows that the corpus operators must survive without losing text; all rows are made up for the tests."""

from __future__ import annotations

import re
from datetime import datetime

import corpus_pipeline
from urlscope.llm import fingerprints, language_profiles, line_alignment, quality_network, queries, warc_archive
from urlscope.session import fresh_path

PASSAGE = " ".join(f"word{i}" for i in range(60))
KIND = "doc_id long, text string, lang string, source string, n_chars long"


def test_records_carry_all_required_headers(spark):
    pages = [(1, "http://a/", PASSAGE), (2, "http://b/", PASSAGE), (None, None, "x"), (None, None, "y")]
    path = fresh_path(spark, "tests", "warc")
    warc_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path, datetime(2024, 5, 6, 7, 8, 9))
    found = []
    for r in warc_archive.read_archive(spark, path).orderBy("page_id").collect():
        head, block = bytes(r["record"]).split(b"\r\n\r\n", 1)
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and len(fields) == len(lines)
        assert int(fields["Content-Length"]) == len(block) - 4 and fields["WARC-Date"] == "2024-05-06T07:08:09Z"
        assert re.fullmatch(r"<urn:uuid:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}>", fields["WARC-Record-ID"])
        found.append(fields)
    assert len({f["WARC-Record-ID"] for f in found}) == 4
    first, revisit = found[2:]
    assert revisit["WARC-Type"] == "revisit" and revisit["WARC-Refers-To"] == first["WARC-Record-ID"]
    assert revisit["WARC-Profile"].endswith("/identical-payload-digest") and "WARC-Profile" not in first


def test_texts_without_letters_have_no_language():
    profiles = {"hi": language_profiles.ngram_counts("हिन्दी")}
    for text in ("½ ²", "123 _", "́", "", None):
        assert language_profiles.nearest(text, profiles) == (language_profiles.UNDETERMINED, 0.0)
    vowel_sign = ord("ि")
    assert any(code & 0x1FFFFF == vowel_sign for code in profiles["hi"][0].tolist())


def test_two_texts_under_one_id_lose_nothing_but_copies(spark):
    texts = {(1, PASSAGE), (2, f"{PASSAGE}\nown line"), (2, "another text\nwith two lines"), (3, "x " * 200_000), (4, "")}
    docs = spark.createDataFrame([*texts, *texts], "doc_id long, text string")
    found = [tuple(r) for r in line_alignment.remove_repeated_lines(docs).select("doc_id", "text").collect()]
    assert len(found) == 10 and set(found) - texts <= {(2, "own line")}
    assert (2, "another text\nwith two lines") in found


def test_fingerprints_with_a_missing_id(spark, tmp_path):
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "g h i j k l"), (5, None)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in queries.fingerprint_documents(spark, str(tmp_path)).collect()}
    assert set(found) == {None, 1, 5} and found[5]["n_chars"] == 0


def test_stages_carry_columns_whose_names_they_use(spark):
    rows = [(i, f"{PASSAGE} {i}" if i < 3 else f"the document number {i} " * 9, "en", f"s{i % 2}", 1, i, -i, "kept") for i in range(9)]
    docs = spark.createDataFrame([*rows, rows[-1]], f"{KIND}, slot long, place long, removed string")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = fresh_path(spark, "tests", name)
        stage(spark, docs, "").write.parquet(path)
        after = spark.read.parquet(path)
        assert after.columns == docs.columns
        assert after.where("slot != doc_id or place != -doc_id or removed != 'kept'").count() == 0
        docs = after
    assert docs.count() > 0


def test_stages_of_an_empty_table(spark):
    docs = spark.createDataFrame([], KIND)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, "").count() == 0


def test_operators_on_empty_tables(spark):
    docs = spark.createDataFrame([], KIND)
    path = fresh_path(spark, "tests", "warc")
    warc_archive.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc_archive.read_archive(spark, path).count() == 0
    assert fingerprints.with_next(docs).count() == 0
    assert line_alignment.remove_repeated_lines(docs).count() == 0
    vectors = quality_network.word_vectors(docs)
    assert not vectors.any() and (quality_network.pooled("a b", vectors) == 0).all()
