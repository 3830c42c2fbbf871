"""The corpus operators applied to whole tables, with production settings. Each takes (spark, base_dir).

The digest columns let a result be compared without moving texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urlscope.llm import (
    centroid_clustering,
    embedding_dedup,
    fingerprints,
    importance_sampling,
    language_profiles,
    line_alignment,
    log_bilinear,
    mixing,
    ngram_join,
    quality_network,
    sentencepiece_codec,
    sharding,
    warc_archive,
)
from urlscope.session import fresh_path

SHARDS = 24
#: Probability from which a document counts as good.
GOOD = 0.7


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def text_size() -> Column:
    """Bytes a document takes in a shard: its text in UTF-8 and a length field."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long")


def fold(folds: int) -> Column:
    """Fold of a document, from its id alone; a missing id counts as an empty one."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order in which to read all documents so that sources keep to tempered weights, measured in bytes."""
    docs = documents(spark, base_dir).select("doc_id", "source", text_size().alias("size"))
    return mixing.mix(docs, "source", F.col("size"))


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A shard and slot for every document, uniformly at random, with equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, base_dir).select(
        "doc_id", text_size().alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")
    )
    return sharding.shard(docs, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read the archive back and describe each record from the bytes read."""
    path = fresh_path(spark, "warc")
    warc_archive.write_archive(spark.read.parquet(f"{base_dir}/pages.parquet"), path)
    records = warc_archive.read_archive(spark, path)
    return records.select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
        F.octet_length("record").cast("long").alias("record_bytes"),
    )


def fingerprint_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint every document and a copy whose last quarter is taken from the next document, and compare them."""
    docs = documents(spark, base_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = fingerprints.with_next(docs.withColumn("n_chars", F.char_length("text").cast("long")))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    before = order.select("next_id", F.col("doc_id").alias("to_id"), "n_chars")
    heads = docs.join(before, docs["doc_id"].eqNullSafe(before["next_id"])).select(
        "to_id",
        "n_chars",
        F.substring("text", F.lit(1), quarter).alias("head"),
        fingerprints.fingerprint(F.col("text")).alias("next_print"),
    )
    kept = F.substring("text", F.lit(1), (F.col("n_chars") - quarter).cast("int"))
    pairs = docs.join(heads, docs["doc_id"].eqNullSafe(heads["to_id"])).withColumn("edited", F.concat(kept, "head"))
    pairs = pairs.select(
        "doc_id",
        "n_chars",
        sha256(F.col("edited")).alias("edited_sha256"),
        fingerprints.fingerprint(F.col("text")).alias("own"),
        fingerprints.fingerprint(F.col("edited")).alias("changed"),
        "next_print",
    )
    written = lambda of: F.concat_ws(" ", F.transform(of, lambda h: F.lower(F.hex(h))))
    return pairs.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        written(F.col("own")).alias("fingerprint"),
        written(F.col("changed")).alias("edited_fingerprint"),
        fingerprints.resemblance(F.col("own"), F.col("changed")).alias("near_edited"),
        fingerprints.resemblance(F.col("own"), F.col("next_print")).alias("near_next"),
    )


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, by profiles learned from two of three folds."""
    docs = documents(spark, base_dir).withColumn("held_out", fold(3) == 1)
    profiles = language_profiles.learn_profiles(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language_profiles.language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, by a network fitted on the labels of three of four folds."""
    docs = documents(spark, base_dir).select("doc_id", "text").withColumn("held_out", fold(4) == 2)
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(fold(4) != 2)
    vectors = quality_network.word_vectors(docs)
    network = quality_network.train(docs, labels.select("doc_id", F.col("quality").alias("label")), vectors)
    scored = docs.select("doc_id", "held_out", quality_network.quality(F.col("text"), vectors, network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def encode_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of every document and the text they decode to, as counts and digests."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    coded = sentencepiece_codec.encode_documents(docs, sentencepiece_codec.read_model())
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of at least 0.9."""
    return embedding_dedup.near_duplicates(spark.read.parquet(f"{base_dir}/embeddings.parquet"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents that share at least 85 % of their distinct four-word shingles."""
    return ngram_join.similar_groups(documents(spark, base_dir), words=4, percent=85)


def drop_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the passages that an earlier one has already."""
    found = line_alignment.remove_repeated_lines(documents(spark, base_dir).select("doc_id", "text"))
    return found.select("doc_id", "text", F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"), "removed")


def cluster_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster of every embedding of 64 numbers among 16, after three rounds of moving the centroids."""
    return centroid_clustering.cluster(spark.read.parquet(f"{base_dir}/embeddings.parquet"))


def draw_like_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tenth of all documents, drawn by how much their words are those of the benchmark texts."""
    return importance_sampling.draw(documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def score_language_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document, by a model learned from six of seven folds."""
    docs = documents(spark, base_dir).select("doc_id", "text").withColumn("held_out", fold(7) == 2)
    taught = docs.where("not held_out")
    counts = log_bilinear.count_tokens(taught)
    vocabulary = log_bilinear.Vocabulary.of(counts)
    return log_bilinear.score(docs, counts, vocabulary, log_bilinear.train(taught, vocabulary))
