"""From raw documents to token ids for training: identify languages, drop what repeats, mix the sources, encode.

Each stage takes (spark, docs, base_dir) and returns a DataFrame, which is written before the next stage reads it. All
but the last return the columns of ``docs``. ``run`` applies them to the table ``documents``.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urlscope.llm import language_profiles, line_alignment, mixing, ngram_join, sentencepiece_codec
from urlscope.session import fresh_path


#: Columns that the stages work with. Others are packed up meanwhile, so that their names can't clash with a stage's own.
WORKED_ON = ["doc_id", "text", "lang", "source", "n_chars"]
#: Words that the encoder remembers, few enough to leave memory to the stages around it.
CACHED_WORDS = 100_000


def with_other_columns(stage):
    """``stage``, carrying any further columns of its documents along unchanged."""

    @wraps(stage)
    def carry(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in WORKED_ON]
        if not others:
            return stage(spark, docs, base_dir)
        packed = docs.select(*[c for c in docs.columns if c in WORKED_ON], F.struct(*others).alias("_others"))
        return stage(spark, packed, base_dir).select(*[F.col(f"_others.{c}" if c in others else c) for c in docs.columns])

    return carry


@with_other_columns
def identify_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose language can't be told (no text or no letter) and fill in ``lang`` where it is missing."""
    profiles = language_profiles.learn_profiles(docs)
    found = docs.withColumn("_found", language_profiles.language(F.col("text"), profiles))
    found = found.where(F.col("_found.lang") != language_profiles.UNDETERMINED) if profiles else found
    return found.withColumn("lang", F.coalesce("lang", F.col("_found.lang"))).select(docs.columns)


@with_other_columns
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take out passages that an earlier document has, and documents of which nothing is left."""
    cut = line_alignment.remove_repeated_lines(docs)
    cut = cut.where(F.col("removed").isNull() | (F.trim("text") != ""))
    length = F.when(F.col("removed").isNull(), F.col("n_chars")).otherwise(F.char_length("text"))
    return cut.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


@with_other_columns
def drop_similar(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group that shares at least 80 % of its five-word shingles.

    Rows that share a doc_id stay or go together: they go if each of them has an earlier document in its group.
    """
    groups = ngram_join.similar_groups(docs)
    later = groups.groupBy("doc_id").agg(F.max("component_id").alias("latest")).where("latest < doc_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


@with_other_columns
def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Put all documents in the order in which sources keep to their target weights, across and within the files."""
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).alias("size")
    order = mixing.mix(docs.select("doc_id", "source", size), "source", F.col("size"))
    order = order.select(F.col("doc_id").alias("_id"), "slot", "place").dropDuplicates(["_id"])
    placed = docs.join(order, docs["doc_id"].eqNullSafe(order["_id"]))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartitionByRange(parts, "slot", "place").sortWithinPartitions("slot", "place").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document, with those that they don't decode to exactly marked.

    Files are neither read nor written in order, so each row says where it stood: sorted by ``mixed_file`` and
    ``mixed_row``, the result has the order of the files that ``docs`` was read from.
    """
    place = F.col("_metadata.file_name").alias("mixed_file"), F.col("_metadata.row_index").alias("mixed_row")
    coded = sentencepiece_codec.encode_documents(docs.select("*", *place), sentencepiece_codec.read_model(), CACHED_WORDS)
    exact = F.col("decoded").eqNullSafe(F.coalesce("text", F.lit("")))
    tokens = F.size("ids").alias("n_tokens")
    return coded.select("mixed_file", "mixed_row", "doc_id", "lang", "source", tokens, "ids", exact.alias("exact"))


STAGES = [
    ("language", identify_language),
    ("line_dedup", drop_repeated_lines),
    ("ngram_join", drop_similar),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder and read again."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, "corpus", name)
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
