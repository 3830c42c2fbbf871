"""Data preparation for training: split, folds, class balance, TLD encoding
and the packed model inputs.

Rows are assigned to training or test by a hash of FILENAME (see
:mod:`urlscope.operators.splits`), so repeats of a capture stay together and
the assignment is the same on any cluster layout.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urlscope import schema as S
from urlscope.functions.hashing import duckdb_key_hash
from urlscope.functions.text import clean_tld
from urlscope.operators import splits
from urlscope.session import input_tag, work_path
from urlscope.sources.tables import url_records

SPLIT_KEY = "FILENAME"
SEED = 1947


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record with its split ('train'/'test') and training fold (0-2)."""
    df = url_records(spark, base_dir).select(SPLIT_KEY, "label")
    return splits.train_test_split(df, SPLIT_KEY, SEED)


_H_TRAIN = duckdb_key_hash(str(SEED), "FILENAME")
_H_FOLD = duckdb_key_hash(f"fold:{SEED}", "FILENAME")
TRAIN_TEST_SPLIT_SQL = f"""
SELECT FILENAME, label, CASE WHEN {_H_TRAIN} % 10000 < 8000 THEN 'train' ELSE 'test' END AS split,
       CASE WHEN {_H_TRAIN} % 10000 < 8000 THEN ({_H_FOLD} % 3)::INT END AS fold
FROM url_records
"""


def class_balance_by_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and share of each label within the training and the test set."""
    df = train_test_split(spark, base_dir)
    counts = df.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("split")))


CLASS_BALANCE_BY_SPLIT_SQL = f"""
SELECT split, label, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM ({TRAIN_TEST_SPLIT_SQL}) GROUP BY split, label
"""


def fit_category_index(train: DataFrame, col: str, output: str) -> StringIndexerModel:
    """Index a categorical column by training frequency (ties alphabetical).

    Categories unseen in training, and NULL, share the index after the last
    known category. The fitted vocabulary has one entry per category.
    """
    return StringIndexer(inputCol=col, outputCol=output, stringOrderType="frequencyDesc",
                         handleInvalid="keep").fit(train)


def encode_categoricals(train: DataFrame, cols: list[str]) -> PipelineModel:
    """Fit an index and a one-hot vector (``<col>_index``, ``<col>_onehot``) per categorical column.

    Fitted on training rows only; unseen categories and NULL get the extra
    index and an all-zero one-hot vector, so test rows never fail. The
    categories of a column are gathered on the driver, so it must be one with
    few of them, such as the top-level domain.
    """
    stages = []
    for c in cols:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_index", stringOrderType="frequencyDesc",
                                    handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_index", outputCol=f"{c}_onehot", dropLast=True))
    return Pipeline(stages=stages).fit(train)


def encode_tld(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category index of the cleaned TLD, fitted on training rows; one row per TLD seen anywhere."""
    df = url_records(spark, base_dir).select(clean_tld("TLD").alias("tld"),
                                             splits.split_column(SPLIT_KEY, SEED).alias("split"))
    df = df.where(F.col("tld").isNotNull())
    indexer = fit_category_index(df.where(F.col("split") == "train"), "tld", "tld_index")
    per_tld = df.groupBy("tld").agg(F.count_if(F.col("split") == "train").alias("n_train"))
    return indexer.transform(per_tld).select("tld", "n_train", F.col("tld_index").cast("int").alias("tld_index"))


ENCODE_TLD_SQL = rf"""
WITH t AS (SELECT lower(regexp_replace(TLD, '^\s+|\s+$', '', 'g')) AS tld,
                  {_H_TRAIN} % 10000 < 8000 AS is_train FROM url_records),
c AS (SELECT tld, count(*) FILTER (WHERE is_train) AS n_train FROM t WHERE tld IS NOT NULL GROUP BY tld),
k AS (SELECT count(*) AS known FROM c WHERE n_train > 0)
SELECT tld, n_train,
       CASE WHEN n_train > 0 THEN (row_number() OVER (ORDER BY n_train DESC, tld) - 1)::INT
            ELSE (SELECT known FROM k)::INT END AS tld_index
FROM c
"""


def is_usable(cols: list[str] = S.MODEL_INPUTS, non_negative: bool = True) -> Column:
    """Whether a row's model inputs are all present (and, by default, not negative); never NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
        if non_negative:
            cond = cond & (F.col(c) >= 0)
    return cond


def usable(df: DataFrame, cols: list[str] = S.MODEL_INPUTS, non_negative: bool = True) -> DataFrame:
    """Rows whose model inputs are all present (and, by default, not negative)."""
    return df.where(is_usable(cols, non_negative))


def feature_array(cols: list[str] = S.MODEL_INPUTS):
    """The model inputs packed into one ``array<double>``, in model order."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def assemble_model_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """FILENAME, label and the ten model inputs as an array, for rows without NULL inputs."""
    df = usable(url_records(spark, base_dir), non_negative=False)
    return df.select(SPLIT_KEY, "label", feature_array().alias("features"))


ASSEMBLE_MODEL_INPUTS_SQL = f"""
SELECT FILENAME, label, [{", ".join(f"{c}::DOUBLE" for c in S.MODEL_INPUTS)}] AS features
FROM url_records WHERE {" AND ".join(f"{c} IS NOT NULL" for c in S.MODEL_INPUTS)}
"""


def training_rows(records: DataFrame) -> DataFrame:
    """Usable records with split, fold and ``features``: the model inputs, then one place per known top-level domain.

    The domains are those of all training rows, commonest first. The place of
    a row's own domain is 1, the others are 0; all are 0 for a domain that no
    training row has, and for NULL.
    """
    rows = splits.train_test_split(
        records.select(SPLIT_KEY, "label", *S.MODEL_INPUTS, clean_tld("TLD").alias("tld")), SPLIT_KEY, SEED)
    encoder = encode_categoricals(rows.where((F.col("split") == "train") & F.col("tld").isNotNull()), ["tld"])
    places = F.concat(feature_array(), vector_to_array("tld_onehot"))
    return encoder.transform(usable(rows)).select(SPLIT_KEY, "label", "split", "fold", places.alias("features"))


def prepare_training_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the training and the test set, ready for a classifier, in one pass; returns both as written.

    Each set is a folder of its own (``split=train``, ``split=test``).
    """
    target = work_path(spark, "training_data", input_tag(base_dir))
    training_rows(url_records(spark, base_dir)).write.mode("overwrite").partitionBy("split").parquet(target)
    return spark.read.parquet(target).select(SPLIT_KEY, "label", "split", "fold", "features")


PREPARE_TRAINING_DATA_SQL = rf"""
WITH k AS (SELECT list(tld ORDER BY tld_index) AS known FROM ({ENCODE_TLD_SQL}) WHERE n_train > 0)
SELECT r.FILENAME, r.label, CASE WHEN {_H_TRAIN} % 10000 < 8000 THEN 'train' ELSE 'test' END AS split,
       CASE WHEN {_H_TRAIN} % 10000 < 8000 THEN ({_H_FOLD} % 3)::INT END AS fold,
       list_concat([{", ".join(f"{c}::DOUBLE" for c in S.MODEL_INPUTS)}], list_transform(k.known, lambda x:
         CASE WHEN x = lower(regexp_replace(r.TLD, '^\s+|\s+$', '', 'g')) THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END)) AS features
FROM url_records r, k WHERE {" AND ".join(f"{c} IS NOT NULL AND {c} >= 0" for c in S.MODEL_INPUTS)}
"""
