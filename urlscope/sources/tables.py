"""Table readers.

Every reader takes the folder that holds the tables; nothing here knows where
that folder is. Parquet is read lazily, so column pruning and filter pushdown
reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urlscope.schema import RECORD_COLUMNS
from urlscope.sources.split_csv import csv_texts

BYTE_ORDER_MARK = "\ufeff"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def url_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled records table of ``base_dir``."""
    return read_table(spark, base_dir, "url_records")


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a headed CSV file or folder; quoted fields may hold commas, doubled quotes and line breaks.

    Without a schema the types are inferred (an extra pass over the data);
    with one, no inference pass runs. A schema is applied by position, so use
    :func:`cast_by_name` when the file's column order is not known.
    """
    reader = spark.read.option("header", "true").option("escape", '"').option("multiLine", "true")
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of a headed CSV file, or of a folder of them, typed by column name; empty text becomes NULL.

    Columns may come in any order and other columns are kept as text. No pass
    over the data is made to infer types, and a single large file is read by
    many tasks, though quoted fields may hold line breaks.
    """
    names = spark.read.option("header", "true").option("escape", '"').csv(path).columns
    schema = ", ".join(f"`{name.lstrip(BYTE_ORDER_MARK)}` string" for name in names)
    record = F.from_csv("value", schema, {"escape": '"', "multiLine": "true"})
    text = csv_texts(spark, path).select(record.alias("record")).select("record.*")
    return cast_by_name(text.select([F.nullif(F.col(c), F.lit("")).alias(c) for c in text.columns]))


def cast_by_name(df: DataFrame, columns: list[tuple[str, str]] = RECORD_COLUMNS) -> DataFrame:
    """Cast the known record columns to their types by name; other columns pass."""
    types = dict(columns)
    return df.select([F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])
