"""Reproducible train/test splits and cross-validation folds.

A row's split and fold are functions of its key alone (an MD5-based hash), so
they do not depend on partitioning, row order, or which executor computes
them, and rows sharing a key always land together. ``randomSplit`` gives none
of these guarantees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urlscope.functions.hashing import key_hash


def split_column(key: Column | str, seed: int = 1947, train_share: float = 0.8) -> Column:
    """'train' when ``h(seed, key) mod 10000 < train_share * 10000``, else 'test'."""
    cut = int(round(train_share * 10000))
    return F.when(key_hash(str(seed), key) % 10000 < cut, F.lit("train")).otherwise(F.lit("test"))


def fold_column(key: Column | str, seed: int = 1947, folds: int = 3) -> Column:
    """Fold number ``h('fold:<seed>', key) mod folds``."""
    return (key_hash(f"fold:{seed}", key) % folds).cast("int")


def train_test_split(df: DataFrame, key: str, seed: int = 1947, train_share: float = 0.8,
                     folds: int = 3) -> DataFrame:
    """Add ``split`` ('train'/'test') and ``fold`` (NULL for test rows)."""
    split = split_column(key, seed, train_share)
    return (df.withColumn("split", split)
              .withColumn("fold", F.when(F.col("split") == "train", fold_column(key, seed, folds))))


def split_frames(df: DataFrame, key: str, seed: int = 1947, train_share: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """The training and test rows as two DataFrames (each a filter of ``df``)."""
    split = split_column(key, seed, train_share)
    return df.where(split == "train"), df.where(split == "test")
