"""Deterministic key hashing that other engines can reproduce.

``h(salt, key)`` is the first eight hex digits of ``md5(salt || ':' || key)``
read as an unsigned 32-bit number. DuckDB computes the same value with
``('0x' || substr(md5(salt || ':' || key), 1, 8))::BIGINT``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_hash(salt: str, key: Column | str) -> Column:
    """``h(salt, key)``: the first eight hex digits of ``md5(salt:key)`` as a non-negative bigint."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(salt + ":"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def duckdb_key_hash(salt: str, key_sql: str) -> str:
    """The same hash as a DuckDB expression, for statements that check Spark results."""
    return f"('0x' || substr(md5('{salt}:' || ({key_sql})::VARCHAR), 1, 8))::BIGINT"
