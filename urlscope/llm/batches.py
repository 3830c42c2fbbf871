"""How texts are handed to Python."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows in a batch. Texts are long, and a task holds a whole batch in several forms at once.
TEXTS = 400


def in_small_batches(texts: DataFrame) -> DataFrame:
    """``texts``, with the session set to pass rows to Python in batches that fit beside the other tasks' memory."""
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS)
    return texts
