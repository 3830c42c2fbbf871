"""What the crawler should fetch next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urlscope import schema as S
from urlscope.functions.text import strip_ws
from urlscope.plans.preparation import is_usable
from urlscope.sources.tables import read_table, url_records


def uncaptured(submissions: DataFrame, records: DataFrame) -> DataFrame:
    """Submitted URLs without a usable capture: why, how many submissions ask for them, and since when.

    Both sides are reduced to one row per URL before they meet, so a URL that
    is submitted or captured very often costs no more than others.
    """
    wanted = submissions.groupBy(strip_ws("url").alias("url")).agg(
        F.count_distinct("submission_id").alias("n_submissions"),
        F.min("submitted_at").alias("first_submitted"), F.max("submitted_at").alias("last_submitted"))
    known = records.groupBy(F.col("URL").alias("_known")).agg(F.max(is_usable()).alias("_usable"))
    reason = F.when(F.col("_known").isNull(), "never_captured").otherwise("no_usable_capture")
    found = wanted.join(known, F.col("url") == F.col("_known"), "left").where(~F.coalesce("_usable", F.lit(False)))
    return found.select("url", reason.alias("reason"), "n_submissions", "first_submitted", "last_submitted")


def crawl_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submitted URLs that can't be scored until they are fetched, with their demand."""
    return uncaptured(read_table(spark, base_dir, "url_submissions"), url_records(spark, base_dir))


CRAWL_QUEUE_SQL = rf"""
WITH c AS (SELECT URL AS known, bool_or({" AND ".join(f"{c} IS NOT NULL AND {c} >= 0" for c in S.MODEL_INPUTS)}) AS usable
           FROM url_records GROUP BY URL),
s AS (SELECT regexp_replace(url, '^\s+|\s+$', '', 'g') AS url, count(DISTINCT submission_id) AS n_submissions,
             min(submitted_at) AS first_submitted, max(submitted_at) AS last_submitted FROM url_submissions GROUP BY 1)
SELECT url, CASE WHEN known IS NULL THEN 'never_captured' ELSE 'no_usable_capture' END AS reason,
       n_submissions, first_submitted, last_submitted
FROM s LEFT JOIN c ON c.known = s.url WHERE NOT coalesce(usable, false)
"""
