"""Whole batch jobs that write several tables: the exploratory report and
the daily scoring of a newly landed feed."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from urlscope import schema as S
from urlscope.operators import correlation, profile
from urlscope.plans import eda, models
from urlscope.plans.feeds import parsed_feed, write_feed
from urlscope.plans.maintenance import input_tag
from urlscope.session import work_path
from urlscope.sources.tables import csv_records, url_records

# The tables the exploratory job writes next to its health summary.
EDA_TABLES = [
    "schema_report",
    "top_tlds",
    "https_by_label", "obfuscation_by_label", "social_links_by_label",
    "url_length_by_label", "domain_length_by_label", "content_by_label", "redirects_popups_by_label",
]

# The correlation tables it writes, each over one group of columns.
CORRELATIONS = {
    "corr_url_characteristics": S.URL_CHARACTERISTICS,
    "corr_legitimacy_indicators": S.LEGITIMACY_INDICATORS,
    "corr_page_content": S.PAGE_CONTENT,
    "corr_page_features": S.PAGE_FEATURES,
}


def write_eda_report(spark: SparkSession, base_dir: str, out_dir: str, key: str | None = eda.RECORD_KEY) -> DataFrame:
    """Write every exploratory table under ``out_dir`` and return the health summary.

    Each table replaces its earlier version. The records are read once per
    table from the columnar source, which prunes them to the columns that
    table needs. The tables are independent, so their writes are submitted
    from a few driver threads and their (small) jobs share the executors. The
    correlation tables come from one pass together. ``key`` names a column
    whose equal values promise equal rows, if there is one.
    """
    def write(name: str) -> None:
        getattr(eda, name)(spark, base_dir).write.mode("overwrite").parquet(f"{out_dir}/{name}")

    def write_correlations() -> None:
        for name, table in correlation.correlation_matrices(url_records(spark, base_dir), CORRELATIONS).items():
            table.write.mode("overwrite").parquet(f"{out_dir}/{name}")

    with ThreadPoolExecutor(max_workers=4) as pool:
        correlations = pool.submit(write_correlations)
        list(pool.map(write, EDA_TABLES))
        correlations.result()
    summary = profile.dataset_summary(url_records(spark, base_dir), key=key)
    summary.write.mode("overwrite").parquet(f"{out_dir}/dataset_summary")
    return spark.read.parquet(f"{out_dir}/dataset_summary")


def eda_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exploratory job over ``base_dir``; returns rows, columns, missing cells and duplicates."""
    return write_eda_report(spark, base_dir, work_path(spark, "eda_report", input_tag(base_dir)))


def score_feed(spark: SparkSession, parsed: DataFrame, model_path: str, out_dir: str) -> DataFrame:
    """Validate a parsed feed, score its usable valid records, write predictions beside the quarantine."""
    records, _ = write_feed(parsed, out_dir)
    scored = models.score_records(model_path, records, ["file_name", "line_no", "FILENAME", "label"])
    scored.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    return spark.read.parquet(f"{out_dir}/predictions")


def score_feed_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily batch: parse the feed, quarantine bad lines, score good records with the saved winner."""
    model_path = models.saved_model_path(spark, base_dir)
    out_dir = work_path(spark, "feed_scoring", input_tag(base_dir))
    return score_feed(spark, parsed_feed(spark, base_dir), model_path, out_dir)


def run_on_csv(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """The exploratory and the training job over a headed CSV file of labelled records; returns the records as loaded.

    The file is parsed once, into ``<out_dir>/url_records.parquet``. The
    reports go to ``<out_dir>/eda_report``, the models and their scores to
    ``<out_dir>/training``.
    """
    csv_records(spark, csv_path).write.mode("overwrite").parquet(f"{out_dir}/url_records.parquet")
    records = url_records(spark, out_dir)
    write_eda_report(spark, out_dir, f"{out_dir}/eda_report", key=None)
    models.train_and_compare(spark, records, f"{out_dir}/training")
    return records
