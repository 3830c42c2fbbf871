"""Data-quality checks on the labelled records.

The records table may hold exact repeats of a capture (same FILENAME, same
values). Checks that count captures therefore count distinct FILENAMEs:
they first reduce to one row per capture with a grouping on FILENAME (a
partial aggregation, so repeats collapse on the map side) and then
aggregate per day, URL or TLD.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from urlscope import schema as S
from urlscope.functions.text import clean_tld
from urlscope.session import input_tag, work_path
from urlscope.sources.tables import read_table, url_records


def captures(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per FILENAME with ``cols`` (rows sharing a FILENAME are copies)."""
    rest = [c for c in cols if c != "FILENAME"]
    return df.groupBy("FILENAME").agg(*[F.first(c).alias(c) for c in rest])


def _day(c: str) -> Column:
    return F.to_date(F.col(c))


# ------------------------------------------------------------ range validation

def _allowed(col: str, dtype: str) -> Column:
    c = F.col(col)
    if col in S.FLAG_COLUMNS:
        return c.isin(0, 1)
    if col in S.UNIT_INTERVAL_COLUMNS:
        return (c >= 0) & (c <= 1)
    if col in S.PERCENT_SCORE_COLUMNS:
        return (c >= 0) & (c <= 100)
    return c >= 0


CHECKED_COLUMNS = [(n, t) for n, t in S.RECORD_CSV_COLUMNS
                   if n in S.FLAG_COLUMNS or n in S.UNIT_INTERVAL_COLUMNS or n in S.PERCENT_SCORE_COLUMNS
                   or t == "int"]


def range_violations_of(df: DataFrame) -> DataFrame:
    """``(FILENAME, column_name, value)`` for every cell outside its column's allowed range.

    Each row yields a short array of its violating cells (usually empty), so
    the check is a single narrow pass; only the rare violations are
    de-duplicated.
    """
    cells = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).cast("double").alias("value"),
                               (F.col(n).isNotNull() & ~_allowed(n, t)).alias("bad"))
                      for n, t in CHECKED_COLUMNS])
    bad = df.select("FILENAME", F.filter(cells, lambda c: c["bad"]).alias("v")).where(F.size("v") > 0)
    return bad.select("FILENAME", F.inline("v")).select("FILENAME", "column_name", "value").distinct()


def range_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every out-of-range cell of the records to a quarantine table and return it, one row per capture and column."""
    target = work_path(spark, "range_violations", input_tag(base_dir))
    range_violations_of(url_records(spark, base_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def _range_sql() -> str:
    parts = []
    for n, _ in CHECKED_COLUMNS:
        if n in S.FLAG_COLUMNS:
            ok = f"{n} IN (0, 1)"
        elif n in S.UNIT_INTERVAL_COLUMNS:
            ok = f"{n} BETWEEN 0 AND 1"
        elif n in S.PERCENT_SCORE_COLUMNS:
            ok = f"{n} BETWEEN 0 AND 100"
        else:
            ok = f"{n} >= 0"
        parts.append(f"SELECT DISTINCT FILENAME, '{n}' AS column_name, {n}::DOUBLE AS value FROM url_records "
                     f"WHERE {n} IS NOT NULL AND NOT ({ok})")
    return "\nUNION ALL\n".join(parts)


RANGE_VIOLATIONS_SQL = _range_sql()


# ---------------------------------------------------------------- label checks

def label_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """URLs captured with both labels, with their capture counts and time span."""
    caps = captures(url_records(spark, base_dir), ["FILENAME", "URL", "label", "captured_at"])
    per_url = caps.groupBy("URL").agg(
        F.count(F.lit(1)).alias("n_captures"),
        F.count_if(F.col("label") == S.LEGITIMATE).alias("n_legitimate"),
        F.count_if(F.col("label") == S.PHISHING).alias("n_phishing"),
        F.min("captured_at").alias("first_captured"), F.max("captured_at").alias("last_captured"))
    return per_url.where((F.col("n_legitimate") > 0) & (F.col("n_phishing") > 0))


LABEL_CONFLICTS_SQL = """
SELECT URL, count(*) AS n_captures, count(*) FILTER (WHERE label = 1) AS n_legitimate,
       count(*) FILTER (WHERE label = 0) AS n_phishing, min(captured_at) AS first_captured,
       max(captured_at) AS last_captured
FROM (SELECT DISTINCT FILENAME, URL, label, captured_at FROM url_records)
GROUP BY URL HAVING count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0
"""


def daily_label_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Captures and phishing share per capture day."""
    caps = captures(url_records(spark, base_dir), ["FILENAME", "label", "captured_at"])
    return (caps.groupBy(_day("captured_at").alias("capture_day"))
                .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == S.PHISHING).alias("n_phishing"))
                .withColumn("phishing_share", F.col("n_phishing") / F.col("n")))


DAILY_LABEL_SHARE_SQL = """
SELECT captured_at::DATE AS capture_day, count(*) AS n, count(*) FILTER (WHERE label = 0) AS n_phishing,
       count(*) FILTER (WHERE label = 0) / count(*) AS phishing_share
FROM (SELECT DISTINCT FILENAME, label, captured_at FROM url_records) GROUP BY ALL
"""


def late_ingest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per capture day: captures, those landing over 24 hours late, and the worst lag in hours."""
    caps = captures(url_records(spark, base_dir), ["FILENAME", "captured_at", "ingested_at"])
    lag_us = F.timestamp_diff("MICROSECOND", F.col("captured_at"), F.col("ingested_at"))
    return (caps.select(_day("captured_at").alias("capture_day"), lag_us.alias("lag_us"))
                .groupBy("capture_day")
                .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("lag_us") > 24 * 3600 * 1_000_000).alias("n_late"),
                     (F.max("lag_us") / 3.6e9).alias("max_lag_hours")))


LATE_INGEST_REPORT_SQL = """
SELECT captured_at::DATE AS capture_day, count(*) AS n,
       count(*) FILTER (WHERE date_diff('microsecond', captured_at, ingested_at) > 86400000000) AS n_late,
       max(date_diff('microsecond', captured_at, ingested_at)) / 3.6e9 AS max_lag_hours
FROM (SELECT DISTINCT FILENAME, captured_at, ingested_at FROM url_records) GROUP BY ALL
"""


def tld_drift_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily captures and phishing rate per cleaned TLD, to spot TLDs that turn risky over time.

    One row per capture day and cleaned TLD (trimmed, lower case; NULL TLD
    left out): n captures (distinct FILENAMEs), n_phishing and phishing_rate.
    """
    caps = captures(url_records(spark, base_dir), ["FILENAME", "TLD", "label", "captured_at"])
    rows = caps.select(_day("captured_at").alias("capture_day"), clean_tld("TLD").alias("tld"), "label")
    return (rows.where(F.col("tld").isNotNull()).groupBy("capture_day", "tld")
                .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == S.PHISHING).alias("n_phishing"))
                .withColumn("phishing_rate", F.col("n_phishing") / F.col("n")))


TLD_DRIFT_BY_DAY_SQL = r"""
SELECT captured_at::DATE AS capture_day, lower(regexp_replace(TLD, '^\s+|\s+$', '', 'g')) AS tld, count(*) AS n,
       count(*) FILTER (WHERE label = 0) AS n_phishing, count(*) FILTER (WHERE label = 0) / count(*) AS phishing_rate
FROM (SELECT DISTINCT FILENAME, TLD, label, captured_at FROM url_records)
WHERE TLD IS NOT NULL GROUP BY ALL
"""


def feature_drift_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily mean of each model input per label, to see which inputs drift before accuracy drops.

    One row per capture day, label and input: n (captures with a non-NULL
    value) and mean. Captures are counted once; the inputs are unpivoted
    into one long projection and averaged in a single partial aggregation.
    """
    caps = captures(url_records(spark, base_dir), ["FILENAME", "label", "captured_at", *S.MODEL_INPUTS])
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                      for c in S.MODEL_INPUTS])
    long = (caps.select(_day("captured_at").alias("capture_day"), "label", F.inline(cells))
                .where(F.col("value").isNotNull()))
    return long.groupBy("capture_day", "label", "feature").agg(F.count(F.lit(1)).alias("n"),
                                                               F.avg("value").alias("mean"))


FEATURE_DRIFT_BY_DAY_SQL = f"""
SELECT captured_at::DATE AS capture_day, label, feature, count(value) AS n, avg(value) AS mean
FROM (UNPIVOT (SELECT DISTINCT FILENAME, label, captured_at,
                      {", ".join(f"{c}::DOUBLE AS {c}" for c in S.MODEL_INPUTS)} FROM url_records)
      ON {", ".join(S.MODEL_INPUTS)} INTO NAME feature VALUE value)
GROUP BY ALL
"""


def page_coverage_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of captures per label that have at least one usable (HTTP 200, with HTML) fetch."""
    caps = captures(url_records(spark, base_dir), ["FILENAME", "label"])
    pages = read_table(spark, base_dir, "page_sources")
    fetched = (pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())
                    .select("FILENAME").distinct().withColumn("_has", F.lit(1)))
    joined = caps.join(fetched, "FILENAME", "left")
    return (joined.groupBy("label")
                  .agg(F.count(F.lit(1)).alias("n_captures"), F.count("_has").alias("n_with_page"))
                  .withColumn("share", F.col("n_with_page") / F.col("n_captures")))


PAGE_COVERAGE_BY_LABEL_SQL = """
SELECT label, count(*) AS n_captures,
       count(*) FILTER (WHERE FILENAME IN (SELECT FILENAME FROM page_sources WHERE http_status = 200 AND html IS NOT NULL))
         AS n_with_page,
       count(*) FILTER (WHERE FILENAME IN (SELECT FILENAME FROM page_sources WHERE http_status = 200 AND html IS NOT NULL))
         / count(*) AS share
FROM (SELECT DISTINCT FILENAME, label FROM url_records) GROUP BY label
"""


def tld_prob_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cleaned TLD: captures, whether the TLD is in the TLD list, and probability mismatches.

    Captures are first counted per (TLD, stored probability) - a partial
    aggregation, so a dominant TLD costs one row per task - and only those
    counts meet the TLD list, which keeps the join small whatever the skew.
    """
    caps = captures(url_records(spark, base_dir), ["FILENAME", "TLD", "TLDLegitimateProb"])
    per_prob = (caps.select(clean_tld("TLD").alias("tld"), "TLDLegitimateProb").where(F.col("tld").isNotNull())
                    .groupBy("tld", "TLDLegitimateProb").agg(F.count(F.lit(1)).alias("n")))
    ref = read_table(spark, base_dir, "tld_reference").select("tld", "legit_prob", F.lit(1).alias("_known"))
    joined = per_prob.join(ref, "tld", "left")
    mismatch = (F.col("_known").isNull() | F.col("TLDLegitimateProb").isNull()
                | (F.abs(F.col("TLDLegitimateProb") - F.col("legit_prob")) > 1e-9))
    return (joined.groupBy("tld")
                  .agg(F.sum("n").alias("n"), F.coalesce(F.max("_known"), F.lit(0)).cast("int").alias("known"),
                       F.coalesce(F.sum(F.when(mismatch, F.col("n"))), F.lit(0)).cast("bigint").alias("n_mismatch")))


TLD_PROB_CHECK_SQL = r"""
WITH c AS (SELECT lower(regexp_replace(TLD, '^\s+|\s+$', '', 'g')) AS tld, TLDLegitimateProb
           FROM (SELECT DISTINCT FILENAME, TLD, TLDLegitimateProb FROM url_records))
SELECT c.tld, count(*) AS n, (max(r.tld) IS NOT NULL)::INT AS known,
       count(*) FILTER (WHERE r.tld IS NULL OR c.TLDLegitimateProb IS NULL
                        OR abs(c.TLDLegitimateProb - r.legit_prob) > 1e-9) AS n_mismatch
FROM c LEFT JOIN tld_reference r ON r.tld = c.tld WHERE c.tld IS NOT NULL GROUP BY c.tld
"""


# ------------------------------------------------------------- current records

def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` values per ``key``, all columns unchanged.

    ``max`` over a struct that starts with the ordering columns picks the
    winner in one hash aggregation with map-side partial results; no window
    sort and no per-key row buffer is needed, so a hot key is harmless.
    """
    rest = [c for c in df.columns if c not in order and c != key]
    best = df.groupBy(key).agg(F.max(F.struct(*order, *rest)).alias("_best"))
    return best.select(key, "_best.*").select(*df.columns)


def latest_capture_per_url(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most recent capture of each URL (ties to the greatest FILENAME)."""
    return latest_per_key(url_records(spark, base_dir), "URL", ["captured_at", "FILENAME"])


LATEST_CAPTURE_PER_URL_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY URL ORDER BY captured_at DESC, FILENAME DESC) AS rn FROM url_records)
WHERE rn = 1
"""
