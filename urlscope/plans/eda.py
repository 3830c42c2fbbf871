"""Exploratory analysis of the labelled URL records.

Data health (size, schema, NULLs, duplicates), the four feature-group
correlation matrices, TLD frequencies, label shares by a flag or a count, and
the box-plot hypotheses (are phishing URLs longer, do phishing pages carry
fewer images, ...). Every function takes ``(spark, base_dir)`` and reads
``url_records`` from ``base_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urlscope import schema as S
from urlscope.functions.text import clean_tld
from urlscope.operators import correlation, distributions, frequencies, profile
from urlscope.sources.tables import url_records

# ---------------------------------------------------------------- data health


def schema_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of the records table with 1-based position and SQL type name."""
    return profile.schema_report(spark, url_records(spark, base_dir))


SCHEMA_REPORT_SQL = """
SELECT ordinal_position::INT AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                      WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type
FROM information_schema.columns WHERE table_name = 'url_records'
"""


def row_count_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class balance: rows per label, repeats included."""
    return profile.row_count(url_records(spark, base_dir), "label")


ROW_COUNT_BY_LABEL_SQL = "SELECT label, count(*) AS n FROM url_records GROUP BY label"


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL cells per column."""
    return profile.null_counts(url_records(spark, base_dir))


NULL_COUNTS_SQL = """
UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM url_records)
ON COLUMNS(*) INTO NAME column_name VALUE n_null
"""


def distinct_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One copy of every distinct whole row."""
    return profile.distinct_rows(url_records(spark, base_dir))


DISTINCT_RECORDS_SQL = "SELECT DISTINCT * FROM url_records"


# Rows of the records table that share a FILENAME are copies of one capture,
# so whole-row duplicates can be counted from distinct FILENAMEs.
RECORD_KEY = "FILENAME"


def duplicate_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surplus copies of repeated rows (rows minus distinct rows)."""
    return profile.duplicate_count(url_records(spark, base_dir), key=RECORD_KEY)


DUPLICATE_COUNT_SQL = """
SELECT (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM url_records)))::BIGINT AS n_duplicates
FROM url_records
"""


def dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row health report: rows, columns, missing cells, duplicate rows."""
    return profile.dataset_summary(url_records(spark, base_dir), key=RECORD_KEY)


DATASET_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM url_records) AS n_rows,
       {len(S.RECORD_COLUMNS)}::INT AS n_columns,
       (SELECT sum(n_null)::BIGINT FROM ({NULL_COUNTS_SQL})) AS n_missing,
       ({DUPLICATE_COUNT_SQL}) AS n_duplicates
"""


def describe_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed count, mean, sample deviation, min and max of every int, double and string column."""
    return profile.describe_columns(url_records(spark, base_dir))


_NUMERIC = [n for n, t in S.RECORD_CSV_COLUMNS if t in ("int", "double")]
_TEXT = [n for n, t in S.RECORD_CSV_COLUMNS if t == "string"]
DESCRIBE_COLUMNS_SQL = "\nUNION ALL\n".join(
    [f"""SELECT '{c}' AS column_name, count("{c}") AS n, avg("{c}"::DOUBLE) AS mean, stddev_samp("{c}"::DOUBLE) AS stddev,
       min("{c}")::DOUBLE AS min, max("{c}")::DOUBLE AS max, NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text
FROM url_records""" for c in _NUMERIC]
    + [f"""SELECT '{c}', count("{c}"), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, min("{c}"), max("{c}")
FROM url_records""" for c in _TEXT])


def mean_stddev_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Overall mean and sample deviation of URL and domain length."""
    return profile.mean_stddev(url_records(spark, base_dir), ["URLLength", "DomainLength"])


MEAN_STDDEV_LENGTHS_SQL = """
SELECT 'URLLength' AS feature, avg(URLLength) AS mean, stddev_samp(URLLength) AS stddev FROM url_records
UNION ALL
SELECT 'DomainLength', avg(DomainLength), stddev_samp(DomainLength) FROM url_records
"""

# ------------------------------------------------------------ TLD frequencies


def tld_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per TLD value exactly as stored (no case or space cleaning)."""
    return frequencies.value_counts(url_records(spark, base_dir), "TLD")


TLD_VALUE_COUNTS_SQL = "SELECT TLD, count(*) AS n FROM url_records GROUP BY TLD"


def top_tlds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten commonest stored TLD values; ties by value ascending."""
    return frequencies.top_categories(url_records(spark, base_dir), "TLD", 10)


TOP_TLDS_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, TLD ASC)::INT AS rank, TLD, count(*) AS n
  FROM url_records WHERE TLD IS NOT NULL GROUP BY TLD) WHERE rank <= 10
"""


def tld_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phishing rate per cleaned TLD (trimmed, lower case)."""
    df = url_records(spark, base_dir).select(clean_tld("TLD").alias("tld"), "label").where(F.col("tld").isNotNull())
    return (df.groupBy("tld")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == S.PHISHING).alias("n_phishing"))
              .withColumn("phishing_rate", F.col("n_phishing") / F.col("n")))


TLD_RISK_SQL = r"""
SELECT tld, count(*) AS n, count(*) FILTER (WHERE label = 0) AS n_phishing,
       count(*) FILTER (WHERE label = 0) / count(*) AS phishing_rate
FROM (SELECT lower(regexp_replace(TLD, '^\s+|\s+$', '', 'g')) AS tld, label FROM url_records)
WHERE tld IS NOT NULL GROUP BY tld
"""


def domain_risk(spark: SparkSession, base_dir: str, min_rows: int = 20) -> DataFrame:
    """Phishing rate and distinct URLs per lower-cased host seen at least ``min_rows`` times.

    A shared host can hold a large share of all rows; the grouping is a
    partial aggregation, and the distinct-URL count is planned by Spark as a
    two-level aggregation keyed by (host, URL), so no single task has to hold
    a hot host's URLs.
    """
    df = url_records(spark, base_dir).select(F.lower("Domain").alias("domain"), "URL", "label")
    return (df.groupBy("domain")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == S.PHISHING).alias("n_phishing"),
                   F.count_distinct("URL").alias("n_urls"))
              .where(F.col("n") >= min_rows)
              .select("domain", "n", "n_phishing", (F.col("n_phishing") / F.col("n")).alias("phishing_rate"), "n_urls"))


DOMAIN_RISK_SQL = """
SELECT lower(Domain) AS domain, count(*) AS n, count(*) FILTER (WHERE label = 0) AS n_phishing,
       count(*) FILTER (WHERE label = 0) / count(*) AS phishing_rate, count(DISTINCT URL) AS n_urls
FROM url_records GROUP BY lower(Domain) HAVING count(*) >= 20
"""

# --------------------------------------------------------------- label shares


def label_counts_by_subdomains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per subdomain count and label, for the combinations that occur."""
    return frequencies.label_counts(url_records(spark, base_dir), "NoOfSubDomain")


LABEL_COUNTS_BY_SUBDOMAINS_SQL = "SELECT NoOfSubDomain, label, count(*) AS n FROM url_records GROUP BY NoOfSubDomain, label"


def label_proportions_subdomains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each label within each subdomain count."""
    return frequencies.label_proportions(url_records(spark, base_dir), "NoOfSubDomain")


LABEL_PROPORTIONS_SUBDOMAINS_SQL = """
SELECT NoOfSubDomain, label, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY NoOfSubDomain) AS proportion
FROM url_records WHERE NoOfSubDomain IS NOT NULL GROUP BY NoOfSubDomain, label
"""


def pivot_proportions_subdomains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label shares per subdomain count as columns label_0 and label_1 (NULL when absent)."""
    return frequencies.pivot_proportions(url_records(spark, base_dir), "NoOfSubDomain", labels=(0, 1))


PIVOT_PROPORTIONS_SUBDOMAINS_SQL = f"""
SELECT NoOfSubDomain, max(proportion) FILTER (WHERE label = 0) AS label_0,
       max(proportion) FILTER (WHERE label = 1) AS label_1
FROM ({LABEL_PROPORTIONS_SUBDOMAINS_SQL}) GROUP BY NoOfSubDomain
"""


def _dense_sql(key: str) -> str:
    return f"""
WITH c AS (SELECT {key}, label, count(*) AS n FROM url_records WHERE {key} IS NOT NULL GROUP BY ALL),
     k AS (SELECT DISTINCT {key} FROM c), l AS (SELECT DISTINCT label FROM c),
     t AS (SELECT {key}, sum(n) AS total FROM c GROUP BY ALL)
SELECT k.{key}, l.label, coalesce(c.n, 0)::BIGINT AS n, coalesce(c.n, 0) / t.total AS proportion
FROM k CROSS JOIN l JOIN t ON t.{key} = k.{key}
LEFT JOIN c ON c.{key} = k.{key} AND c.label IS NOT DISTINCT FROM l.label
"""


def dense_proportions_subdomains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label shares per subdomain count over every observed value and label, absent as 0."""
    return frequencies.dense_proportions(url_records(spark, base_dir), "NoOfSubDomain")


DENSE_PROPORTIONS_SUBDOMAINS_SQL = f"SELECT NoOfSubDomain, label, proportion FROM ({_dense_sql('NoOfSubDomain')})"


def stacked_shares_subdomains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative label shares per subdomain count: the bounds of each stacked bar segment."""
    return frequencies.stacked_shares(url_records(spark, base_dir), "NoOfSubDomain")


STACKED_SHARES_SUBDOMAINS_SQL = f"""
SELECT NoOfSubDomain, label, proportion,
       sum(proportion) OVER w - proportion AS lo, sum(proportion) OVER w AS hi
FROM ({DENSE_PROPORTIONS_SUBDOMAINS_SQL})
WINDOW w AS (PARTITION BY NoOfSubDomain ORDER BY label ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def https_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each label among HTTP and HTTPS rows, absent combinations as 0."""
    return frequencies.dense_label_counts(url_records(spark, base_dir), "IsHTTPS")


HTTPS_BY_LABEL_SQL = _dense_sql("IsHTTPS")


def obfuscation_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each label among rows with and without obfuscated characters."""
    return frequencies.dense_label_counts(url_records(spark, base_dir), "HasObfuscation")


OBFUSCATION_BY_LABEL_SQL = _dense_sql("HasObfuscation")


def social_links_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each label among pages with and without social-network links."""
    return frequencies.dense_label_counts(url_records(spark, base_dir), "HasSocialNet")


SOCIAL_LINKS_BY_LABEL_SQL = _dense_sql("HasSocialNet")

# --------------------------------------------------------------- correlations


def _corr_sql(cols: list[str]) -> str:
    parts = []
    for a in cols:
        for b in cols:
            if a == b:
                parts.append(f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, 1.0::DOUBLE AS corr")
                continue
            v = (f'CASE WHEN regr_sxx("{b}", "{a}") * regr_syy("{b}", "{a}") > 0 THEN regr_sxy("{b}", "{a}") / '
                 f'sqrt(regr_sxx("{b}", "{a}") * regr_syy("{b}", "{a}")) END')
            parts.append(f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, {v} AS corr FROM url_records")
    return "\nUNION ALL\n".join(parts)


def correlation_model_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise Pearson matrix of the ten classifier inputs."""
    return correlation.correlation_matrix(url_records(spark, base_dir), S.MODEL_INPUTS)


CORRELATION_MODEL_INPUTS_SQL = _corr_sql(S.MODEL_INPUTS)


def corr_url_characteristics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise Pearson matrix of the ten URL-characteristic columns."""
    return correlation.correlation_matrix(url_records(spark, base_dir), S.URL_CHARACTERISTICS)


CORR_URL_CHARACTERISTICS_SQL = _corr_sql(S.URL_CHARACTERISTICS)


def corr_legitimacy_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise Pearson matrix of the ten legitimacy-indicator columns."""
    return correlation.correlation_matrix(url_records(spark, base_dir), S.LEGITIMACY_INDICATORS)


CORR_LEGITIMACY_INDICATORS_SQL = _corr_sql(S.LEGITIMACY_INDICATORS)


def corr_page_content(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise Pearson matrix of the eight page-content columns."""
    return correlation.correlation_matrix(url_records(spark, base_dir), S.PAGE_CONTENT)


CORR_PAGE_CONTENT_SQL = _corr_sql(S.PAGE_CONTENT)


def corr_page_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairwise Pearson matrix of the seventeen page-feature columns."""
    return correlation.correlation_matrix(url_records(spark, base_dir), S.PAGE_FEATURES)


CORR_PAGE_FEATURES_SQL = _corr_sql(S.PAGE_FEATURES)

# ------------------------------------------------------- distribution shapes


def _box_sql(cols: list[str], moments: bool) -> str:
    long = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS feature, label, \"{c}\"::DOUBLE AS value FROM url_records WHERE \"{c}\" IS NOT NULL"
        for c in cols)
    extra = "f.mean, f.stddev, " if moments else ""
    return f"""
WITH v AS ({long}),
f AS (SELECT feature, label, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
             quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
      FROM v GROUP BY ALL)
SELECT {'' if moments else 'f.feature, '}f.label, f.n, {extra}f.q1, f.median, f.q3,
       least(f.q1, min(v.value) FILTER (WHERE v.value >= f.q1 - 1.5 * (f.q3 - f.q1))) AS whisker_lo,
       greatest(f.q3, max(v.value) FILTER (WHERE v.value <= f.q3 + 1.5 * (f.q3 - f.q1))) AS whisker_hi,
       count(*) FILTER (WHERE v.value < f.q1 - 1.5 * (f.q3 - f.q1) OR v.value > f.q3 + 1.5 * (f.q3 - f.q1)) AS n_outliers
FROM f JOIN v ON v.feature = f.feature AND v.label = f.label
GROUP BY f.feature, f.label, f.n, f.mean, f.stddev, f.q1, f.median, f.q3
"""


def _length_by_label(spark: SparkSession, base_dir: str, col: str) -> DataFrame:
    stats = distributions.box_stats(url_records(spark, base_dir), [col], "label", moments=True)
    return stats.drop("feature")


def url_length_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Are phishing URLs longer? Moments and box-plot numbers of URLLength per label."""
    return _length_by_label(spark, base_dir, "URLLength")


URL_LENGTH_BY_LABEL_SQL = _box_sql(["URLLength"], moments=True)


def domain_length_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Are phishing domains longer? Moments and box-plot numbers of DomainLength per label."""
    return _length_by_label(spark, base_dir, "DomainLength")


DOMAIN_LENGTH_BY_LABEL_SQL = _box_sql(["DomainLength"], moments=True)

CONTENT_FEATURES = ["NoOfImage", "NoOfCSS", "NoOfJS"]
REDIRECT_FEATURES = ["NoOfURLRedirect", "NoOfPopup"]
PAGE_SIZE_FEATURES = ["LineOfCode", "LargestLineLength"]


def content_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Do phishing pages carry fewer images, stylesheets and scripts?"""
    return distributions.box_stats(url_records(spark, base_dir), CONTENT_FEATURES, "label")


CONTENT_BY_LABEL_SQL = _box_sql(CONTENT_FEATURES, moments=False)


def redirects_popups_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Do phishing pages redirect and pop up more?"""
    return distributions.box_stats(url_records(spark, base_dir), REDIRECT_FEATURES, "label")


REDIRECTS_POPUPS_BY_LABEL_SQL = _box_sql(REDIRECT_FEATURES, moments=False)


def box_stats_page_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot numbers per label for lines of code and the longest line."""
    return distributions.box_stats(url_records(spark, base_dir), PAGE_SIZE_FEATURES, "label")


BOX_STATS_PAGE_SIZE_SQL = _box_sql(PAGE_SIZE_FEATURES, moments=False)


def box_outliers_content(spark: SparkSession, base_dir: str) -> DataFrame:
    """The outlying image, stylesheet and script counts a box plot draws, with their counts."""
    out = distributions.box_outliers(url_records(spark, base_dir), CONTENT_FEATURES, "label")
    return out.select("feature", "label", F.col("value").cast("int").alias("value"), "n")


BOX_OUTLIERS_CONTENT_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS feature, r.label, r."{c}" AS value, count(*) AS n
FROM url_records r JOIN (
  SELECT label, quantile_cont("{c}", 0.25) AS q1, quantile_cont("{c}", 0.75) AS q3
  FROM url_records WHERE "{c}" IS NOT NULL GROUP BY label) f ON f.label = r.label
WHERE r."{c}" < f.q1 - 1.5 * (f.q3 - f.q1) OR r."{c}" > f.q3 + 1.5 * (f.q3 - f.q1)
GROUP BY r.label, r."{c}"
""" for c in CONTENT_FEATURES)


def histogram_url_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Thirty equal-width bins of URLLength, empty bins included."""
    return distributions.histogram(url_records(spark, base_dir), "URLLength", 30)


HISTOGRAM_URL_LENGTH_SQL = """
WITH v AS (SELECT URLLength::DOUBLE AS v FROM url_records WHERE URLLength IS NOT NULL),
r AS (SELECT min(v) AS lo, max(v) AS hi, CASE WHEN min(v) = max(v) THEN 1 ELSE 30 END AS nb FROM v),
b AS (SELECT range::INT AS bin, lo, hi, nb, CASE WHEN lo = hi THEN 0.0 ELSE (hi - lo) / 30 END AS w
      FROM r, range(1, r.nb + 1)),
e AS (SELECT bin, nb, lo + (bin - 1) * w AS lo_edge, CASE WHEN lo = hi THEN hi ELSE lo + bin * w END AS hi_edge FROM b)
SELECT e.bin, e.lo_edge, e.hi_edge,
       (SELECT count(*) FROM v WHERE (v.v >= e.lo_edge AND v.v < e.hi_edge) OR (e.bin = e.nb AND v.v = e.hi_edge))
         ::BIGINT AS n
FROM e
"""


def density_url_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian kernel density of URLLength on 200 points from min to max."""
    return distributions.density_curve(url_records(spark, base_dir), "URLLength", 200)


DENSITY_URL_LENGTH_SQL = """
WITH v AS (SELECT URLLength::DOUBLE AS v FROM url_records WHERE URLLength IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS b, min(v) AS lo, max(v) AS hi FROM v),
p AS (SELECT range::INT AS point, lo + range * (hi - lo) / 199 AS x, n, b FROM s, range(0, 200) WHERE s.n >= 2 AND s.b > 0)
SELECT p.point, p.x, sum(exp(-0.5 * ((p.x - v.v) / p.b) ^ 2)) / (p.n * p.b * sqrt(2 * pi())) AS density
FROM p, v GROUP BY p.point, p.x, p.n, p.b
"""


def approx_quantiles_url_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quantiles 0.25 ... 0.99 of URLLength per label, within 1% rank error, in fixed memory."""
    out = distributions.approx_quantiles(url_records(spark, base_dir), "URLLength",
                                         [0.25, 0.5, 0.75, 0.9, 0.99], by="label", accuracy=10000)
    return out.select("label", "q", F.col("value").cast("int").alias("value"))


def approx_distinct_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct lower-cased hosts per cleaned TLD (HyperLogLog++, 1% relative error)."""
    df = url_records(spark, base_dir).select(clean_tld("TLD").alias("tld"), F.lower("Domain").alias("domain"))
    out = distributions.approx_distinct(df.where(F.col("tld").isNotNull()), "tld", F.col("domain"), rsd=0.01)
    return out.select("tld", F.col("n_distinct").cast("bigint").alias("n_domains"))
