"""What was known when: the reputation of hosts at each capture, and the labels of URLs over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urlscope import schema as S
from urlscope.operators.running import add_earlier, hour_number
from urlscope.plans.quality import captures
from urlscope.sources.tables import read_table, url_records


def host_history(records: DataFrame) -> DataFrame:
    """Each capture with the captures of its host that had landed before it was taken.

    ``(FILENAME, n_known, n_known_phishing, phishing_rate, last_phishing_at)``.
    A capture is never known to itself, even if its clock says that it landed
    before it was taken. Every capture becomes two events, its taking and its
    landing; landings are summed up along the events of a host, a landing at the
    very instant of a taking coming after it.
    """
    one = captures(records, ["FILENAME", "Domain", "label", "captured_at", "ingested_at"])
    taken = F.struct(F.col("captured_at").alias("at"), F.lit(0).alias("landed"))
    landed = F.struct(F.col("ingested_at").alias("at"), F.lit(1).alias("landed"))
    events = one.select("FILENAME", F.lower("Domain").alias("host"), "label", "captured_at", "ingested_at",
                        F.inline(F.array(taken, landed)))
    phishing = (F.col("landed") == 1) & (F.col("label") == S.PHISHING)
    events = events.withColumns({"hour": hour_number("at"), "phishing": phishing.cast("int"),
                                 "phishing_at": F.when(phishing, F.col("captured_at"))})
    order = ["at", "landed", "FILENAME"]
    events = add_earlier(events, "host", "hour", order, {
        "known": (F.sum, "landed"), "known_phishing": (F.sum, "phishing"), "last": (F.max, "phishing_at")})
    # The second greatest time so far is the greatest among the lesser ones of each event and its predecessors' best.
    lesser = F.when(F.col("last").isNotNull() & F.col("phishing_at").isNotNull(), F.least("last", "phishing_at"))
    events = add_earlier(events.withColumn("lesser", lesser), "host", "hour", order, {"second": (F.max, "lesser")})

    own = F.col("host").isNotNull() & F.coalesce(F.col("ingested_at") < F.col("captured_at"), F.lit(False))
    own_phishing = own & (F.col("label") == S.PHISHING)
    count = lambda c, itself: F.coalesce(F.col(c), F.lit(0)) - itself.cast("int")
    known = events.where("landed = 0").select(
        "FILENAME", count("known", own).cast("bigint").alias("n_known"),
        count("known_phishing", own_phishing).cast("bigint").alias("n_known_phishing"),
        F.when(own_phishing & (F.col("last") == F.col("captured_at")), F.col("second")).otherwise(F.col("last")).alias("last_phishing_at"))
    return known.select("FILENAME", "n_known", "n_known_phishing",
                        F.try_divide("n_known_phishing", "n_known").alias("phishing_rate"), "last_phishing_at")


def host_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """What was known of each capture's host when it was taken, for models that must not see the future."""
    return host_history(url_records(spark, base_dir))


HOST_HISTORY_FEATURES_SQL = """
WITH c AS (SELECT DISTINCT FILENAME, lower(Domain) AS host, label, captured_at, ingested_at FROM url_records)
SELECT a.FILENAME, count(b.FILENAME) AS n_known, count(b.FILENAME) FILTER (WHERE b.label = 0) AS n_known_phishing,
       CASE WHEN count(b.FILENAME) > 0 THEN count(b.FILENAME) FILTER (WHERE b.label = 0) / count(b.FILENAME) END AS phishing_rate,
       max(b.captured_at) FILTER (WHERE b.label = 0) AS last_phishing_at
FROM c a LEFT JOIN c b ON b.host = a.host AND b.FILENAME <> a.FILENAME AND b.ingested_at < a.captured_at
GROUP BY a.FILENAME
"""


def label_periods(records: DataFrame, updates: DataFrame) -> DataFrame:
    """``(URL, label, valid_from, valid_to)``: each unbroken period in which a URL had one label.

    Captures set the label until the URL's first update; from then on only
    updates do. At one instant an update beats captures, then the greatest
    update_id or FILENAME wins. ``valid_to`` is NULL for the current period.

    Changes are first found within each hour of a URL, and only those are
    brought together per URL, so one URL with very many captures is spread out.
    """
    firsts = updates.groupBy(F.col("URL").alias("_url")).agg(F.min("updated_at").alias("_first"))
    seen = records.select("URL", F.col("captured_at").alias("at"), F.lit(None).cast("bigint").alias("update_id"), "FILENAME", "label")
    seen = seen.join(firsts, F.col("URL") == F.col("_url"), "left").where("_first is null or at < _first").drop("_url", "_first")
    decided = updates.select("URL", F.col("updated_at").alias("at"), "update_id", F.lit(None).cast("string").alias("FILENAME"),
                             F.col("new_label").alias("label"))
    events = seen.unionByName(decided).withColumn("hour", hour_number("at"))

    within = Window.partitionBy("URL", "hour").orderBy("at", "update_id", "FILENAME")
    last = events.withColumn("_next", F.lead("at").over(within)).where("_next is null or _next > at")
    along = Window.partitionBy("URL").orderBy("at")
    for window in (within, along):
        last = last.withColumn("_before", F.lag("label").over(window)).where("_before is null or _before != label")
    return last.select("URL", "label", F.col("at").alias("valid_from"), F.lead("at").over(along).alias("valid_to"))


def label_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full history of each URL's label, from which training data can be rebuilt as of any date."""
    return label_periods(url_records(spark, base_dir), read_table(spark, base_dir, "label_updates"))


LABEL_HISTORY_SQL = """
WITH e AS (
  SELECT URL, captured_at AS since, 0 AS kind, 0 AS id, FILENAME AS name, label FROM url_records r
  WHERE NOT EXISTS (SELECT 1 FROM label_updates u WHERE u.URL = r.URL AND u.updated_at <= r.captured_at)
  UNION ALL SELECT URL, updated_at, 1, update_id, '', new_label FROM label_updates),
w AS (SELECT URL, since, label FROM e QUALIFY row_number() OVER (PARTITION BY URL, since ORDER BY kind DESC, id DESC, name DESC) = 1),
p AS (SELECT * FROM w QUALIFY lag(label) OVER (PARTITION BY URL ORDER BY since) IS DISTINCT FROM label)
SELECT URL, label, since AS valid_from, lead(since) OVER (PARTITION BY URL ORDER BY since) AS valid_to FROM p
"""
