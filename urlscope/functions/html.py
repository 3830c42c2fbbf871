"""Tag counts and presence flags of raw HTML, as Spark column expressions.

Matching ignores case, and markup inside comments or scripts counts like any
other text. A tag named ``t`` runs from ``<t`` followed by white space, '/'
or '>' up to the next '>'. Attribute values (href, action) may be double-
quoted, single-quoted or bare; surrounding quotes are removed before they
are classified.

The HTML is lower-cased once per row and every pattern runs on that copy in
the JVM; extracted text (the title) is cut from the original so it keeps its
case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hosts of the social networks whose links mark a page as socially connected.
SOCIAL_HOSTS = ["chirp.social", "facegram.social", "linkhub.social", "vidtube.social"]

PAGE_COUNT_NAMES = ["line_count", "largest_line", "n_images", "n_css", "n_js", "n_iframes", "n_self_refs",
                    "n_empty_refs", "n_external_refs", "n_popups", "n_redirects"]
PAGE_FLAG_NAMES = ["title", "has_title", "has_favicon", "robots", "is_responsive", "has_description",
                   "has_external_form", "has_submit", "has_hidden", "has_password", "has_social", "has_copyright"]

_ATTR_VALUE = r"""\s*=\s*("[^"]*"|'[^']*'|["'][^>]*|[^\s>"']*)"""


def tag_pattern(name: str) -> str:
    """Regular expression of one ``name`` tag (on lower-cased text); it ends at the next ``>``, quoted or not."""
    return rf"<{name}(?=[\s/>])[^>]*+>"


def tags(lower_html: Column, name: str) -> Column:
    """All ``name`` tags of the lower-cased HTML, as an array of their texts."""
    return F.regexp_extract_all(lower_html, F.lit(tag_pattern(name)), 0)


def attr_value(tag: Column, attr: str) -> Column:
    """Value of ``attr`` inside one tag text, quotes removed; NULL when absent."""
    pattern = rf"(?<![\w-]){attr}{_ATTR_VALUE}"
    raw = F.regexp_extract(tag, pattern, 1)
    unquoted = F.regexp_replace(F.regexp_replace(raw, r"""(?s)^(["'])(.*)\1$""", "$2"), r"""^["']""", "")
    return F.when(tag.rlike(pattern), unquoted)


def _count_if(arr: Column, pred) -> Column:
    return F.size(F.filter(arr, pred))


def _any(arr: Column, pred) -> Column:
    """1 when some element satisfies ``pred`` (a NULL test counts as false), else 0."""
    return F.exists(arr, lambda t: F.coalesce(pred(t), F.lit(False))).cast("int")


def page_counts(df: DataFrame, html_col: str, keep: list[str]) -> DataFrame:
    """Select ``keep`` plus the page-content counts of ``html_col``."""
    low = df.select(*keep, F.col(html_col).alias("_html"), F.lower(html_col).alias("_low"))
    staged = low.select(*keep, "_html", "_low",
                        tags(F.col("_low"), "a").alias("_a"), tags(F.col("_low"), "link").alias("_link"),
                        tags(F.col("_low"), "script").alias("_script"))

    def href(t: Column) -> Column:
        return attr_value(t, "href")

    return staged.select(
        *keep,
        (F.length("_html") - F.length(F.translate("_html", "\n", "")) + 1).alias("line_count"),
        F.array_max(F.transform(F.split("_html", "\n", -1), lambda line: F.length(line))).alias("largest_line"),
        F.regexp_count("_low", F.lit(tag_pattern("img"))).alias("n_images"),
        _count_if(F.col("_link"), lambda t: t.contains("stylesheet")).alias("n_css"),
        _count_if(F.col("_script"), lambda t: t.contains("src=")).alias("n_js"),
        F.regexp_count("_low", F.lit(tag_pattern("iframe"))).alias("n_iframes"),
        _count_if(F.col("_a"), lambda t: href(t).startswith("/") & ~href(t).startswith("//")).alias("n_self_refs"),
        _count_if(F.col("_a"), lambda t: href(t).isin("", "#")).alias("n_empty_refs"),
        _count_if(F.col("_a"), lambda t: href(t).startswith("http://") | href(t).startswith("https://"))
        .alias("n_external_refs"),
        F.regexp_count("_low", F.lit(r"window\.open")).alias("n_popups"),
        F.regexp_count("_low", F.lit(r"window\.location")).alias("n_redirects"))


def page_flags(df: DataFrame, html_col: str, keep: list[str]) -> DataFrame:
    """Select ``keep`` plus the title and presence flags of ``html_col``."""
    low = df.select(*keep, F.col(html_col).alias("_html"), F.lower(html_col).alias("_low"))
    title = F.regexp_extract(F.col("_html"), r"(?is)<title(?=[\s/>])[^>]*>(.*?)</title>", 1)
    has_title_tag = F.col("_html").rlike(r"(?is)<title(?=[\s/>])[^>]*>.*?</title>")
    trimmed = F.regexp_replace(title, r"(?U)^\s+|\s+$", "")
    staged = low.select(*keep, "_low", F.when(has_title_tag, trimmed).alias("title"),
                        tags(F.col("_low"), "link").alias("_link"), tags(F.col("_low"), "meta").alias("_meta"),
                        tags(F.col("_low"), "form").alias("_form"), tags(F.col("_low"), "input").alias("_input"),
                        tags(F.col("_low"), "button").alias("_button"))

    def typed(kind: str):
        return lambda t: t.rlike(rf"""type=["']?{kind}""")

    def action(t: Column) -> Column:
        return attr_value(t, "action")

    social = "|".join(h.replace(".", r"\.") for h in SOCIAL_HOSTS)
    return staged.select(
        *keep, "title",
        (F.col("title").isNotNull() & (F.length("title") > 0)).cast("int").alias("has_title"),
        _any(F.col("_link"), lambda t: t.contains("icon")).alias("has_favicon"),
        _any(F.col("_meta"), lambda t: t.contains("robots")).alias("robots"),
        _any(F.col("_meta"), lambda t: t.contains("viewport")).alias("is_responsive"),
        _any(F.col("_meta"), lambda t: t.contains("description")).alias("has_description"),
        _any(F.col("_form"), lambda t: action(t).startswith("http://") | action(t).startswith("https://"))
        .alias("has_external_form"),
        F.greatest(_any(F.col("_button"), typed("submit")), _any(F.col("_input"), typed("submit"))).alias("has_submit"),
        _any(F.col("_input"), typed("hidden")).alias("has_hidden"),
        _any(F.col("_input"), typed("password")).alias("has_password"),
        F.col("_low").rlike(rf"""(?<![\w-])href\s*=\s*["']?https?://({social})""").cast("int").alias("has_social"),
        (F.col("_low").contains("©") | F.col("_low").contains("&copy;") | F.col("_low").contains("copyright"))
        .cast("int").alias("has_copyright"))
