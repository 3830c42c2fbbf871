"""Column names and types of the labelled URL records.

The spellings (``Degits``, ``Spacial``, ``NoOfiFrame``) are those of the
published phishing-URL dataset, kept so that its CSV loads unchanged.
"""

from __future__ import annotations

from pyspark.sql import types as T

LABEL = "label"
LEGITIMATE = 1
PHISHING = 0

# The record columns in the order the feature extractor writes them to CSV,
# with their Spark SQL types. The two landing times follow in the table.
RECORD_CSV_COLUMNS: list[tuple[str, str]] = [
    ("FILENAME", "string"),
    ("URL", "string"),
    ("URLLength", "int"),
    ("Domain", "string"),
    ("DomainLength", "int"),
    ("IsDomainIP", "int"),
    ("TLD", "string"),
    ("URLSimilarityIndex", "double"),
    ("CharContinuationRate", "double"),
    ("TLDLegitimateProb", "double"),
    ("URLCharProb", "double"),
    ("TLDLength", "int"),
    ("NoOfSubDomain", "int"),
    ("HasObfuscation", "int"),
    ("NoOfObfuscatedChar", "int"),
    ("ObfuscationRatio", "double"),
    ("NoOfLettersInURL", "int"),
    ("LetterRatioInURL", "double"),
    ("NoOfDegitsInURL", "int"),
    ("DegitRatioInURL", "double"),
    ("NoOfEqualsInURL", "int"),
    ("NoOfQMarkInURL", "int"),
    ("NoOfAmpersandInURL", "int"),
    ("NoOfOtherSpecialCharsInURL", "int"),
    ("SpacialCharRatioInURL", "double"),
    ("IsHTTPS", "int"),
    ("LineOfCode", "int"),
    ("LargestLineLength", "int"),
    ("HasTitle", "int"),
    ("Title", "string"),
    ("DomainTitleMatchScore", "double"),
    ("URLTitleMatchScore", "double"),
    ("HasFavicon", "int"),
    ("Robots", "int"),
    ("IsResponsive", "int"),
    ("NoOfURLRedirect", "int"),
    ("NoOfSelfRedirect", "int"),
    ("HasDescription", "int"),
    ("NoOfPopup", "int"),
    ("NoOfiFrame", "int"),
    ("HasExternalFormSubmit", "int"),
    ("HasSocialNet", "int"),
    ("HasSubmitButton", "int"),
    ("HasHiddenFields", "int"),
    ("HasPasswordField", "int"),
    ("HasCopyrightInfo", "int"),
    ("NoOfImage", "int"),
    ("NoOfCSS", "int"),
    ("NoOfJS", "int"),
    ("NoOfSelfRef", "int"),
    ("NoOfEmptyRef", "int"),
    ("NoOfExternalRef", "int"),
    ("label", "int"),
]
LANDING_COLUMNS: list[tuple[str, str]] = [("captured_at", "timestamp_ntz"), ("ingested_at", "timestamp_ntz")]
RECORD_COLUMNS = RECORD_CSV_COLUMNS + LANDING_COLUMNS

_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType(),
          "timestamp_ntz": T.TimestampNTZType(), "bigint": T.LongType()}


def struct_of(columns: list[tuple[str, str]]) -> T.StructType:
    """A nullable ``StructType`` from ``(name, type name)`` pairs."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in columns])


RECORD_SCHEMA = struct_of(RECORD_COLUMNS)

# Feature groups of the exploratory analysis, in the order the heat maps show them.
URL_CHARACTERISTICS = [
    "URLLength", "DomainLength", "TLDLength", "NoOfSubDomain",
    "NoOfLettersInURL", "NoOfDegitsInURL", "NoOfEqualsInURL",
    "NoOfQMarkInURL", "NoOfAmpersandInURL", "NoOfOtherSpecialCharsInURL",
]
LEGITIMACY_INDICATORS = [
    "IsDomainIP", "IsHTTPS", "TLDLegitimateProb", "URLSimilarityIndex",
    "CharContinuationRate", "URLCharProb", "ObfuscationRatio",
    "LetterRatioInURL", "DegitRatioInURL", "SpacialCharRatioInURL",
]
PAGE_CONTENT = [
    "LineOfCode", "LargestLineLength", "NoOfImage", "NoOfCSS",
    "NoOfJS", "NoOfSelfRef", "NoOfEmptyRef", "NoOfExternalRef",
]
PAGE_FEATURES = [
    "HasTitle", "DomainTitleMatchScore", "URLTitleMatchScore", "HasFavicon",
    "Robots", "IsResponsive", "NoOfURLRedirect", "NoOfSelfRedirect",
    "HasDescription", "NoOfPopup", "NoOfiFrame", "HasExternalFormSubmit",
    "HasSocialNet", "HasSubmitButton", "HasHiddenFields", "HasPasswordField",
    "HasCopyrightInfo",
]
# The ten classifier inputs, in the order they are packed into the feature vector.
MODEL_INPUTS = [
    "URLSimilarityIndex", "LineOfCode", "NoOfExternalRef", "NoOfSelfRef", "NoOfCSS",
    "NoOfImage", "HasSocialNet", "HasCopyrightInfo", "HasDescription", "NoOfJS",
]

# Allowed ranges used to validate records.
FLAG_COLUMNS = [
    "IsDomainIP", "HasObfuscation", "IsHTTPS", "HasTitle", "HasFavicon", "Robots",
    "IsResponsive", "HasDescription", "HasExternalFormSubmit", "HasSocialNet",
    "HasSubmitButton", "HasHiddenFields", "HasPasswordField", "HasCopyrightInfo", "label",
]
UNIT_INTERVAL_COLUMNS = [
    "CharContinuationRate", "URLCharProb", "TLDLegitimateProb",
    "ObfuscationRatio", "LetterRatioInURL", "DegitRatioInURL", "SpacialCharRatioInURL",
]
PERCENT_SCORE_COLUMNS = ["URLSimilarityIndex", "DomainTitleMatchScore", "URLTitleMatchScore"]
COUNT_COLUMNS = [n for n, t in RECORD_CSV_COLUMNS if t == "int" and n not in FLAG_COLUMNS]

# Names of the classifier families, in the order that breaks ties in rankings.
MODEL_FAMILIES = ["random_forest", "decision_tree", "naive_bayes", "linear_svm"]
