"""Small text-cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_tld(c: Column | str) -> Column:
    """A top-level domain trimmed of white space and lower-cased."""
    return F.lower(strip_ws(c))
