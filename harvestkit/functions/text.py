"""Text normalisation shared by linking, deduplication and clustering jobs."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACE_RUN = re.compile(r"\s+")


def normalise_label_text(value: str | None) -> str | None:
    """Unicode NFC, trimmed, white-space runs collapsed to one space, lower-cased."""
    if value is None:
        return None
    value = unicodedata.normalize("NFC", value)
    return _SPACE_RUN.sub(" ", value.strip()).lower()


@F.pandas_udf(T.StringType())
def _normalise_label_batch(values: pd.Series) -> pd.Series:
    return values.map(normalise_label_text, na_action="ignore")


def normalise_label(col: Column | str) -> Column:
    """Vectorised label normalisation (Spark has no built-in Unicode NFC)."""
    return _normalise_label_batch(F.col(col) if isinstance(col, str) else col)


def strip_space(value: Column) -> Column:
    """The text without leading and trailing white space (tabs and line breaks too)."""
    return F.regexp_replace(value, r"^\s+|\s+$", "")


def url_host(url: Column) -> Column:
    """Host part of a URL, lower-cased, without user info or port."""
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def url_origin(url: Column) -> Column:
    """``scheme://host[:port]`` of a URL, or '' when it has none."""
    return F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1)


def header_value(headers: Column, name: str) -> Column:
    """Value of an HTTP header, matching its name case-insensitively."""
    lowered = F.map_filter(headers, lambda k, v: F.lower(k) == F.lit(name.lower()))
    return F.get(F.map_values(lowered), 0)


def comparable_text(value: str) -> str:
    """Unicode NFC, trimmed, white-space runs collapsed to one space; case is kept."""
    return _SPACE_RUN.sub(" ", unicodedata.normalize("NFC", value).strip())


@F.pandas_udf(T.ArrayType(T.StringType()))
def comparable_texts(values: pd.Series) -> pd.Series:
    """``comparable_text`` of every text of a list."""
    return values.map(lambda texts: [comparable_text(t) for t in texts], na_action="ignore")
