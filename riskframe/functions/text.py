"""Normalisation of free-typed category names such as rock types."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The functions below travel with the job, so executors needn't have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Texts that mean "no value" after normalisation, compared case-insensitively.
MISSING_NAMES = ("", "unknown")


def clean_name(value: str | None) -> str | None:
    """Canonical spelling of one category name.

    Unicode NFKC folds full-width letters and no-break spaces to their plain
    forms; surrounding white space of any kind is stripped; the first letter
    is upper case and the rest lower case.  Empty text and ``unknown`` give
    ``None``.
    """
    if value is None:
        return None
    text = unicodedata.normalize("NFKC", value).strip()
    if text.lower() in MISSING_NAMES:
        return None
    return text[:1].upper() + text[1:].lower()


@F.pandas_udf(T.StringType())
def _clean_names(values: pd.Series) -> pd.Series:
    # Category columns repeat few distinct spellings, so each Arrow batch
    # cleans its distinct values once and maps the rest.
    distinct = values.dropna().unique()
    mapping = {v: clean_name(v) for v in distinct}
    cleaned = values.map(mapping)
    return cleaned.astype(object).where(cleaned.notna(), None)


def normalize_name(col: Column | str) -> Column:
    """Column version of :func:`clean_name` (vectorised through Arrow)."""
    c = F.col(col) if isinstance(col, str) else col
    return _clean_names(c)
