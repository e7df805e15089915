"""Text normalisation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _nfc(values: pd.Series) -> pd.Series:
    # Spark has no Unicode normalisation function; this Arrow-batched helper does only
    # that step, everything else stays in built-in expressions.
    return values.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def normalise_name(value: Column) -> Column:
    """Trim, collapse inner white space to one space, compose (NFC) and lower-case.

    Empty results become NULL. Scripts are not folded into each other.
    """
    collapsed = F.trim(F.regexp_replace(value, r"(?U)\s+", " "))
    normalised = F.lower(_nfc(collapsed))
    return F.when(normalised != "", normalised)
