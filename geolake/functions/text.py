"""Text normalisation for name matching: NFKC, accents removed, case-folded, spaces collapsed."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_text(text: str | None) -> str | None:
    """NFKC, then decompose and drop combining marks, case-fold, collapse white space and trim."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFKC", text)
    stripped = "".join(ch for ch in unicodedata.normalize("NFD", folded) if not unicodedata.combining(ch))
    return " ".join(stripped.casefold().split())


@F.pandas_udf(T.StringType())
def _normalize(values: pd.Series) -> pd.Series:
    return values.map(normalize_text, na_action="ignore").astype(object)


def normalized(col: Column | str) -> Column:
    """Column version of :func:`normalize_text`, evaluated in Arrow batches."""
    return _normalize(F.col(col) if isinstance(col, str) else col)
