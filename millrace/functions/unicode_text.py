"""Text normalization for detecting ids that differ only in Unicode form or whitespace."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    octet_length,
    pandas_udf,
    regexp_replace,
    trim,
    when,
)


def normalize_text(text: Column) -> Column:
    """Normalize ``text`` to Unicode NFC, collapse each run of Unicode whitespace to one space, and trim.

    Spark has no built-in Unicode normalization. ASCII is already normalized, so only non-ASCII text is sent to the UDF.
    """

    def normalize_nfc(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    non_ascii = when(octet_length(text) != length(text), text)
    normalized = coalesce(pandas_udf(normalize_nfc, "string")(non_ascii), text)
    return trim(regexp_replace(normalized, r"\p{IsWhite_Space}+", " "))
