"""Spelling-insensitive place names.

Spark has no Unicode normalization function, so composing decomposed accents
(NFD to NFC) runs as a vectorized pandas UDF.  It is applied to the location
lookup table, which holds one row per place id and does not grow with the
report volume.  The UDF is built inside a function so that it is shipped to
the Python workers by value and needs no installed package there.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from bedflow.functions.periods import as_col


def _make_normalizer():
    def normalize(values):
        import unicodedata

        def one(value):
            folded = " ".join(unicodedata.normalize("NFC", value).split()).lower()
            return folded or None

        return values.map(one, na_action="ignore").astype(object).where(values.notna(), None)

    return pandas_udf(normalize, StringType())


def normalize_place(c) -> Column:
    """NFC-composed, white-space-collapsed, lower-cased text; empty becomes NULL."""
    return _make_normalizer()(as_col(c))
