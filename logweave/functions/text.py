"""Text expressions: tokens, case folding and keyword normal forms."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def simple_lower(text: Column) -> Column:
    """Lower case character by character. Full lower case would turn one character into two for a
    dotted capital I, and pick a capital sigma's form by its place in the word."""
    return F.lower(F.translate(text, "\u0130\u03a3", "i\u03c3"))


def split_on_space(text: Column) -> Column:
    """Split on the single space U+0020, keeping empty tokens (``"a  b"`` gives a, '', b)."""
    return F.split(text, " ", -1)


@F.pandas_udf(StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC form. Spark has no built-in normaliser, so this runs Arrow-batched."""
    return text.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else None)


def normalized_keyword(keyword: Column) -> Column:
    """Search keyword normal form: NFC, lower case, white-space runs to one space, trimmed.

    Only the Unicode composition runs in Python; case folding and spacing stay in the JVM.
    Diacritics are kept, so 'tình' and 'tinh' stay different.
    """
    folded = F.lower(nfc(keyword))
    return F.trim(F.regexp_replace(folded, r"(?U)\s+", " "))
