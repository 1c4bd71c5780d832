"""Normalised keys that bring together spellings of one product or one client."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crumbline.functions.words import SPACE


def trim_space(text: Column) -> Column:
    """``text`` without leading and trailing Unicode white space (no-break space included)."""
    return F.regexp_replace(text, rf"^[{SPACE}]+|[{SPACE}]+$", "")


def client_key(clientid: Column) -> Column:
    """Trimmed of white space, then lower-cased by Unicode rules."""
    return F.lower(trim_space(clientid))


def _spelling_key(text: str) -> str:
    key = unicodedata.normalize("NFC", text).strip()
    if len(key) >= 2 and key[0] == '"' and key[-1] == '"':
        key = key[1:-1].strip()
    return key.casefold()


@F.pandas_udf(T.StringType())
def spelling_key(items: pd.Series) -> pd.Series:
    """NFC form, trimmed, one pair of enclosing double quotes dropped, trimmed again,
    then Unicode full case folding. Apply it to distinct items, not to every line."""
    return items.map(lambda s: None if s is None else _spelling_key(s))
