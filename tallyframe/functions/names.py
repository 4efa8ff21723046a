"""Name normalization for comparisons that ignore accents, case and extra spaces."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _strip_accents_and_uppercase(name: str) -> str:
    decomposed = unicodedata.normalize("NFD", name)
    return "".join(
        c for c in decomposed if not unicodedata.category(c).startswith("M")
    ).upper()


def _normalize_letters(names: pd.Series) -> pd.Series:
    return names.map(_strip_accents_and_uppercase, na_action="ignore")


def normalize_name(name: str) -> Column:
    """Strip combining marks, convert to uppercase, collapse repeated spaces and trim.

    Spark has no Unicode decomposition, so this uses a pandas UDF: apply it to distinct names only.
    """
    normalized = F.pandas_udf(_normalize_letters, StringType())(name)
    return F.trim(F.regexp_replace(normalized, " +", " "))
