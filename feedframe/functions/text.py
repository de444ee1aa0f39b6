"""Text normalisation that Spark has no built-in for.

Unicode NFKC and full case folding run in a vectorised pandas UDF (Arrow batches).
Callers apply it to distinct values only, so its cost follows the number of
distinct names, not the number of messages.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normal_form(name: str | None) -> str | None:
    """NFKC, outer white space removed, inner runs collapsed to one space, case-folded."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", name).split()).casefold()


@F.pandas_udf(T.StringType())
def _normal_name(names: pd.Series) -> pd.Series:
    return names.map(normal_form)


def normal_name(col: Column) -> Column:
    return _normal_name(col)
