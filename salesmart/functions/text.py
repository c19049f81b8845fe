"""Text checks and normalisation.

``length`` counts Unicode code points, which is how the warehouse's column
limits are stated. Normalisation for identity matching (NFC, trim, collapse
inner white space, full lower-casing) runs as a vectorised pandas UDF because
Spark has no built-in Unicode normal-form function.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACE_RUN = re.compile(r"\s+")


def too_long(x: Column | str, limit: int) -> Column:
    """True when the value is longer than ``limit`` code points; NULL never is."""
    c = F.col(x) if isinstance(x, str) else x
    return F.coalesce(F.length(c) > limit, F.lit(False))


def any_too_long(limits: dict[str, int]) -> Column:
    cond = F.lit(False)
    for name, limit in limits.items():
        cond = cond | too_long(name, limit)
    return cond


def _normalise_one(value):
    if value is None:
        return None
    text = unicodedata.normalize("NFC", value)
    text = _SPACE_RUN.sub(" ", text).strip()
    return text.lower()


@F.pandas_udf(T.StringType())
def normalise_identity_text(values: pd.Series) -> pd.Series:
    """NFC, trim, collapse white-space runs to one space, full lower-case."""
    return values.map(_normalise_one, na_action="ignore")
