"""Label folding for free-text category columns.

Folding is Unicode NFKC, white space trimmed, lower-case, and an empty result as NULL.
Spark has no NFKC function and calling one through ``reflect`` makes a projection
non-deterministic, which stops Catalyst from pushing filters through it.  Labels have
few distinct values, so :func:`fold_labels` folds the distinct values exactly in
Python and applies the result as a deterministic map lookup inside the JVM; above
``MAP_LIMIT`` distinct values it joins a folded dictionary instead.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The five income bands, lowest to highest.
INCOME_BANDS = ("low", "medium_low", "medium", "medium_high", "high")

# Leading and trailing white space, including Unicode separators.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"

# Most distinct raw values folded into an inline map; beyond it a dictionary is joined.
MAP_LIMIT = 10_000


def fold_text(value: str | None, vocabulary: Iterable[str] | None = None) -> str | None:
    """NFKC, trim, lower-case; empty becomes None; outside ``vocabulary`` becomes None."""
    if value is None:
        return None
    folded = unicodedata.normalize("NFKC", value).strip().lower()
    if not folded:
        return None
    if vocabulary is not None and folded not in set(vocabulary):
        return None
    return folded


@F.pandas_udf(StringType())
def _fold_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda v: fold_text(v) if isinstance(v, str) else None)


def fold_labels(df: DataFrame, col: str, vocabulary: Iterable[str] | None = None,
                map_limit: int = MAP_LIMIT) -> DataFrame:
    """Replace ``col`` by its folded value (NULL outside ``vocabulary`` when given)."""
    vocab = tuple(vocabulary) if vocabulary is not None else None
    distinct = df.select(col).where(F.col(col).isNotNull()).distinct()
    values = [r[0] for r in distinct.limit(map_limit + 1).collect()]
    if len(values) <= map_limit:
        pairs = [(v, fold_text(v, vocab)) for v in values]
        pairs = [(k, v) for k, v in pairs if v is not None]
        if not pairs:
            return df.withColumn(col, F.lit(None).cast("string"))
        mapping = F.create_map(*[F.lit(x) for kv in pairs for x in kv])
        return df.withColumn(col, F.when(F.col(col).isNotNull(), F.try_element_at(mapping, F.col(col))))
    folded = distinct.withColumn("_folded", _fold_udf(F.col(col)))
    if vocab is not None:
        folded = folded.withColumn("_folded", F.when(F.col("_folded").isin(list(vocab)), F.col("_folded")))
    out = df.withColumnRenamed(col, "_raw").join(folded.withColumnRenamed(col, "_raw"), "_raw", "left")
    cols = [F.col("_folded").alias(col) if c == col else F.col(c) for c in df.columns]
    return out.select(*cols)


def fold_udf(col: Column) -> Column:
    """Exact per-row folding through an Arrow-batched UDF, for streams without a dictionary."""
    return _fold_udf(col)


def trim_lower(col: Column) -> Column:
    """Trim white space and lower-case, an empty string becoming NULL (no normalization)."""
    folded = F.lower(F.regexp_replace(col, _EDGE_SPACE, ""))
    return F.when(folded != "", folded)
