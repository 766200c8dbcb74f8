"""Small tables joined by broadcast only after their size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest table, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 100_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` if it holds at most ``max_rows`` rows, else leave it to a shuffle join.

    A table within the limit is computed once and kept as a local relation (what a
    broadcast exchange would ship anyway), so plans that use it several times do not
    recompute it.  Beyond the limit the join falls back to a sort-merge join, which
    scales with the data instead of exhausting executor memory.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
