"""Groups of unbounded size dealt to cells in which every pair of rows meets.

A group of up to ``CELL_ROWS`` rows is one cell.  A larger one is split into blocks, with
a cell for each pair of blocks, so no task ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_ROWS = 1024
# Rows that one call of a cell function gets, on average.
BIN_ROWS = 20_000


def into_cells(rows: DataFrame, group: str, member: str) -> DataFrame:
    """``rows`` of groups with two members or more, with a ``cell`` for each pair of blocks they belong to.

    ``block`` tells the blocks of a cell apart; members of one block meet in several cells,
    and ``home`` marks the one where they count.
    """
    sizes = rows.groupBy(group).count().where("count > 1").withColumn(
        "blocks", F.ceil(F.col("count") / (CELL_ROWS // 2)).cast("int")).drop("count")
    sizes = sizes.withColumn("blocks", F.when(F.col("blocks") <= 2, 1).otherwise(F.col("blocks")))
    own = F.pmod(F.xxhash64(member), F.col("blocks"))
    return (rows.join(sizes, group).withColumn("_own", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            # with several blocks, a block meets itself wherever it meets another
            .where("blocks = 1 OR _own <> _other")
            .withColumn("cell", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")))
            .withColumn("home", (F.col("_own") + 1) % F.col("blocks") == F.col("_other"))
            .withColumnRenamed("_own", "block").drop("_other", "blocks"))


def map_cells(rows: DataFrame, count: int, function: Callable[[pa.Table], dict[str, np.ndarray] | None], schema: str) -> DataFrame:
    """Apply ``function`` to the rows of each cell; ``count`` is about how many rows there are."""
    bins = max(1, -(-count // BIN_ROWS))

    def each(table: pa.Table) -> pa.Table:
        table = table.sort_by("cell")
        cells = table["cell"].to_numpy()
        cuts = np.flatnonzero(np.diff(cells)) + 1
        parts = [pa.table(made) for start, end in zip([0, *cuts], [*cuts, len(cells)])
                 if end - start > 1 and (made := function(table.slice(start, end - start))) is not None]
        return pa.concat_tables(parts).cast(wanted) if parts else wanted.empty_table()

    wanted = pa.schema([(name, pa.int64()) for name in (part.split()[0] for part in schema.split(","))])
    return (rows.withColumn("_bin", F.pmod(F.xxhash64("cell"), F.lit(bins)))
            .groupBy("_bin").applyInArrow(lambda table: each(table.drop_columns("_bin")), schema))
