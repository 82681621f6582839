"""Join on equal keys where one key may hold a large part of both sides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.workspace import materialised

#: Rows of one key and side that a task takes at once.
BLOCK_ROWS = 20_000


def grid_join(left: DataFrame, right: DataFrame, keys: list[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Inner join on ``keys``; a key with more than ``block_rows`` rows on a side is dealt out as a grid.

    Each block of its left rows meets each block of its right rows in a task of its
    own, so no task holds a whole key.  Apart from the keys the tables share no column
    names, and none begins with ``_block``.  Both are written once before joining.
    """
    left, right = materialised(left, "grid-join-left"), materialised(right, "grid-join-right")
    sizes = [df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")) for df in (left, right)]
    full = materialised(
        sizes[0].unionByName(sizes[1]).groupBy(*keys).agg(F.ceil(F.max("rows") / block_rows).alias("_blocks"))
        .filter(F.col("_blocks") > 1), "grid-join-full-keys",
    )

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        blocks = F.coalesce("_blocks", F.lit(1))
        return (
            df.join(full, keys, "left")
            .withColumn(own, F.pmod(F.xxhash64(*df.columns), blocks))
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
            .drop("_blocks")
        )

    grid = ["_block_left", "_block_right"]
    return dealt(left, *grid).join(dealt(right, *reversed(grid)), [*keys, *grid]).drop(*grid)
