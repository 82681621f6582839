"""Raw text files -> ``(file_name, line_no, line)``, the input of every feed loader.

Line numbers are exact and 1-based even when a large file is read by many
tasks: a line's number is its position within its file split plus the number
of lines in the file's earlier splits.  Positions come from the scan order
(``monotonically_increasing_id`` is consecutive within a split); split line
counts form a small table (one row per split) whose per-file running sums give
the offsets.  The lines are written once with their positions, so the counts and
the numbers always come from the same splits, whatever the session's split size
is later.  No file is ever read whole by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.workspace import materialised


def read_lines(spark: SparkSession, path: str, full_path: bool = False) -> DataFrame:
    """Every physical line of the text files at ``path`` (a file, folder or glob).

    ``file_name`` is the base name, or the full path with ``full_path=True``.
    Empty lines are kept (loaders skip them); line endings are removed.
    """
    scan = materialised(spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"),
    ), "raw-lines")
    splits = scan.groupBy("_path", "_block").agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = materialised(splits.select(
        "_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    ), "file-splits")
    joined = scan.join(splits, ["_path", "_block"], "inner")
    line_no = F.col("_before") + (F.col("_mid") - F.col("_first")) + 1
    return joined.select(
        F.col("_path" if full_path else "_name").alias("file_name"),
        line_no.cast("long").alias("line_no"),
        "line",
    )
