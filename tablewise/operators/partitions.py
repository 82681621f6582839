"""Run a user function over whole partitions as Arrow record batches.

``map_partitions`` hands each partition's rows to a Python function as an
iterator of Arrow batches (``mapInArrow``), for per-partition logic that
column expressions cannot state.  Plain arithmetic should stay a column
expression; ``double_values`` shows the shape of such a function.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tablewise.shipping import ship_with_tasks

ship_with_tasks(__name__)

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def map_partitions(df: DataFrame, fn: BatchFunction, schema: str) -> DataFrame:
    """Apply ``fn`` to every partition's Arrow batches; ``schema`` describes its output."""
    return df.mapInArrow(fn, schema)


def double_values(source: str = "id", target: str = "value") -> BatchFunction:
    """A partition function: keep ``source`` and add ``target`` = 2 * ``source``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            col = batch.column(source)
            yield pa.RecordBatch.from_arrays([col, pc.multiply(col, 2)], names=[source, target])

    return run
