"""Leading singular vectors of a large sparse matrix in coordinate form.

A random block of vectors is multiplied by the matrix and its transpose again and
again, which turns it towards the leading singular vectors.  The block is a table
with one short array per row or column of the matrix; only products of the block
with itself, a few numbers, reach the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.functions.keyed import keyed_normal
from tablewise.shipping import ship_with_tasks
from tablewise.workspace import materialised

ship_with_tasks(__name__)

#: Vectors beyond the wanted ones; they make the others settle sooner.
SPARE = 15
ROUNDS = 40
#: Relative change of each singular value from one round to the next that ends the search.
TOLERANCE = 1e-3


def _multiplied(cells: DataFrame, block: DataFrame, over: str, to: str, size: int) -> DataFrame:
    """(``to``, v): the matrix, or its transpose, times the block given per ``over``."""
    sums = [F.sum(F.col("value") * F.col("v")[i]) for i in range(size)]
    return materialised(cells.join(block, over).groupBy(to).agg(F.array(*sums).alias("v")), "factor-block")


def _gram(block: DataFrame, size: int) -> np.ndarray:
    """The block's products with itself."""

    def products(batches):
        total = np.zeros((size, size))
        for batch in batches:
            part = batch.column("v").flatten().to_numpy().reshape(-1, size)
            total += part.T @ part
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["at", "product"])

    sums = block.select("v").mapInArrow(products, "at long, product double").groupBy("at").agg(F.sum("product").alias("product"))
    return np.array([r.product for r in sums.orderBy("at").collect()]).reshape(size, size)


def _turned(block: DataFrame, by: np.ndarray, key: str) -> DataFrame:
    """The block times a small matrix."""
    size, wanted = by.shape

    def turn(batches):
        for batch in batches:
            turned = batch.column("v").flatten().to_numpy().reshape(-1, size) @ by
            ends = np.arange(0, turned.size + 1, wanted, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.ListArray.from_arrays(ends, turned.ravel())], [key, "v"])

    kind = block.schema[key].dataType.simpleString()
    return block.select(key, "v").mapInArrow(turn, f"`{key}` {kind}, v array<double>")


def _directions(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared lengths, the greatest first, and directions in which a block is longer than rounding errors."""
    squares, directions = np.linalg.eigh(gram)
    order = [i for i in np.argsort(-squares) if squares[i] > 1e-13 * max(squares.max(), 0) > 0]
    return squares[order], directions[:, order]


def write_singular_vectors(cells: DataFrame, k: int, output_dir: str) -> list[tuple[float, float]]:
    """(singular value, its square's share of all squared entries) of the ``k`` greatest singular values.

    ``cells`` has row, column and value, each place once.  Values beyond the matrix's
    rank are 0; without cells the list is empty.  The unit-length singular vectors are
    written to ``output_dir/rows`` and ``output_dir/columns`` as an array per row or
    column, without entries beyond the rank.
    """
    cells = materialised(cells, "factor-cells")
    total = cells.agg(F.sum(F.col("value") * F.col("value"))).first()[0]
    if not total:
        return [] if total is None else [(0.0, 0.0)] * k
    size = k + SPARE
    draws = [keyed_normal(F.col("column"), 42, f"a{i}", f"b{i}") for i in range(size)]
    columns = materialised(cells.select("column").distinct().select("column", F.array(*draws).alias("v")), "factor-block")
    values = np.zeros(k)
    for _ in range(ROUNDS):
        squares, directions = _directions(_gram(columns, size))
        unit = _turned(columns, directions / np.sqrt(squares), "column")
        size = len(squares)
        rows = _multiplied(cells, unit, "column", "row", size)
        squares, directions = _directions(_gram(rows, size))
        before, values = values, np.sqrt(np.append(squares, np.zeros(k))[:k])
        if (np.abs(values - before) <= TOLERANCE * values).all():
            break
        columns = _multiplied(cells, rows, "row", "column", size)
    rank = min(k, len(squares))
    _turned(rows, directions[:, :rank] / np.sqrt(squares[:rank]), "row").write.parquet(f"{output_dir}/rows")
    _turned(unit, directions[:, :rank], "column").write.parquet(f"{output_dir}/columns")
    return [(float(v), float(v * v / total)) for v in values]
