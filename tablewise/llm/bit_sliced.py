"""Exact top-k search by inner product over a bit-sliced index.

Rows are indexed in blocks.  Bit s of dimension d of all rows of a block is one
bitmap, a slice.  For a query, slices are added with bitmap arithmetic (a slice
shifted by t for each bit t of the query's component), which scores 64 rows per
machine word.  The sum's slices, from the most significant down, then separate
the highest rows from the rest; rows still equal after the last slice have equal
scores, and the smallest ids among them are taken.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.llm.tables import map_batches, read_table, record_batch, send_package, written

BLOCK_ROWS = 16_384
CHUNK_QUERIES = 1_024
#: Blocks meet chunks of queries in this many tasks at most.
MOST_TASKS = 50_000

INDEX_SCHEMA = "size int, block int, ids binary, low binary, bits binary, slices binary"
MATCHES = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


class Block:
    """Slices of one block; ``low`` is subtracted from each dimension so that slices hold no signs."""

    def __init__(self, ids: np.ndarray, low: np.ndarray, bits: np.ndarray, slices: np.ndarray):
        self.ids, self.low, self.bits = ids, low, bits
        self.both = np.vstack([slices, ~slices])  # a negative component adds the complement
        self.first = np.cumsum(bits) - bits
        self.valid = np.packbits(np.arange(slices.shape[1] * 64) < len(ids), bitorder="little").view("<u8")

    @staticmethod
    def build(ids: np.ndarray, values: np.ndarray) -> Block:
        order = np.argsort(ids, kind="stable")
        ids, values = ids[order], values[order]
        low = values.min(axis=0)
        values = values - low
        bits = np.array([int(x).bit_length() for x in values.max(axis=0)], np.int64)
        padded = np.zeros((-(-len(ids) // 64) * 64, values.shape[1]), np.int64)
        padded[: len(ids)] = values
        planes = [np.packbits((padded[:, d] >> s & 1).astype(bool), bitorder="little").view("<u8") for d in range(len(bits)) for s in range(bits[d])]
        return Block(ids, low, bits, np.array(planes, "<u8").reshape(len(planes), len(padded) // 64))

    def add_slices(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Slices of all rows' sums, lowest first, and the constant to add to them."""
        by_weight: dict[int, list[int]] = {}
        constant, half = int(query @ self.low), len(self.both) // 2
        for q, bits, first in zip(query.tolist(), self.bits.tolist(), self.first.tolist()):
            size = abs(q)
            if q < 0:
                constant -= size * ((1 << bits) - 1)
                first += half
            for t in range(size.bit_length()):
                if size >> t & 1:
                    for s in range(bits):
                        by_weight.setdefault(t + s, []).append(first + s)
        total, carried, weight = [], [], 0
        while carried or (by_weight and weight <= max(by_weight)):
            planes = np.concatenate([self.both[by_weight.get(weight, [])], *carried])
            carried = []
            while len(planes) > 1:
                n = max(1, len(planes) // 3)
                a, b = planes[:n], planes[n: 2 * n]
                c = planes[2 * n: 3 * n] if len(planes) >= 3 else np.zeros_like(a)
                either = a ^ b
                carried.append((a & b) | (either & c))
                planes = np.concatenate([either ^ c, planes[3 * n:]])
            total.append(planes[0] if len(planes) else np.zeros_like(self.valid))
            weight += 1
        return total, constant

    def top(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int, int]]:
        """(query_id, vec_id, score) of the k best rows other than the query's own."""
        total, constant = self.add_slices(query)
        equal = self.valid.copy()
        for at in range(*np.searchsorted(self.ids, [query_id, query_id + 1])):
            equal[at // 64] &= ~np.uint64(1 << at % 64)
        chosen = np.zeros_like(equal)
        for plane in reversed(total):
            higher = equal & plane
            count = int(np.bitwise_count(chosen | higher).sum())
            if count > k:
                equal = higher
            else:
                chosen |= higher
                equal &= ~plane
        positions = lambda plane: np.flatnonzero(np.unpackbits(plane.view(np.uint8), bitorder="little"))
        rows = positions(chosen)
        rows = np.append(rows, positions(equal)[: k - len(rows)]).tolist()
        score = lambda at: constant + sum((int(plane[at // 64]) >> at % 64 & 1) << w for w, plane in enumerate(total))
        return [(query_id, int(self.ids[at]), score(at)) for at in rows]


def _index(table: pa.Table) -> pa.Table:
    """The rows of one block as one index row."""
    size, block = table.column("size")[0].as_py(), table.column("block")[0].as_py()
    values = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, size)
    b = Block.build(table.column("vec_id").to_numpy(), values)
    row = (size, block, b.ids.tobytes(), b.low.tobytes(), b.bits.tobytes(), b.both[: len(b.both) // 2].tobytes())
    types = [pa.int32(), pa.int32(), *[pa.binary()] * 4]
    return pa.table({field.split()[0]: pa.array([x], t) for field, x, t in zip(INDEX_SCHEMA.split(", "), row, types)})


def top_inner_products(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query: query_id, rank, vec_id, score.

    Both tables have vec_id (not null) and vector, an array of integers.  A query
    is compared with all rows of its length but those with its own id; ties go to
    the smaller id.  Of queries that repeat an id the smallest vector counts, while
    rows that repeat one are candidates each.  Scores must fit into 64 bits.  Without
    rows or queries the result is empty.
    """
    send_package(rows.sparkSession)
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    chunks = max(1, -(-queries.count() // CHUNK_QUERIES))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    index = (rows.select("vec_id", "vector", F.size("vector").alias("size"), part(blocks).alias("block"))
             .groupBy("size", "block").applyInArrow(_index, INDEX_SCHEMA))
    asked = (queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
             .groupBy(F.size("vector").alias("size"), part(chunks).alias("chunk"))
             .agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))  # one chunk
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))

    def search(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                ids, low, bits, slices, asked = (batch.column(c)[row].as_py() for c in ("ids", "low", "bits", "slices", "queries"))
                ids, bits = np.frombuffer(ids, np.int64), np.frombuffer(bits, np.int64)
                block = Block(ids, np.frombuffer(low, np.int64), bits, np.frombuffer(slices, "<u8").reshape(int(bits.sum()), -(-len(ids) // 64)))
                found = [match for q in asked for match in block.top(q["vec_id"], np.array(q["vector"], np.int64), k)]
                yield record_batch(found, MATCHES)

    # The index of a block is small beside the work of searching it, so it goes to a task per chunk.
    pairs = asked.join(index, ["size", "block"]).repartition(min(blocks * chunks, MOST_TASKS), "size", "block", "chunk")
    found = map_batches(pairs, search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantised(embeddings: DataFrame, steps: int = 256) -> DataFrame:
    """vec_id and vector, each component x as floor(steps * x); vectors with a null or non-finite component are left out."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", finite))
            .select("vec_id", F.transform("embedding", lambda x: F.floor(steps * x.cast("double")).cast("long")).alias("vector")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    rows = written(quantised(read_table(spark, data_dir, "embeddings")), "quantised-embeddings")
    return top_inner_products(rows, rows.where("vec_id % 50 = 0"), k=5)
