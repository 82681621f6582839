"""Packing documents into fixed token windows by solving how often each combination of lengths is used.

Every document is cut into whole windows and a tail.  Tails are packed block by
block, without a shuffle: the block's histogram of tail lengths is matched by
non-negative least squares with combinations of two or three lengths that fill a
window exactly, the solution is rounded to whole repeat counts, and the tails it
leaves over are packed greedily, cut where a window ends.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.encoding import encoder_factory
from tablewise.llm.tables import map_batches, read_table

PIECE_SCHEMA = ("doc_id long, start long, length long, ids array<int>, doc_tokens long, "
                "sequence_id long, offset long")
DIGEST_SCHEMA = PIECE_SCHEMA.replace("ids array<int>", "ids_crc32 long")

#: Pieces returned in one Arrow batch, which bounds its size.
BATCH_PIECES = 4096

#: Tails packed together: bounds a task's memory (a tail is under one window) whatever its input.
BLOCK_TAILS = 20_000


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: bytes
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (self._replace(ids=self.ids[: 4 * at]),
                self._replace(start=self.start + at, ids=self.ids[4 * at:]))


def filling_combinations(histogram: np.ndarray, window: int) -> np.ndarray:
    """Rows (a, b, c), a <= b <= c, of lengths that occur and fill the window; a is 0 for pairs."""
    first = np.flatnonzero(histogram)
    a, b = np.meshgrid(np.append(0, first), first, indexing="ij")
    c = window - a - b
    fits = (a <= b) & (b <= c)
    a, b, c = a[fits], b[fits], c[fits]
    there = histogram[c] > 0
    return np.stack([a[there], b[there], c[there]], axis=1)


def repeat_counts(combinations: np.ndarray, histogram: np.ndarray, steps: int = 60) -> np.ndarray:
    """Non-negative least squares: how often to use each combination so that lengths match the histogram.

    Multiplicative steps keep every count non-negative and only need sums over
    the two or three lengths of a combination.
    """
    size = len(histogram)
    wanted = histogram.astype(float)
    wanted[0] = 0
    weight = (combinations > 0).astype(float)
    target = (wanted[combinations] * weight).sum(axis=1)
    counts = np.full(len(combinations), wanted.sum() / max(1, 3 * len(combinations)))
    for _ in range(steps):
        used = np.bincount(combinations.ravel(), (counts[:, None] * weight).ravel(), size)
        counts *= target / np.maximum((used[combinations] * weight).sum(axis=1), 1e-12)
    return counts


def matched_groups(lengths: np.ndarray, window: int) -> tuple[list[list[int]], list[int]]:
    """Groups of positions whose lengths fill a window exactly, and the positions left over."""
    histogram = np.bincount(lengths, minlength=window + 1)
    order = np.argsort(lengths, kind="stable").tolist()
    ends = np.cumsum(histogram)
    waiting = {int(n): order[ends[n] - histogram[n]: ends[n]] for n in np.flatnonzero(histogram)}
    groups = []
    combinations = filling_combinations(histogram, window)
    if len(combinations):
        # Rounding the running sum keeps the total of many small counts.
        whole = np.diff(np.floor(np.cumsum(repeat_counts(combinations, histogram)) + 0.5), prepend=0).astype(int)
        for row in np.flatnonzero(whole):
            parts = [int(n) for n in combinations[row] if n]
            for _ in range(whole[row]):
                if any(len(waiting[n]) < parts.count(n) for n in parts):
                    break
                groups.append([waiting[n].pop() for n in parts])
    return groups, [i for n in sorted(waiting, reverse=True) for i in waiting[n]]


def packer(window: int, first_sequence: int):
    """State of one task: returns (add, finish), both yielding rows of PIECE_SCHEMA."""
    sequence = first_sequence
    tails: list[Piece] = []

    def placed(pieces):
        nonlocal sequence
        offset = 0
        for p in pieces:
            yield (p.doc_id, p.start, p.length, p.ids, p.doc_tokens, sequence, offset)
            offset += p.length
        sequence += 1

    def greedy(left: deque[Piece], capacity: int):
        taken = []
        while capacity:
            piece = left.popleft()
            if piece.length > capacity:
                piece, rest = piece.cut(capacity)
                left.appendleft(rest)
            taken.append(piece)
            capacity -= piece.length
        return placed(taken)

    def pack_tails():
        nonlocal tails
        groups, over = matched_groups(np.array([p.length for p in tails]), window)
        for group in groups:
            yield from placed([tails[i] for i in group])
        left = deque(tails[i] for i in over)
        for _ in range(sum(p.length for p in left) // window):
            yield from greedy(left, window)
        tails = list(left)  # under one window

    def add(doc_id, ids: bytes):
        rest = Piece(doc_id, 0, ids, len(ids) // 4)
        while rest.length >= window:
            whole, rest = rest.cut(window)
            yield from placed([whole])
        if rest.length:
            tails.append(rest)
            if len(tails) >= BLOCK_TAILS:
                yield from pack_tails()

    def finish():
        if tails:
            yield from pack_tails()
        left = deque(tails)
        # Short sequences of a power of two need no padding.
        remaining = sum(p.length for p in left)
        for capacity in (1 << k for k in reversed(range(window.bit_length())) if remaining >> k & 1):
            yield from greedy(left, capacity)

    return add, finish


def piece_batches(rows: list[tuple]):
    """Arrow batches of PIECE_SCHEMA from the packer's rows."""
    names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
    for at in range(0, len(rows), BATCH_PIECES):
        columns = dict(zip(names, zip(*rows[at: at + BATCH_PIECES])))
        ends = np.cumsum([0, *columns["length"]], dtype=np.int32)
        ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(columns.pop("ids")), "<i4")))
        yield pa.RecordBatch.from_arrays([ids if n == "ids" else pa.array(columns[n], pa.int64()) for n in names], names)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, window: int = 1024,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens -> one row per piece, with its token ids.

    A document is its text's ids and ``end_id``; null and empty texts have the
    end id alone.  Sequences are full, save that the last tokens of a task form
    sequences whose lengths are powers of two, so nothing is padded.  ``window``
    is at least 2.  Rows that repeat an id are packed each on its own.  An empty
    table gives no pieces.  Other columns are ignored.
    """
    from pyspark import TaskContext

    encoder = encoder_factory(docs.sparkSession, tokenizer_file)
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches):
        encode = encoder().encode
        add, finish = packer(window, TaskContext.get().partitionId() << 40)
        rows = []
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                rows.extend(add(doc_id, encode(text) + end))
            yield from piece_batches(rows)
            rows = []
        yield from piece_batches(list(finish()))

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_batches(texts, pack, PIECE_SCHEMA)


def with_digests(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the CRC-32 of their ids, as little-endian 32-bit integers, in place of the ids."""

    def digest(batches):
        for batch in batches:
            at = batch.schema.get_field_index("ids")
            crcs = [zlib.crc32(ids.values.to_numpy().astype("<i4", copy=False)) for ids in batch.column(at)]
            yield batch.set_column(at, "ids_crc32", pa.array(crcs, pa.int64()))

    return map_batches(pieces, digest, DIGEST_SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens -> one row per piece, with a digest of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return with_digests(pack_documents(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), end_id=0))
