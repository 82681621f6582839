"""Prefix trie of conversations: what a server saves that keeps shared beginnings.

A node is a distinct sequence of first turns.  Conversations become sequences of turn
marks, equal ones are merged, and the rest is dealt out in ranges of their order.  Each
task holds its range as padded matrices of turn ids: a lexicographic sort places equal
beginnings side by side, changes between neighbouring rows, accumulated over columns,
mark where nodes start, and reductions between these starts give all nodes of a depth.
Only nodes on the first or last row of a range can go on in another one; these few are
put together afterwards.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.llm.tables import map_batches, written

#: Bytes of a turn's mark: a 128-bit digest of role and text, then the text's length.
MARK = 20
#: Columns of the first padded matrix; each further one is as wide as all before it.
BAND = 16
#: Turns that a task is meant to hold.
SHARD_TURNS = 1 << 20
#: Conversation ids in one piece of a list to be hashed.
PIECE = 1 << 16

NODE_SCHEMA = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
               "ends_sha256 string, key binary, parent_key binary, text_bytes long")
NODE_TYPES = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
NODE_BATCH = pa.schema([(name, NODE_TYPES[kind]) for name, kind in (field.split() for field in NODE_SCHEMA.split(", "))])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id and path, the marks of its turns in their order, of each conversation."""
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    mark = F.concat(digest, F.lpad(F.hex(F.octet_length(text).cast("long")), 2 * MARK - 32, "0"))
    marks = turns.select("conv_id", F.struct("turn", mark.alias("mark")).alias("at"))
    if conversations is not None:
        marks = marks.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    ordered = F.transform(F.array_sort(F.collect_list("at")), lambda at: at.mark)
    return marks.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("path"))


def _pieces(batches):
    """Sorted (key, conv_id) rows -> (key, first, n, ids), the comma-joined ids of up to PIECE rows of a key."""
    key, ids, rows = None, [], []

    def close():
        if ids:
            rows.append((key, ids[0], len(ids), ",".join(map(str, ids)).encode()))

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64(), pa.binary()))],
                                          ["key", "first", "n", "ids"])

    for batch in batches:
        for own, conv_id in zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()):
            if own != key or len(ids) == PIECE:
                close()
                key, ids = own, []
            ids.append(conv_id)
        if rows:
            yield batch_of(rows)
            rows.clear()
    close()
    if rows:
        yield batch_of(rows)


def _digests(batches):
    """Pieces sorted by key and first id -> (conv_id, n, ends_sha256) of each key."""
    key, first, n, digest, rows = None, None, 0, None, []
    for batch in batches:
        for own, start, size, ids in zip(*(batch.column(c).to_pylist() for c in ("key", "first", "n", "ids"))):
            if own == key:
                digest.update(b",")
            else:
                if digest:
                    rows.append((first, n, digest.hexdigest()))
                key, first, n, digest = own, start, 0, hashlib.sha256()
            digest.update(ids)
            n += size
        yield _sequence_batch(rows)
        rows = []
    if digest:
        yield _sequence_batch([(first, n, digest.hexdigest())])


def _sequence_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                      ["conv_id", "n_convs", "ends_sha256"])


def distinct_sequences(paths: DataFrame) -> DataFrame:
    """path, conv_id (the smallest), n_convs and ends_sha256 of equal conversations.

    Their ids are sorted and joined in ranges, so that the one task that hashes a
    large group reads ready text.
    """
    keyed = paths.select(F.unhex(F.md5("path")).alias("key"), "conv_id")
    pieces = map_batches(keyed.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id"), _pieces,
                         "key binary, first long, n long, ids binary")
    merged = map_batches(pieces.repartition("key").sortWithinPartitions("key", "first"), _digests,
                         "conv_id long, n_convs long, ends_sha256 string")
    return paths.join(merged, "conv_id")


class Shard:
    """The distinct sequences of one range, sorted, with the node starts of every depth."""

    def __init__(self, paths: list[bytes]):
        self.lengths = np.array([len(p) // MARK for p in paths], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        marks = np.frombuffer(b"".join(paths), [("high", ">u8"), ("low", ">u8"), ("bytes", ">u4")])
        self.text_bytes = marks["bytes"].astype(np.int64)
        parts = [marks[part].astype(np.uint64) for part in ("bytes", "low", "high")]
        order = np.lexsort(parts)
        new = np.ones(len(marks), np.int64)
        new[1:] = np.any([part[order][1:] != part[order][:-1] for part in parts], axis=0)
        self.ids = np.empty(len(marks), np.int64)
        self.ids[order] = np.cumsum(new)  # from 1, in the order of the marks; 0 pads
        longest = int(self.lengths.max())
        self.bands = [0] if longest else []
        while self.bands and self.bands[-1] + max(BAND, self.bands[-1]) < longest:
            self.bands.append(self.bands[-1] + max(BAND, self.bands[-1]))
        self.longest = longest
        self.order = self._sorted()

    def _padded(self, rows: np.ndarray, at: int) -> np.ndarray:
        """The turn ids of ``rows`` from turn ``at`` on, as many as the band has, with zeros behind the last turn."""
        turn = at + np.arange(min(max(BAND, at), self.longest - at))
        there = turn < self.lengths[rows][:, None]
        matrix = np.zeros(there.shape, np.int64)
        matrix[there] = self.ids[(self.starts[rows][:, None] + turn)[there]]
        return matrix

    def _sorted(self) -> np.ndarray:
        """Rows in lexicographic order; stable sorts go from the last band to the first."""
        order = np.arange(len(self.lengths))
        for at in reversed(self.bands):
            long = self.lengths[order] > at
            rows = order[long]
            order = np.concatenate([order[~long], rows[np.lexsort(self._padded(rows, at).T[::-1])]])
        return order

    def depths(self):
        """(depth, members, starts) for each depth: sorted places of the rows that reach it, and where among them nodes start."""
        places = np.arange(len(self.order))
        yield 0, places, np.zeros(1, np.int64)
        group = np.zeros(len(places), np.int64)  # rows with one number agree on all columns so far
        for at in self.bands:
            long = self.lengths[self.order[places]] > at
            places, group = places[long], group[long]
            matrix = self._padded(self.order[places], at)
            changed = np.ones(matrix.shape, bool)
            changed[1:] = matrix[1:] != matrix[:-1]
            changed[1:, 0] |= group[1:] != group[:-1]
            np.logical_or.accumulate(changed, axis=1, out=changed)
            for column in range(matrix.shape[1]):
                reached = matrix[:, column] > 0
                yield at + column + 1, places[reached], np.flatnonzero(changed[reached, column])
            group = np.cumsum(changed[:, -1])


def _prefix_keys(path: bytes) -> list[bytes]:
    """A key for each beginning of a path, the empty one first."""
    digest = hashlib.md5()
    keys = [digest.digest()]
    for at in range(0, len(path), MARK):
        digest.update(path[at: at + MARK])
        keys.append(digest.copy().digest())
    return keys


def shard_nodes(paths: list[bytes], conv_ids: np.ndarray, n_convs: np.ndarray, ends: list[str]) -> pa.RecordBatch:
    """All nodes of a range of distinct sequences.

    Nodes on its first and last row have a key, and their counts leave out such nodes
    below them; a node right under one has a ``parent_key`` instead of a parent's id.
    """
    shard = Shard(paths)
    order, last = shard.order, len(paths) - 1
    first_keys, last_keys = _prefix_keys(paths[order[0]]), _prefix_keys(paths[order[last]])
    conv_ids, n_convs, lengths = conv_ids[order], n_convs[order], shard.lengths[order]
    levels = list(shard.depths())
    children, leaves, saved = (np.zeros(len(paths), np.int64) for _ in range(3))  # of finished nodes, at their first row
    columns = []
    for depth, members, starts in reversed(levels):
        tops = members[starts]
        convs = np.add.reduceat(n_convs[members], starts)
        n_children, n_leaves, n_saved = (np.add.reduceat(x[members], starts) for x in (children, leaves, saved))
        text_bytes = shard.text_bytes[shard.starts[order[tops]] + depth - 1] if depth else np.zeros(1, np.int64)
        keys = [None] * len(tops)
        if members[0] == 0:
            keys[0] = first_keys[depth]
        if members[-1] == last:
            keys[-1] = last_keys[depth]
        whole = np.array([key is None for key in keys])
        leaf, own = whole & (n_children == 0), np.where(whole, (convs - 1) * text_bytes, 0)
        children[:] = 0
        children[tops] = whole
        leaves[tops] += leaf
        saved[tops] += own
        parents, parent_keys = [None] * len(tops), [None] * len(tops)
        if depth:
            _, above, above_starts = levels[depth - 1]
            parent = np.searchsorted(above[above_starts], tops, "right") - 1
            parents = np.minimum.reduceat(conv_ids[above], above_starts)[parent].tolist()
            on_first = (parent == 0) & (above[0] == 0)
            on_last = (parent == len(above_starts) - 1) & (above[-1] == last)
            for at in np.flatnonzero(on_first | on_last):
                parents[at], parent_keys[at] = None, (first_keys if on_first[at] else last_keys)[depth - 1]
        columns.append(pa.RecordBatch.from_arrays([pa.array(c, field.type) for c, field in zip([
            np.minimum.reduceat(conv_ids[members], starts), np.full(len(tops), depth), parents, convs, n_children, n_leaves + leaf, n_saved + own,
            [ends[order[top]] if lengths[top] == depth else None for top in tops], keys, parent_keys, text_bytes], NODE_BATCH)], schema=NODE_BATCH))
    return pa.Table.from_batches(columns).combine_chunks().to_batches()[0]


def _shard(batches):
    table = [batch for batch in batches if batch.num_rows]
    if table:
        column = lambda name: [x for batch in table for x in batch.column(name).to_pylist()]
        yield shard_nodes(column("path"), np.array(column("conv_id"), np.int64), np.array(column("n_convs"), np.int64), column("ends_sha256"))


def _roll_up(batches):
    """Nodes that ranges share, the deepest first -> the same with the counts of those below them."""
    below: dict[bytes, np.ndarray] = {}
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            children, leaves, saved = below.pop(row["key"], np.zeros(3, np.int64)).tolist()
            row["n_children"] += children
            leaves += row["n_children"] == 0
            saved += (row["n_convs"] - 1) * row["text_bytes"]
            row["n_leaves"] += leaves
            row["saved_tokens"] += saved
            if row["parent_key"] is not None:
                below[row["parent_key"]] = below.get(row["parent_key"], np.zeros(3, np.int64)) + [1, leaves, saved]
        yield pa.RecordBatch.from_pylist(rows, NODE_BATCH)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one on.

    ``turns`` has conv_id, turn, role and text; a null role or text counts as empty, a
    null turn comes first, and turns of one number, repeated rows included, are turns
    of their own in a fixed order.  ``conversations`` may name further ones without
    turns.  Rows without a conv_id and other columns are ignored; an empty table gives
    an empty result.

    conv_id is the smallest conversation that starts with the sequence, parent_conv_id
    that of the sequence without its last turn; n_convs counts these conversations,
    n_children the sequences with one more turn and n_leaves those below (itself
    included) that none continues.  saved_tokens sums, over the node and all below, the
    bytes of the last text times the conversations after the first.  ends_sha256 is the
    digest of the ids, ascending and joined by commas, of conversations that end here.

    Texts are dealt out by turn; of a conversation only its marks, 20 bytes a turn, must
    fit into one task.
    """
    spark = turns.sparkSession
    paths = written(conversation_paths(turns, conversations), "conversation-paths")
    n_turns = paths.agg(F.sum(F.octet_length("path"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_turns // MARK // SHARD_TURNS)
    nodes = written(map_batches(distinct_sequences(paths).repartitionByRange(shards, "path"), _shard, NODE_SCHEMA), "trie-nodes")
    total = lambda name: F.sum(name).alias(name)
    any_of = lambda name: F.max(name).alias(name)
    shared = (nodes.where("key is not null").groupBy("key")
              .agg(F.min("conv_id").alias("conv_id"), any_of("depth"), total("n_convs"), total("n_children"), total("n_leaves"),
                   total("saved_tokens"), any_of("ends_sha256"), any_of("parent_key"), any_of("text_bytes"))
              .withColumn("parent_conv_id", F.lit(None).cast("long")).select(*NODE_BATCH.names))
    # Two paths for each range at most.
    shared = written(map_batches(shared.coalesce(1).sortWithinPartitions(F.desc("depth")), _roll_up, NODE_SCHEMA), "shared-nodes")
    every = nodes.where("key is null").unionByName(shared)
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    named = every.where("parent_key is null").unionByName(every.where("parent_key is not null").drop("parent_conv_id").join(parents, "parent_key"))
    return named.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
