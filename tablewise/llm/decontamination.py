"""Passages of benchmark items in documents, by a prefix-filtered join.

An item is cut into windows of neighbouring words.  A document that contains a window
contains each of its shingles, so it is enough to join on one of them, the one that is
rarest in all documents.  Where such a shingle is found, its place in the window and the
window's length say where the window would have to lie; the words there decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.shingles import WordHashes, shingle_hashes
from tablewise.llm.tables import map_batches, read_table, written

#: Words in a shingle; a window of fewer words is one shingle.
SHINGLE = 3
#: Largest size of the filter that tasks test shingles with; beyond it more of them reach the join.
FILTER_BITS = 1 << 27

#: Letters and digits of ASCII in lower case, and all bytes of other characters, make up words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

FOUND_SCHEMA = "row binary, doc_id long, n_words long, found array<struct<key: long, before: int, at: long, near: array<string>>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def item_windows(items: DataFrame, words: int) -> DataFrame:
    """(item, window, n_words, keys) for each run of ``words`` words; shorter items are one window."""

    def windows(batches):
        for batch in batches:
            hashes, rows = WordHashes(), []
            for item, text in zip(batch.column("item").to_pylist(), batch.column("text").to_pylist()):
                found = words_of(text)
                n = min(words, len(found))
                keys = shingle_hashes(hashes.of(found), min(SHINGLE, n)).view(np.int64).tolist() if n else []
                rows += [{"item": item, "window": b" ".join(found[at: at + n]).decode(), "n_words": n, "keys": keys[at: at + max(1, n - SHINGLE + 1)]}
                         for at in range(len(found) - n + 1) if n]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("item", pa.string()), ("window", pa.string()), ("n_words", pa.int64()), ("keys", pa.list_(pa.int64()))]))

    return map_batches(items, windows, "item string, window string, n_words long, keys array<long>")


def _key_filter(keys: DataFrame) -> np.ndarray:
    """A bit for each value that the low bits of a key take, in 64-bit words."""
    bits = 1 << 16
    while bits < min(FILTER_BITS, 16 * keys.count()):
        bits *= 2
    slot = F.col("key").bitwiseAND(F.lit(bits - 1))
    found = (keys.select(F.shiftright(slot, 6).alias("word"), F.expr("shiftleft(1L, cast(key & 63 as int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())  # at most FILTER_BITS / 64 rows
    words = np.zeros(bits // 64, np.int64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy()
    return words.view(np.uint64)


def _passing(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Places of the keys that may be among those of the filter."""
    slot = keys & np.uint64(64 * len(words) - 1)
    return np.flatnonzero(words[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1))


def _counts(docs: DataFrame, keys: DataFrame, sizes: list[int]) -> DataFrame:
    """(key, n): how often each of ``keys`` occurs in all documents."""
    sent = docs.sparkSession.sparkContext.broadcast(_key_filter(keys))

    def count(batches):
        for batch in batches:
            hashes, found = WordHashes(), [np.empty(0, np.uint64)]
            for text in batch.column("text").to_pylist():
                own = hashes.of(words_of(text))
                for size in sizes:
                    shingles = shingle_hashes(own, size)
                    found.append(shingles[_passing(sent.value, shingles)])
            values, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["key", "n"])

    return map_batches(docs, count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).join(keys, "key", "left_semi")


def _rarest_shingles(windows: DataFrame, docs: DataFrame, sizes: list[int]) -> DataFrame:
    """(window, n_words, key, offset): the rarest shingle of each window whose shingles all occur."""
    shingles = windows.select("window", "n_words", F.size("keys").alias("size"), F.posexplode("keys").alias("offset", "key")).distinct()
    counts = _counts(docs, shingles.select("key").distinct(), sizes)
    return (shingles.join(counts, "key").groupBy("window", "n_words", "size").agg(F.min(F.struct("n", "key", "offset")).alias("rarest"), F.count("*").alias("there"))
            .where("there = size").select("window", "n_words", "rarest.key", "rarest.offset"))


def _candidates(docs: DataFrame, keys: DataFrame, sizes: list[int], words: int) -> DataFrame:
    """Each document's number of words, and its shingles that may be among ``keys`` with the words around them."""
    sent = docs.sparkSession.sparkContext.broadcast(_key_filter(keys))

    def find(batches):
        import xxhash

        for batch in batches:
            hashes, rows = WordHashes(), []
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                found, own = words_of(text), []
                hashed = hashes.of(found)
                for size in sizes:
                    shingles = shingle_hashes(hashed, size)
                    for at in _passing(sent.value, shingles).tolist():
                        before = min(at, words - size)
                        near = [word.decode() for word in found[at - before: at + words]]
                        own.append({"key": int(shingles[at].view(np.int64)), "before": before, "at": at, "near": near})
                row = xxhash.xxh3_128_digest(f"{doc_id}:{text}".encode())
                rows.append({"row": row, "doc_id": doc_id, "n_words": len(found), "found": own})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("row", pa.binary()), ("doc_id", pa.int64()), ("n_words", pa.int64()),
                ("found", pa.list_(pa.struct([("key", pa.int64()), ("before", pa.int32()), ("at", pa.int64()), ("near", pa.list_(pa.string()))])))]))

    return map_batches(docs, find, FOUND_SCHEMA)


def contamination(docs: DataFrame, items: DataFrame, words: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """doc_id, n_words, n_hit and items of each row of ``docs``.

    Words are runs of ASCII letters and digits and of characters beyond ASCII; A-Z are
    compared in lower case.  A window is ``words`` neighbouring words of an item, or the
    whole item if it has fewer.  n_hit counts the document's words that lie in any
    occurrence of a window, and items lists the ids, as sorted strings, of the items with
    occurring windows.  Null and empty texts have no words and no windows; a null item id
    counts as an empty string.  Repeated rows have a result each; of items that repeat an
    id, all texts count.  Other columns are ignored; empty documents give an empty result,
    and without items nothing is hit.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    named = items.select(F.coalesce(F.col(item_id_col).cast("string"), F.lit("")).alias("item"), F.col(item_text_col).alias("text"))
    windows = written(item_windows(named, words), "benchmark-windows")
    sizes = [r.size for r in windows.select(F.least("n_words", F.lit(SHINGLE)).cast("int").alias("size")).distinct().collect()]  # at most SHINGLE
    rarest = written(_rarest_shingles(windows, texts, sizes), "rarest-shingles")
    found = written(_candidates(texts, rarest.select("key").distinct(), sizes, words), "benchmark-candidates")

    place = F.slice("near", F.col("before") - F.col("offset") + 1, F.col("n_words"))
    hits = written(found.select("row", F.inline("found")).join(rarest, "key")
                   .where("before >= offset").where(F.array_join(place, " ") == F.col("window"))
                   .select("row", "window", (F.col("at") - F.col("offset")).alias("start"), "n_words").distinct(), "benchmark-passages")
    covered = (hits.select("row", F.explode(F.sequence("start", F.col("start") + F.col("n_words") - 1)).alias("word")).distinct()
               .groupBy("row").agg(F.count("*").alias("n_hit")))
    owners = (hits.select("row", "window").distinct().join(windows.select("window", "item").distinct(), "window")
              .groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items")))
    return (found.select("row", "doc_id", "n_words").join(covered.join(owners, "row"), "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat ten neighbouring words of a benchmark item."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
