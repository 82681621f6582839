"""Token ids as Parquet list columns, ordered, encoded and indexed for selective reads.

Each row is a document: its id, its shard, the position of its first token
within the shard, its number of tokens and the tokens.  Token ids are dictionary
encoded (a page holds bit-packed codes, not four-byte integers), the ascending
metadata columns delta encoded.  Row groups and pages are small enough, and carry
the minimum and maximum of their ids, so that a reader of a few documents or of
the metadata alone skips the rest.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.llm.encoding import encoder_factory
from tablewise.llm.tables import map_batches, read_table
from tablewise.workspace import scratch_path

TOKEN_FILE_SCHEMA = "doc_id long, shard int, shard_start long, n_tokens long, tokens array<int>"

#: Writer settings of the format: version 2 pages give integers without a dictionary delta encoding.
FORMAT_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#shard_start": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the documents in ascending id order.

    Null and empty texts have the end id alone.  Rows that repeat an id are all
    written, side by side.  Rows with a null id come first.  Other columns are ignored.
    """
    from pyspark import TaskContext

    encoder = encoder_factory(docs.sparkSession, tokenizer_file)
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches):
        shard, position, encode_text = TaskContext.get().partitionId(), 0, encoder().encode
        for batch in batches:
            found = [encode_text(text) + end for text in batch.column("text").to_pylist()]
            sizes = np.array([len(x) // 4 for x in found], np.int64)
            starts = position + np.cumsum(sizes) - sizes
            position += int(sizes.sum())
            offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
            tokens = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(found), "<i4"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(found), shard, np.int32)), pa.array(starts), pa.array(sizes), tokens],
                ["doc_id", "shard", "shard_start", "n_tokens", "tokens"],
            )

    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text")))
    map_batches(ordered, encode, TOKEN_FILE_SCHEMA).write.options(**FORMAT_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a token table with ``start``, the number of tokens of all documents before.

    A shard's own start is the sum of the shards before it: one row per file.
    """
    files = spark.read.schema(TOKEN_FILE_SCHEMA).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (files.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
              .select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before")))
    return (files.join(F.broadcast(shards), "shard")  # one row per written file
            .select("doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "tokens"))


def with_token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace the ``tokens`` of each row by the CRC-32 of their little-endian 32-bit form."""

    def checksums(batches):
        for batch in batches:
            column = batch.column("tokens")
            ids = column.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            ends = column.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("doc_id", "start", "n_tokens")] + [pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return map_batches(tokens.select("doc_id", "start", "n_tokens", "tokens"), checksums,
                       "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and return what reading them back shows of each."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, os.path.join(folder, "word_bpe_49k.json"), end_id=1)
    return with_token_checksums(read_token_files(spark, path))
