"""Exact duplicates by sorting contents.

Sampled splitters deal the normalised texts out by range, an external sort places
equal texts side by side, and each text is compared in full with its neighbour.
A large group of copies spreads over as many tasks as its rows need; only the
first and last run of equal texts in each task can continue in another one, so
those few runs are joined up afterwards.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.tables import free_name, map_batches, read_table, record_batch, written

#: Characters that do not count when texts are compared.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: Splitters are sampled to the driver, so they hold a short beginning of the text.
SPLITTER_CHARS = 48

RUN_SCHEMA = "id long, text_sha256 string, keep_id long, keep_length long, size long, first boolean, edge boolean, task int"
RUN_BATCH = pa.schema([("id", pa.int64()), ("text_sha256", pa.string()), ("keep_id", pa.int64()), ("keep_length", pa.int64()),
                       ("size", pa.int64()), ("first", pa.bool_()), ("edge", pa.bool_()), ("task", pa.int32())])


def _runs(batches):
    """Rows of one sorted task -> their run of equal texts, whose first row is the one to keep."""
    from pyspark import TaskContext

    task = TaskContext.get().partitionId()
    rows, text, ids, length, edge = [], None, [], 0, True

    def close(edge):
        digest = hashlib.sha256(text.encode()).hexdigest()
        rows.extend((x, digest, ids[0], length, len(ids), i == 0, edge, task) for i, x in enumerate(ids))

    for batch in batches:
        for doc_id, norm, n_chars in zip(*(batch.column(c).to_pylist() for c in ("id", "norm", "length"))):
            if norm == text:
                ids.append(doc_id)
                continue
            if ids:
                close(edge)
                edge = False
            text, ids, length = norm, [doc_id], n_chars
        if rows:
            yield record_batch(rows, RUN_BATCH)
            rows = []
    if ids:
        close(True)
        yield record_batch(rows, RUN_BATCH)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical without ASCII white space; a null
    text counts as empty, and all empty texts are equal.  Of equal texts the one
    with the most characters stays, then the one with the smallest id (null ids
    first).  Rows that repeat an id and a text are copies of which one stays.
    Other columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.length(text).cast("long").alias("length"),
                        F.regexp_replace(text, WHITE_SPACE, "").alias("norm"))
    beginning, content = F.substring("norm", 1, SPLITTER_CHARS), F.xxhash64("norm")
    ordered = (texts.repartitionByRange(beginning, content, F.xxhash64("id"))
               .sortWithinPartitions(beginning, content, "norm", F.desc("length"), "id"))
    runs = written(map_batches(ordered, _runs, RUN_SCHEMA), "exact-duplicates")
    best = F.struct((-F.col("keep_length")).alias("length"), "keep_id", "task")
    edges = (runs.where("edge and first").groupBy(F.col("text_sha256").alias("digest"))
             .agg(F.sum("size").alias("all_size"), F.min(best).alias("best")))
    # At most two runs of each task are at its edge.
    joined = runs.join(F.broadcast(edges), F.col("edge") & (F.col("text_sha256") == F.col("digest")), "left")
    here = F.col("best").isNull() | ((F.col("best.keep_id").eqNullSafe(F.col("keep_id"))) & (F.col("best.task") == F.col("task")))
    return joined.select(
        F.col("id").alias("doc_id"),
        F.when(F.col("best").isNull(), F.col("keep_id")).otherwise(F.col("best.keep_id")).alias("keep_id"),
        F.coalesce("all_size", "size").alias("group_size"),
        (F.col("first") & here).alias("kept"),
        "text_sha256",
    )


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, whose text :func:`exact_duplicates` keeps.

    Rows that repeat both the id and the text of a kept row leave one row.
    """
    name, content = free_name(docs, "kept"), free_name(docs, "content")
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(F.col("doc_id").alias(name))
    there = docs.join(kept, F.col(id_col).eqNullSafe(F.col(name)), "left_semi")
    return (there.withColumn(content, F.xxhash64(F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, "")))
            .dropDuplicates([id_col, content]).drop(content))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document, and whether it is the one that stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
