"""Continuous ingestion of bid feed files into the typed bid table.

Lines are read as a file stream, validated with the same expressions as the
batch loader, and de-duplicated in the streaming state store (valid lines by
BidId, rejected lines by file and line number), with no watermark: a resent
or late line is loaded exactly once whenever it arrives.  Each micro-batch
writes its rows with ``foreachBatch`` into a folder named by its batch id,
overwriting that folder, so a batch replayed after a failure rewrites the
same output.  Together with the checkpoint this makes a restart lose or
repeat nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewise.sources.bids import BID_SCHEMA
from tablewise.sources.feed import classify_lines, quarantine, typed_bids
from tablewise.workspace import is_directory


def read_table_stream(spark: SparkSession, table: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Stream a Parquet table as its files land.

    ``table`` is either a folder of part files (every file landing in it is
    streamed) or a single Parquet file (streamed from its folder, matching
    only its name).
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_directory(spark, table):
        return reader.parquet(table)
    folder, name = table.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def _dedupe_key() -> F.Column:
    bid = F.trim(F.get(F.col("_f"), 0)).try_cast("bigint").cast("string")
    where = F.concat_ws(":", F.col("file_name"), F.col("line_no").cast("string"))
    return F.when(F.col("status") == "valid", F.concat(F.lit("bid:"), bid)).otherwise(F.concat(F.lit("line:"), where))


def start_feed_ingest(
    lines: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the ingest query; bids go to ``output_dir/bids``, rejects to ``output_dir/quarantine``."""
    classified = classify_lines(lines).filter(F.col("status") != "skipped")
    deduped = classified.withColumn("_key", _dedupe_key()).dropDuplicates(["_key"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            typed_bids(batch).write.mode("overwrite").parquet(f"{output_dir}/bids/batch_id={batch_id}")
            quarantine(batch).write.mode("overwrite").parquet(f"{output_dir}/quarantine/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = deduped.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


QUARANTINE_SCHEMA = "file_name string, line_no bigint, reason string, line string"


def _written(spark: SparkSession, folder: str, schema) -> DataFrame:
    """What the stream wrote to ``folder`` so far; an empty table before its first batch."""
    if not is_directory(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(folder).drop("batch_id")


def loaded_bids(spark: SparkSession, output_dir: str) -> DataFrame:
    """The typed bid table written by the ingest query so far."""
    return _written(spark, f"{output_dir}/bids", BID_SCHEMA)


def quarantined_lines(spark: SparkSession, output_dir: str) -> DataFrame:
    return _written(spark, f"{output_dir}/quarantine", QUARANTINE_SCHEMA)
