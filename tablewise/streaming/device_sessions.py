"""Sessions of each device, followed while bids arrive.

A session is a run of bids of one device, each less than the idle time after the
one before.  Sessions of parts of the bids can be merged: two spans belong together
where less than the idle time lies between them.  So each micro-batch only writes
the sessions that its own new bids form within each day, in a folder named by its
batch id and overwritten on replay, and reading merges them.  A late bid counts
at its own time, however late, and may join two sessions.  Bids are de-duplicated
by BidId in the state store without a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewise.workspace import is_directory

IDLE_MINUTES = 30
SESSION_SCHEMA = "DeviceId string, session_start timestamp_ntz, session_end timestamp_ntz, bids bigint, positives bigint"


def merged_sessions(spans: DataFrame, idle_minutes: int = IDLE_MINUTES, across_days: bool = True) -> DataFrame:
    """Sessions of any bids or sessions given as ``SESSION_SCHEMA`` rows.

    A device's spans are merged day by day first, so that a device with very many
    bids is spread over tasks.  Spans that are to be merged again later can do
    without ``across_days``, which costs a second shuffle.
    """
    by_day = [F.to_date("session_start").alias("day")]
    for day in (by_day, []) if across_days else (by_day,):
        rows = spans.select("*", *day)
        key = ["DeviceId", *(["day"] if day else [])]
        order = Window.partitionBy(*key).orderBy("session_start", "session_end")
        before = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
        starts = before.isNull() | (F.col("session_start") >= before + F.make_dt_interval(mins=F.lit(idle_minutes)))
        numbered = rows.withColumn("starts", starts.cast("int")).withColumn(
            "session", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        spans = numbered.groupBy(*key, "session").agg(
            F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
            F.sum("bids").alias("bids"), F.sum("positives").alias("positives"),
        ).select("DeviceId", "session_start", "session_end", "bids", "positives")
    return spans


def spans_of_bids(bids: DataFrame) -> DataFrame:
    """Each distinct bid with a device as a session of its own."""
    return bids.filter(F.col("DeviceId").isNotNull()).select(
        "DeviceId", F.col("Timestamp").alias("session_start"), F.col("Timestamp").alias("session_end"),
        F.lit(1).cast("bigint").alias("bids"), F.coalesce((F.col("Outcome") == 1).cast("bigint"), F.lit(0)).alias("positives"),
    )


def start_device_sessions(
    bids_stream: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start following sessions; each batch's own go to ``output_dir/sessions``."""
    distinct = bids_stream.select("BidId", "DeviceId", "Timestamp", "Outcome").dropDuplicates(["BidId"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spans = merged_sessions(spans_of_bids(batch), across_days=False)
        spans.write.mode("overwrite").parquet(f"{output_dir}/sessions/batch_id={batch_id}")

    writer = distinct.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def device_sessions(spark: SparkSession, output_dir: str) -> DataFrame:
    """All sessions of the bids seen so far."""
    folder = f"{output_dir}/sessions"
    if not is_directory(spark, folder):
        return spark.createDataFrame([], SESSION_SCHEMA)
    return merged_sessions(spark.read.parquet(folder).drop("batch_id"))
