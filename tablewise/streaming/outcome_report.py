"""An hourly report of bids and positive outcomes, kept up to date while bids arrive.

Bids are de-duplicated by BidId in the state store without a watermark, so a
late or resent bid counts exactly once, in the hour of its own Timestamp.
Each micro-batch adds its counts per hour and traffic type in a folder named by
its batch id, overwritten on replay; the report is the sum over the folders.
A restart from the checkpoint therefore loses and repeats nothing, and no
arrival order or cut into batches changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewise.workspace import is_directory

COUNTS_SCHEMA = "hour timestamp_ntz, TrafficType string, bids bigint, positives bigint, known bigint"


def hourly_counts(bids: DataFrame) -> DataFrame:
    """``hour, TrafficType, bids, positives, known`` of distinct bids; ``known`` have an Outcome."""
    # Stays without time zone: date_trunc would pass through the session's zone.
    hour = F.col("Timestamp") - F.make_dt_interval(
        mins=F.minute("Timestamp"), secs=F.extract(F.lit("SECOND"), F.col("Timestamp"))
    )
    return bids.groupBy(hour.alias("hour"), "TrafficType").agg(
        F.count(F.lit(1)).alias("bids"),
        F.count_if(F.col("Outcome") == 1).alias("positives"),
        F.count("Outcome").alias("known"),
    )


def start_hourly_report(
    bids_stream: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start the counting query; its counts go to ``output_dir/counts``."""
    distinct = bids_stream.select("BidId", "Timestamp", "TrafficType", "Outcome").dropDuplicates(["BidId"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        hourly_counts(batch).write.mode("overwrite").parquet(f"{output_dir}/counts/batch_id={batch_id}")

    writer = distinct.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def hourly_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """``hour, TrafficType, bids, positives, rate`` of all bids seen so far; rate is null without known outcomes."""
    folder = f"{output_dir}/counts"
    counts = spark.read.parquet(folder) if is_directory(spark, folder) else spark.createDataFrame([], COUNTS_SCHEMA)
    sums = counts.groupBy("hour", "TrafficType").agg(*[F.sum(c).alias(c) for c in ("bids", "positives", "known")])
    rate = F.when(F.col("known") > 0, F.col("positives") / F.col("known"))
    return sums.select("hour", "TrafficType", "bids", "positives", rate.alias("rate"))
