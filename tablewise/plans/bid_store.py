"""A stored bid table in which the bids of one device, or of one hour, are found without reading all of it."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.sources.bids import BID_COLUMNS, distinct_bids, read_bids
from tablewise.workspace import scratch_path

#: The table is a grid of this many groups of devices by days; each look-up reads one row or column of it.
DEVICE_GROUPS = 32


def _device_group(device: Column) -> Column:
    return F.pmod(F.xxhash64(device), F.lit(DEVICE_GROUPS)).cast("int")


def placed_bids(bids: DataFrame) -> DataFrame:
    """Every BidId once, with its ``device_group`` and ``day``, sorted by these, device and time."""
    order = ["device_group", "day", "DeviceId", "Timestamp"]
    placed = bids.withColumns({"device_group": _device_group(F.col("DeviceId")), "day": F.to_date("Timestamp")})
    # Ranges are filled evenly, so a hot device is spread over several.
    return distinct_bids(placed, order=order).sortWithinPartitions(*order)


def write_bid_store(bids: DataFrame, path: str) -> None:
    """Write every BidId once, in folders by group of devices and day, sorted by device and time."""
    placed_bids(bids).write.partitionBy("device_group", "day").parquet(path)


def bids_of_device(spark: SparkSession, path: str, device: str) -> DataFrame:
    """All bids of one device, read from its group's folders."""
    group = spark.range(1).select(_device_group(F.lit(device))).first()[0]
    return spark.read.parquet(path).filter((F.col("device_group") == group) & (F.col("DeviceId") == device)).select(*BID_COLUMNS)


def bids_of_hour(spark: SparkSession, path: str, hour: datetime) -> DataFrame:
    """All bids of the hour that begins at ``hour``, read from its day's folders."""
    time = lambda t: F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")
    within = (F.col("Timestamp") >= time(hour)) & (F.col("Timestamp") < time(hour + timedelta(hours=1)))
    return spark.read.parquet(path).filter((F.col("day") == F.lit(hour.date())) & within).select(*BID_COLUMNS)


def bid_lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the bids, then look up those of the busiest device and of the busiest hour.

    ``lookup`` is 'device' or 'hour'; ties go to the smallest DeviceId and the earliest hour.
    """
    path = scratch_path(spark, "bid-store")
    write_bid_store(read_bids(spark, data_dir), path)
    stored = spark.read.schema(read_bids(spark, data_dir).schema).parquet(path)
    busiest = lambda value: (stored.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("bids")).filter("value IS NOT NULL")
                             .orderBy(F.desc("bids"), "value").limit(1).collect())
    shown = ["BidId", "DeviceId", "Timestamp", "PublisherId", "BidFloor", "Outcome"]
    found = stored.limit(0).select(F.lit("").alias("lookup"), *shown)
    for row in busiest(F.col("DeviceId")):
        found = found.unionByName(bids_of_device(spark, path, row.value).select(F.lit("device").alias("lookup"), *shown))
    for row in busiest(F.date_format("Timestamp", "yyyy-MM-dd HH")):
        hour = datetime.strptime(row.value, "%Y-%m-%d %H")
        found = found.unionByName(bids_of_hour(spark, path, hour).select(F.lit("hour").alias("lookup"), *shown))
    return found


# ------------------------------------------------------------- reference SQL

BID_LOOKUP_SQL = """
WITH b AS (SELECT DISTINCT BidId, DeviceId, Timestamp, PublisherId, BidFloor, Outcome FROM bids),
d AS (SELECT DeviceId FROM b WHERE DeviceId IS NOT NULL GROUP BY DeviceId ORDER BY count(*) DESC, DeviceId LIMIT 1),
h AS (SELECT date_trunc('hour', Timestamp) AS hour FROM b GROUP BY ALL ORDER BY count(*) DESC, hour LIMIT 1)
SELECT 'device' AS lookup, b.* FROM b JOIN d USING (DeviceId)
UNION ALL SELECT 'hour', b.* FROM b JOIN h ON date_trunc('hour', b.Timestamp) = h.hour
"""
