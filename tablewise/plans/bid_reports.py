"""Reports on the bid table: repeated opportunities, levels of detail, price bands, related attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.time import microseconds
from tablewise.operators.association import cramers_v
from tablewise.operators.factors import write_singular_vectors
from tablewise.operators.interval_join import join_on_intervals
from tablewise.sources.bids import MODEL_CATEGORICALS, distinct_bids, read_bids
from tablewise.workspace import materialised, scratch_path

#: Size of a floor summary: ranks are right to about 0.2 percent.
SUMMARY_SIZE = 2000


def close_device_bids(spark: SparkSession, data_dir: str, minutes: int = 5) -> DataFrame:
    """Pairs of bids of one device less than ``minutes`` apart: DeviceId, first_bid, second_bid, seconds.

    Such bids are likely repeats of one ad opportunity.  Each pair comes once, the
    earlier bid first (the smaller BidId at equal times).
    """
    span = minutes * 60 * 1_000_000
    bids = distinct_bids(read_bids(spark, data_dir).filter(F.col("DeviceId").isNotNull()), ["DeviceId", "Timestamp"])
    timed = materialised(bids.select("DeviceId", "BidId", microseconds(F.col("Timestamp")).alias("at")), "timed-bids")
    first = timed.select("DeviceId", F.col("BidId").alias("first_bid"), F.col("at").alias("first_at"), (F.col("at") + span).alias("until"))
    second = timed.select("DeviceId", F.col("BidId").alias("second_bid"), F.col("at").alias("second_at"))
    pairs = join_on_intervals(second, first, ["DeviceId"], "second_at", "first_at", "until", width=span)
    return pairs.filter("second_at > first_at OR first_bid < second_bid").select(
        "DeviceId", "first_bid", "second_bid", ((F.col("second_at") - F.col("first_at")) / 1_000_000).alias("seconds"))


def bid_report_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bids, positive rate, mean floor and distinct devices by country, by traffic type, by both and in total."""
    bids = distinct_bids(read_bids(spark, data_dir), ["Country", "TrafficType", "DeviceId", "BidFloor", "Outcome"])
    # One row per group and device serves every level; distinct devices can't be added up.
    devices = materialised(bids.groupBy("Country", "TrafficType", "DeviceId").agg(
        F.count(F.lit(1)).alias("bids"), F.count_if(F.col("Outcome") == 1).alias("positives"), F.count("Outcome").alias("known"),
        F.sum("BidFloor").alias("floor_sum"), F.count("BidFloor").alias("floors"),
    ), "device-counts")
    measures = [
        F.coalesce(F.sum("bids"), F.lit(0)).alias("bids"),
        F.try_divide(F.sum("positives"), F.sum("known")).alias("positive_rate"),
        F.try_divide(F.sum("floor_sum"), F.sum("floors")).alias("mean_floor"),
        F.countDistinct("DeviceId").alias("devices"),
    ]
    country, traffic = F.col("Country"), F.col("TrafficType")
    level = F.element_at(F.array(*map(F.lit, ("both", "country", "traffic type"))), F.grouping_id().cast("int") + 1)
    levels = devices.groupingSets([[country, traffic], [country], [traffic]], country, traffic).agg(level.alias("level"), *measures)
    # The total has a row even without bids.
    total = devices.agg(*measures).select(F.lit("total").alias("level"), F.lit(None).cast("string").alias("Country"),
                                          F.lit(None).cast("string").alias("TrafficType"), "*")
    return levels.select(*total.columns).unionByName(total)


def write_floor_summaries(bids: DataFrame, path: str) -> None:
    """Write one mergeable summary of the known bid floors per day and traffic type."""
    floors = distinct_bids(bids.filter(F.col("BidFloor").isNotNull()), ["Timestamp", "TrafficType", "BidFloor"])
    summary = F.kll_sketch_agg_double("BidFloor", SUMMARY_SIZE).alias("summary")
    floors.groupBy(F.to_date("Timestamp").alias("day"), "TrafficType").agg(summary).write.parquet(path)


def floor_bands(summaries: DataFrame, bands: int = 20, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Equally filled price bands per traffic type, from the summaries of a range of days alone."""
    if first_day:
        summaries = summaries.filter(F.col("day") >= F.lit(first_day).cast("date"))
    if last_day:
        summaries = summaries.filter(F.col("day") <= F.lit(last_day).cast("date"))
    merged = summaries.groupBy("TrafficType").agg(F.kll_merge_agg_double("summary", SUMMARY_SIZE).alias("summary"))
    edges = F.kll_sketch_get_quantile_double("summary", F.array(*[F.lit(i / bands) for i in range(bands + 1)]))
    return (
        merged.select("TrafficType", edges.alias("edges"), F.kll_sketch_get_n_double("summary").alias("bids"))
        .select("TrafficType", "edges", "bids", F.explode(F.sequence(F.lit(1), F.lit(bands))).alias("band"))
        .select("TrafficType", "band", F.get("edges", F.col("band") - 1).alias("low"), F.get("edges", "band").alias("high"), "bids")
    )


def bid_floor_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equally filled price bands per traffic type over all days: TrafficType, band, low, high, bids."""
    path = scratch_path(spark, "floor-summaries")
    write_floor_summaries(read_bids(spark, data_dir), path)
    return floor_bands(spark.read.parquet(path))


def bid_attribute_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cramér's V of every pair of the model's categorical attributes: which of them say the same."""
    found = cramers_v(distinct_bids(read_bids(spark, data_dir), MODEL_CATEGORICALS), MODEL_CATEGORICALS)
    return found.withColumnRenamed("rows", "bids")


def publisher_campaign_factors(spark: SparkSession, data_dir: str, factors: int = 5, output_dir: str | None = None) -> DataFrame:
    """``factor, singular_value, share`` of the matrix of bids by publisher and campaign.

    The factor values of each publisher and campaign, compact model inputs instead of
    thousands of ids, are written below ``output_dir`` (``rows`` and ``columns``).
    """
    bids = distinct_bids(read_bids(spark, data_dir).filter(F.col("CampaignId").isNotNull()), ["PublisherId", "CampaignId"])
    cells = bids.groupBy(F.col("PublisherId").alias("row"), F.col("CampaignId").alias("column")).agg(F.count(F.lit(1)).cast("double").alias("value"))
    found = write_singular_vectors(cells, factors, output_dir or scratch_path(spark, "publisher-campaign-factors"))
    return spark.createDataFrame([(i + 1, *x) for i, x in enumerate(found)], "factor int, singular_value double, share double")


# ------------------------------------------------------------- reference SQL

CLOSE_DEVICE_BIDS_SQL = """
WITH b AS (SELECT DISTINCT BidId, DeviceId, Timestamp FROM bids)
SELECT x.DeviceId, x.BidId AS first_bid, y.BidId AS second_bid,
       date_diff('microsecond', x.Timestamp, y.Timestamp) / 1e6 AS seconds
FROM b x JOIN b y ON x.DeviceId = y.DeviceId AND y.Timestamp >= x.Timestamp AND y.Timestamp < x.Timestamp + INTERVAL 5 MINUTE
                 AND (y.Timestamp > x.Timestamp OR x.BidId < y.BidId)
"""

BID_REPORT_BY_LEVEL_SQL = """
WITH b AS (SELECT DISTINCT BidId, Country, TrafficType, DeviceId, BidFloor, Outcome FROM bids)
SELECT CASE grouping(Country, TrafficType) WHEN 0 THEN 'both' WHEN 1 THEN 'country' WHEN 2 THEN 'traffic type' ELSE 'total' END AS level,
       Country, TrafficType, count(*) AS bids, count(*) FILTER (WHERE Outcome = 1) / nullif(count(Outcome), 0) AS positive_rate,
       avg(BidFloor) AS mean_floor, count(DISTINCT DeviceId) AS devices
FROM b GROUP BY GROUPING SETS ((Country, TrafficType), (Country), (TrafficType), ())
"""

BID_ATTRIBUTE_ASSOCIATION_SQL = "WITH b AS (SELECT DISTINCT BidId, {} FROM bids)\n".format(", ".join(MODEL_CATEGORICALS)) + "\nUNION ALL ".join(
    f"""SELECT '{a}' AS attribute_a, '{b}' AS attribute_b, CAST(any_value(bids) AS BIGINT) AS bids,
       CASE WHEN least(count(DISTINCT a), count(DISTINCT b)) > 1
            THEN sqrt(sum((n - e) ** 2 / e) / any_value(bids) / (least(count(DISTINCT a), count(DISTINCT b)) - 1)) END AS cramers_v
FROM (SELECT a, b, bids, coalesce(n, 0) AS n, CAST(na AS DOUBLE) * nb / bids AS e
      FROM (SELECT {a} AS a, count(*) AS na FROM b WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY ALL)
      CROSS JOIN (SELECT {b} AS b, count(*) AS nb FROM b WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY ALL)
      CROSS JOIN (SELECT count(*) AS bids FROM b WHERE {a} IS NOT NULL AND {b} IS NOT NULL)
      LEFT JOIN (SELECT {a} AS a, {b} AS b, count(*) AS n FROM b GROUP BY ALL) USING (a, b))"""
    for i, a in enumerate(MODEL_CATEGORICALS) for b in MODEL_CATEGORICALS[i + 1:]
)
