"""The bid table: its 29 columns, typed schema and de-duplicated views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.workspace import table_path

# The bid feed's 29 column names, in feed order.
BID_COLUMNS = [
    "BidId", "TrafficType", "PublisherId", "AppSiteId", "AppSiteCategory", "Position",
    "BidFloor", "Timestamp", "Age", "Gender", "OS", "OSVersion", "Model", "Manufacturer",
    "Carrier", "DeviceType", "DeviceId", "DeviceIP", "Country", "Latitude", "Longitude",
    "Zipcode", "GeoType", "CampaignId", "CreativeId", "CreativeType", "CreativeCategory",
    "ExchangeBid", "Outcome",
]

# Declared types of the bid columns (code-like columns such as Zipcode stay text).
BID_TYPES = {
    "BidId": T.LongType(), "TrafficType": T.StringType(), "PublisherId": T.LongType(),
    "AppSiteId": T.LongType(), "AppSiteCategory": T.StringType(), "Position": T.LongType(),
    "BidFloor": T.DoubleType(), "Timestamp": T.TimestampNTZType(), "Age": T.LongType(),
    "Gender": T.StringType(), "OS": T.StringType(), "OSVersion": T.StringType(),
    "Model": T.StringType(), "Manufacturer": T.StringType(), "Carrier": T.StringType(),
    "DeviceType": T.StringType(), "DeviceId": T.StringType(), "DeviceIP": T.StringType(),
    "Country": T.StringType(), "Latitude": T.DoubleType(), "Longitude": T.DoubleType(),
    "Zipcode": T.StringType(), "GeoType": T.LongType(), "CampaignId": T.LongType(),
    "CreativeId": T.LongType(), "CreativeType": T.LongType(), "CreativeCategory": T.StringType(),
    "ExchangeBid": T.DoubleType(), "Outcome": T.IntegerType(),
}

BID_SCHEMA = T.StructType([T.StructField(c, BID_TYPES[c], True) for c in BID_COLUMNS])

# The model's categorical attributes, in feature-block order, then its numeric ones.
MODEL_CATEGORICALS = [
    "TrafficType", "AppSiteCategory", "Position", "Gender", "DeviceType", "Country",
    "CreativeType", "CreativeCategory",
]
MODEL_NUMERICS = ["Age", "BidFloor"]
LABEL = "Outcome"

# All nine encoded categoricals (Zipcode is encoded but never assembled into the model).
ENCODED_CATEGORICALS = MODEL_CATEGORICALS + ["Zipcode"]

# The twelve columns the outcome model reads, in the model's order.
MODEL_INPUT_COLUMNS = [
    "TrafficType", "AppSiteCategory", "Position", "BidFloor", "Age", "Gender", "DeviceType",
    "Country", "Zipcode", "CreativeType", "CreativeCategory", "Outcome",
]

NUMERIC_BID_COLUMNS = [
    "BidId", "PublisherId", "AppSiteId", "Position", "BidFloor", "Age", "Latitude",
    "Longitude", "GeoType", "CampaignId", "CreativeId", "CreativeType", "ExchangeBid", "Outcome",
]


def read_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored bid table, resent copies included."""
    return spark.read.parquet(table_path(data_dir, "bids"))


def distinct_bids(bids: DataFrame, columns: list[str] | None = None, order: list[str] | None = None) -> DataFrame:
    """One row per BidId.

    Resent bids are identical copies, so the distinct projected rows are exactly
    one per BidId.  ``distinct`` plans as a hash aggregate on the row (partial
    aggregation before the shuffle); projecting first keeps the shuffle to the
    columns needed.

    With ``order``, the rows come sorted, in ranges of these columns and BidId.  Copies
    are then neighbours and dropped in passing, without a shuffle or hash table for them.
    """
    cols = ["BidId"] + [c for c in (columns or bids.columns) if c != "BidId"]
    rows = bids.select(*cols)
    if not order:
        return rows.distinct()
    whole_row = Window.partitionBy(*order, *(c for c in cols if c not in order)).orderBy("BidId")
    numbered = rows.repartitionByRange(*order, "BidId").withColumn("_copy", F.row_number().over(whole_row))
    return numbered.filter("_copy = 1").drop("_copy")


def model_rows(bids: DataFrame, extra: list[str] | None = None, labelled: bool = True) -> DataFrame:
    """Distinct bids with all ten model attributes present and, if ``labelled``, a known Outcome."""
    needed = MODEL_CATEGORICALS + MODEL_NUMERICS + ([LABEL] if labelled else [])
    cols = ["BidId"] + needed + list(extra or [])
    cond = F.lit(True)
    for c in needed:
        cond = cond & F.col(c).isNotNull()
    # Filter before the de-duplicating shuffle: copies share every value, and the
    # predicate reaches the Parquet scan.
    return distinct_bids(bids.select(*cols).filter(cond), cols)
