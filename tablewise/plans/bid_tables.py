"""Exploration jobs over the bid table: encodings, rates, AUCs, profiles and samples.

Resent bids are identical copies, so every job that counts bids first keeps
one row per BidId, projecting the columns it needs before that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.keyed import keyed_uniform
from tablewise.operators.features import long_values, one_hot_table, vocabulary
from tablewise.operators.profile import column_profile, describe_numeric, histogram, moments
from tablewise.operators.ranking import roc_auc, roc_auc_binned, running_totals
from tablewise.operators.sampling import partition_by_predicate, top_n_distinct
from tablewise.sources.bids import (
    ENCODED_CATEGORICALS, LABEL, MODEL_CATEGORICALS, MODEL_INPUT_COLUMNS,
    NUMERIC_BID_COLUMNS, distinct_bids, read_bids,
)
from tablewise.workspace import materialised


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabularies ``column, value, index, count`` of the eight model categoricals."""
    bids = distinct_bids(read_bids(spark, data_dir), MODEL_CATEGORICALS)
    return vocabulary(bids, MODEL_CATEGORICALS)


def one_hot(spark: SparkSession, data_dir: str, column: str = "AppSiteCategory") -> DataFrame:
    """One-hot block of one column per bid: ``BidId, value, hot, width``."""
    bids = distinct_bids(read_bids(spark, data_dir), [column])
    return one_hot_table(bids, [column], "BidId").select("BidId", "value", "hot", "width")


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index and one-hot position of all nine encoded categoricals (Zipcode included)."""
    bids = distinct_bids(read_bids(spark, data_dir), ENCODED_CATEGORICALS)
    return one_hot_table(bids, ENCODED_CATEGORICALS, "BidId")


def outcome_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bids, positives and positive rate per categorical value (null values form a row)."""
    bids = distinct_bids(read_bids(spark, data_dir), MODEL_CATEGORICALS + [LABEL]).filter(
        F.col(LABEL).isNotNull()
    )
    return (
        long_values(bids, MODEL_CATEGORICALS, [LABEL])
        .groupBy("column", "value")
        .agg(
            F.count(F.lit(1)).alias("bids"),
            F.sum(F.when(F.col(LABEL) == 1, 1).otherwise(0)).cast("bigint").alias("positives"),
        )
        .withColumn("rate", F.col("positives") / F.col("bids"))
    )


def _floor_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_bids(read_bids(spark, data_dir), ["Country", "BidFloor", LABEL])


def roc_auc_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of BidFloor as a score for Outcome 1, per Country."""
    return roc_auc(_floor_outcomes(spark, data_dir), "BidFloor", LABEL, ["Country"])


def roc_auc_binned_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of BidFloor per Country from a curve thinned to about 1000 points."""
    return roc_auc_binned(_floor_outcomes(spark, data_dir), "BidFloor", LABEL, ["Country"], 1000)


def project_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve columns the outcome model reads, every stored row kept."""
    return read_bids(spark, data_dir).select(*MODEL_INPUT_COLUMNS)


def shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rows, columns`` of the stored bid table (copies included)."""
    bids = read_bids(spark, data_dir)
    return bids.agg(F.count(F.lit(1)).alias("rows")).select(
        F.col("rows").cast("bigint"), F.lit(len(bids.columns)).cast("int").alias("columns")
    )


def head_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """First ``n`` distinct bids by (Timestamp, BidId), without de-duplicating the whole table."""
    bids = read_bids(spark, data_dir).select("BidId", "Timestamp", "PublisherId")
    return top_n_distinct(bids, n, ["Timestamp", "BidId"], "BidId")


def sample_rows(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly ``n`` distinct bids uniformly without replacement, keyed on BidId.

    The keyed uniform ``u`` is the same for every copy of a bid, so the sample
    is a top-n on ``u`` over distinct bids, taken without a full-table shuffle.
    """
    bids = read_bids(spark, data_dir).select("BidId", "Timestamp", "PublisherId", "BidFloor", LABEL)
    keyed = bids.withColumn("u", keyed_uniform(F.col("BidId"), seed, "sample"))
    return top_n_distinct(keyed, n, ["u", "BidId"], "BidId")


def device_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of each bid's device before it: ``BidId, earlier_bids, earlier_positives, previous_bid``.

    Only strictly earlier bids of the same DeviceId count.  Bids without a
    DeviceId share no device.  Counts per device and instant get running totals
    over range partitions, so a device with very many bids is spread over tasks.
    """
    bids = materialised(distinct_bids(read_bids(spark, data_dir), ["DeviceId", "Timestamp", LABEL]), "device-bids")
    instants = bids.filter(F.col("DeviceId").isNotNull()).groupBy("DeviceId", "Timestamp").agg(
        F.count(F.lit(1)).alias("bids"), F.count_if(F.col(LABEL) == 1).alias("positives")
    )
    history = running_totals(instants, ["DeviceId"], "Timestamp", ["bids", "positives"]).drop("bids", "positives")
    return bids.join(history, ["DeviceId", "Timestamp"], "left").select(
        "BidId",
        F.coalesce("bids_before", F.lit(0)).cast("bigint").alias("earlier_bids"),
        F.coalesce("positives_before", F.lit(0)).cast("bigint").alias("earlier_positives"),
        F.col("Timestamp_before").alias("previous_bid"),
    )


def partition_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct bid on side 'yes' (BidFloor > 1.0) or 'no' (false or null)."""
    bids = distinct_bids(read_bids(spark, data_dir), ["BidFloor"])
    return bids.select("BidId", partition_by_predicate(F.col("BidFloor") > 1.0).alias("side"))


def bid_floor_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Bid floors of distinct bids in ``bins`` equal-width bins over their range."""
    bids = distinct_bids(read_bids(spark, data_dir), ["BidFloor"])
    return histogram(bids, "BidFloor", [], bins)


def bid_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min, max of every numeric bid column."""
    bids = distinct_bids(read_bids(spark, data_dir), NUMERIC_BID_COLUMNS)
    return describe_numeric(bids, NUMERIC_BID_COLUMNS)


def bid_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bid column over distinct bids: non-null and null counts and an approximate distinct count."""
    bids = read_bids(spark, data_dir)
    return column_profile(distinct_bids(bids), bids.columns)


def bid_floor_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population mean, variance and stddev of BidFloor per TrafficType."""
    bids = distinct_bids(read_bids(spark, data_dir), ["TrafficType", "BidFloor"])
    return moments(bids, "BidFloor", ["TrafficType"])


def bid_group_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bids and the mean of each numeric attribute per exact AppSiteCategory text."""
    measures = ["Position", "BidFloor", "Age", "ExchangeBid", "Outcome"]
    bids = distinct_bids(read_bids(spark, data_dir), ["AppSiteCategory"] + measures)
    return bids.groupBy("AppSiteCategory").agg(
        F.count(F.lit(1)).alias("bids"),
        *[F.avg(F.col(m).cast("double")).alias(f"avg_{m}") for m in measures],
    )



# ------------------------------------------------------------- reference SQL
# Independent statements of exact results, in DuckDB SQL over tables of the
# same names; the tests compare the jobs above with them.


def _long_sql(columns: list[str], source: str) -> str:
    return "\nUNION ALL ".join(
        f"SELECT BidId, '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value FROM {source}" for c in columns
    )


STRING_INDEX_SQL = f"""
WITH b AS (SELECT DISTINCT BidId, {", ".join(MODEL_CATEGORICALS)} FROM bids),
l AS ({_long_sql(MODEL_CATEGORICALS, "b")}),
c AS (SELECT "column", value, count(*) AS n FROM l WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT "column", value,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) - 1 AS INTEGER) AS "index",
       CAST(n AS BIGINT) AS "count"
FROM c
"""

ENCODE_CATEGORICALS_SQL = f"""
WITH b AS (SELECT DISTINCT BidId, {", ".join(ENCODED_CATEGORICALS)} FROM bids),
l AS ({_long_sql(ENCODED_CATEGORICALS, "b")}),
c AS (SELECT "column", value, count(*) AS n FROM l WHERE value IS NOT NULL GROUP BY 1, 2),
v AS (SELECT "column", value,
             row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) - 1 AS idx,
             count(*) OVER (PARTITION BY "column") AS k
      FROM c)
SELECT l.BidId, l."column", l.value, CAST(v.idx AS INTEGER) AS "index",
       CAST(CASE WHEN v.idx < v.k - 1 THEN v.idx END AS INTEGER) AS hot, CAST(v.k - 1 AS INTEGER) AS width
FROM l JOIN v ON l."column" = v."column" AND l.value = v.value
"""

ONE_HOT_SQL = """
WITH b AS (SELECT DISTINCT BidId, AppSiteCategory FROM bids),
c AS (SELECT AppSiteCategory AS value, count(*) AS n FROM b WHERE AppSiteCategory IS NOT NULL GROUP BY 1),
v AS (SELECT value, row_number() OVER (ORDER BY n DESC, value) - 1 AS idx, count(*) OVER () AS k FROM c)
SELECT b.BidId, b.AppSiteCategory AS value,
       CAST(CASE WHEN v.idx < v.k - 1 THEN v.idx END AS INTEGER) AS hot, CAST(v.k - 1 AS INTEGER) AS width
FROM b JOIN v ON b.AppSiteCategory = v.value
"""

OUTCOME_RATE_BY_CATEGORY_SQL = f"""
WITH b AS (SELECT DISTINCT BidId, {", ".join(MODEL_CATEGORICALS)}, Outcome FROM bids WHERE Outcome IS NOT NULL),
l AS ({"\nUNION ALL ".join(f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value, Outcome FROM b" for c in MODEL_CATEGORICALS)})
SELECT "column", value, CAST(count(*) AS BIGINT) AS bids,
       CAST(sum(CASE WHEN Outcome = 1 THEN 1 ELSE 0 END) AS BIGINT) AS positives,
       CAST(sum(CASE WHEN Outcome = 1 THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS rate
FROM l GROUP BY "column", value
"""

ROC_AUC_SQL = """
WITH b AS (SELECT DISTINCT BidId, Country, BidFloor, Outcome FROM bids),
c AS (SELECT Country, BidFloor AS s,
             sum(CASE WHEN Outcome = 1 THEN 1 ELSE 0 END) AS pos,
             sum(CASE WHEN Outcome = 0 THEN 1 ELSE 0 END) AS neg
      FROM b WHERE BidFloor IS NOT NULL AND Outcome IN (0, 1) GROUP BY Country, BidFloor),
r AS (SELECT Country, pos, neg,
             coalesce(sum(neg) OVER (PARTITION BY Country ORDER BY s
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM c)
SELECT Country, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(CAST(pos AS DOUBLE) * (CAST(below AS DOUBLE) + CAST(neg AS DOUBLE) / 2))
                 / (CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE)) END AS auc
FROM r GROUP BY Country
"""

PROJECT_SQL = f"SELECT {', '.join(MODEL_INPUT_COLUMNS)} FROM bids"

SHAPE_SQL = "SELECT CAST(count(*) AS BIGINT) AS rows, CAST(29 AS INTEGER) AS columns FROM bids"

HEAD_ROWS_SQL = """
SELECT BidId, Timestamp, PublisherId
FROM (SELECT DISTINCT BidId, Timestamp, PublisherId FROM bids)
ORDER BY Timestamp, BidId LIMIT 10
"""

SAMPLE_ROWS_SQL = """
WITH b AS (SELECT DISTINCT BidId, Timestamp, PublisherId, BidFloor, Outcome FROM bids)
SELECT BidId, Timestamp, PublisherId, BidFloor, Outcome,
       (CAST(('0x' || substr(md5('42:' || CAST(BidId AS VARCHAR) || ':sample'), 1, 13)) AS BIGINT) + 0.5)
         / 4503599627370496.0 AS u
FROM b ORDER BY u, BidId LIMIT 1000
"""

PARTITION_ROWS_SQL = """
SELECT BidId, CASE WHEN BidFloor > 1.0 THEN 'yes' ELSE 'no' END AS side
FROM (SELECT DISTINCT BidId, BidFloor FROM bids)
"""

BID_FLOOR_HISTOGRAM_SQL = """
WITH v AS (SELECT BidFloor AS x FROM (SELECT DISTINCT BidId, BidFloor FROM bids) WHERE BidFloor IS NOT NULL),
e AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
binned AS (SELECT CASE WHEN e.hi = e.lo THEN 1
                       ELSE least(greatest(CAST(floor((v.x - e.lo) / (e.hi - e.lo) * 20.0) AS INTEGER) + 1, 1), 20)
                  END AS bin
           FROM v, e),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin),
bins AS (SELECT CAST(b AS INTEGER) AS bin, e.lo + (b - 1) * ((e.hi - e.lo) / 20.0) AS low,
                CASE WHEN b = 20 THEN e.hi ELSE e.lo + b * ((e.hi - e.lo) / 20.0) END AS high
         FROM range(1, 21) t(b), e)
SELECT bins.bin, low, high, CAST(coalesce(counts.n, 0) AS BIGINT) AS "count"
FROM bins LEFT JOIN counts ON bins.bin = counts.bin
"""

BID_DESCRIBE_SQL = "\nUNION ALL ".join(
    f"""SELECT '{c}' AS "column", CAST(count({c}) AS BIGINT) AS "count", avg(CAST({c} AS DOUBLE)) AS mean,
       stddev_samp(CAST({c} AS DOUBLE)) AS stddev, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max
FROM (SELECT DISTINCT {", ".join(NUMERIC_BID_COLUMNS)} FROM bids)"""
    for c in NUMERIC_BID_COLUMNS
)

BID_FLOOR_MOMENTS_SQL = """
SELECT TrafficType, CAST(count(*) AS BIGINT) AS n, avg(BidFloor) AS mean,
       var_pop(BidFloor) AS variance, stddev_pop(BidFloor) AS stddev
FROM (SELECT DISTINCT BidId, TrafficType, BidFloor FROM bids)
WHERE BidFloor IS NOT NULL GROUP BY TrafficType
"""

BID_GROUP_AVERAGE_SQL = """
SELECT AppSiteCategory, CAST(count(*) AS BIGINT) AS bids,
       avg(CAST(Position AS DOUBLE)) AS avg_Position, avg(BidFloor) AS avg_BidFloor,
       avg(CAST(Age AS DOUBLE)) AS avg_Age, avg(ExchangeBid) AS avg_ExchangeBid,
       avg(CAST(Outcome AS DOUBLE)) AS avg_Outcome
FROM (SELECT DISTINCT BidId, AppSiteCategory, Position, BidFloor, Age, ExchangeBid, Outcome FROM bids)
GROUP BY AppSiteCategory
"""

DEVICE_HISTORY_SQL = """
WITH b AS (SELECT DISTINCT BidId, DeviceId, Timestamp, Outcome FROM bids)
SELECT BidId,
       CASE WHEN DeviceId IS NULL THEN 0 ELSE count(*) OVER earlier END AS earlier_bids,
       CASE WHEN DeviceId IS NULL THEN 0 ELSE count(*) FILTER (WHERE Outcome = 1) OVER earlier END AS earlier_positives,
       CASE WHEN DeviceId IS NOT NULL THEN max(Timestamp) OVER earlier END AS previous_bid
FROM b
WINDOW earlier AS (PARTITION BY DeviceId ORDER BY Timestamp
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""
