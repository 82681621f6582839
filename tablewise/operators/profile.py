"""Column profiles: summary statistics, moments, extents and histograms.

Every profile is one partial/final aggregation (map-side combine, then a
small shuffle of partial states), never a collect of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.workspace import materialised


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column, count, mean, stddev, min, max`` per numeric column (sample stddev).

    One aggregation computes all statistics of all columns; the single result
    row is then unpivoted into one row per column.
    """
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"), F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    stats = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column"), F.col(f"{c}__count").cast("bigint").alias("count"),
            F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__stddev").alias("stddev"),
            F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"),
        )
        for c in columns
    ])
    return stats.select(F.inline(rows))


def column_profile(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """``column, non_null, nulls, approx_distinct`` per column.

    Columns are unpivoted to ``(column, value-as-text)`` and grouped by column,
    so each group carries one HyperLogLog sketch (relative error about ``rsd``)
    merged across tasks; no column's values are gathered in one place.
    """
    from tablewise.operators.features import long_values

    long = long_values(df, list(columns))
    return long.groupBy("column").agg(
        F.count("value").cast("bigint").alias("non_null"),
        (F.count(F.lit(1)) - F.count("value")).cast("bigint").alias("nulls"),
        F.approx_count_distinct("value", rsd).cast("bigint").alias("approx_distinct"),
    )


def describe_mixed(df: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> DataFrame:
    """``column, count, mean, stddev, min, max`` where min/max are text.

    Numeric columns get mean and sample stddev, min/max as decimal text; text
    columns get null mean/stddev and binary-order min/max.
    """
    aggs = []
    for c in numeric:
        x = F.col(c)
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x.cast("double")).alias(f"{c}__mean"),
                 F.stddev_samp(x.cast("double")).alias(f"{c}__stddev"),
                 F.min(x).cast("string").alias(f"{c}__min"), F.max(x).cast("string").alias(f"{c}__max")]
    for c in text:
        x = F.col(c)
        aggs += [F.count(x).alias(f"{c}__count"), F.lit(None).cast("double").alias(f"{c}__mean"),
                 F.lit(None).cast("double").alias(f"{c}__stddev"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    stats = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column"), F.col(f"{c}__count").cast("bigint").alias("count"),
            F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__stddev").alias("stddev"),
            F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"),
        )
        for c in list(numeric) + list(text)
    ])
    return stats.select(F.inline(rows))


def moments(df: DataFrame, value: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """``group..., n, mean, variance, stddev`` with population (divide by n) moments."""
    x = F.col(value).cast("double")
    return df.filter(x.isNotNull()).groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.avg(x).alias("mean"),
        F.var_pop(x).alias("variance"), F.stddev_pop(x).alias("stddev"),
    )


def padded_extent(df: DataFrame, value: Column, group_cols: Sequence[str] = (), pad: float = 2.0) -> DataFrame:
    """``group..., low, high``: the value range widened by ``pad`` on both sides."""
    return df.groupBy(*group_cols).agg(
        (F.min(value) - F.lit(pad)).alias("low"), (F.max(value) + F.lit(pad)).alias("high")
    )


def _finite(df: DataFrame, value: str, keep: Sequence[str] = ()) -> DataFrame:
    x = F.col(value).cast("double")
    return df.select(*keep, x.alias("_v")).filter(
        F.col("_v").isNotNull() & ~F.isnan("_v") & (F.abs("_v") != F.lit(float("inf")))
    )


def _bin_of(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    raw = F.floor((v - lo) / (hi - lo) * F.lit(float(bins))).cast("int") + 1
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(F.greatest(raw, F.lit(1)), F.lit(bins)))


def _histogram_whole(df: DataFrame, value: str, bins: int) -> DataFrame:
    """Histogram of a whole column: the extent is read as a scalar subquery (no join)."""
    finite = _finite(df, value)
    extent = finite.agg(F.struct(F.min("_v").alias("lo"), F.max("_v").alias("hi")).alias("e")).scalar()
    lo, hi = extent.getField("lo"), extent.getField("hi")
    counted = finite.groupBy(_bin_of(F.col("_v"), lo, hi, bins).alias("_c_bin")).agg(
        F.count(F.lit(1)).alias("_count")
    )
    width = (hi - lo) / F.lit(float(bins))
    frame = df.sparkSession.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        (lo + (F.col("id") - 1) * width).alias("low"),
        F.when(F.col("id") == bins, hi).otherwise(lo + F.col("id") * width).alias("high"),
    ).filter(F.col("low").isNotNull())
    return frame.join(counted, frame["bin"] == counted["_c_bin"], "left").select(
        "bin", "low", "high", F.coalesce(F.col("_count"), F.lit(0)).cast("bigint").alias("count")
    )


def histogram(df: DataFrame, value: str, group_cols: Sequence[str] = (), bins: int = 20) -> DataFrame:
    """``group..., bin, low, high, count`` over ``bins`` equal-width bins per group.

    Bins are closed on the left; the maximum goes in the last bin; a constant
    group puts everything in bin 1.  Empty bins are listed with count 0 (the
    bin list is generated per group from its extent, not by a cross join).
    """
    visible = list(group_cols)
    if not visible:
        return _histogram_whole(df, value, bins)
    group_cols = visible
    x = F.col(value).cast("double")
    finite = df.select(*group_cols, x.alias("_v")).filter(
        F.col("_v").isNotNull() & ~F.isnan("_v") & (F.abs("_v") != F.lit(float("inf")))
    )
    extent = finite.groupBy(*group_cols).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    extent = extent.select(*[F.col(g).alias(f"_e_{g}") for g in group_cols], "_lo", "_hi")
    extent = materialised(extent, "histogram-extent")
    lo, hi = F.col("_lo"), F.col("_hi")
    width = (hi - lo) / F.lit(float(bins))
    raw_bin = F.floor((F.col("_v") - lo) / (hi - lo) * F.lit(float(bins))).cast("int") + 1
    bin_of = F.when(hi == lo, F.lit(1)).otherwise(F.least(F.greatest(raw_bin, F.lit(1)), F.lit(bins)))
    keyed = finite.join(extent, [F.col(g).eqNullSafe(F.col(f"_e_{g}")) for g in group_cols], "inner")
    counted = keyed.select(
        *[F.col(g).alias(f"_c_{g}") for g in group_cols], bin_of.alias("_c_bin")
    ).groupBy(*[f"_c_{g}" for g in group_cols], "_c_bin").agg(F.count(F.lit(1)).alias("_count"))
    frame = extent.select(
        *[f"_e_{g}" for g in group_cols], "_lo", "_hi",
        F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"),
    ).select(
        *[F.col(f"_e_{g}").alias(g) for g in group_cols], "bin",
        (lo + (F.col("bin") - 1) * width).alias("low"),
        F.when(F.col("bin") == bins, hi).otherwise(lo + F.col("bin") * width).alias("high"),
    )
    cond = [F.col(g).eqNullSafe(F.col(f"_c_{g}")) for g in group_cols] + [F.col("bin") == F.col("_c_bin")]
    return frame.join(counted, cond, "left").select(
        *visible, F.col("bin").cast("int").alias("bin"), "low", "high",
        F.coalesce(F.col("_count"), F.lit(0)).cast("bigint").alias("count"),
    )
