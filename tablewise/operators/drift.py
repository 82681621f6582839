"""How far the values of each attribute have moved between two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.operators.ranking import running_totals
from tablewise.workspace import materialised


def attribute_drift(old: DataFrame, new: DataFrame, categoricals: Sequence[str], numerics: Sequence[str]) -> DataFrame:
    """``attribute, old_null_rate, new_null_rate, distance, new_values``, one row per named column.

    ``distance`` lies between 0 (equal distributions) and 1 (nothing in common) and
    ignores nulls: the total variation distance of a categorical column, the greatest
    gap between the cumulative distributions (Kolmogorov-Smirnov) of a numeric one.  It is null if
    either side has no value, as is a null rate without rows.  ``new_values`` counts the
    distinct values that only the new side has; null for numeric columns.

    One aggregation counts every distinct value of all columns on both sides; all
    else reads these counts.
    """
    text, number = F.lit(None).cast("string"), F.lit(None).cast("double")
    values = F.inline(F.array(*[
        F.struct(F.lit(c).alias("attribute"), F.col(c).cast("string").alias("value"), number.alias("number")) for c in categoricals
    ], *[
        F.struct(F.lit(c).alias("attribute"), text.alias("value"), F.col(c).cast("double").alias("number")) for c in numerics
    ]))
    both = old.select(F.lit(1).alias("_old"), values).unionByName(new.select(F.lit(0).alias("_old"), values))
    counts = materialised(both.groupBy("attribute", "value", "number").agg(
        F.sum("_old").alias("old"), F.sum(1 - F.col("_old")).alias("new")
    ), "value-counts")

    present = F.coalesce(F.col("value"), F.col("number").cast("string")).isNotNull()
    only_new = present & (F.col("old") == 0)
    totals = materialised(counts.groupBy("attribute").agg(
        F.sum("old").alias("old_rows"), F.sum("new").alias("new_rows"),
        F.sum(F.when(present, F.col("old"))).alias("old_present"), F.sum(F.when(present, F.col("new"))).alias("new_present"),
        F.count_if(only_new).alias("new_values"),
    ), "attribute-totals")

    def gap(old_count, new_count):
        return F.abs(F.try_divide(old_count, F.col("old_present")) - F.try_divide(new_count, F.col("new_present")))

    shares = counts.filter(F.col("value").isNotNull()).join(totals, "attribute")
    apart = shares.groupBy("attribute").agg((F.sum(gap(F.col("old"), F.col("new"))) / 2).alias("distance"))
    ranked = running_totals(counts.filter(F.col("number").isNotNull()), ["attribute"], "number", ["old", "new"])
    curves = ranked.join(totals, "attribute").groupBy("attribute").agg(
        F.max(gap(F.col("old_before") + F.col("old"), F.col("new_before") + F.col("new"))).alias("distance")
    )
    named = old.sparkSession.createDataFrame(
        [(c, True) for c in categoricals] + [(c, False) for c in numerics], "attribute string, categorical boolean"
    )

    def null_rate(side: str):
        rows = F.col(f"{side}_rows")
        return F.try_divide(rows - F.coalesce(f"{side}_present", F.lit(0)), rows)

    return named.join(totals, "attribute", "left").join(apart.unionByName(curves), "attribute", "left").select(
        "attribute", null_rate("old").alias("old_null_rate"), null_rate("new").alias("new_null_rate"),
        # Sums of many shares may pass 1 by a rounding error.
        F.when(F.col("distance").isNotNull(), F.least("distance", F.lit(1.0))).alias("distance"),
        F.when(F.col("categorical"), F.coalesce("new_values", F.lit(0))).alias("new_values"),
    )
