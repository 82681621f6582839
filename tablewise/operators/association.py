"""How strongly categorical columns go together."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cramers_v(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``attribute_a, attribute_b, rows, cramers_v`` of every pair of ``columns``, in their order.

    A pair uses the rows where both are non-null; values are compared as text.
    cramers_v lies between 0 (independent) and 1 and is null if a column has fewer
    than two values there.  All contingency tables come from one pass over the
    distinct combinations of values.
    """
    counted = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    text = lambda c: F.col(c).cast("string")
    pairs = list(combinations(columns, 2))
    cells = counted.select("n", F.explode(F.array(*[
        F.struct(F.lit(i).alias("pair"), text(a).alias("a"), text(b).alias("b")) for i, (a, b) in enumerate(pairs)
    ])).alias("cell"))
    # Windows over one row per occurring pair of values, not over the rows themselves.
    table = cells.select("cell.*", "n").filter("a IS NOT NULL AND b IS NOT NULL").groupBy("pair", "a", "b").agg(F.sum("n").alias("n"))
    total = lambda *by: F.sum("n").over(Window.partitionBy("pair", *by)).cast("decimal(19,0)")
    margins = table.withColumn("in_a", total("a")).withColumn("in_b", total("b")).withColumn("all", total())
    # (observed - expected)^2 / expected, in whole numbers up to the division.
    product, scaled = F.col("in_a") * F.col("in_b"), F.col("n").cast("decimal(19,0)") * F.col("all")
    seen = F.pow((scaled - product).cast("double"), F.lit(2.0)) / product.cast("double")
    sums = margins.groupBy("pair").agg(
        F.sum("n").alias("rows"), F.countDistinct("a").alias("values_a"), F.countDistinct("b").alias("values_b"),
        F.sum(seen).alias("seen"), F.sum(product).alias("products"),
    )
    # Combinations that never occur add their expected counts: what the others leave of all^2.
    all_rows = F.col("rows").cast("decimal(19,0)")
    unseen = (all_rows * all_rows - F.col("products")).cast("double")
    fewer = F.least("values_a", "values_b") - 1
    v = F.sqrt((F.col("seen") + unseen) / F.col("rows") / F.col("rows") / fewer)
    name = lambda side: F.element_at(F.array(*[F.lit(p[side]) for p in pairs]), F.col("pair") + 1)
    found = sums.select("pair", "rows", F.when(fewer > 0, F.least(v, F.lit(1.0))).alias("cramers_v"))
    every = rows.sparkSession.range(len(pairs)).select(F.col("id").cast("int").alias("pair"))
    return every.join(found, "pair", "left").select(
        name(0).alias("attribute_a"), name(1).alias("attribute_b"), F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"), "cramers_v")
