"""Dense and sparse vector expressions on array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def add_float(a: Column, b: Column) -> Column:
    """Element-wise single-precision sum (callers ensure equal lengths)."""
    return F.zip_with(a, b, lambda x, y: x + y)


def scale_double(a: Column, c: float) -> Column:
    """Every element widened to double and multiplied by ``c``."""
    return F.transform(a, lambda x: x.cast("double") * F.lit(float(c)))


def float_sum_mismatches(a: Column, b: Column) -> Column:
    """Elements whose float sum differs from the double sum rounded to float (both sides finite)."""
    flags = F.zip_with(
        a, b,
        lambda x, y: F.when(
            x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
            & ((x + y) != (x.cast("double") + y.cast("double")).cast("float")),
            F.lit(1),
        ).otherwise(F.lit(0)),
    )
    return F.aggregate(flags, F.lit(0).cast("bigint"), lambda acc, f: acc + f)


def sparse_fault(size: Column, indices: Column, values: Column) -> Column:
    """First fault of a (size, indices, values) sparse vector, or null when valid.

    'null' (indices or values missing), 'length' (different lengths), 'range'
    (an index negative or not below size), 'order' (not strictly increasing).
    """
    out_of_range = F.exists(indices, lambda i: i.isNull() | (i < 0) | (i >= size))
    unordered = F.size(F.filter(indices, lambda x, k: (k > 0) & (x <= F.get(indices, k - 1)))) > 0
    return (
        F.when(indices.isNull() | values.isNull(), F.lit("null"))
        .when(F.size(indices) != F.size(values), F.lit("length"))
        .when(out_of_range, F.lit("range"))
        .when(unordered, F.lit("order"))
    )
