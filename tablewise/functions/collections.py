"""Array, map and struct expressions with well-defined edge cases.

Spark's built-ins differ from list semantics in a few places; these builders
pin the behaviour down (all are JVM-side expressions):

* ``sequence`` includes its end and raises on an empty stepped range, so
  ``range_exclusive`` trims the end and yields [] for an empty range;
* ``arrays_zip`` pads the shorter input, so ``zip_shortest`` truncates;
* ``aggregate`` needs a zero of the result type, so ``fold_sum`` casts it;
* ``a[i]`` raises out of range under ANSI, so reads use ``get``;
* duplicate map keys raise, so ``map_put`` removes the old key first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def range_exclusive(lo: Column, hi: Column, step: int) -> Column:
    """lo, lo + step, ... while below ``hi`` (step > 0); [] when lo >= hi; null if either is null."""
    if step <= 0:
        raise ValueError("step must be positive")
    last = lo.cast("long") + F.floor((hi - lo - F.lit(1)) / F.lit(step)).cast("long") * step
    seq = F.sequence(lo.cast("long"), last.cast("long"), F.lit(step).cast("long"))
    return F.when(lo.isNull() | hi.isNull(), F.lit(None)).when(
        hi <= lo, F.array().cast("array<long>")
    ).otherwise(seq)


def array_min_max(xs: Column) -> tuple[Column, Column]:
    """Minimum and maximum of the non-null elements (null for null/empty/all-null arrays)."""
    return F.array_min(xs), F.array_max(xs)


def double_each(xs: Column) -> Column:
    return F.transform(xs, lambda x: x * 2)


def keep_even(xs: Column) -> Column:
    """Even elements in order, repeats kept, nulls dropped."""
    return F.filter(xs, lambda x: x.isNotNull() & (x % 2 == 0))


def zip_shortest(left: Column, right: Column, left_name: str = "left", right_name: str = "right") -> Column:
    """Pairs by position up to the shorter length (null when either array is null)."""
    n = F.least(F.size(left), F.size(right))
    idx = F.sequence(F.lit(0), n - 1)
    pairs = F.transform(idx, lambda i: F.struct(F.get(left, i).alias(left_name), F.get(right, i).alias(right_name)))
    return F.when(left.isNull() | right.isNull(), F.lit(None)).when(n == 0, F.slice(pairs, 1, 0)).otherwise(pairs)


def drop_first(xs: Column, n: int) -> Column:
    """``xs`` without its first ``n`` elements ([] when it has n or fewer)."""
    return F.when(xs.isNull(), F.lit(None)).when(F.size(xs) <= n, F.slice(xs, 1, 0)).otherwise(
        F.slice(xs, n + 1, F.greatest(F.size(xs) - n, F.lit(0)))
    )


def fold_sum(xs: Column) -> Column:
    """0 + x1 + x2 + ... as bigint; a null element makes the total null; null array gives null."""
    return F.aggregate(xs, F.lit(0).cast("bigint"), lambda acc, x: acc + x.cast("bigint"))


def flatten_one(nested: Column) -> Column:
    """One level of nesting removed; null if the outer or any inner array is null."""
    return F.flatten(nested)


def flat_map_double(nested: Column) -> Column:
    """Every inner array doubled, then concatenated (null as ``flatten_one``)."""
    return F.flatten(F.transform(nested, lambda inner: F.transform(inner, lambda x: x * 2)))


def get_at(xs: Column, position: int) -> Column:
    """Element at a zero-based position, null when out of range (never an error)."""
    return F.get(xs, position)


def set_at(xs: Column, position: int, value) -> Column:
    """``xs`` with the element at ``position`` replaced; unchanged when too short."""
    return F.transform(xs, lambda x, i: F.when(i == position, F.lit(value)).otherwise(x))


def distinct_sorted(xs: Column) -> Column:
    """Distinct non-null elements, ascending."""
    return F.array_sort(F.array_distinct(F.filter(xs, lambda x: x.isNotNull())))


def map_get_or_default(m: Column, key, default: str) -> Column:
    """Value under ``key`` if present (even a null value), else ``default``; null map gives null."""
    present = F.array_contains(F.map_keys(m), F.lit(key))
    return F.when(m.isNull(), F.lit(None)).when(present, F.try_element_at(m, F.lit(key))).otherwise(F.lit(default))


def map_put(m: Column, key, value) -> Column:
    """``m`` with ``key`` mapped to ``value``, any old entry replaced; keys stay unique."""
    kept = F.map_filter(m, lambda k, v: k != F.lit(key))
    return F.map_concat(kept, F.create_map(F.lit(key), F.lit(value)))


def prefix_each(xs: Column, prefix: str, sep: str = "_") -> Column:
    """prefix + sep + s for every element (null elements stay null)."""
    return F.transform(xs, lambda s: F.concat(F.lit(prefix + sep), s))
