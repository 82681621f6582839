"""Attribute drift on small tables made up for the test."""

import pytest

from tablewise.operators.drift import attribute_drift

COLUMNS = "color string, size double"


def drift(spark, old, new):
    found = attribute_drift(spark.createDataFrame(old, COLUMNS), spark.createDataFrame(new, COLUMNS), ["color"], ["size"])
    return {r.attribute: tuple(r)[1:] for r in found.collect()}


def test_distances_by_hand(spark):
    old = [("red", 1.0), ("red", 2.0), ("blue", 2.0), (None, None)]
    new = [("red", 2.0), ("Red", 3.0)]
    found = drift(spark, old, new)
    # Shares: red 2/3 and 1/2, blue 1/3 and 0, Red 0 and 1/2.
    assert found["color"] == (0.25, 0.0, pytest.approx(0.5), 1)
    # Up to 2.0 lie all old values and half of the new ones.
    assert found["size"] == (0.25, 0.0, pytest.approx(0.5), None)


def test_equal_and_separate_sides(spark):
    rows = [(c, float(i)) for i, c in enumerate("aabbbcd")]
    assert {r[2] for r in drift(spark, rows, rows * 3).values()} == {0.0}
    assert {r[2] for r in drift(spark, rows, [("x", 50.0), ("y", 60.0)]).values()} == {1.0}


def test_sides_without_rows_or_values(spark):
    assert drift(spark, [], []) == {"color": (None, None, None, 0), "size": (None, None, None, None)}
    assert drift(spark, [], [("a", 1.0)]) == {"color": (None, 0.0, None, 1), "size": (None, 0.0, None, None)}
    assert drift(spark, [("a", 1.0)], [(None, None)]) == {"color": (0.0, 1.0, None, 0), "size": (0.0, 1.0, None, None)}
