"""Whitespace-separated numeric text files -> arrays of doubles, with a quarantine.

File names carry the expected width: ``points_d<D>_...`` files hold D feature
values and a label per line (width D + 1); ``values_...`` files hold one
number per line.  Tokens are maximal runs of non-white-space; a line is valid
when it has exactly the expected number of tokens and each is a finite
decimal number.  Lines without tokens and comment lines (first token starting
with '#') are skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.functions.text import double_text, is_decimal_text, parse_once, whitespace_tokens

POINTS_FILE = r"(^|/)points_d([0-9]+)_[^/]*$"
VALUES_FILE = r"(^|/)values_[^/]*$"


def point_dimension(file_name: Column) -> Column:
    """D of a 'points_d<D>_...' file name, else null."""
    d = F.regexp_extract(file_name, POINTS_FILE, 2)
    return F.when(d != "", d.cast("int"))


def expected_width(file_name: Column) -> Column:
    return F.when(point_dimension(file_name).isNotNull(), point_dimension(file_name) + 1).when(
        file_name.rlike(VALUES_FILE), F.lit(1)
    )


def _finite_token(t: Column) -> Column:
    return is_decimal_text(t)


def classify(lines: DataFrame) -> DataFrame:
    """Every line with ``status`` ('skipped', 'valid', 'quarantined'), ``reason`` and ``values``."""
    base = parse_once(lines, ["file_name", "line_no", "line"], "_t", whitespace_tokens(F.col("line")))
    base = base.withColumn("_w", expected_width(F.col("file_name")))
    skipped = (F.size("_t") == 0) | F.get(F.col("_t"), 0).startswith("#")
    reason = (
        F.when(F.col("_w").isNull(), F.lit("unknown file kind"))
        .when(F.size("_t") != F.col("_w"),
              F.concat(F.lit("expected "), F.col("_w").cast("string"), F.lit(" tokens, got "),
                       F.size("_t").cast("string")))
        .when(~F.forall("_t", _finite_token), F.lit("not a finite number"))
    )
    status = F.when(skipped, F.lit("skipped")).when(reason.isNull(), F.lit("valid")).otherwise(F.lit("quarantined"))
    return base.select(
        "file_name", "line_no", "line", status.alias("status"),
        F.when(skipped, F.lit("blank or comment")).otherwise(reason).alias("reason"),
        F.transform("_t", lambda t: t.try_cast("double")).alias("values"),
    )


@dataclass
class NumberScan:
    rows: DataFrame
    quarantined: DataFrame


def scan(lines: DataFrame, quarantine_path: str | None = None) -> NumberScan:
    """``file_name, line_no, values`` of valid lines, and the quarantine."""
    c = classify(lines)
    rows = c.filter(F.col("status") == "valid").select("file_name", "line_no", "values")
    bad = c.filter(F.col("status") == "quarantined").select("file_name", "line_no", "reason", "line")
    if quarantine_path:
        bad.write.mode("overwrite").parquet(quarantine_path)
    return NumberScan(rows, bad)


def points(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, features, label`` of valid lines of points files."""
    rows = scan(lines.filter(F.col("file_name").rlike(POINTS_FILE))).rows
    return rows.select(
        "file_name", "line_no",
        F.when(F.size("values") > 0, F.slice("values", 1, F.greatest(F.size("values") - 1, F.lit(0)))).alias("features"),
        # Labels are written as integers; a fractional one rounds to the nearest (halves away from zero).
        F.round(F.try_element_at("values", F.lit(-1))).try_cast("int").alias("label"),
    )


def scalar_values(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, value`` of valid lines of values files."""
    rows = scan(lines.filter(F.col("file_name").rlike(VALUES_FILE))).rows
    return rows.select("file_name", "line_no", F.get(F.col("values"), 0).alias("value"))


def points_text(points_df: DataFrame) -> Column:
    """Features then integer label, single-space separated, no trailing space."""
    feats = F.transform("features", double_text)
    return F.concat_ws(" ", feats, F.col("label").cast("string"))


def write_text(df: DataFrame, line_col: str, path: str, order: list[str] | None = None) -> None:
    """Write one text line per row as a folder of part files (no header)."""
    out = df.sortWithinPartitions(*order) if order else df
    out.select(F.col(line_col).alias("value")).write.mode("overwrite").text(path)
