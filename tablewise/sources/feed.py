"""Raw headerless bid CSV feed -> typed bid table, with a quarantine.

Input is a table of physical lines ``(file_name, line_no, line)``.  Each line
is split with the quote-aware CSV expression, validated field by field and
either typed into the 29-column bid schema or sent to quarantine with the
first reason it failed.  Resent lines (same BidId) are loaded once.
No type inference pass is made: the declared schema drives every cast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewise.functions.text import (
    TIMESTAMP_PATTERN, csv_fields, is_decimal_text, is_integer_text, parse_once,
)
from tablewise.sources.bids import BID_COLUMNS, BID_TYPES

HEADER_LINE = ",".join(BID_COLUMNS)


def split_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, n_fields, fields`` for every non-empty line."""
    split = parse_once(lines.filter(F.col("line") != ""), ["file_name", "line_no"], "fields",
                       csv_fields(F.col("line")))
    return split.select("file_name", "line_no", F.size("fields").cast("int").alias("n_fields"), "fields")


def named_fields(lines: DataFrame) -> DataFrame:
    """Lines with exactly 29 fields, each field named after its bid column (still text)."""
    split = parse_once(lines, ["file_name", "line_no"], "f", csv_fields(F.col("line")))
    split = split.filter(F.size("f") == len(BID_COLUMNS))
    return split.select(
        "file_name", "line_no",
        *[F.get(F.col("f"), i).alias(c) for i, c in enumerate(BID_COLUMNS)],
    )


def _field_ok(name: str, text: Column) -> Column:
    kind = BID_TYPES[name]
    if name == "BidId":
        return text.isNotNull() & is_integer_text(text)
    if isinstance(kind, (T.LongType, T.IntegerType)):
        ok = is_integer_text(text)
        if isinstance(kind, T.IntegerType):
            ok = ok & text.try_cast("int").isNotNull()
        return text.isNull() | ok
    if isinstance(kind, T.DoubleType):
        return text.isNull() | is_decimal_text(text)
    if isinstance(kind, T.TimestampNTZType):
        return text.isNull() | (text.rlike(TIMESTAMP_PATTERN) & text.try_cast("timestamp_ntz").isNotNull())
    return F.lit(True)


def _typed(name: str, text: Column) -> Column:
    kind = BID_TYPES[name]
    if isinstance(kind, T.StringType):
        return text.alias(name)
    return F.trim(text).try_cast(kind).alias(name) if not isinstance(kind, T.TimestampNTZType) \
        else text.try_cast(kind).alias(name)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``status`` ('skipped', 'valid', 'quarantined'), ``reason`` and its fields."""
    with_fields = parse_once(lines, ["file_name", "line_no", "line"], "_f", csv_fields(F.col("line")))
    blank = F.trim(F.col("line")) == ""
    header = F.col("line") == F.lit(HEADER_LINE)
    n = F.size("_f")
    field = {c: F.get(F.col("_f"), i) for i, c in enumerate(BID_COLUMNS)}
    # A quoted empty field is empty text in a text column and null in any other.
    field |= {c: F.nullif(field[c], F.lit("")) for c in BID_COLUMNS if not isinstance(BID_TYPES[c], T.StringType)}
    reason = F.when(n != len(BID_COLUMNS), F.concat(F.lit("expected 29 fields, got "), n.cast("string")))
    for c in BID_COLUMNS:
        reason = reason.when(~_field_ok(c, field[c]), F.lit(f"bad {c}"))
    status = F.when(blank | header, F.lit("skipped")).when(reason.isNull(), F.lit("valid")).otherwise(
        F.lit("quarantined")
    )
    return with_fields.select(
        "file_name", "line_no", "line", "_f",
        status.alias("status"),
        F.when(blank, F.lit("blank")).when(header, F.lit("header")).otherwise(reason).alias("reason"),
    )


def typed_bids(classified: DataFrame) -> DataFrame:
    """The 29 typed bid columns of valid lines (resent copies not yet removed)."""
    valid = classified.filter(F.col("status") == "valid")
    return valid.select(*[_typed(c, F.get(F.col("_f"), i)) for i, c in enumerate(BID_COLUMNS)])


def quarantine(classified: DataFrame) -> DataFrame:
    """``file_name, line_no, reason, line`` of lines that could not be loaded."""
    return classified.filter(F.col("status") == "quarantined").select(
        "file_name", "line_no", "reason", "line"
    )


@dataclass
class FeedLoad:
    """Outcome of loading a batch of feed lines."""

    bids: DataFrame
    quarantined: DataFrame
    classified: DataFrame

    def counts(self) -> DataFrame:
        """``status, lines``: loaded (valid), skipped and quarantined line counts."""
        return self.classified.groupBy("status").agg(F.count(F.lit(1)).alias("lines"))

    def write(self, folder: str) -> FeedLoad:
        """Write ``bids``, ``quarantine`` and ``counts`` below ``folder``; return the written tables."""
        spark = self.bids.sparkSession
        # Three outputs read the classified lines: parse them once.
        self.classified.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.bids.write.mode("overwrite").parquet(f"{folder}/bids")
            self.quarantined.write.mode("overwrite").parquet(f"{folder}/quarantine")
            self.counts().write.mode("overwrite").parquet(f"{folder}/counts")
        finally:
            self.classified.unpersist()
        return FeedLoad(spark.read.parquet(f"{folder}/bids"), spark.read.parquet(f"{folder}/quarantine"),
                        self.classified)


def load_feed(lines: DataFrame, bids_path: str | None = None, quarantine_path: str | None = None) -> FeedLoad:
    """Type the feed; optionally write the bid table and quarantine as Parquet."""
    classified = classify_lines(lines)
    load = FeedLoad(typed_bids(classified).dropDuplicates(["BidId"]), quarantine(classified), classified)
    if bids_path or quarantine_path:
        classified.persist(StorageLevel.MEMORY_AND_DISK)  # parse once for both outputs
        try:
            if bids_path:
                load.bids.write.mode("overwrite").parquet(bids_path)
            if quarantine_path:
                load.quarantined.write.mode("overwrite").parquet(quarantine_path)
        finally:
            classified.unpersist()
    return load
