"""Times without zone as whole numbers, free of the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def microseconds(time: Column) -> Column:
    """Microseconds from 1970-01-01 to a timestamp without time zone."""
    since = time - F.lit("1970-01-01").cast("timestamp_ntz")
    return (since.cast("interval second").cast("decimal(20,6)") * 1_000_000).cast("bigint")
