"""Headerless CSV files -> a typed table, with columns given by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_headerless_csv(
    spark: SparkSession, path: str, schema: str | StructType, line_breaks_in_text: bool = True, mode: str = "FAILFAST"
) -> DataFrame:
    """The records of the CSV files at ``path``, their fields named and typed by ``schema`` in order.

    Text may stand in double quotes, with inner quotes doubled.  An empty field is
    null, quoted or not.  No pass is made to infer types.  A record that does not
    fit the schema fails the read; with ``mode='PERMISSIVE'`` what does not fit is
    null, with ``'DROPMALFORMED'`` the record is left out.  Without line breaks in
    quoted text (``line_breaks_in_text=False``) large files are split among tasks;
    otherwise each file is streamed by one task.
    """
    return spark.read.csv(
        path, schema=schema, header=False, multiLine=line_breaks_in_text, lineSep="\n", quote='"', escape='"',
        nullValue="", emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, mode=mode,
    )
