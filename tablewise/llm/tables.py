"""Shared steps of the training-data operators: reading tables and cutting lineage."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewise.workspace import scratch_path, table_path


_with_package: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application.

    Executors import it as a module, so what a worker has learnt (the ids of
    common words, say) serves all tasks that it runs.
    """
    context = spark.sparkContext
    if context.applicationId not in _with_package:
        root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
        archive = os.path.join(tempfile.mkdtemp(prefix="tablewise-code-"), "tablewise")
        context.addPyFile(shutil.make_archive(archive, "zip", root, "tablewise"))
        _with_package.add(context.applicationId)


def map_batches(df: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` for functions of this package."""
    send_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores behind it where ``df`` has such a column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """An Arrow batch of row tuples in the order of ``schema``."""
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return a frame reading it back.

    What follows may read it several times without repeating the work, and a
    lost executor costs no more than the tasks that it was running.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
