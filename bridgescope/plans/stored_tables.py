"""Tables as folders of loads, so that a reader never sees half a load.

Each load is written to a folder of its own below the table's path.  It belongs to the table once a small
file in it says whether it replaces the earlier loads or adds to them, so a load that was stopped or
refused changes nothing.  Parquet files that lie at the path itself, or at the path with ``.parquet``,
are the table's first load.  One job at a time may write to a table.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REPLACES, ADDS = "_REPLACES", "_ADDS"


def _hadoop(spark: SparkSession, path: str):
    """The file system of a path and the path in its terms."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def _children(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder; none if it is missing or a file."""
    files, root = _hadoop(spark, path)
    if not files.exists(root) or not files.getFileStatus(root).isDirectory():
        return []
    return sorted(child.getPath().getName() for child in files.listStatus(root))


def table_parts(spark: SparkSession, path: str) -> list[str]:
    """The files and folders that make up the table at ``path``, none if there is no table."""
    names = _children(spark, path)
    parts = []
    if any(not name.startswith(("load-", "_", ".")) for name in names):
        parts = [path]
    else:
        files, single = _hadoop(spark, path + ".parquet")
        if files.exists(single):
            parts = [path + ".parquet"]
    for name in names:
        if name.startswith("load-"):
            folder = f"{path.rstrip('/')}/{name}"
            marks = _children(spark, folder)
            if REPLACES in marks:
                parts = [folder]
            elif ADDS in marks:
                parts.append(folder)
    return parts


def read_stored_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The table stored at ``path``, or None when there is none."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    parts = table_parts(spark, path)
    plain = [part for part in parts if "/load-" not in part.removeprefix(path)]
    loads = [part for part in parts if part not in plain]
    tables = [reader.parquet(part) for part in plain] + ([reader.parquet(*loads)] if loads else [])
    return reduce(DataFrame.unionByName, tables) if tables else None


def stage_load(df: DataFrame, path: str) -> str:
    """Write a load that doesn't belong to the table yet, and return its folder."""
    number = sum(name.startswith("load-") for name in _children(df.sparkSession, path)) + 1
    folder = f"{path.rstrip('/')}/load-{number:08d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(folder)
    return folder


def accept_load(spark: SparkSession, folder: str, replace: bool) -> None:
    """Make a staged load part of its table, in place of the earlier loads or beside them."""
    files, mark = _hadoop(spark, f"{folder}/{REPLACES if replace else ADDS}")
    files.create(mark).close()
