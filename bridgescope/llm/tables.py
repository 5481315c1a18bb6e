"""Small helpers that the operators share."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgescope.session import checkpoint_root
from bridgescope.sources.tables import read_table

__all__ = ["in_batches", "keep", "read_table", "tokenizer_folder"]

BATCH_BYTES = 4 << 20


def in_batches(texts: DataFrame) -> DataFrame:
    """The same table, which Python then gets in Arrow batches of a bounded size, however long its texts are.

    Spark's own bound is 64 MB, of which an executor holds several copies for each task.
    """
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return texts


def keep(df: DataFrame) -> DataFrame:
    """Write a table once to the shared checkpoint folder and go on from the written copy."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def tokenizer_folder(folder: str | None = None) -> str:
    """The folder of tokenizer files: the argument, or the environment's TOKENIZER_DIR."""
    return folder or os.environ["TOKENIZER_DIR"]
