"""Reading the landed and warehouse tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import types as T

# Schemas of the warehouse tables, as stored.
DEPOSIT_SCHEMA = T.StructType([
    T.StructField("tx_hash", T.StringType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("datetime", T.TimestampType()),
    T.StructField("from_address", T.StringType()),
    T.StructField("to_address", T.StringType()),
    T.StructField("message_hash", T.StringType()),
    T.StructField("value_eth", T.DecimalType(38, 18)),
    T.StructField("fee_eth", T.DecimalType(38, 18)),
    T.StructField("nonce", T.LongType()),
    T.StructField("gas_price", T.LongType()),
    T.StructField("gas_used", T.LongType()),
    T.StructField("log_index", T.IntegerType()),
    T.StructField("tx_index", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])

TRANSACTION_SCHEMA = T.StructType([
    T.StructField("datetime", T.TimestampType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("hash", T.StringType()),
    T.StructField("from_address", T.StringType()),
    T.StructField("to_address", T.StringType()),
    T.StructField("value_eth", T.DecimalType(38, 18)),
    T.StructField("gas_price_gwei", T.DecimalType(20, 9)),
    T.StructField("gas_used_int", T.LongType()),
    T.StructField("nonce_int", T.IntegerType()),
    T.StructField("is_error", T.BooleanType()),
    T.StructField("tx_status", T.BooleanType()),
    T.StructField("method_id", T.StringType()),
    T.StructField("function_name", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

RAW_LOG_FIELDS = ["address", "topics", "data", "blockNumber", "blockHash", "timeStamp",
                  "gasPrice", "gasUsed", "logIndex", "transactionHash", "transactionIndex"]

RAW_LOG_SCHEMA = T.StructType(
    [T.StructField("address", T.StringType()),
     T.StructField("topics", T.ArrayType(T.StringType()))]
    + [T.StructField(n, T.StringType()) for n in RAW_LOG_FIELDS[2:]])

RAW_TX_FIELDS = ["blockNumber", "timeStamp", "hash", "nonce", "blockHash", "transactionIndex",
                 "from", "to", "value", "gas", "gasPrice", "gasUsed", "isError",
                 "txreceipt_status", "input", "methodId", "functionName"]

RAW_TX_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in RAW_TX_FIELDS + ["wallet"]])

EXPLORER_PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("module", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("from_block", T.LongType()),
    T.StructField("to_block", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("result", T.StringType()),
])

CHAIN_BLOCK_SCHEMA = T.StructType([
    T.StructField("chain_id", T.LongType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("ts", T.TimestampType()),
])

SCHEMAS = {
    "bridge_deposits": DEPOSIT_SCHEMA,
    "l2_transactions": TRANSACTION_SCHEMA,
    "raw_bridge_logs": RAW_LOG_SCHEMA,
    "raw_wallet_txns": RAW_TX_SCHEMA,
    "explorer_pages": EXPLORER_PAGE_SCHEMA,
    "chain_blocks": CHAIN_BLOCK_SCHEMA,
    "product_timeline": T.StructType([T.StructField("line", T.StringType())]),
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def table_stream_path(folder: str, name: str) -> str:
    """A path pattern a streaming file source accepts for a table.

    The stream source lists a directory or a glob; the one-character class
    makes a glob that matches the table whether it is stored as one file or
    as a folder of files.
    """
    return os.path.join(folder, f"{name}.parque[t]")


def read_if_present(reader: DataFrameReader, path: str) -> DataFrame | None:
    """The Parquet table at a path, or None if there is none; any other error is raised."""
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        # A folder without data files has no schema to infer.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder, read with its declared schema when it has one.

    Declaring the schema skips footer inference at planning time and keeps
    the column types fixed whatever the files hold.  Months, days and hours
    are computed in the session time zone, so reading pins it to UTC.
    """
    from bridgescope.session import prepare_session
    prepare_session(spark)
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
