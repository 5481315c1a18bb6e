"""Incremental (streaming) versions of the ingest, decode and model jobs.

Sources are Parquet folders (or globs) read with ``readStream``; every job
runs with ``trigger(availableNow=True)`` by default, so a scheduled run
processes what has landed and stops, and the next run resumes from the
checkpoint.  No job uses a watermark: pages and transactions arrive per
wallet, not in time order, so a watermark would drop valid history.

Exactly-once output comes from two mechanisms:

* stateless jobs write through the Parquet file sink, whose commit log in
  the output folder lists only files of committed batches;
* jobs whose output rows change write each micro-batch into its own folder
  ``batch_id=<n>`` with ``overwrite``, so a batch replayed after a failure
  replaces its own output instead of adding to it.  Readers take, per key,
  the row of the highest batch id (:func:`latest_versions`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bridgescope.functions.calendar import month_text
from bridgescope.operators import activity, decode, marts, staging
from bridgescope.session import prepare_session
from bridgescope.sources import explorer
from bridgescope.sources.tables import RAW_TX_FIELDS, read_if_present


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    prepare_session(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now
             else writer.trigger(processingTime="10 seconds")).start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def write_version(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows into ``folder/batch_id=<n>``, replacing a replay."""
    df.write.mode("overwrite").parquet(os.path.join(folder, f"batch_id={int(batch_id)}"))


def read_versions(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All written versions, or an empty table before the first batch."""
    found = read_if_present(spark.read, folder)
    if found is not None:
        return found
    return spark.createDataFrame(
        [], T.StructType(schema.fields + [T.StructField("batch_id", T.IntegerType())]))


def latest_versions(versions: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row written by the highest batch id (a partial ``max_by`` per key)."""
    values = [c for c in versions.columns if c not in keys and c != "batch_id"]
    packed = versions.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return packed.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


class KeyedVersions:
    """Rows keyed by ``keys``, written per micro-batch, read as the newest row per key.

    ``versions/batch_id=<n>`` holds what batch ``n`` changed.  Every
    ``snapshot_every`` batches the current state is also written to
    ``snapshots/batch_id=<n>``; a reader takes the newest snapshot and only
    the versions after it (both by partition pruning), so reads stay bounded
    however many batches have run.  Nothing is ever deleted or rewritten
    except a replayed batch's own folders.
    """

    def __init__(self, base: str, keys: list[str], schema: T.StructType,
                 snapshot_every: int = 20):
        self.base, self.keys, self.schema = base, keys, schema
        self.snapshot_every = snapshot_every
        self.versions = os.path.join(base, "versions")
        self.snapshots = os.path.join(base, "snapshots")

    def _latest_snapshot(self, spark: SparkSession, versions: DataFrame) -> int | None:
        """The newest snapshot older than the newest version: that batch ended, so it is whole."""
        found = read_if_present(spark.read, self.snapshots)
        newest = versions.agg(F.max("batch_id").alias("m")).first()["m"]
        if found is None or newest is None:
            return None
        return found.filter(F.col("batch_id") < newest).agg(F.max("batch_id").alias("m")).first()["m"]

    def current(self, spark: SparkSession) -> DataFrame:
        recent = read_versions(spark, self.versions, self.schema)
        snap = self._latest_snapshot(spark, recent)
        if snap is None:
            return latest_versions(recent, self.keys)
        base = spark.read.parquet(self.snapshots).filter(F.col("batch_id") == snap)
        newer = recent.filter(F.col("batch_id") > snap)
        return latest_versions(base.unionByName(newer), self.keys)

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_version(df, self.versions, batch_id)
        if self.snapshot_every and (batch_id + 1) % self.snapshot_every == 0:
            snapshot = self.current(df.sparkSession).select(*self.schema.fieldNames())
            write_version(snapshot, self.snapshots, batch_id)


# ---- stateless jobs through the file sink ---------------------------------

def decode_logs_stream(spark: SparkSession, source: str, schema: T.StructType, out_dir: str,
                       checkpoint: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Decode raw bridge logs as they land and append typed rows to ``out_dir``."""
    raw = read_stream(spark, source, schema, max_files_per_trigger)
    writer = (decode.decode_bridge_logs(raw).writeStream.format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    return _run(writer, available_now)


def ingest_wallet_pages_stream(spark: SparkSession, source: str, schema: T.StructType,
                               out_dir: str, checkpoint: str,
                               max_files_per_trigger: int | None = None,
                               available_now: bool = True):
    """Unwrap landed transaction pages into raw rows and failed-page reports.

    Each micro-batch writes ``raw/batch_id=<n>`` and ``errors/batch_id=<n>``, and a
    replayed batch overwrites its own folders.  The checkpoint keeps the page ids seen, so
    a page landed again adds nothing; pages without an id are told apart by their content.
    """
    pages = read_stream(spark, source, schema, max_files_per_trigger)
    content = F.when(F.col("page_id").isNull(), F.xxhash64(*schema.fieldNames()))
    pages = pages.withColumn("_content", content).dropDuplicates(["page_id", "_content"]).drop("_content")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows, errors = explorer.land_wallet_pages(batch)
        write_version(rows, os.path.join(out_dir, "raw"), batch_id)
        write_version(errors, os.path.join(out_dir, "errors"), batch_id)

    writer = pages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def ingested_pages(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The raw transaction rows and the failed pages written so far."""
    raw_schema = T.StructType([T.StructField("page_id", T.LongType()),
                               T.StructField("wallet", T.StringType())]
                              + [T.StructField(n, T.StringType()) for n in RAW_TX_FIELDS])
    err_schema = T.StructType([T.StructField("page_id", T.LongType()),
                               T.StructField("status", T.StringType()),
                               T.StructField("message", T.StringType())])
    rows = read_versions(spark, os.path.join(out_dir, "raw"), raw_schema).drop("batch_id")
    errors = read_versions(spark, os.path.join(out_dir, "errors"), err_schema).drop("batch_id")
    return rows.select(*raw_schema.fieldNames()), errors.select(*err_schema.fieldNames())


# ---- stateful jobs ---------------------------------------------------------

def dedupe_transactions_stream(spark: SparkSession, source: str, schema: T.StructType,
                               out_dir: str, checkpoint: str,
                               max_files_per_trigger: int | None = None,
                               available_now: bool = True, snapshot_every: int = 20):
    """Keep one normalized row per hash as raw pages land, across batches and restarts.

    The state store holds, per hash, the least copy in order of all raw
    columns; when a later batch brings a smaller copy the hash's row is
    rewritten, so the result does not depend on arrival order.
    """
    raw = read_stream(spark, source, schema, max_files_per_trigger)
    cols = [c for c in schema.fieldNames()]
    best = raw.groupBy("hash").agg(F.min(F.struct(*cols)).alias("_first"),
                                   F.count(F.lit(1)).alias("copies"))

    table = _dedupe_table(out_dir, snapshot_every)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*[F.col(f"_first.{c}").alias(c) for c in cols], "copies")
        table.write(decode.normalize_fields(rows, also=("copies",)), batch_id)

    writer = (best.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def _dedupe_table(out_dir: str, snapshot_every: int = 20) -> KeyedVersions:
    from bridgescope.sources.tables import TRANSACTION_SCHEMA
    schema = T.StructType([f for f in TRANSACTION_SCHEMA.fields if f.name != "loaded_at"]
                          + [T.StructField("copies", T.LongType())])
    return KeyedVersions(out_dir, ["hash"], schema, snapshot_every)


def deduped_transactions(spark: SparkSession, out_dir: str) -> DataFrame:
    return _dedupe_table(out_dir).current(spark).select(*decode.NORMALIZED_TX_COLUMNS)


def removed_duplicates(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row: the raw rows read so far, their distinct hashes and the duplicates removed."""
    total = F.coalesce(F.sum("copies"), F.lit(0))
    return _dedupe_table(out_dir).current(spark).agg(
        total.alias("raw_rows"), F.count(F.lit(1)).alias("distinct_hashes"),
        (total - F.count(F.lit(1))).alias("duplicates_removed"))


def user_cohorts_stream(spark: SparkSession, source: str, schema: T.StructType, out_dir: str,
                        checkpoint: str, start: str = staging.WINDOW_START,
                        end: str = staging.WINDOW_END,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        snapshot_every: int = 20):
    """Maintain each depositor's cohort as deposits arrive, in any order.

    A streaming aggregation keeps earliest time, count and ETH per wallet in
    the state store; a late, earlier deposit moves the cohort.
    """
    deposits = read_stream(spark, source, schema, max_files_per_trigger)
    state = staging.stage_deposits(deposits, start, end).groupBy(
        F.col("from_address").alias("user_address")).agg(
        F.min("block_timestamp").alias("first_bridge_timestamp"),
        F.count(F.lit(1)).alias("total_bridge_count"),
        F.sum("value_eth").alias("total_bridged_eth"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "user_address", "first_bridge_timestamp",
            F.to_date("first_bridge_timestamp").alias("first_bridge_date"),
            month_text("first_bridge_timestamp").alias("cohort_month"),
            "total_bridge_count", "total_bridged_eth")
        table.write(rows, batch_id)

    table = KeyedVersions(out_dir, ["user_address"], COHORT_SCHEMA, snapshot_every)

    writer = (state.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


COHORT_SCHEMA = T.StructType([
    T.StructField("user_address", T.StringType()),
    T.StructField("first_bridge_timestamp", T.TimestampType()),
    T.StructField("first_bridge_date", T.DateType()),
    T.StructField("cohort_month", T.StringType()),
    T.StructField("total_bridge_count", T.LongType()),
    T.StructField("total_bridged_eth", T.DecimalType(38, 18)),
])


def current_cohorts(spark: SparkSession, out_dir: str) -> DataFrame:
    table = KeyedVersions(out_dir, ["user_address"], COHORT_SCHEMA)
    return table.current(spark).select(*COHORT_SCHEMA.fieldNames())


RECIPIENT_MONTH_SCHEMA = T.StructType([
    T.StructField("user_address", T.StringType()),
    T.StructField("activity_month", T.StringType()),
    T.StructField("to_address", T.StringType()),
    T.StructField("transactions", T.LongType()),
    T.StructField("days", T.IntegerType()),
    T.StructField("eth", T.DecimalType(38, 18)),
    T.StructField("first_tx", T.TimestampType()),
    T.StructField("last_tx", T.TimestampType()),
    T.StructField("successful", T.LongType()),
    T.StructField("failed", T.LongType()),
])

WALLET_DAY_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("from_address", T.StringType()),
    T.StructField("deposits", T.LongType()),
    T.StructField("eth", T.DecimalType(38, 18)),
])


def _recipient_months(out_dir: str, snapshot_every: int = 20) -> KeyedVersions:
    return KeyedVersions(out_dir, ["user_address", "activity_month", "to_address"],
                         RECIPIENT_MONTH_SCHEMA, snapshot_every)


def monthly_activity_stream(spark: SparkSession, source: str, schema: T.StructType,
                            out_dir: str, checkpoint: str,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True, snapshot_every: int = 20):
    """Maintain monthly activity as transactions arrive, late ones included.

    The state store keeps one row per (sender, month, recipient), so distinct recipients are
    a count of rows when :func:`current_monthly_activity` rolls them up.
    """
    txs = staging.stage_transactions(read_stream(spark, source, schema, max_files_per_trigger))
    state = activity.recipient_months(txs)
    table = _recipient_months(out_dir, snapshot_every)
    writer = (state.writeStream.outputMode("update").foreachBatch(table.write)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def current_monthly_activity(spark: SparkSession, out_dir: str) -> DataFrame:
    return activity.monthly_activity_of_recipients(_recipient_months(out_dir).current(spark))


def _wallet_days(out_dir: str, snapshot_every: int = 20) -> KeyedVersions:
    return KeyedVersions(out_dir, ["date", "from_address"], WALLET_DAY_SCHEMA, snapshot_every)


def daily_flows_stream(spark: SparkSession, source: str, schema: T.StructType, out_dir: str,
                       checkpoint: str, start: str = staging.WINDOW_START,
                       end: str = staging.WINDOW_END,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       snapshot_every: int = 20):
    """Maintain daily bridge inflow as deposits arrive, late ones included.

    The state store keeps one row per (day, wallet).  First days follow from these rows when
    :func:`current_daily_flows` reads them, so no batch depends on what an earlier one wrote.
    """
    deposits = staging.stage_deposits(
        read_stream(spark, source, schema, max_files_per_trigger), start, end)
    table = _wallet_days(out_dir, snapshot_every)
    writer = (marts.wallet_days(deposits).writeStream.outputMode("update").foreachBatch(table.write)
              .option("checkpointLocation", checkpoint))
    return _run(writer, available_now)


def current_daily_flows(spark: SparkSession, out_dir: str) -> DataFrame:
    days = _wallet_days(out_dir).current(spark)
    first = days.groupBy(F.col("from_address").alias("user_address")).agg(
        F.min("date").alias("first_bridge_date"))
    return marts.flows_of_wallet_days(days, first)


def _final_state_statements() -> dict[str, str]:
    """DuckDB statements of what each stream's output equals once every row has landed."""
    from bridgescope.operators.activity import MONTHLY_ACTIVITY_SQL
    from bridgescope.operators.cohorts import USER_COHORTS_SQL
    from bridgescope.operators.decode import DECODE_BRIDGE_LOGS_SQL, NORMALIZE_TRANSACTIONS_SQL
    from bridgescope.operators.marts import DAILY_BRIDGE_FLOWS_SQL
    from bridgescope.plans.models import self_contained
    from bridgescope.sources.explorer import LAND_WALLET_PAGES_SQL
    return {
        "decode": DECODE_BRIDGE_LOGS_SQL,
        "pages": LAND_WALLET_PAGES_SQL,
        "dedupe": NORMALIZE_TRANSACTIONS_SQL,
        "cohorts": self_contained(USER_COHORTS_SQL),
        "monthly": self_contained(MONTHLY_ACTIVITY_SQL),
        "daily": self_contained(DAILY_BRIDGE_FLOWS_SQL),
    }


_FINAL = _final_state_statements()
STREAMING_DEPOSIT_DECODE_SQL = _FINAL["decode"]
INGEST_PAGES_INCREMENTALLY_SQL = _FINAL["pages"]
STREAMING_TRANSACTION_DEDUPE_SQL = _FINAL["dedupe"]
STREAMING_USER_COHORTS_SQL = _FINAL["cohorts"]
STREAMING_MONTHLY_ACTIVITY_SQL = _FINAL["monthly"]
STREAMING_DAILY_BRIDGE_FLOWS_SQL = _FINAL["daily"]
