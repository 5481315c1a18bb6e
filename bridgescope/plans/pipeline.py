"""End-to-end runs: raw explorer data to the published marts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgescope.operators import decode, quality
from bridgescope.plans import warehouse
from bridgescope.plans.models import SHARED_MODELS, Models, write_models
from bridgescope.plans.stored_tables import read_stored_table
from bridgescope.session import run_folder
from bridgescope.sources import explorer
from bridgescope.sources.tables import DEPOSIT_SCHEMA, TRANSACTION_SCHEMA


def deposits_from_raw(raw_logs: DataFrame, address: str, topic0: str) -> DataFrame:
    """Typed deposits of one bridge contract and event from raw logs.

    Exact repeated raw rows (overlapping pages) count once; rows without a
    time, sender or value cannot be deposits and are dropped.
    """
    scanned = explorer.scan_event_logs(raw_logs, address, topic0).dropDuplicates()
    decoded = decode.decode_bridge_logs(scanned).filter(
        F.col("datetime").isNotNull() & F.col("from_address").isNotNull()
        & F.col("value_eth").isNotNull())
    return warehouse.conform(decoded, DEPOSIT_SCHEMA, warehouse.DEFAULT_LOADED_AT)


def transactions_from_raw(raw_txs: DataFrame) -> DataFrame:
    """Typed transactions, one per hash, with a known time."""
    normalized = decode.normalize_transactions(raw_txs).filter(F.col("datetime").isNotNull())
    return warehouse.conform(normalized, TRANSACTION_SCHEMA, warehouse.DEFAULT_LOADED_AT)


def validation_reports(raw_logs: DataFrame, deposits: DataFrame, raw_txs: DataFrame,
                       txs: DataFrame) -> DataFrame:
    """Both reconciliation reports in one table, tagged with the input they check."""
    logs = quality.validate_logs(raw_logs, deposits).withColumn("input", F.lit("bridge_logs"))
    trans = quality.validate_transactions(raw_txs, txs).withColumn("input", F.lit("transactions"))
    return logs.unionByName(trans)


def retention_from_raw(raw_logs: DataFrame, raw_txs: DataFrame, out_dir: str,
                       address: str, topic0: str, **model_params) -> DataFrame:
    """The retention matrix computed straight from raw logs and raw transactions.

    Decodes and normalizes both inputs, writes their validation reports,
    publishes the four marts below ``out_dir`` and returns the written
    retention matrix.
    """
    spark = raw_logs.sparkSession
    # Decode and normalize once into typed tables; every model below reads
    # these files (with column pruning) instead of re-decoding the raw rows.
    scanned = explorer.scan_event_logs(raw_logs, address, topic0).dropDuplicates()
    decoded_dir = os.path.join(out_dir, "decoded_logs")
    normalized_dir = os.path.join(out_dir, "normalized_transactions")
    decode.decode_bridge_logs(scanned).write.mode("overwrite").parquet(decoded_dir)
    decode.normalize_transactions(raw_txs).write.mode("overwrite").parquet(normalized_dir)
    decoded = spark.read.parquet(decoded_dir)
    normalized = spark.read.parquet(normalized_dir)
    reports = validation_reports(scanned, decoded, raw_txs, normalized)
    reports.write.mode("overwrite").parquet(os.path.join(out_dir, "validation"))
    deposits = warehouse.conform(
        decoded.filter(F.col("datetime").isNotNull() & F.col("from_address").isNotNull()
                       & F.col("value_eth").isNotNull()),
        DEPOSIT_SCHEMA, warehouse.DEFAULT_LOADED_AT)
    txs = warehouse.conform(normalized.filter(F.col("datetime").isNotNull()),
                            TRANSACTION_SCHEMA, warehouse.DEFAULT_LOADED_AT)
    models = Models(deposits, txs, store=write_models(os.path.join(out_dir, "shared"), SHARED_MODELS), **model_params)
    warehouse.publish_models(models.views(), models.marts(), os.path.join(out_dir, "marts"))
    return (spark.read.parquet(os.path.join(out_dir, "marts", "cohort_retention"))
            .orderBy("cohort_month", "user_segment", "months_since_bridge"))


def _parse_and_validate(raw_logs: DataFrame, raw_txs: DataFrame, folder: str
                        ) -> dict[str, tuple[DataFrame, DataFrame, bool]]:
    """Per warehouse table its raw rows, the typed rows and whether validation passes.

    Typed rows and validation reports are written below ``folder``.
    """
    spark = raw_logs.sparkSession
    found = {}
    for name, raw, parse, validate in (
            ("bridge_deposits", raw_logs, decode.decode_bridge_logs, quality.validate_logs),
            ("l2_transactions", raw_txs, decode.normalize_transactions, quality.validate_transactions)):
        parsed_dir, report_dir = (os.path.join(folder, part, name) for part in ("parsed", "validation"))
        parse(raw).write.parquet(parsed_dir)
        parsed = spark.read.parquet(parsed_dir)
        validate(raw, parsed).write.parquet(report_dir)
        found[name] = raw, parsed, quality.passed(spark.read.parquet(report_dir))
    return found


def load_with_quarantine(raw_logs: DataFrame, raw_txs: DataFrame, folder: str,
                         loaded_at: dt.datetime = warehouse.DEFAULT_LOADED_AT) -> DataFrame:
    """Load both warehouse tables below ``folder`` from raw rows that may be repeated or bad.

    Good rows replace the tables, bad ones are written to ``quarantine`` with the constraints that they
    break, and the validation reports to ``validation``.  One row per table: the raw rows, how many of
    them repeat others, were set aside or loaded, and whether validation passes.
    """
    spark, rows = raw_logs.sparkSession, []
    for name, (raw, parsed, passed) in _parse_and_validate(raw_logs, raw_txs, folder).items():
        result = warehouse.load_good_rows(parsed, name, os.path.join(folder, name),
                                          os.path.join(folder, "quarantine", name), loaded_at)
        raw_rows = raw.count()
        rows.append((name, raw_rows, raw_rows - result.quarantined_rows - result.loaded_rows,
                     result.quarantined_rows, result.loaded_rows, passed))
    return spark.createDataFrame(rows, "table_name string, raw_rows long, repeated_rows long, "
                                       "quarantined_rows long, loaded_rows long, validation_passed boolean")


def refresh_from_pages(spark: SparkSession, pages: DataFrame, warehouse_dir: str,
                       marts_dir: str, address: str, topic0: str,
                       loaded_at: dt.datetime = warehouse.DEFAULT_LOADED_AT) -> DataFrame:
    """One scheduled run: landed pages to raw rows, decode, validate, load, publish.

    Rows that are new and keep the constraints are added to the warehouse tables; bad ones are set aside
    and don't hold up the others.  The marts are rebuilt from what the warehouse then holds.  Returns a
    row per table, with the rows added and set aside and the verdict of validation, then one per model.
    """
    raw_logs, log_errors = explorer.land_bridge_logs(pages, address, topic0)
    raw_txs, tx_errors = explorer.land_wallet_pages(pages)
    work_dir = run_folder(spark, "refresh")
    log_errors.unionByName(tx_errors).write.parquet(os.path.join(work_dir, "page_errors"))
    # Land once; parsing and validation read the files.
    landed = []
    for name, raw in (("raw_bridge_logs", raw_logs), ("raw_wallet_txns", raw_txs)):
        raw.drop("page_id").write.parquet(os.path.join(work_dir, name))
        landed.append(spark.read.parquet(os.path.join(work_dir, name)))
    loads = []
    for name, (_, parsed, passed) in _parse_and_validate(*landed, work_dir).items():
        result = warehouse.load_good_rows(parsed, name, os.path.join(warehouse_dir, name),
                                          os.path.join(work_dir, "quarantine", name), loaded_at, "append")
        loads.append((name, "loaded", result.rows_after, result.loaded_rows, result.quarantined_rows, passed))
    deposits = read_stored_table(spark, os.path.join(warehouse_dir, "bridge_deposits"))
    txs = read_stored_table(spark, os.path.join(warehouse_dir, "l2_transactions"))
    models = Models(deposits, txs, store=write_models(os.path.join(work_dir, "models"), SHARED_MODELS))
    published = warehouse.publish_models(models.views(), models.marts(), marts_dir)
    status = spark.createDataFrame(loads, "name string, outcome string, row_count long, rows_added long, "
                                          "rows_set_aside long, validation_passed boolean")
    return status.unionByName(published.select(F.col("model").alias("name"), F.col("materialized").alias("outcome"),
                                               "row_count"), allowMissingColumns=True)


def _retention_from_raw_sql() -> str:
    from bridgescope.operators.decode import DECODE_BRIDGE_LOGS_SQL, NORMALIZE_TRANSACTIONS_SQL
    from bridgescope.operators.retention import COHORT_RETENTION_SQL
    from bridgescope.plans.models import self_contained
    from bridgescope.sources.explorer import SCAN_EVENT_LOGS_SQL
    decoded = DECODE_BRIDGE_LOGS_SQL.replace(
        "from raw_bridge_logs", f"from (select distinct * from ({SCAN_EVENT_LOGS_SQL})) s")
    inputs = {
        "bridge_deposits": f"""select *, timestamptz '2026-01-27 00:00:00+00' as loaded_at
            from ({decoded}) d
            where datetime is not null and from_address is not null and value_eth is not null""",
        "l2_transactions": f"""select *, timestamptz '2026-01-27 00:00:00+00' as loaded_at
            from ({NORMALIZE_TRANSACTIONS_SQL}) n where datetime is not null""",
    }
    return self_contained(COHORT_RETENTION_SQL, inputs)


RETENTION_FROM_RAW_SQL = _retention_from_raw_sql()


def _load_with_quarantine_sql() -> str:
    from bridgescope.operators.decode import DECODE_BRIDGE_LOGS_SQL, NORMALIZE_TRANSACTIONS_SQL
    parts, answers = [], []
    for name, raw, parsed, check, rules in (
            ("bridge_deposits", "raw_bridge_logs", DECODE_BRIDGE_LOGS_SQL, quality.VALIDATE_BRIDGE_LOGS_SQL,
             quality.DEPOSIT_CONSTRAINTS),
            ("l2_transactions", "raw_wallet_txns", NORMALIZE_TRANSACTIONS_SQL, quality.VALIDATE_TRANSACTIONS_SQL,
             quality.TRANSACTION_CONSTRAINTS)):
        bad = " or ".join([f"{c} is null" for c in rules["not_null"]]
                          + [f"coalesce(length({c}), 0) > {n}" for c, n in rules["max_length"].items()])
        parts.append(f"""
d_{name} as (select distinct * from ({parsed})),
g_{name} as (select *, count(*) over (partition by {", ".join(rules["key"])}) as k from d_{name} where not ({bad})),
n_{name} as (select (select count(*) from {raw}) as r, (select count(*) from d_{name}) as d,
                    (select count(*) from g_{name} where k = 1) as g)""")
        answers.append(f"""select '{name}' as table_name, r as raw_rows, r - d as repeated_rows,
  d - g as quarantined_rows, g as loaded_rows,
  (select count(*) from ({check}) where severity = 'error' and violations <> 0) = 0 as validation_passed
from n_{name}""")
    return "with " + ",".join(parts) + "\n" + "\nunion all\n".join(answers)


LOAD_WITH_QUARANTINE_SQL = _load_with_quarantine_sql()


def _replace_deposit_period_sql() -> str:
    from bridgescope.operators.decode import DECODE_BRIDGE_LOGS_SQL
    rules = quality.DEPOSIT_CONSTRAINTS
    bad = " or ".join([f"{c} is null" for c in rules["not_null"]]
                      + [f"coalesce(length({c}), 0) > {n}" for c, n in rules["max_length"].items()])
    columns = ", ".join(f'"{c}"' for c in DEPOSIT_SCHEMA.fieldNames() if c != "loaded_at")
    inside = "datetime >= timestamptz '2025-06-01 00:00:00+00' and datetime < timestamptz '2025-07-01 00:00:00+00'"
    return f"""
with d as (select distinct * from ({DECODE_BRIDGE_LOGS_SQL})),
g as (select *, count(*) over (partition by tx_hash, log_index) as k from d where not ({bad})),
f as (select * from g where k = 1 and {inside})
select {columns}, loaded_at from bridge_deposits b where not ({inside})
  and not exists (select 1 from f where f.tx_hash = b.tx_hash and f.log_index = b.log_index)
union all select {columns}, timestamptz '2026-01-27 00:00:00+00' from f
"""


REPLACE_DEPOSIT_PERIOD_SQL = _replace_deposit_period_sql()
