"""Warehouse loads: constraint checks before any write, refreshes, merges, status.

Tables live as folders of loads below a warehouse folder, one per table (see
``stored_tables``).  A batch is written once, checked there by one aggregate
(plus a key shuffle), and becomes part of the table only if it passes; so a
bad or stopped load never truncates or pollutes a table.  Row counts come
from the footers of the written files.

``load_table`` takes all of a batch or nothing.  ``load_good_rows`` sets bad
rows aside and takes the rest.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bridgescope.operators import quality
from bridgescope.plans.stored_tables import accept_load, read_stored_table, stage_load
from bridgescope.session import run_folder
from bridgescope.sources.tables import DEPOSIT_SCHEMA, TRANSACTION_SCHEMA

DEFAULT_LOADED_AT = dt.datetime(2026, 1, 27, tzinfo=dt.timezone.utc)

TABLES = {
    "bridge_deposits": (DEPOSIT_SCHEMA, quality.DEPOSIT_CONSTRAINTS),
    "l2_transactions": (TRANSACTION_SCHEMA, quality.TRANSACTION_CONSTRAINTS),
}

STATUS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("rows_after", T.LongType()),
])


@dataclass
class LoadResult:
    table_name: str
    status: str
    rows_loaded: int
    rows_after: int
    violations: list[tuple[str, str, int]] = field(default_factory=list)


def conform(df: DataFrame, schema: T.StructType, loaded_at: dt.datetime) -> DataFrame:
    """Columns in table order and type, with ``loaded_at`` stamped on every row."""
    cols = []
    for f in schema.fields:
        if f.name == "loaded_at":
            cols.append(F.lit(loaded_at).cast("timestamp").alias("loaded_at"))
        elif f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def check_constraints(df: DataFrame, contract: dict) -> list[tuple[str, str, int]]:
    """The violated constraints with their counts (an empty list passes)."""
    rows = quality.constraint_violations(df, contract).collect()
    return [(r["constraint"], r["column"], int(r["violations"])) for r in rows
            if r["violations"]]


def _write_counted(df: DataFrame, path: str, mode: str) -> int:
    """Write ``df`` and return the rows the table then holds.

    The count reads only the Parquet footers of the written files.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path).count()


def load_table(df: DataFrame, table_name: str, target: str,
               loaded_at: dt.datetime = DEFAULT_LOADED_AT, mode: str = "overwrite"
               ) -> LoadResult:
    """Check a batch against the table's constraints, then write all of it or nothing.

    ``mode`` is ``overwrite`` or ``append``.  On append a batch is also
    refused when any of its keys already exists in the target.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    schema, contract = TABLES[table_name]
    spark = df.sparkSession
    current = read_stored_table(spark, target, schema)
    before = current.count() if current is not None else 0
    folder = stage_load(conform(df, schema, loaded_at), target)
    batch = spark.read.schema(schema).parquet(folder)
    violations = check_constraints(batch, contract)
    if not violations and mode == "append" and current is not None:
        clashes = batch.select(*contract["key"]).join(
            current.select(*contract["key"]), contract["key"], "left_semi").count()
        if clashes:
            violations.append(("key_exists_in_target", ",".join(contract["key"]), int(clashes)))
    if violations:
        return LoadResult(table_name, "rejected", 0, before, violations)
    loaded = batch.count()
    accept_load(spark, folder, replace=mode == "overwrite")
    return LoadResult(table_name, "loaded", loaded, loaded + (before if mode == "append" else 0), [])


@dataclass
class QuarantineResult:
    """Distinct input rows by what became of them, and the rows that the table then holds."""

    table_name: str
    quarantined_rows: int
    known_rows: int
    loaded_rows: int
    rows_after: int


def separate_good_rows(parsed: DataFrame, table_name: str, quarantine: str) -> tuple[DataFrame, int, int]:
    """(good rows, distinct rows, rows set aside) of a batch; the bad ones are written to ``quarantine``.

    Rows equal in all columns count once.  A row is set aside if it breaks a not-NULL or length
    constraint; of the others, all that share a key are set aside too, as none of them is known to be
    right.  The column ``broken`` names the constraints.
    """
    schema, contract = TABLES[table_name]
    spark, key = parsed.sparkSession, contract["key"]
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name in parsed.columns
               and f.name != "loaded_at"]
    checked_dir = run_folder(spark, f"checked_{table_name}")
    parsed.select(*columns).dropDuplicates().withColumn(
        "broken", quality.broken_constraints(contract)).write.parquet(checked_dir)
    checked = spark.read.parquet(checked_dir)
    bad, good = checked.filter(F.size("broken") > 0), checked.filter(F.size("broken") == 0)
    repeated = good.groupBy(*key).agg(F.count("*").alias("_rows")).filter("_rows > 1").select(*key)
    shared = good.join(repeated, key, "left_semi").withColumn(
        "broken", F.array(F.lit("primary_key:" + ",".join(key))))
    bad.unionByName(shared.select(*checked.columns)).write.parquet(quarantine)
    set_aside = spark.read.parquet(quarantine).count()
    return good.join(repeated, key, "left_anti").drop("broken"), checked.count(), set_aside


def load_good_rows(parsed: DataFrame, table_name: str, target: str, quarantine: str,
                   loaded_at: dt.datetime = DEFAULT_LOADED_AT, mode: str = "overwrite") -> QuarantineResult:
    """Load the rows that :func:`separate_good_rows` finds good, and set the others aside.

    On append, rows whose key the table holds already are left out, which makes it safe to load the same
    pages again.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError("mode must be 'overwrite' or 'append'")
    schema, contract = TABLES[table_name]
    spark, key = parsed.sparkSession, contract["key"]
    good, distinct, set_aside = separate_good_rows(parsed, table_name, quarantine)
    current = read_stored_table(spark, target, schema) if mode == "append" else None
    fresh = good if current is None else good.join(current.select(*key), key, "left_anti")
    folder = stage_load(conform(fresh, schema, loaded_at), target)
    loaded = spark.read.schema(schema).parquet(folder).count()
    before = current.count() if current is not None else 0
    accept_load(spark, folder, replace=mode == "overwrite")
    return QuarantineResult(table_name, set_aside, distinct - set_aside - loaded, loaded, before + loaded)


def replace_period(parsed: DataFrame, current: DataFrame, target: str, quarantine: str, start: dt.datetime,
                   end: dt.datetime, loaded_at: dt.datetime = DEFAULT_LOADED_AT,
                   table_name: str = "bridge_deposits") -> tuple[int, int]:
    """Replace the rows of ``current`` from ``start`` to before ``end`` by the good ones of a fresh extraction.

    The new table is written to ``target`` and holds no key twice: a row outside the period goes if its key
    now lies in it.  Returns the rows removed and added.
    """
    schema, contract = TABLES[table_name]
    spark, key = parsed.sparkSession, contract["key"]
    inside = (F.col("datetime") >= F.lit(start)) & (F.col("datetime") < F.lit(end))
    good, _, _ = separate_good_rows(parsed, table_name, quarantine)
    fresh_dir = run_folder(spark, "fresh_period")
    conform(good.filter(inside), schema, loaded_at).write.parquet(fresh_dir)
    fresh = spark.read.schema(schema).parquet(fresh_dir)
    kept = current.select(*schema.fieldNames()).filter(~inside).join(fresh.select(*key), key, "left_anti")
    folder = stage_load(kept.select(*schema.fieldNames()).unionByName(fresh), target)
    added, after = fresh.count(), spark.read.parquet(folder).count()
    removed = current.count() - (after - added)
    accept_load(spark, folder, replace=True)
    return removed, added


def load_deposits(decoded: DataFrame, target: str,
                  loaded_at: dt.datetime = DEFAULT_LOADED_AT) -> LoadResult:
    return load_table(decoded, "bridge_deposits", target, loaded_at)


def load_transactions(normalized: DataFrame, target: str,
                      loaded_at: dt.datetime = DEFAULT_LOADED_AT) -> LoadResult:
    return load_table(normalized, "l2_transactions", target, loaded_at)


def loaded_rows(spark: SparkSession, result: LoadResult, target: str) -> DataFrame:
    """The rows a load wrote, or an empty table of the right schema when rejected."""
    schema, _ = TABLES[result.table_name]
    if result.status == "loaded":
        return read_stored_table(spark, target, schema)
    return spark.createDataFrame([], schema)


def refresh_warehouse(inputs: dict[str, DataFrame | None], warehouse: str, mode: str,
                      loaded_at: dt.datetime = DEFAULT_LOADED_AT) -> DataFrame:
    """Refresh each warehouse table from its input; one status row per table.

    A table whose input is None is skipped.  A rejected table is left as it
    was, and one table's failure does not undo another's load.
    """
    spark = None
    rows = []
    for name, df in inputs.items():
        target = os.path.join(warehouse, name)
        if df is None:
            spark = spark or SparkSession.getActiveSession()
            current = read_stored_table(spark, target, TABLES[name][0])
            rows.append((name, mode, "skipped", 0, current.count() if current is not None else 0))
            continue
        spark = df.sparkSession
        r = load_table(df, name, target, loaded_at, mode)
        rows.append((name, mode, r.status, r.rows_loaded, r.rows_after))
    spark = spark or SparkSession.getActiveSession()
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def table_status(spark: SparkSession, warehouse: str, names: list[str]) -> DataFrame:
    """Whether each named table exists below ``warehouse`` and its row count (0 if absent)."""
    rows = []
    for name in dict.fromkeys(names):
        df = read_stored_table(spark, os.path.join(warehouse, name))
        rows.append((name, df is not None, df.count() if df is not None else 0))
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("exists", T.BooleanType()),
                           T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(rows, schema)


@dataclass
class MergeResult:
    status: str
    inserted: int
    replaced: int
    rows_after: int
    violations: list[tuple[str, str, int]] = field(default_factory=list)


def merge_transactions(current: DataFrame, updates: DataFrame, target: str,
                       loaded_at: dt.datetime = DEFAULT_LOADED_AT) -> MergeResult:
    """Upsert ``updates`` into the transaction table by hash, written to ``target``.

    The merged table is every current row whose hash is not updated plus
    every update stamped with ``loaded_at``; it is written whole to a new
    folder, so readers of the old version never see a half-merged table.
    Updates that break the load constraints leave the table unchanged.
    """
    schema, contract = TABLES["l2_transactions"]
    spark, columns = current.sparkSession, schema.fieldNames()
    staged = run_folder(spark, "merge_updates")
    conform(updates, schema, loaded_at).write.parquet(staged)
    stamped = spark.read.schema(schema).parquet(staged)
    violations = check_constraints(stamped, contract)
    if violations:
        rows = _write_counted(current.select(*columns), target, "overwrite")
        return MergeResult("rejected", 0, 0, rows, violations)
    kept = current.join(stamped.select("hash"), "hash", "left_anti").select(*columns)
    rows = _write_counted(kept.unionByName(stamped), target, "overwrite")
    total = stamped.count()
    replaced = stamped.select("hash").join(current.select("hash"), "hash", "left_semi").count()
    return MergeResult("merged", total - replaced, replaced, rows, [])


def publish_models(views: dict[str, DataFrame], marts: dict[str, DataFrame], target: str
                   ) -> DataFrame:
    """Register the staging and intermediate models as temporary views and write the marts.

    Returns one row per model: its name, how it is published, where, and
    the rows written for tables.
    """
    spark = None
    rows = []
    for name, df in views.items():
        spark = df.sparkSession
        df.createOrReplaceTempView(name)
        rows.append((name, "view", name, None))
    for name, df in marts.items():
        spark = df.sparkSession
        path = os.path.join(target, name)
        n = _write_counted(df, path, "overwrite")
        rows.append((name, "table", path, n))
    schema = T.StructType([T.StructField("model", T.StringType()),
                           T.StructField("materialized", T.StringType()),
                           T.StructField("location", T.StringType()),
                           T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(rows, schema)


def _load_sql(decoded_sql: str, contract: dict, columns: list[str]) -> str:
    """DuckDB: every decoded row stamped with the default load time, or none if any
    constraint is broken."""
    key = ", ".join(contract["key"])
    checks = [f"(select count(*) - count(distinct row({key})) from d)"]
    checks += [f"(select count(*) from d where {c} is null)" for c in contract["not_null"]]
    checks += [f"(select count(*) from d where length({c}) > {n})"
               for c, n in contract["max_length"].items()]
    cols = ", ".join(f'd."{c}"' for c in columns if c != "loaded_at")
    return f"""
with d as ({decoded_sql})
select {cols}, timestamptz '2026-01-27 00:00:00+00' as loaded_at from d
where {" + ".join(checks)} = 0
"""


def _load_statements():
    from bridgescope.operators.decode import DECODE_BRIDGE_LOGS_SQL, NORMALIZE_TRANSACTIONS_SQL
    deposits = _load_sql(DECODE_BRIDGE_LOGS_SQL, quality.DEPOSIT_CONSTRAINTS,
                         DEPOSIT_SCHEMA.fieldNames())
    txs = _load_sql(NORMALIZE_TRANSACTIONS_SQL, quality.TRANSACTION_CONSTRAINTS,
                    TRANSACTION_SCHEMA.fieldNames())
    cols = ", ".join(f'"{c}"' for c in TRANSACTION_SCHEMA.fieldNames())
    merge = f"""
with u as ({txs}),
ok as (select count(*) > 0 as loaded from u)
select {cols} from l2_transactions
where not (select loaded from ok) or hash not in (select hash from u)
union all
select {cols} from u
"""
    return deposits, txs, merge


LOAD_DEPOSITS_SQL, LOAD_TRANSACTIONS_SQL, MERGE_TRANSACTIONS_SQL = _load_statements()
