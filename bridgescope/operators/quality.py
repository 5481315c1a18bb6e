"""Data-quality checks: reconciliation of decoded rows, constraints and model tests.

Each check is one aggregate over its input (plus a key shuffle where a
uniqueness test needs one), reported as rows ``(check, column, severity,
violations)`` or ``(model, test, column_name, failures)`` so reports from
many checks union into one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["check", "column", "severity", "violations"]

L1_BLOCK_RANGE = (17_000_000, 30_000_000)
L2_BLOCK_RANGE = (0, 100_000_000)


def _stack(agg: DataFrame, rows: list[tuple[str, str, str, str]]) -> DataFrame:
    """Turn a one-row aggregate into report rows; ``rows`` name the aggregate columns.

    A severity written ``@column`` is read from that column of the aggregate.
    """
    def severity(sev: str) -> str:
        return f"`{sev[1:]}`" if sev.startswith("@") else f"'{sev}'"

    parts = ", ".join(f"'{c}', '{col}', {severity(sev)}, cast(`{name}` as bigint)"
                      for c, col, sev, name in rows)
    return agg.selectExpr(f"stack({len(rows)}, {parts}) as (check, column, severity, violations)")


def _side_by_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put two one-row aggregates side by side without a join.

    Each row is padded with NULLs for the other's columns, the two are
    unioned and a global ``max`` folds them into one row.
    """
    merged = left.unionByName(right, allowMissingColumns=True)
    return merged.agg(*[F.max(c).alias(c) for c in merged.columns])


def validate_logs(raw: DataFrame, decoded: DataFrame,
                  block_range: tuple[int, int] = L1_BLOCK_RANGE) -> DataFrame:
    """Reconcile decoded bridge logs with the raw rows they came from."""
    lo, hi = block_range
    block = F.col("block_number")
    stats = decoded.agg(
        F.count(F.lit(1)).alias("_decoded"),
        F.count_distinct(F.struct("tx_hash", "log_index")).alias("_keys"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}")
          for c in ("tx_hash", "block_number", "from_address", "value_eth")],
        F.count_if(F.col("value_eth") < 0).alias("negative"),
        F.count_if(~block.between(lo, hi)).alias("out_of_range"),
    )
    both = _side_by_side(raw.agg(F.count(F.lit(1)).alias("_raw")), stats).select(
        "*", (F.col("_raw") - F.col("_decoded")).alias("gap"),
        (F.col("_decoded") - F.col("_keys")).alias("repeated"))
    return _stack(both, [
        ("row_count", "*", "error", "gap"),
        ("unique_key", "tx_hash,log_index", "error", "repeated"),
        ("not_null", "tx_hash", "error", "null_tx_hash"),
        ("not_null", "block_number", "error", "null_block_number"),
        ("not_null", "from_address", "error", "null_from_address"),
        ("not_null", "value_eth", "error", "null_value_eth"),
        ("non_negative", "value_eth", "error", "negative"),
        ("block_range", "block_number", "warning", "out_of_range"),
    ])


def validate_transactions(raw: DataFrame, normalized: DataFrame,
                          block_range: tuple[int, int] = L2_BLOCK_RANGE) -> DataFrame:
    """Reconcile normalized transactions with the raw rows; duplicate hashes only warn."""
    lo, hi = block_range
    raw_stats = raw.agg(F.count(F.lit(1)).alias("_raw"),
                        F.count_distinct(F.struct("hash")).alias("_raw_keys"))
    stats = normalized.agg(
        F.count(F.lit(1)).alias("_normalized"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}")
          for c in ("hash", "block_number", "from_address", "value_eth")],
        F.count_if(F.col("value_eth") < 0).alias("negative_value"),
        F.count_if(F.col("gas_price_gwei") < 0).alias("negative_price"),
        F.count_if(~F.col("block_number").between(lo, hi)).alias("out_of_range"),
    )
    both = _side_by_side(raw_stats, stats).select(
        "*", (F.col("_raw") - F.col("_normalized")).alias("gap"),
        (F.col("_raw") - F.col("_raw_keys")).alias("dups"))
    # The row-count gap is expected when it is exactly the duplicate hashes.
    both = both.withColumn("_gap_severity", F.when(F.col("gap") == F.col("dups"), F.lit("warning"))
                           .otherwise(F.lit("error")))
    report = _stack(both, [
        ("row_count", "*", "@_gap_severity", "gap"),
        ("unique_key", "hash", "warning", "dups"),
        ("not_null", "hash", "error", "null_hash"),
        ("not_null", "block_number", "error", "null_block_number"),
        ("not_null", "from_address", "error", "null_from_address"),
        ("not_null", "value_eth", "error", "null_value_eth"),
        ("non_negative", "value_eth", "error", "negative_value"),
        ("non_negative", "gas_price_gwei", "error", "negative_price"),
        ("block_range", "block_number", "warning", "out_of_range"),
    ])
    return report


def passed(report: DataFrame) -> bool:
    """True when every error row of a report has no violation (one small action)."""
    failing = report.filter((F.col("severity") == "error") & (F.col("violations") != 0))
    return failing.limit(1).count() == 0


# ---- single checks, usable on any table ---------------------------------

def _rows_of(df: DataFrame, checks: list[tuple[str, str, str, object]]) -> DataFrame:
    """One aggregate of ``df`` turned into one report row per check."""
    agg = df.agg(*[expr.cast("bigint").alias(f"_c{i}") for i, (_, _, _, expr) in enumerate(checks)])
    return _stack(agg, [(c, col, sev, f"_c{i}") for i, (c, col, sev, _) in enumerate(checks)])


def check_not_null(df: DataFrame, columns: list[str], severity: str = "error") -> DataFrame:
    """NULL count per column; a column missing from ``df`` is reported with -1."""
    present = [c for c in columns if c in df.columns]
    checks = [("not_null", c, severity, F.count_if(F.col(c).isNull())) for c in present]
    checks += [("not_null", c, severity, F.lit(-1)) for c in columns if c not in df.columns]
    return _rows_of(df, checks)


def check_non_negative(df: DataFrame, columns: list[str], severity: str = "error") -> DataFrame:
    return _rows_of(df, [("non_negative", c, severity, F.count_if(F.col(c) < 0))
                         for c in columns])


def check_block_range(df: DataFrame, lo: int, hi: int, column: str = "block_number",
                      severity: str = "warning") -> DataFrame:
    return _rows_of(df, [("block_range", column, severity,
                          F.count_if(~F.col(column).between(lo, hi)))])


def check_unique(df: DataFrame, keys: list[str], severity: str = "error") -> DataFrame:
    """Surplus rows over distinct keys (NULLs equal), so 0 means the key is unique."""
    surplus = F.count(F.lit(1)) - F.count_distinct(F.struct(*keys))
    return _rows_of(df, [("unique_key", ",".join(keys), severity, surplus)])


def reconcile_counts(raw: DataFrame, parsed: DataFrame, dedupe_key: str | None = None
                     ) -> DataFrame:
    """Raw rows minus parsed rows; with ``dedupe_key`` a gap equal to the raw
    duplicates of that key is only a warning."""
    raw_stats = raw.agg(F.count(F.lit(1)).alias("_raw"),
                        *([F.count_distinct(F.struct(dedupe_key)).alias("_keys")]
                          if dedupe_key else []))
    both = _side_by_side(raw_stats, parsed.agg(F.count(F.lit(1)).alias("_parsed")))
    both = both.withColumn("gap", F.col("_raw") - F.col("_parsed"))
    if dedupe_key:
        both = both.withColumn("_sev", F.when(F.col("gap") == F.col("_raw") - F.col("_keys"),
                                              F.lit("warning")).otherwise(F.lit("error")))
        return _stack(both, [("row_count", "*", "@_sev", "gap")])
    return _stack(both, [("row_count", "*", "error", "gap")])


# Load constraints: key columns, required columns and maximum lengths.
DEPOSIT_CONSTRAINTS = {
    "key": ["tx_hash", "log_index"],
    "not_null": ["tx_hash", "block_number", "timestamp", "datetime", "from_address",
                 "value_eth", "log_index"],
    "max_length": {"tx_hash": 66, "message_hash": 66, "from_address": 42, "to_address": 42},
}
TRANSACTION_CONSTRAINTS = {
    "key": ["hash"],
    "not_null": ["datetime", "block_number", "hash", "from_address"],
    "max_length": {"hash": 66, "from_address": 42, "to_address": 42, "method_id": 10},
}


def constraint_violations(df: DataFrame, contract: dict) -> DataFrame:
    """Rows ``(constraint, column, violations)``, one per declared constraint.

    The key check counts surplus rows (rows minus distinct keys, NULLs
    equal), which is 0 exactly when the key is unique.
    """
    key = contract["key"]
    aggs = [F.count(F.lit(1)).alias("_rows"),
            F.count_distinct(F.struct(*key)).alias("_keys")]
    rows = [("primary_key", ",".join(key), "_dups")]
    for c in contract["not_null"]:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_null_{c}"))
        rows.append(("not_null", c, f"_null_{c}"))
    for c, n in contract["max_length"].items():
        aggs.append(F.count_if(F.length(c) > n).alias(f"_len_{c}"))
        rows.append((f"max_length_{n}", c, f"_len_{c}"))
    agg = df.agg(*aggs).withColumn("_dups", F.col("_rows") - F.col("_keys"))
    parts = ", ".join(f"'{k}', '{c}', cast(`{name}` as bigint)" for k, c, name in rows)
    return agg.selectExpr(f"stack({len(rows)}, {parts}) as (constraint, column, violations)")


def broken_constraints(contract: dict):
    """The not-NULL and length constraints that a row breaks, as ``constraint:column`` names."""
    broken = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in contract["not_null"]]
    broken += [F.when(F.length(c) > n, F.lit(f"max_length_{n}:{c}")) for c, n in contract["max_length"].items()]
    return F.array_compact(F.array(*broken))


# ---- model tests -------------------------------------------------------

# Column tests of the published models: (model, column, test, accepted values).
# "unique" on a tuple of columns tests the composite key.
COLUMN_TESTS: list[tuple[str, tuple[str, ...], str, tuple[str, ...] | None]] = [
    ("staged_deposits", ("transaction_hash",), "not_null", None),
    ("staged_deposits", ("unique_message_hash",), "unique", None),
    ("staged_deposits", ("unique_message_hash",), "not_null", None),
    ("staged_deposits", ("from_address",), "not_null", None),
    ("staged_deposits", ("value_eth",), "not_null", None),
    ("staged_deposits", ("block_timestamp",), "not_null", None),
    ("staged_transactions", ("transaction_hash",), "unique", None),
    ("staged_transactions", ("transaction_hash",), "not_null", None),
    ("staged_transactions", ("from_address",), "not_null", None),
    ("staged_transactions", ("block_timestamp",), "not_null", None),
    ("user_cohorts", ("user_address",), "unique", None),
    ("user_cohorts", ("user_address",), "not_null", None),
    ("user_cohorts", ("cohort_month",), "not_null", None),
    ("user_cohorts", ("total_bridged_eth",), "not_null", None),
    ("user_segments", ("user_address",), "unique", None),
    ("user_segments", ("user_address",), "not_null", None),
    ("user_segments", ("user_segment",), "not_null", None),
    ("user_segments", ("user_segment",), "accepted_values", ("Whale", "Retail")),
    ("user_segments", ("user_tier",), "not_null", None),
    ("monthly_activity", ("user_address", "activity_month"), "unique", None),
    ("monthly_activity", ("user_address",), "not_null", None),
    ("monthly_activity", ("activity_month",), "not_null", None),
    ("monthly_activity", ("transaction_count",), "not_null", None),
    ("monthly_activity", ("activity_level",), "accepted_values",
     ("Power User", "Active", "Casual", "Minimal")),
    ("user_dimension", ("user_address",), "unique", None),
    ("user_dimension", ("user_address",), "not_null", None),
    ("user_dimension", ("cohort_month",), "not_null", None),
    ("user_dimension", ("user_segment",), "accepted_values", ("Whale", "Retail")),
    ("user_dimension", ("is_churned",), "not_null", None),
    ("user_dimension", ("engagement_status",), "accepted_values",
     ("High Value Retained (3+ months, Whale)", "Retained (3+ months)",
      "Engaged (1-2 months)", "Bridge Only (0 months)", "Unknown")),
    ("cohort_retention", ("cohort_month", "user_segment", "months_since_bridge"), "unique", None),
    ("cohort_retention", ("cohort_month",), "not_null", None),
    ("cohort_retention", ("user_segment",), "not_null", None),
    ("cohort_retention", ("months_since_bridge",), "not_null", None),
    ("cohort_retention", ("cohort_size",), "not_null", None),
    ("cohort_retention", ("active_users",), "not_null", None),
    ("cohort_retention", ("retention_rate",), "not_null", None),
    ("wallet_trading_sessions", ("user_address",), "unique", None),
    ("wallet_trading_sessions", ("user_address",), "not_null", None),
    ("wallet_trading_sessions", ("dominant_session",), "not_null", None),
    ("wallet_trading_sessions", ("dominant_session",), "accepted_values",
     ("asian", "european", "american", "peak_overlap", "off_hours")),
    ("wallet_trading_sessions", ("total_tx_count",), "not_null", None),
]

# The accepted-values checks reported on their own, in this order.
ACCEPTED_VALUE_CHECKS = [
    ("user_segments", "user_segment"),
    ("monthly_activity", "activity_level"),
    ("user_dimension", "user_segment"),
    ("user_dimension", "engagement_status"),
    ("wallet_trading_sessions", "dominant_session"),
]

# Models whose rows must be unique, with their key columns.
MODEL_KEYS = [
    ("staged_transactions", ("transaction_hash",)),
    ("user_cohorts", ("user_address",)),
    ("user_segments", ("user_address",)),
    ("user_dimension", ("user_address",)),
    ("wallet_trading_sessions", ("user_address",)),
    ("monthly_activity", ("user_address", "activity_month")),
    ("cohort_retention", ("cohort_month", "user_segment", "months_since_bridge")),
]


def repeated_keys(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row: distinct non-NULL key values held by more than one row.

    A composite key is NULL when any part is NULL.
    """
    cols = [F.col(c) for c in columns]
    present = cols[0].isNotNull()
    for c in cols[1:]:
        present = present & c.isNotNull()
    keyed = df.filter(present)
    repeated = keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    return repeated.agg(F.count(F.lit(1)).alias("violations"))


def accepted_values_violations(df: DataFrame, column: str, values) -> DataFrame:
    """One row: non-NULL values outside ``values`` (exact, case-sensitive)."""
    c = F.col(column)
    return df.agg(F.count_if(c.isNotNull() & ~c.isin(*values)).alias("violations"))


def accepted_values_check(models: dict[str, DataFrame]) -> DataFrame:
    tests = {(m, c): v for m, (c,), t, v in
             [(m, cols, t, v) for m, cols, t, v in COLUMN_TESTS if t == "accepted_values"]}
    parts = []
    for model, column in ACCEPTED_VALUE_CHECKS:
        parts.append(accepted_values_violations(models[model], column, tests[(model, column)])
                     .select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                             "violations"))
    return _union(parts)


def model_key_uniqueness_check(models: dict[str, DataFrame]) -> DataFrame:
    parts = [repeated_keys(models[m], cols).select(
        F.lit(m).alias("model"), F.lit(",".join(cols)).alias("key_columns"), "violations")
        for m, cols in MODEL_KEYS]
    return _union(parts)


def model_test_report(models: dict[str, DataFrame], invariants: dict[str, DataFrame]
                      ) -> DataFrame:
    """One row per column test and invariant: model, test, column, failures, passed.

    ``invariants`` maps a test name to the rows it flags (an empty result
    passes).  Not-NULL and accepted-value tests of one model share one
    aggregate, so each model is scanned once for them.
    """
    parts = []
    by_model: dict[str, list] = {}
    for model, cols, test, values in COLUMN_TESTS:
        by_model.setdefault(model, []).append((cols, test, values))
    for model, tests in by_model.items():
        df = models[model]
        aggs, names = [], []
        for i, (cols, test, values) in enumerate(tests):
            col_name = ",".join(cols)
            if test == "unique":
                parts.append(repeated_keys(df, cols).select(
                    F.lit(model).alias("model"), F.lit("unique").alias("test"),
                    F.lit(col_name).alias("column_name"),
                    F.col("violations").alias("failures")))
                continue
            c = F.col(cols[0])
            if test == "not_null":
                aggs.append(F.count_if(c.isNull()).alias(f"_t{i}"))
            else:
                aggs.append(F.count_if(c.isNotNull() & ~c.isin(*values)).alias(f"_t{i}"))
            names.append((f"_t{i}", test, col_name))
        if aggs:
            stacked = ", ".join(f"'{test}', '{col}', `{n}`" for n, test, col in names)
            parts.append(df.agg(*aggs).selectExpr(
                f"'{model}' as model",
                f"stack({len(names)}, {stacked}) as (test, column_name, failures)"))
    for name, flagged in invariants.items():
        parts.append(flagged.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit("cohort_retention" if "retention" in name else "user_segments").alias("model"),
            F.lit(name).alias("test"), F.lit("*").alias("column_name"), "failures"))
    report = _union(parts)
    return report.withColumn("passed", F.col("failures") == 0)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _validate_logs_sql() -> str:
    from bridgescope.operators.decode import DECODE_BRIDGE_LOGS_SQL
    return f"""
with d as ({DECODE_BRIDGE_LOGS_SQL}),
s as (select count(*) as n, count(distinct row(tx_hash, log_index)) as k,
             count(*) filter (where tx_hash is null) as n_tx,
             count(*) filter (where block_number is null) as n_block,
             count(*) filter (where from_address is null) as n_from,
             count(*) filter (where value_eth is null) as n_value,
             count(*) filter (where value_eth < 0) as neg,
             count(*) filter (where block_number not between 17000000 and 30000000) as out_range
      from d),
r as (select count(*) as raw_n from raw_bridge_logs)
select * from (values
  ('row_count', '*', 'error', (select raw_n from r) - (select n from s)),
  ('unique_key', 'tx_hash,log_index', 'error', (select n - k from s)),
  ('not_null', 'tx_hash', 'error', (select n_tx from s)),
  ('not_null', 'block_number', 'error', (select n_block from s)),
  ('not_null', 'from_address', 'error', (select n_from from s)),
  ('not_null', 'value_eth', 'error', (select n_value from s)),
  ('non_negative', 'value_eth', 'error', (select neg from s)),
  ('block_range', 'block_number', 'warning', (select out_range from s))
) v("check", "column", severity, violations)
"""


VALIDATE_BRIDGE_LOGS_SQL = _validate_logs_sql()


def _validate_transactions_sql() -> str:
    from bridgescope.operators.decode import NORMALIZE_TRANSACTIONS_SQL
    return f"""
with n as ({NORMALIZE_TRANSACTIONS_SQL}),
r as (select count(*) as raw_n, count(distinct hash) + max(case when hash is null then 1 else 0 end)
             as raw_k from raw_wallet_txns),
s as (select count(*) as n,
             count(*) filter (where hash is null) as n_hash,
             count(*) filter (where block_number is null) as n_block,
             count(*) filter (where from_address is null) as n_from,
             count(*) filter (where value_eth is null) as n_value,
             count(*) filter (where value_eth < 0) as neg_value,
             count(*) filter (where gas_price_gwei < 0) as neg_price,
             count(*) filter (where block_number not between 0 and 100000000) as out_range
      from n),
g as (select raw_n - n as gap, raw_n - coalesce(raw_k, 0) as dups, s.* from r, s)
select v.* from g, lateral (values
  ('row_count', '*', case when g.gap = g.dups then 'warning' else 'error' end, g.gap),
  ('unique_key', 'hash', 'warning', g.dups),
  ('not_null', 'hash', 'error', g.n_hash),
  ('not_null', 'block_number', 'error', g.n_block),
  ('not_null', 'from_address', 'error', g.n_from),
  ('not_null', 'value_eth', 'error', g.n_value),
  ('non_negative', 'value_eth', 'error', g.neg_value),
  ('non_negative', 'gas_price_gwei', 'error', g.neg_price),
  ('block_range', 'block_number', 'warning', g.out_range)
) v("check", "column", severity, violations)
"""


VALIDATE_TRANSACTIONS_SQL = _validate_transactions_sql()


def _model_check_statements() -> tuple[str, str]:
    from bridgescope.operators.marts import WALLET_TRADING_SESSIONS_SQL
    from bridgescope.operators.retention import COHORT_RETENTION_SQL
    models = f"""wts as ({WALLET_TRADING_SESSIONS_SQL}), cr as ({COHORT_RETENTION_SQL})"""
    accepted = {(m, c): v for m, (c, *_), t, v in COLUMN_TESTS if t == "accepted_values"}
    source = {"user_segments": "user_segments", "monthly_activity": "monthly_activity",
              "user_dimension": "user_dimension", "wallet_trading_sessions": "wts",
              "cohort_retention": "cr", "staged_transactions": "staged_transactions",
              "user_cohorts": "user_cohorts"}
    rows = []
    for model, column in ACCEPTED_VALUE_CHECKS:
        values = ", ".join("'" + v + "'" for v in accepted[(model, column)])
        rows.append(f"select '{model}' as model, '{column}' as column_name, "
                    f"count(*) filter (where {column} is not null and {column} not in ({values}))"
                    f" as violations from {source[model]}")
    accepted_sql = f"with {models} " + " union all ".join(rows)
    rows = []
    for model, cols in MODEL_KEYS:
        key = ", ".join(cols)
        present = " and ".join(f"{c} is not null" for c in cols)
        rows.append(f"select '{model}' as model, '{','.join(cols)}' as key_columns, "
                    f"(select count(*) from (select {key} from {source[model]} where {present} "
                    f"group by all having count(*) > 1)) as violations")
    keys_sql = f"with {models} " + " union all ".join(rows)
    return accepted_sql, keys_sql


ACCEPTED_VALUES_CHECK_SQL, MODEL_KEY_UNIQUENESS_CHECK_SQL = _model_check_statements()
