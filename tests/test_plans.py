"""Physical plans: no Python evaluation, no Cartesian products, filters reach the scan."""

import pytest

from bridgescope.operators import profile
from bridgescope.plans import jobs
from bridgescope.sources.tables import read_table

CORE = ["cohort_retention", "user_dimension", "activity_buckets", "wallet_trading_sessions",
        "monthly_activity", "normalize_transactions", "decode_bridge_logs", "wallet_transactions",
        "daily_bridge_flows", "block_at_date", "deposit_window_counts", "user_segments"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_and_no_cartesian(spark, sf_dir, name):
    plan = _plan(getattr(jobs, name)(spark, sf_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, (name, node)


def test_window_filter_is_pushed_to_the_scan(spark, sf_dir):
    plan = _plan(jobs.user_cohorts(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(datetime), GreaterThanOrEqual(datetime" in plan


def test_retention_reads_only_needed_columns(spark, sf_dir):
    plan = _plan(jobs.cohort_retention(spark, sf_dir))
    for line in plan.splitlines():
        if "FileScan parquet" in line and "l2_transactions" in line:
            assert "ReadSchema: struct<datetime:timestamp,from_address:string>" in line


def test_retention_scans_each_table_once(spark, sf_dir):
    plan = _plan(jobs.cohort_retention(spark, sf_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert sum("bridge_deposits" in line for line in scans) == 1
    assert sum("l2_transactions" in line for line in scans) == 1


def test_bucket_mart_joins_preaggregated_rows(spark, sf_dir):
    plan = _plan(jobs.activity_buckets(spark, sf_dir))
    join_at = next(i for i, line in enumerate(plan.splitlines()) if "Join" in line)
    below = "\n".join(plan.splitlines()[join_at:])
    assert "HashAggregate(keys=[activity_month" in below


def test_wallet_filter_spares_the_shuffle(spark, sf_dir):
    txs = read_table(spark, sf_dir, "l2_transactions")
    wallets = profile.wallet_list(read_table(spark, sf_dir, "bridge_deposits")).filter("wallet is not null")
    parties = txs.selectExpr("hash", "lower(from_address) as wallet").filter("wallet is not null")
    listed = parties.join(wallets, "wallet", "left_semi").select(*parties.columns)
    kept = profile.in_wallet_filter(parties, wallets)
    assert kept.columns == parties.columns
    assert listed.exceptAll(kept).count() == 0
    others = parties.count() - listed.count()
    assert others > 500 and kept.count() - listed.count() < others / 8
    assert profile.in_wallet_filter(parties, wallets, max_wallets=10).count() == parties.count()
    # The filter works in the tasks that read the transactions, below the shuffle of the last join.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(profile.wallet_transactions(txs, wallets))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan
    assert plan.index("Exchange hashpartitioning(wallet") < plan.index("getbit")
