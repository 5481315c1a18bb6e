"""Business rules on small rows built here: buckets, tiers, levels, sessions, churn, retention."""

import datetime as dt
from decimal import Decimal

from bridgescope.functions.classify import activity_bucket
from bridgescope.operators import activity, cohorts, marts, retention, staging
from bridgescope.sources.tables import DEPOSIT_SCHEMA

UTC = dt.timezone.utc


def test_activity_buckets(spark):
    cases = {
        "swapAndBridge()": "Bridging", "deposit(address bridge)": "Bridging",
        "depositETH()": "Bridging", "approve()": "Swapping", "setApprovalForAll()": "NFT",
        "approveDelegation()": "DeFi", "claimRewards()": "DeFi", "claim()": "Claims",
        "dailyGM()": "DAO_and_Campaigns", "transfer()": "Transfers",
        "transferFrom()": "Unclassified", None: "Unknown", "": "Unknown",
        " transfer(address to)": "Unclassified", "Transfer(address to, uint256 a)": "Transfers",
        "safeTransferFrom(address a) erc1155": "NFT", "registerÉpoque(string label)":
            "DAO_and_Campaigns", "multicall(bytes[] data)": "Swapping",
    }
    df = spark.createDataFrame([(k,) for k in cases], "f string")
    got = {r["f"]: r["b"] for r in df.select("f", activity_bucket("f").alias("b")).collect()}
    assert got == cases


def test_tiers_and_segments_are_exact(spark):
    values = ["0.1", "1", "10", "100", "10.000000000000000001", "100.000000000000000001"]
    df = spark.createDataFrame([(Decimal(v),) for v in values], "total_bridged_eth decimal(38,18)")
    got = [(r["user_segment"], r["user_tier"])
           for r in cohorts.segment_users(df).collect()]
    assert got == [("Retail", "Micro (<0.1 ETH)"), ("Retail", "Retail (0.1-1 ETH)"),
                   ("Retail", "Mid-tier (1-10 ETH)"), ("Whale", "Whale (10-100 ETH)"),
                   ("Whale", "Whale (10-100 ETH)"), ("Whale", "Mega Whale (>100 ETH)")]


def test_activity_levels(spark):
    df = spark.createDataFrame([(n,) for n in (2, 3, 9, 10, 49, 50)], "transaction_count long")
    got = [r["l"] for r in df.select(activity.activity_level().alias("l")).collect()]
    assert got == ["Minimal", "Casual", "Casual", "Active", "Active", "Power User"]


def test_sessions_by_hour(spark):
    hours = [7, 8, 15, 16, 21, 22]
    df = spark.createDataFrame([(dt.datetime(2025, 3, 1, h, 30, tzinfo=UTC),) for h in hours],
                               "block_timestamp timestamp")
    got = [r["s"] for r in df.select(marts.session_of_hour().alias("s")).collect()]
    assert got == ["asian", "european", "european", "american", "american", "off_hours"]


def _deposit(addr, when, eth):
    # Made-up deposit rows for rule checks.
    return (f"0x{abs(hash((addr, when))):064x}"[:66], 1, int(when.timestamp()), when, addr, addr,
            None, Decimal(eth), None, None, None, None, 0, 0, None)


def test_one_deposit_per_session_is_a_tie(spark):
    rows = [_deposit("0xa", dt.datetime(2025, 3, 1, h, tzinfo=UTC), "1") for h in (1, 9, 17, 23)]
    staged = staging.stage_deposits(spark.createDataFrame(rows, DEPOSIT_SCHEMA))
    r = marts.wallet_trading_sessions(staged).first()
    assert r["dominant_session"] == "american"
    assert [r[f"{s}_tx_pct"] for s in ("asian", "european", "american", "off_hours")] == \
        [Decimal("25.00")] * 4
    assert r["total_eth_volume"] == Decimal(4)


def test_window_bounds_are_inclusive_at_midnight(spark):
    rows = [_deposit("0xa", dt.datetime(2026, 1, 27, 0, 0, 0, tzinfo=UTC), "1"),
            _deposit("0xb", dt.datetime(2026, 1, 27, 0, 0, 1, tzinfo=UTC), "1"),
            _deposit("0xc", dt.datetime(2025, 1, 27, 0, 0, 0, tzinfo=UTC), "1")]
    staged = staging.stage_deposits(spark.createDataFrame(rows, DEPOSIT_SCHEMA))
    assert sorted(r["from_address"] for r in staged.collect()) == ["0xa", "0xc"]


def test_churn_flags(spark):
    df = spark.createDataFrame([("2025-10",), ("2025-11",), (None,)], "last_active_month string")
    got = [r["c"] for r in df.select(activity.churn_flag("last_active_month", "2026-01-27")
                                     .alias("c")).collect()]
    assert got == [True, False, True]


def _worked_example(spark):
    """Four Retail wallets of one cohort with active offsets A {0,1,2}, B {0,2,3}, C {1,2}, D none."""
    users = spark.createDataFrame(
        [(w, "2025-03", "Retail") for w in ("0xa", "0xb", "0xc", "0xd")],
        "user_address string, cohort_month string, user_segment string")
    months = {"0xa": [0, 1, 2], "0xb": [0, 2, 3], "0xc": [1, 2]}
    rows = [(w, f"2025-{3 + o:02d}") for w, offs in months.items() for o in offs]
    rows.append(("0xa", "2025-02"))
    activity_months = spark.createDataFrame(rows, "user_address string, activity_month string")
    return users, activity_months


def test_worked_retention_example(spark):
    users, months = _worked_example(spark)
    got = [(r.months_since_bridge, r.cohort_size, r.month0_active_users, r.active_users,
            r.cumulative_users, r.activation_rate, r.retention_rate,
            r.cumulative_retention_rate, r.metric_type, r.month_label)
           for r in retention.cohort_retention(users, months).collect()]
    d = Decimal
    assert got == [
        (0, 4, 2, 2, 2, d("50.00"), d("50.00"), d("50.00"), "activation_rate",
         "Month 0 (Bridge Month)"),
        (1, 4, 2, 1, 2, None, d("25.00"), d("50.00"), "retention_rate", "Month 1"),
        (2, 4, 2, 2, 2, None, d("50.00"), d("50.00"), "retention_rate", "Month 2"),
        (3, 4, 2, 1, 0, None, d("25.00"), d("0.00"), "retention_rate", "Month 3"),
    ]


def test_worked_retention_example_consecutive(spark):
    users, months = _worked_example(spark)
    got = [r.cumulative_users for r in
           retention.cohort_retention(users, months, consecutive=True).collect()]
    assert got == [2, 1, 1, 0]


def test_activation_excludes_the_bridge_contract(spark):
    users = spark.createDataFrame(
        [(retention.BRIDGE_CONTRACT, "2025-03", "Retail"), ("0xa", "2025-03", "Retail")],
        "user_address string, cohort_month string, user_segment string")
    months = spark.createDataFrame([(retention.BRIDGE_CONTRACT, "2025-03"), ("0xa", "2025-03")],
                                   "user_address string, activity_month string")
    r = retention.cohort_retention(users, months).first()
    assert (r.month0_active_users, r.activation_rate) == (2, Decimal("50.00"))
    counts = retention.activation_counts(users, months).collect()
    assert [(c.cohort_month, c.non_bridge_user_count) for c in counts] == [("2025-03", 1)]


def test_month_zero_check_reports_missing_pairs(spark):
    users, months = _worked_example(spark)
    lonely = spark.createDataFrame([("0xe", "2025-04", "Whale")],
                                   "user_address string, cohort_month string, user_segment string")
    all_users = users.unionByName(lonely)
    matrix = retention.cohort_retention(all_users, months)
    flagged = retention.month_zero_check(all_users, matrix).collect()
    assert [(r.cohort_month, r.user_segment, r.cohort_size) for r in flagged] == \
        [("2025-04", "Whale", 1)]


def test_volume_rank_is_distributed_and_exact(spark):
    import random
    rng = random.Random(3)
    rows = [(f"0x{i:040x}", f"2025-{rng.randint(1, 3):02d}",
             Decimal(rng.choice(["1", "2", "2", "5.5", "0.1"])))
            for i in range(400)]
    df = spark.createDataFrame(rows, "user_address string, cohort_month string, "
                                     "total_bridged_eth decimal(38,18)").repartition(7)
    got = {r.user_address: r.volume_rank_in_cohort
           for r in cohorts.volume_rank_in_cohort(df).collect()}
    expected = {}
    for month in {r[1] for r in rows}:
        ordered = sorted((r for r in rows if r[1] == month), key=lambda r: (-r[2], r[0]))
        expected.update({r[0]: i + 1 for i, r in enumerate(ordered)})
    assert got == expected


def test_percent_of_month_sums(spark):
    df = spark.createDataFrame(
        [("2025-01", "Swapping", "0xa"), ("2025-01", "Swapping", "0xb"),
         ("2025-01", "NFT", "0xa")],
        "activity_month string, activity_bucket string, user_address string")
    users = spark.createDataFrame([("0xa", "Whale", "Whale (10-100 ETH)")],
                                  "user_address string, user_segment string, user_tier string")
    rows = marts.activity_buckets(df, users).collect()
    assert [(r.activity_bucket, r.user_segment, r.transaction_count, r.pct_of_month_txns)
            for r in rows] == [("Swapping", "Unknown", 1, Decimal("33.33")),
                               ("NFT", "Whale", 1, Decimal("33.33")),
                               ("Swapping", "Whale", 1, Decimal("33.33"))]


def test_first_activity_after_deposit(spark):
    # Made-up cohorts and transactions around a 10:00 first deposit.
    deposit = dt.datetime(2025, 3, 1, 10, tzinfo=UTC)
    cohorts_df = spark.createDataFrame(
        [(w, deposit, "2025-03") for w in ("0xa", "0xb", "0xc")],
        "user_address string, first_bridge_timestamp timestamp, cohort_month string")
    txs = spark.createDataFrame([
        ("0xa", dt.datetime(2025, 3, 1, 9, tzinfo=UTC)),
        ("0xa", dt.datetime(2025, 3, 1, 15, tzinfo=UTC)),
        ("0xa", dt.datetime(2025, 3, 2, 8, tzinfo=UTC)),
        ("0xb", dt.datetime(2025, 2, 27, 8, tzinfo=UTC)),
        ("0xc", dt.datetime(2025, 3, 4, 8, tzinfo=UTC)),
        ("0xc", dt.datetime(2025, 3, 1, 9, 59, tzinfo=UTC)),
    ], "from_address string, block_timestamp timestamp")
    got = {r.user_address: (r.first_l2_tx_at and r.first_l2_tx_at.replace(tzinfo=UTC),
                            r.days_to_first_activity)
           for r in activity.time_to_first_activity(cohorts_df, txs).collect()}
    assert got == {"0xa": (dt.datetime(2025, 3, 1, 15, tzinfo=UTC), 0),
                   "0xb": (None, None),
                   "0xc": (dt.datetime(2025, 3, 4, 8, tzinfo=UTC), 2)}


def test_activity_streaks_longest_and_latest(spark):
    users = spark.createDataFrame(
        [("0xa", "2025-01", "Retail"), ("0xb", "2025-11", "Retail"), ("0xc", "2025-02", "Whale")],
        "user_address string, cohort_month string, user_segment string")
    # Made-up active months: 0xa runs Jan-Mar then May-Jun; 0xb crosses a year end.
    months = spark.createDataFrame(
        [("0xa", m) for m in ("2025-01", "2025-02", "2025-03", "2025-05", "2025-06")]
        + [("0xb", m) for m in ("2025-10", "2025-11", "2025-12", "2026-01")],
        "user_address string, activity_month string")
    rel = retention.relative_activity(users, months)
    got = {r.user_address: (r.longest_streak, r.latest_streak, r.last_month)
           for r in retention.activity_streaks(users, rel).collect()}
    assert got == {"0xa": (3, 2, "2025-06"), "0xb": (3, 3, "2026-01"), "0xc": (0, 0, None)}
