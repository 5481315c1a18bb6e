"""Sketch estimates stay within their bounds; clusters match union-find; the churn model learns."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from bridgescope.operators import approx, clusters
from bridgescope.plans import jobs
from bridgescope.plans.models import Models


def test_active_senders_within_two_percent(spark, sf_dir):
    m = Models.from_folder(spark, sf_dir)
    est = {r.activity_month: r.est_active_senders
           for r in approx.approx_monthly_active_senders(m.staged_transactions).collect()}
    exact = {r.activity_month: r.n for r in m.wallet_months.groupBy("activity_month")
             .count().withColumnRenamed("count", "n").collect()}
    assert est.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(est[month] - n) <= 0.02 * n


def test_quantiles_within_rank_error(spark, sf_dir):
    m = Models.from_folder(spark, sf_dir)
    values: dict = {}
    for r in m.staged_deposits.select("block_timestamp", "value_eth").collect():
        values.setdefault(r.block_timestamp.strftime("%Y-%m"), []).append(float(r.value_eth))
    for r in approx.approx_deposit_quantiles(m.staged_deposits).collect():
        xs = sorted(values[r.deposit_month])
        n = len(xs)
        assert r.deposits == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == est]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_top_contracts_find_heavy_hitters(spark, sf_dir):
    m = Models.from_folder(spark, sf_dir)
    staged = m.staged_transactions.filter("to_address is not null")
    exact: dict = {}
    totals: dict = {}
    for r in staged.selectExpr("date_format(block_timestamp, 'yyyy-MM') as m", "to_address") \
            .collect():
        exact[(r.m, r.to_address)] = exact.get((r.m, r.to_address), 0) + 1
        totals[r.m] = totals.get(r.m, 0) + 1
    got: dict = {}
    for r in approx.approx_top_contracts(staged).collect():
        got.setdefault(r.activity_month, {})[r.to_address] = r.est_count
    for month, total in totals.items():
        rows = got.get(month, {})
        assert len(rows) <= 20
        for (mm, addr), n in exact.items():
            if mm == month and n > 0.05 * total:
                assert addr in rows
        for addr, est in rows.items():
            assert abs(est - exact[(month, addr)]) <= 0.005 * total


def test_sketched_retention_within_three_percent(spark, sf_dir):
    exact = {(r.cohort_month, r.user_segment, r.months_since_bridge): r.active_users
             for r in jobs.cohort_retention(spark, sf_dir).collect()}
    est = {(r.cohort_month, r.user_segment, r.months_since_bridge): r.est_active_users
           for r in jobs.approx_cohort_retention(spark, sf_dir).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.03 * n


def _components(edges):
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups: dict = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_clusters_match_union_find(spark):
    # Made-up transfer graph: a long chain, a star and a pair.
    chain = [(f"0x{i:03d}", f"0x{i + 1:03d}") for i in range(40)]
    star = [("0x900", f"0x9{i:02d}") for i in range(1, 30)]
    edges = chain + star + [("0x500", "0x501")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.label for r in clusters.connected_components(df).collect()}
    expected = _components(edges)
    assert got == {x: label for x, (label, _) in expected.items()}


def test_funding_clusters_on_table(spark, sf_dir):
    m = Models.from_folder(spark, sf_dir)
    wallets = {r.user_address for r in m.user_cohorts.select("user_address").collect()}
    raw = pq.read_table(os.path.join(sf_dir, "l2_transactions.parquet")).to_pylist()
    edges = set()
    for r in raw:
        a = (r["from_address"] or "").lower()
        b = (r["to_address"] or "").lower()
        if a in wallets and b in wallets and a != b and r["value_eth"] is not None \
                and r["value_eth"] > 0 and r["is_error"] is not True:
            edges.add((a, b))
    expected = _components(edges)
    got = {r.user_address: (r.cluster_id, r.cluster_size)
           for r in jobs.funding_clusters(spark, sf_dir).collect()}
    assert got == {x: v for x, v in expected.items() if v[1] >= 2}


def test_rolling_senders_from_stored_summaries(spark, sf_dir):
    txs = Models.from_folder(spark, sf_dir).staged_transactions
    late = F.col("block_timestamp") >= F.lit("2025-09-15").cast("timestamp")
    # Two loads that share a month: their summaries are stored side by side.
    stored = approx.sender_summaries(txs.filter(~late)).unionByName(approx.sender_summaries(txs.filter(late)))
    found = {(r.activity_month, r.span_months): r.est_active_senders
             for r in approx.rolling_active_senders(stored).collect()}
    senders = {}
    for r in txs.selectExpr("date_format(block_timestamp, 'yyyy-MM') as m", "from_address as a").distinct().collect():
        senders.setdefault(int(r.m[:4]) * 12 + int(r.m[5:]), set()).add(r.a)
    assert len(found) == 3 * len(senders)
    for (month, span), estimate in found.items():
        end = int(month[:4]) * 12 + int(month[5:])
        exact = len(set().union(*(senders.get(end - k, set()) for k in range(span))))
        assert abs(estimate - exact) <= 0.03 * exact
