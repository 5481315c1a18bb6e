"""Funding clusters: connected components of depositors linked by direct transfers.

Components are found by min-label propagation on DataFrames: every wallet
starts with its own address as label and repeatedly takes the smallest
label among itself and its neighbours until no label changes.  Each round
is one join of the edges with the labels and one partially aggregated
``min`` per wallet, so a wallet with very many counterparties costs one
partial row per task.  Labels are checkpointed every round to the shared
checkpoint folder, which keeps the plan from growing with the number of
rounds and lets a lost executor recompute only the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgescope.session import checkpoint_root


def transfer_edges(staged_txs: DataFrame, wallets: DataFrame) -> DataFrame:
    """Undirected edges between two different listed wallets: successful transfers of ETH."""
    w = wallets.select(F.col("user_address").alias("_w"))
    direct = (staged_txs
              .filter((F.col("value_eth") > 0)
                      & ~F.coalesce(F.col("if_transaction_failed"), F.lit(False))
                      & F.col("to_address").isNotNull()
                      & (F.col("from_address") != F.col("to_address")))
              .select(F.col("from_address").alias("a"), F.col("to_address").alias("b"))
              .distinct())
    both = (direct.join(w, direct.a == w._w, "left_semi")
            .join(w, direct.b == w._w, "left_semi"))
    return (both.select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
            .distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, label)`` for every node on an edge; label = smallest node of its component."""
    checkpoint_root(edges.sparkSession)
    sym = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).checkpoint()
    labels = sym.select(F.col("src").alias("node")).distinct().withColumn(
        "label", F.col("node")).checkpoint()
    while True:
        offered = sym.join(labels, sym.src == labels.node).select(
            F.col("dst").alias("node"), F.col("label"))
        hooked = labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        # Shortcut: a node may also take its label's label, which halves
        # long chains each round instead of moving one hop.
        parent = hooked.select(F.col("node").alias("_p"), F.col("label").alias("_pl"))
        updated = (hooked.join(parent, hooked.label == parent._p, "left")
                   .select("node", F.least("label", F.coalesce("_pl", "label")).alias("label"))
                   .checkpoint())
        changed = (updated.join(labels.withColumnRenamed("label", "_old"), "node")
                   .filter(F.col("label") != F.col("_old")).limit(1).count())
        labels = updated
        if changed == 0:
            return labels


def funding_clusters(staged_txs: DataFrame, cohorts: DataFrame) -> DataFrame:
    """One row per depositor in a component of two or more: cluster id and size."""
    labels = connected_components(transfer_edges(staged_txs, cohorts))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("user_address"), F.col("label").alias("cluster_id"), "cluster_size")


FUNDING_CLUSTERS_SQL = """
with recursive nodes as (select user_address as node from user_cohorts),
edges as (
  select distinct t.from_address as a, t.to_address as b from staged_transactions t
  where t.from_address in (select node from nodes) and t.to_address in (select node from nodes)
    and t.from_address <> t.to_address and t.value_eth > 0
    and coalesce(t.if_transaction_failed, false) = false),
sym as (select a as src, b as dst from edges union select b, a from edges),
walk(node, label) as (
  select src, src from sym
  union
  select s.dst, w.label from walk w join sym s on s.src = w.node),
comp as (select node, min(label) as cluster_id from walk group by node)
select node as user_address, cluster_id, count(*) over (partition by cluster_id) as cluster_size
from comp
"""
