"""Whole-table profiles of deposits and the wallet list used for fetching."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgescope.functions.calendar import month_text
from bridgescope.functions.numeric import parse_integer_text

WINDOW_DAYS = 360


def deposit_summary(deposits: DataFrame) -> DataFrame:
    """Deposits, total ETH, earliest and latest time, over every loaded row."""
    return deposits.agg(F.count(F.lit(1)).alias("deposits"),
                        F.sum("value_eth").alias("total_eth"),
                        F.min("datetime").alias("earliest"),
                        F.max("datetime").alias("latest"))


def deposit_window_counts(deposits: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Rows and distinct wallets overall and in the first and last ``days`` days.

    Two passes: a global min/max (one row, two values to the driver), then
    one distributed aggregation whose window bounds are literals.
    """
    bounds = deposits.agg(F.min("datetime").alias("lo"), F.max("datetime").alias("hi")).first()
    first_time, last_time = bounds["lo"], bounds["hi"]
    wallet = F.lower("from_address")
    ts = F.col("datetime")
    if first_time is None:
        in_first = in_last = F.lit(False)
    else:
        span = dt.timedelta(days=days)
        in_first = ts.between(F.lit(first_time), F.lit(first_time + span))
        in_last = ts.between(F.lit(last_time - span), F.lit(last_time))
    # A global aggregate yields exactly one row, also for an empty table.
    return deposits.agg(
        F.min("datetime").alias("first_time"),
        F.max("datetime").alias("last_time"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(wallet).alias("total_wallets"),
        F.count_if(in_first).alias("first_window_rows"),
        F.count_distinct(F.when(in_first, wallet)).alias("first_window_wallets"),
        F.count_if(in_last).alias("last_window_rows"),
        F.count_distinct(F.when(in_last, wallet)).alias("last_window_wallets"),
    )


def depositor_wallets(deposits: DataFrame, start_date: str = "2025-01-27") -> DataFrame:
    """Distinct lower-cased depositors from ``start_date`` midnight UTC on."""
    start = dt.datetime.fromisoformat(start_date).replace(tzinfo=dt.timezone.utc)
    return (deposits.filter(F.col("datetime") >= F.lit(start))
            .select(F.lower("from_address").alias("wallet")).distinct())


WALLET_COLUMNS = ["_from", "from_address", "from"]

FILTER_BITS = 16
MAX_FILTER_WALLETS = 10_000_000  # about 60 MB in each executor


def distinct_wallets(rows: DataFrame, start_date: str | None = None) -> DataFrame:
    """Distinct lower-cased senders of any deposit-like table from ``start_date`` on.

    The sender is the first column present of ``_from``, ``from_address``
    and ``from``.  Time comes from ``timeStamp`` (epoch seconds, decimal or
    ``0x`` hex), else ``datetime``; a table with neither is not filtered.
    """
    wallet = next((c for c in WALLET_COLUMNS if c in rows.columns), None)
    if wallet is None:
        raise ValueError("no sender column: expected one of " + ", ".join(WALLET_COLUMNS))
    kept = rows
    if start_date is not None:
        start = dt.datetime.fromisoformat(start_date).replace(tzinfo=dt.timezone.utc)
        if "timeStamp" in rows.columns:
            seconds = parse_integer_text("timeStamp").try_cast("bigint")
            kept = rows.filter(seconds >= F.lit(int(start.timestamp())))
        elif "datetime" in rows.columns:
            kept = rows.filter(F.col("datetime") >= F.lit(start))
    return kept.select(F.lower(F.col(f"`{wallet}`")).alias("wallet")).filter(
        F.col("wallet").isNotNull()).distinct()


def wallet_list(deposits: DataFrame) -> DataFrame:
    """Every distinct lower-cased depositor, whatever the date."""
    return deposits.select(F.lower("from_address").alias("wallet")).distinct()


def in_wallet_filter(rows: DataFrame, wallets: DataFrame, max_wallets: int = MAX_FILTER_WALLETS) -> DataFrame:
    """Drop most rows whose ``wallet`` isn't listed, without a shuffle; listed wallets always stay.

    Each listed wallet sets one of ``FILTER_BITS`` bits per wallet, so about one in ``FILTER_BITS`` others
    passes.  The bits go to every task as words of 64, four wallets each.  With more than ``max_wallets``
    wallets they would be too large to send, and the rows are returned as they are.
    """
    count = wallets.count()
    if not 0 < count <= max_wallets:
        return rows
    bit = F.pmod(F.xxhash64("wallet"), F.lit(count * FILTER_BITS))
    word, place = F.floor(bit / 64).alias("_word"), F.pmod(bit, F.lit(64)).cast("int")
    bits = wallets.groupBy(word).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place)).alias("_bits"))
    found = rows.withColumns({"_word": word, "_place": place}).join(F.broadcast(bits), "_word")
    return found.filter(F.call_function("getbit", "_bits", "_place") == 1).select(*rows.columns)


def wallet_transactions(txs: DataFrame, wallets: DataFrame, start_block: int | None = None,
                        end_block: int | None = None) -> DataFrame:
    """Each (wallet, transaction) pair where the wallet sent or received it.

    Each transaction is exploded into its distinct non-NULL parties and
    joined to the wallet list on equality, instead of joining on
    ``from = wallet OR to = wallet``, which Spark could only run as a
    nested loop.  A self-transfer yields one row.  Most transactions of other
    wallets are dropped before the join shuffles them.
    """
    rows = txs
    if start_block is not None:
        rows = rows.filter(F.col("block_number") >= F.lit(start_block))
    if end_block is not None:
        rows = rows.filter(F.col("block_number") <= F.lit(end_block))
    parties = rows.select(
        "hash", "block_number", "datetime",
        F.lower("from_address").alias("from_address"),
        F.lower("to_address").alias("to_address"),
    ).withColumn("wallet", F.explode(F.array_distinct(
        F.filter(F.array("from_address", "to_address"), lambda x: x.isNotNull()))))
    # An inner join with distinct wallets, since a semi-join would be pushed below the filter.
    listed = wallets.select("wallet").filter("wallet is not null").distinct()
    tagged = in_wallet_filter(parties, listed).join(listed, "wallet")
    return tagged.select("wallet", "hash", "block_number", "datetime", "from_address",
                         "to_address")


def wallet_coverage(wallets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Wallets listed, wallets with any transaction, and wallet-transaction pairs."""
    per_wallet = pairs.groupBy("wallet").agg(F.count(F.lit(1)).alias("_n"))
    joined = wallets.select("wallet").join(per_wallet, "wallet", "left")
    return joined.agg(
        F.count(F.lit(1)).alias("wallets_listed"),
        F.count_if(F.col("_n") > 0).alias("wallets_with_transactions"),
        F.coalesce(F.sum("_n"), F.lit(0).cast("bigint")).alias("total_transactions"))


DEPOSIT_SUMMARY_SQL = """
select count(*) as deposits, sum(value_eth) as total_eth, min(datetime) as earliest,
       max(datetime) as latest from bridge_deposits
"""

DEPOSIT_WINDOW_COUNTS_SQL = """
with b as (select min(datetime) as f, max(datetime) as l from bridge_deposits),
d as (select datetime, lower(from_address) as w from bridge_deposits)
select b.f as first_time, b.l as last_time, count(d.datetime) as total_rows,
       count(distinct d.w) as total_wallets,
       count(*) filter (where d.datetime between b.f and b.f + interval 31104000 second) as first_window_rows,
       count(distinct d.w) filter (where d.datetime between b.f and b.f + interval 31104000 second)
         as first_window_wallets,
       count(*) filter (where d.datetime between b.l - interval 31104000 second and b.l) as last_window_rows,
       count(distinct d.w) filter (where d.datetime between b.l - interval 31104000 second and b.l)
         as last_window_wallets
from b, d group by b.f, b.l
"""

DEPOSITOR_WALLETS_SQL = """
select distinct lower(from_address) as wallet from bridge_deposits
where datetime >= timestamptz '2025-01-27 00:00:00+00'
"""

WALLET_TRANSACTIONS_SQL = """
with w as (select distinct lower(from_address) as wallet from bridge_deposits),
t as (select hash, block_number, datetime, lower(from_address) as from_address,
             lower(to_address) as to_address from l2_transactions)
select distinct w.wallet, t.hash, t.block_number, t.datetime, t.from_address, t.to_address
from t join w on w.wallet = t.from_address or w.wallet = t.to_address
"""

WALLET_COVERAGE_SQL = f"""
with w as (select distinct lower(from_address) as wallet from bridge_deposits),
p as ({WALLET_TRANSACTIONS_SQL})
select (select count(*) from w) as wallets_listed,
       (select count(distinct wallet) from p) as wallets_with_transactions,
       (select count(*) from p) as total_transactions
"""


def monthly_bridge_volume(staged_deposits: DataFrame, segments: DataFrame) -> DataFrame:
    """Per deposit month and depositor segment: deposits, depositors, ETH bridged, L1 fees.

    Deposits are reduced per (month, wallet) first, so distinct depositors
    are a row count and the join to the segments sees one row per wallet
    and month.
    """
    per_wallet = staged_deposits.groupBy(
        month_text("block_timestamp").alias("deposit_month"),
        F.col("from_address").alias("user_address")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("value_eth").alias("_eth"),
        F.sum("fee_eth").alias("_fee"))
    joined = per_wallet.join(segments.select("user_address", "user_segment"), "user_address",
                             "left")
    return joined.groupBy("deposit_month", "user_segment").agg(
        F.sum("_n").alias("deposits"), F.count(F.lit(1)).alias("depositors"),
        F.sum("_eth").alias("eth_bridged"), F.sum("_fee").alias("fees_eth"))


MONTHLY_BRIDGE_VOLUME_SQL = """
select strftime(d.block_timestamp at time zone 'UTC', '%Y-%m') as deposit_month, s.user_segment,
       count(*) as deposits, count(distinct d.from_address) as depositors,
       sum(d.value_eth) as eth_bridged, sum(d.fee_eth) as fees_eth
from staged_deposits d left join user_segments s on d.from_address = s.user_address
group by all
"""
