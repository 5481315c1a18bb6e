"""CSV exports round-trip exactly, quotes and list literals included."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from bridgescope.operators import decode
from bridgescope.plans import jobs
from bridgescope.sources.tables import  read_table
from compare import _norm


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def test_distinct_wallets_from_any_export(spark, sf_dir):
    from bridgescope.operators import profile
    deposits = read_table(spark, sf_dir, "bridge_deposits")
    by_datetime = {r.wallet for r in profile.distinct_wallets(deposits, "2025-06-01").collect()}
    # Made-up export with a hex timeStamp and a "from" column.
    export = deposits.selectExpr("from_address as `from`",
                                 "concat('0x', lower(hex(`timestamp`))) as timeStamp")
    by_hex = {r.wallet for r in profile.distinct_wallets(export, "2025-06-01").collect()}
    expected = {r.wallet for r in profile.depositor_wallets(deposits, "2025-06-01").collect()}
    assert by_datetime == by_hex == expected


def test_distinct_wallets_needs_a_sender_column(spark):
    from bridgescope.operators import profile
    df = spark.createDataFrame([("x",)], "other string")
    with pytest.raises(ValueError):
        profile.distinct_wallets(df)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decoding_through_csv_changes_only_empty_text(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    raw = read_table(spark, path, "raw_bridge_logs")
    expected = decode.decode_bridge_logs(raw.replace("", None)).replace("", None)
    assert _rows(jobs.decode_logs_through_csv(spark, path)) == _rows(expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exchanged_transactions_are_equal(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    expected = read_table(spark, path, "l2_transactions").replace("", None)
    assert _rows(jobs.transactions_csv_exchange(spark, path)) == _rows(expected)
