"""Loads check constraints before writing; refresh, merge and status behave as documented."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from bridgescope.plans import warehouse
from bridgescope.plans.stored_tables import accept_load, read_stored_table, stage_load
from bridgescope.sources.tables import TRANSACTION_SCHEMA, read_table

UTC = dt.timezone.utc


def _tx(h, frm="0xa", when=dt.datetime(2025, 5, 1, tzinfo=UTC), method="0x12345678"):
    # Made-up normalized transaction rows.
    return (when, 10, h, frm, "0xb", Decimal("1.5"), Decimal("0.1"), 21000, 1, False, True,
            method, "transfer(address to)", None)


def _df(spark, rows):
    return spark.createDataFrame(rows, TRANSACTION_SCHEMA).drop("loaded_at")


def test_load_writes_all_or_nothing(spark):
    folder = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    target = os.path.join(folder, "l2_transactions")
    bad = _df(spark, [_tx("0x1"), _tx("0x1"), _tx("0x2", frm=None), _tx("0x3", method="0x" + "f" * 9)])
    result = warehouse.load_transactions(bad, target)
    assert result.status == "rejected" and result.rows_loaded == 0
    assert dict(((c, col), n) for c, col, n in result.violations) == {
        ("primary_key", "hash"): 1, ("not_null", "from_address"): 1,
        ("max_length_10", "method_id"): 1}
    assert read_stored_table(spark, target) is None
    good = _df(spark, [_tx("0x1"), _tx("0x2")])
    loaded = warehouse.load_transactions(good, target)
    assert (loaded.status, loaded.rows_loaded, loaded.rows_after) == ("loaded", 2, 2)
    rows = warehouse.loaded_rows(spark, loaded, target).collect()
    assert {r.loaded_at.replace(tzinfo=UTC) for r in rows} == {warehouse.DEFAULT_LOADED_AT}


def test_refresh_append_refuses_key_clash(spark):
    folder = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    first = warehouse.refresh_warehouse({"l2_transactions": _df(spark, [_tx("0x1")]),
                                         "bridge_deposits": None}, folder, "overwrite")
    assert sorted(tuple(r) for r in first.collect()) == [
        ("bridge_deposits", "overwrite", "skipped", 0, 0),
        ("l2_transactions", "overwrite", "loaded", 1, 1)]
    clash = warehouse.refresh_warehouse({"l2_transactions": _df(spark, [_tx("0x1"), _tx("0x2")])},
                                        folder, "append")
    assert [tuple(r) for r in clash.collect()] == [("l2_transactions", "append", "rejected", 0, 1)]
    more = warehouse.refresh_warehouse({"l2_transactions": _df(spark, [_tx("0x3")])},
                                       folder, "append")
    assert [tuple(r) for r in more.collect()] == [("l2_transactions", "append", "loaded", 1, 2)]


def test_merge_replaces_by_hash_and_is_idempotent(spark):
    folder = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    current = spark.createDataFrame([_tx("0x1"), _tx("0x2")], TRANSACTION_SCHEMA)
    updates = _df(spark, [_tx("0x2", frm="0xc"), _tx("0x3")])
    first = warehouse.merge_transactions(current, updates, os.path.join(folder, "v1"))
    assert (first.status, first.inserted, first.replaced, first.rows_after) == ("merged", 1, 1, 3)
    merged = spark.read.parquet(os.path.join(folder, "v1"))
    assert sorted((r.hash, r.from_address) for r in merged.collect()) == [
        ("0x1", "0xa"), ("0x2", "0xc"), ("0x3", "0xa")]
    again = warehouse.merge_transactions(merged, updates, os.path.join(folder, "v2"))
    assert sorted(tuple(r) for r in spark.read.parquet(os.path.join(folder, "v2")).collect()) == \
        sorted(tuple(r) for r in merged.collect())
    assert again.replaced == 2


def test_table_status(spark, sf_dir):
    got = warehouse.table_status(spark, sf_dir, ["bridge_deposits", "nope", "bridge_deposits"])
    n = read_table(spark, sf_dir, "bridge_deposits").count()
    assert [tuple(r) for r in got.collect()] == [("bridge_deposits", True, n), ("nope", False, 0)]


def test_append_to_tables_stored_either_way(spark):
    for suffix in ("", ".parquet"):
        folder = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
        target = os.path.join(folder, "l2_transactions")
        old = [_tx(f"0x{k}") for k in range(20)]
        spark.createDataFrame(old, TRANSACTION_SCHEMA).write.parquet(target + suffix)
        for new, status, loaded, after in (([_tx("0xa"), _tx("0xb")], "loaded", 2, 22),
                                           ([_tx("0xa")], "rejected", 0, 22), ([_tx("0xc")], "loaded", 1, 23)):
            result = warehouse.load_table(_df(spark, new), "l2_transactions", target, mode="append")
            assert (result.status, result.rows_loaded, result.rows_after) == (status, loaded, after)
        assert read_stored_table(spark, target).count() == 23
        assert warehouse.load_transactions(_df(spark, [_tx("0xd")]), target).rows_after == 1
        assert [r.hash for r in read_stored_table(spark, target).collect()] == ["0xd"]


def test_a_stopped_load_leaves_the_table(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="wh-", dir="/tmp"), "l2_transactions")
    warehouse.load_transactions(_df(spark, [_tx("0x1")]), target)
    # Stopped after writing and before the load was accepted.
    folder = stage_load(spark.createDataFrame([_tx("0x2")], TRANSACTION_SCHEMA), target)
    assert [r.hash for r in read_stored_table(spark, target).collect()] == ["0x1"]
    # Stopped in the middle: a file that isn't whole.
    os.mkdir(os.path.join(target, "load-00000009-part"))
    with open(os.path.join(target, "load-00000009-part", "part-0.parquet"), "wb") as part:
        part.write(b"PAR1")
    assert [r.hash for r in read_stored_table(spark, target).collect()] == ["0x1"]
    accept_load(spark, folder, replace=True)
    assert [r.hash for r in read_stored_table(spark, target).collect()] == ["0x2"]


def test_bad_rows_are_set_aside_and_the_rest_is_loaded(spark):
    folder = tempfile.mkdtemp(prefix="wh-", dir="/tmp")
    target = os.path.join(folder, "l2_transactions")
    # Made-up rows: a repeat, a row without sender and with a long method, and two that share a key.
    rows = [_tx("0x1"), _tx("0x1"), _tx("0x2", frm=None, method="0x" + "f" * 9), _tx("0x3"), _tx("0x3", frm="0xc"), _tx("0x4")]
    first = warehouse.load_good_rows(_df(spark, rows), "l2_transactions", target, os.path.join(folder, "bad1"))
    assert (first.quarantined_rows, first.known_rows, first.loaded_rows, first.rows_after) == (3, 0, 2, 2)
    assert sorted((r.hash, *r.broken) for r in spark.read.parquet(os.path.join(folder, "bad1")).collect()) == [
        ("0x2", "not_null:from_address", "max_length_10:method_id"), ("0x3", "primary_key:hash"), ("0x3", "primary_key:hash")]
    again = warehouse.load_good_rows(_df(spark, rows + [_tx("0x5")]), "l2_transactions", target,
                                     os.path.join(folder, "bad2"), mode="append")
    assert (again.quarantined_rows, again.known_rows, again.loaded_rows, again.rows_after) == (3, 2, 1, 3)
    assert sorted(r.hash for r in read_stored_table(spark, target).collect()) == ["0x1", "0x4", "0x5"]
