"""Streaming jobs resume from their checkpoint and end equal to the batch jobs.

Each test lands a table in several files, runs the stream over the first
files, stops, lands the rest (late and out-of-order data included) and
runs again from the same checkpoint.
"""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from bridgescope.operators import activity, cohorts, decode, marts, staging
from bridgescope.sources import explorer
from bridgescope.sources.tables import (DEPOSIT_SCHEMA, EXPLORER_PAGE_SCHEMA, RAW_LOG_SCHEMA,
                                        RAW_TX_SCHEMA, TRANSACTION_SCHEMA, read_table)
from bridgescope.streaming import incremental
from compare import _norm


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


class Landing:
    """A landing folder fed in parts, with the stream's output and checkpoint beside it."""

    def __init__(self, source: str, parts: int, reverse: bool = False):
        self.table = pq.read_table(source)
        size = -(-self.table.num_rows // parts)
        self.parts = [self.table.slice(i * size, size) for i in range(parts)]
        if reverse:
            self.parts.reverse()
        base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
        self.landing = os.path.join(base, "landing")
        self.out = os.path.join(base, "out")
        self.checkpoint = os.path.join(base, "checkpoint")
        os.makedirs(self.landing)
        self.landed = 0

    def land(self, n: int) -> None:
        for part in self.parts[self.landed:self.landed + n]:
            pq.write_table(part, os.path.join(self.landing, f"part-{self.landed:03d}.parquet"))
            self.landed += 1


def _run_in_two_goes(landing: Landing, start):
    landing.land(2)
    start(landing)
    landing.land(len(landing.parts))
    start(landing)
    start(landing)


@pytest.mark.parametrize("reverse", [False, True])
def test_decode_stream(spark, sf_dir, reverse):
    landing = Landing(os.path.join(sf_dir, "raw_bridge_logs.parquet"), 5, reverse)
    _run_in_two_goes(landing, lambda l: incremental.decode_logs_stream(
        spark, l.landing, RAW_LOG_SCHEMA, l.out, l.checkpoint, max_files_per_trigger=1))
    expected = decode.decode_bridge_logs(read_table(spark, sf_dir, "raw_bridge_logs"))
    assert _rows(spark.read.parquet(landing.out)) == _rows(expected)


def test_ingest_pages_stream(spark, sf_dir):
    landing = Landing(os.path.join(sf_dir, "explorer_pages.parquet"), 4)
    _run_in_two_goes(landing, lambda l: incremental.ingest_wallet_pages_stream(
        spark, l.landing, EXPLORER_PAGE_SCHEMA, l.out, l.checkpoint, max_files_per_trigger=1))
    rows, errors = incremental.ingested_pages(spark, landing.out)
    exp_rows, exp_errors = explorer.land_wallet_pages(read_table(spark, sf_dir, "explorer_pages"))
    assert _rows(rows) == _rows(exp_rows)
    assert _rows(errors) == _rows(exp_errors)


def test_a_page_landed_again_adds_nothing(spark, sf_dir):
    landing = Landing(os.path.join(sf_dir, "explorer_pages.parquet"), 3)
    landing.parts.append(landing.parts[0])
    _run_in_two_goes(landing, lambda l: incremental.ingest_wallet_pages_stream(
        spark, l.landing, EXPLORER_PAGE_SCHEMA, l.out, l.checkpoint, max_files_per_trigger=1))
    rows, _ = incremental.ingested_pages(spark, landing.out)
    expected, _ = explorer.land_wallet_pages(read_table(spark, sf_dir, "explorer_pages"))
    assert _rows(rows) == _rows(expected)


STOPPED = {
    "daily flows": ("bridge_deposits", DEPOSIT_SCHEMA, incremental.daily_flows_stream,
                    incremental.current_daily_flows,
                    lambda t: marts.daily_bridge_flows(
                        staging.stage_deposits(t), cohorts.user_cohorts(staging.stage_deposits(t)))),
    "monthly activity": ("l2_transactions", TRANSACTION_SCHEMA, incremental.monthly_activity_stream,
                         incremental.current_monthly_activity,
                         lambda t: activity.monthly_activity(staging.stage_transactions(t))),
    "dedupe": ("raw_wallet_txns", RAW_TX_SCHEMA, incremental.dedupe_transactions_stream,
               incremental.deduped_transactions, decode.normalize_transactions),
}


@pytest.mark.parametrize("name", STOPPED)
def test_streams_survive_a_stop_after_any_write(spark, sf_dir, monkeypatch, name):
    table, schema, start, read, batch_job = STOPPED[name]
    landing = Landing(os.path.join(sf_dir, f"{table}.parquet"), 3, reverse=True)
    landing.land(3)
    write, written = incremental.write_version, set()

    def write_then_stop(df, folder, batch_id):
        write(df, folder, batch_id)
        if (folder, batch_id) not in written:
            written.add((folder, batch_id))
            raise RuntimeError("stopped")

    monkeypatch.setattr(incremental, "write_version", write_then_stop)
    for stops in range(30):
        try:
            start(spark, landing.landing, schema, landing.out, landing.checkpoint,
                  max_files_per_trigger=1, snapshot_every=2)
            break
        except Exception as error:
            assert "stopped" in str(error)
    assert stops == len(written) >= 4
    assert _rows(read(spark, landing.out)) == _rows(batch_job(read_table(spark, sf_dir, table)))


def test_dedupe_stream_keeps_the_ordered_first_copy(spark, sf_dir):
    landing = Landing(os.path.join(sf_dir, "raw_wallet_txns.parquet"), 6, reverse=True)
    _run_in_two_goes(landing, lambda l: incremental.dedupe_transactions_stream(
        spark, l.landing, RAW_TX_SCHEMA, l.out, l.checkpoint, max_files_per_trigger=1,
        snapshot_every=2))
    expected = decode.normalize_transactions(read_table(spark, sf_dir, "raw_wallet_txns"))
    assert _rows(incremental.deduped_transactions(spark, landing.out)) == _rows(expected)
    removed = incremental.removed_duplicates(spark, landing.out)
    assert removed.first()["raw_rows"] == landing.table.num_rows
    assert removed.first()["distinct_hashes"] == expected.count()


def test_user_cohorts_stream_moves_cohorts_back(spark, sf_dir):
    landing = Landing(os.path.join(sf_dir, "bridge_deposits.parquet"), 5, reverse=True)
    _run_in_two_goes(landing, lambda l: incremental.user_cohorts_stream(
        spark, l.landing, DEPOSIT_SCHEMA, l.out, l.checkpoint, max_files_per_trigger=1,
        snapshot_every=2))
    expected = cohorts.user_cohorts(staging.stage_deposits(
        read_table(spark, sf_dir, "bridge_deposits")))
    assert _rows(incremental.current_cohorts(spark, landing.out)) == _rows(expected)


def test_monthly_activity_stream_takes_late_rows(spark, sf_dir):
    landing = Landing(os.path.join(sf_dir, "l2_transactions.parquet"), 4, reverse=True)
    _run_in_two_goes(landing, lambda l: incremental.monthly_activity_stream(
        spark, l.landing, TRANSACTION_SCHEMA, l.out, l.checkpoint, max_files_per_trigger=1,
        snapshot_every=3))
    expected = activity.monthly_activity(staging.stage_transactions(
        read_table(spark, sf_dir, "l2_transactions")))
    assert _rows(incremental.current_monthly_activity(spark, landing.out)) == _rows(expected)


def test_daily_flows_stream_moves_first_days(spark, sf_dir):
    landing = Landing(os.path.join(sf_dir, "bridge_deposits.parquet"), 4, reverse=True)
    _run_in_two_goes(landing, lambda l: incremental.daily_flows_stream(
        spark, l.landing, DEPOSIT_SCHEMA, l.out, l.checkpoint, max_files_per_trigger=1,
        snapshot_every=2))
    staged = staging.stage_deposits(read_table(spark, sf_dir, "bridge_deposits"))
    expected = marts.daily_bridge_flows(staged, cohorts.user_cohorts(staged))
    assert _rows(incremental.current_daily_flows(spark, landing.out)) == _rows(expected)
