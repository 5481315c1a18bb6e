"""Upkeep of stored data: months rebuilt after a load, and pages still to be fetched."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from bridgescope.operators.activity import monthly_activity
from bridgescope.operators.staging import stage_transactions
from bridgescope.plans import monthly_table
from bridgescope.sources import explorer
from bridgescope.sources.tables import EXPLORER_PAGE_SCHEMA, read_table


def _files(path):
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names
            if name.endswith(".parquet")}


def test_only_touched_months_are_rewritten(spark, sf_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="monthly-", dir="/tmp"), "monthly_activity")
    txs = read_table(spark, sf_dir, "l2_transactions")
    since = monthly_table.DEFAULT_SINCE
    late = F.coalesce(F.col("loaded_at") >= F.lit(since), F.lit(False))
    # Late loads of two months only.
    txs = txs.filter(~late | F.date_format("datetime", "yyyy-MM").isin("2025-03", "2026-02"))
    monthly_table.write_monthly_table(monthly_activity(stage_transactions(txs.filter(~late))), path)
    before = _files(path)
    report = {r.activity_month: r for r in monthly_table.refresh_changed_months(txs, path, since).collect()}
    assert set(report) <= {"2025-03", "2026-02"} and report
    after = _files(path)
    rewritten = {f.split("activity_month=")[1][:7] for f in before ^ after}
    assert rewritten == set(report)
    stored, full = monthly_table.read_monthly_table(spark, path), monthly_activity(stage_transactions(txs))
    assert stored.columns == full.columns
    assert stored.exceptAll(full).count() == 0 and full.exceptAll(stored).count() == 0
    # A second run with nothing new changes no file.
    assert monthly_table.refresh_changed_months(txs, path, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)).count() == 0
    assert _files(path) == after


def test_failed_and_following_pages(spark):
    now = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
    full, short, cut = '[{"hash":"0x1"},{"hash":"0x2"}]', '[{"hash":"0x3"}]', '[{"hash":"0x1"},{"ha'
    # Made-up pages: (address, page, minute, status, message, body).
    pages = [
        ("0xA", 1, 0, "1", "OK", full), ("0xa", 2, 1, "0", "NOTOK", "Max rate limit reached"), ("0xa", 2, 2, "1", "OK", cut),
        ("0xb", 1, 0, "1", "OK", cut), ("0xb", 1, 1, "1", "OK", full), ("0xb", 1, 2, "0", "NOTOK", "Max rate limit reached"),
        ("0xc", 1, 0, "1", "OK", short), ("0xd", 1, 0, "0", explorer.NO_TXS_MESSAGE, "[]"),
        ("0xe", 1, 0, "0", explorer.NO_LOGS_MESSAGE, "[]"), ("0xf", 1, 0, "1", "OK", full + " x"),
    ]
    rows = [(k, now + dt.timedelta(minutes=m), "account", "txlist", a, 0, 9, p, 2, s, msg, body)
            for k, (a, p, m, s, msg, body) in enumerate(pages)]
    rows.append((99, now, "account", "balance", "0xz", 0, 9, 1, 2, "0", "NOTOK", "Error!"))
    found = explorer.pages_to_refetch(spark.createDataFrame(rows, EXPLORER_PAGE_SCHEMA)).collect()
    assert sorted((r.address, r.page, r.reason, r.attempts, r.last_message) for r in found) == [
        ("0xa", 2, "failed", 2, "OK"), ("0xb", 2, "next_page", 0, None),
        ("0xe", 1, "failed", 1, explorer.NO_LOGS_MESSAGE), ("0xf", 1, "failed", 1, "OK")]
