"""Landing explorer pages, scanning raw logs, block chunks, block at date and the timeline."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq

from bridgescope.plans import jobs
from bridgescope.sources import blocks, explorer, timeline
from bridgescope.sources.tables import EXPLORER_PAGE_SCHEMA, read_table

UTC = dt.timezone.utc
SIG = "0x" + "ab" * 32
CONTRACT = "0x" + "cd" * 20


def _log(block, address=CONTRACT, sig=SIG):
    return {"address": address, "topics": [sig, "0x" + "0" * 64, "0x" + "0" * 64, "0x1"],
            "data": "0x", "blockNumber": block, "blockHash": "0xb", "timeStamp": "0x1",
            "gasPrice": "0x1", "gasUsed": "0x1", "logIndex": "0x1", "transactionHash": "0xt",
            "transactionIndex": "0x1"}


def _page(pid, action, status, message, result, address="0xW"):
    return (pid, dt.datetime(2026, 1, 27, tzinfo=UTC), "logs" if action == "getLogs" else "account",
            action, address, 0, 10, 1, 1000, status, message, result)


def _pages(spark):
    # Made-up explorer responses: success, empty, rate limit, cut-off body, a retried page.
    ok_logs = json.dumps([_log("0x10"), _log("0X20", address=CONTRACT.upper()),
                          _log("0x30", sig="0x99"), _log("0xzz")])
    txs = json.dumps([{"hash": "0xh1", "from": "0xA", "value": 5}, {"hash": "0xh2"}])
    rows = [
        _page(1, "getLogs", "1", "OK", ok_logs),
        _page(2, "getLogs", "0", "No records found", "[]"),
        _page(3, "getLogs", "0", "NOTOK", "Max rate limit reached"),
        _page(4, "txlist", "1", "OK", txs, address="0xWALLET"),
        _page(5, "txlist", "1", "OK", txs[:20]),
        _page(6, "txlist", "0", "No transactions found", "[]"),
        _page(7, "txlist", "1", "OK", txs, address="0xWALLET"),
        _page(8, "txlist", "0", "NOTOK", "Error! Invalid address format"),
    ]
    return spark.createDataFrame(rows, EXPLORER_PAGE_SCHEMA)


def test_land_bridge_logs(spark):
    rows, errors = explorer.land_bridge_logs(_pages(spark), CONTRACT, SIG.upper(), 0, 0x20)
    got = sorted((r.page_id, r.blockNumber, r.address) for r in rows.collect())
    assert got == [(1, "0X20", CONTRACT.upper()), (1, "0x10", CONTRACT)]
    assert sorted(tuple(r) for r in errors.collect()) == [(3, "0", "NOTOK")]


def test_land_wallet_pages(spark):
    rows, errors = explorer.land_wallet_pages(_pages(spark))
    got = sorted((r.page_id, r.wallet, r.hash, r["from"], r.value) for r in rows.collect())
    assert got == [(4, "0xwallet", "0xh1", "0xA", "5"), (4, "0xwallet", "0xh2", None, None),
                   (7, "0xwallet", "0xh1", "0xA", "5"), (7, "0xwallet", "0xh2", None, None)]
    assert sorted(r.page_id for r in errors.collect()) == [5, 8]


def test_only_whole_arrays_are_records(spark):
    # Made-up bodies: a lone object, text after the array, a second array, and a good one.
    bodies = ['{"hash":"0xh"}', '[{"hash":"0xh"}] trailing', '[{"hash":"0xh"}] [1]',
              ' [{"hash":"0xh"}] ']
    pages = spark.createDataFrame([_page(k, "txlist", "1", "OK", body)
                                   for k, body in enumerate(bodies)], EXPLORER_PAGE_SCHEMA)
    rows, errors = explorer.land_wallet_pages(pages)
    assert [r.page_id for r in rows.collect()] == [3]
    assert sorted(r.page_id for r in errors.collect()) == [0, 1, 2]


def test_a_busier_event_does_not_change_the_scan(spark, sf_dir, tmp_path):
    logs = read_table(spark, sf_dir, "raw_bridge_logs")
    before = jobs.scan_event_logs(spark, sf_dir).count()
    # Made-up logs of another contract, more than the bridge has.
    other = logs.limit(1).selectExpr("* except (address)", "'0xother' as address",
                                     "explode(sequence(1, 5000)) as n").drop("n")
    logs.unionByName(other).write.parquet(str(tmp_path / "raw_bridge_logs.parquet"))
    assert jobs.scan_event_logs(spark, str(tmp_path)).count() == before > 0


def test_scan_event_logs_on_table(spark, sf_dir):
    logs = read_table(spark, sf_dir, "raw_bridge_logs")
    address, topic0 = jobs.BRIDGE_CONTRACT, jobs.DEPOSIT_EVENT
    lo, hi = 20_000_000, 23_000_000
    got = explorer.scan_event_logs(logs, address, topic0, lo, hi).count()
    expected = 0
    import re
    for r in pq.read_table(os.path.join(sf_dir, "raw_bridge_logs.parquet")).to_pylist():
        b = r["blockNumber"]
        if (r["address"] or "").lower() != address or not r["topics"] \
                or (r["topics"][0] or "").lower() != topic0:
            continue
        if b is None or not re.fullmatch(r"0[xX][0-9a-fA-F]+", b):
            continue
        if lo <= int(b, 16) <= hi:
            expected += 1
    assert got == expected > 0


def test_block_chunk_counts_match_python(spark, sf_dir):
    import re
    logs = read_table(spark, sf_dir, "raw_bridge_logs")
    lo, hi, size = 21_500_000, 24_250_000, 250_000
    got = [tuple(r) for r in explorer.block_chunk_counts(logs, lo, hi, size)
           .orderBy("chunk_start").collect()]
    counts = {}
    for r in pq.read_table(os.path.join(sf_dir, "raw_bridge_logs.parquet")).to_pylist():
        b = r["blockNumber"]
        if b is not None and re.fullmatch(r"0[xX][0-9a-fA-F]+", b) and lo <= int(b, 16) <= hi:
            start = lo + (int(b, 16) - lo) // size * size
            counts[start] = counts.get(start, 0) + 1
    expected, total = [], 0
    for start in range(lo, hi + 1, size):
        total += counts.get(start, 0)
        expected.append((start, min(start + size - 1, hi), counts.get(start, 0), total))
    assert got == expected


def test_block_at_date_matches_python(spark, sf_dir):
    table = pq.read_table(os.path.join(sf_dir, "chain_blocks.parquet")).to_pylist()
    df = read_table(spark, sf_dir, "chain_blocks")
    for closest in ("before", "after"):
        got = {(r.chain_id, r.date): (r.block_number, r.ts.replace(tzinfo=UTC))
               for r in blocks.block_at_date(df, closest).collect()}
        expected = {}
        day = dt.date(2025, 1, 27)
        while day <= dt.date(2026, 1, 27):
            midnight = dt.datetime(day.year, day.month, day.day, tzinfo=UTC)
            for chain in {r["chain_id"] for r in table}:
                rows = [r for r in table if r["chain_id"] == chain]
                if closest == "before":
                    cands = [r for r in rows if r["ts"] <= midnight]
                    best = max(cands, key=lambda r: (r["ts"], r["block_number"]), default=None)
                else:
                    cands = [r for r in rows if r["ts"] >= midnight]
                    best = min(cands, key=lambda r: (r["ts"], r["block_number"]), default=None)
                if best is not None:
                    expected[(chain, day)] = (best["block_number"], best["ts"])
            day += dt.timedelta(days=1)
        assert got == expected


def test_block_exactly_at_midnight_matches_both_ways(spark):
    rows = [(1, 100, dt.datetime(2025, 1, 27, tzinfo=UTC)),
            (1, 99, dt.datetime(2025, 1, 26, 23, 59, 48, tzinfo=UTC)),
            (1, 101, dt.datetime(2025, 1, 27, 0, 0, 12, tzinfo=UTC))]
    df = spark.createDataFrame(rows, "chain_id long, block_number long, ts timestamp")
    for closest in ("before", "after"):
        got = blocks.block_at_date(df, closest, "2025-01-27", "2025-01-27").collect()
        assert [r.block_number for r in got] == [100]


def test_timeline_keeps_commas(spark):
    lines = [(timeline.TIMELINE_HEADER,), ("2025-01,Thing,Plain",),
             ("2025-01,Other,With, two, commas",), ("2025-02,NoDescription",), ("only",)]
    df = spark.createDataFrame(lines, "line string")
    got = [tuple(r) for r in timeline.read_product_timeline(df).collect()]
    assert got == [("2025-01", "Thing", "Plain"), ("2025-01", "Other", "With, two, commas"),
                   ("2025-02", "NoDescription", None), ("only", None, None)]
