import os

import pyarrow.parquet as pq

import brute
from bridgescope.operators import decode
from bridgescope.sources.tables import RAW_LOG_SCHEMA, RAW_TX_SCHEMA, read_table
from compare import _norm


def _rows(path):
    return pq.read_table(path).to_pylist()


def _spark_rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def _py_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def test_decode_matches_python_on_tables(spark, data_root):
    for sf in ("sf0.01", "odd"):
        folder = os.path.join(data_root, sf)
        raw = _rows(os.path.join(folder, "raw_bridge_logs.parquet"))
        expected = _py_rows(brute.decode_log(r) for r in raw)
        got = _spark_rows(decode.decode_bridge_logs(read_table(spark, folder, "raw_bridge_logs")))
        assert got == expected


def test_decode_odd_rows(spark):
    # Made-up log rows, one fault each.
    def word(v):
        return f"{v:064x}"

    good = "0x" + word(7) + word(3 * 10 ** 18) + word(9) + word(0) + word(0)
    rows = [
        ("0xA", None, good, "0x10", "0xh", "0x5", "0x", None, None, "0xabc", "0x1"),
        ("0xA", ["0xsig", "0x" + "0" * 24 + "AB" * 20], "0x" + word(1) + word(2), "0xzz1",
         "0xh", "0X5", "0x1", "0x1", "0x1", "0xdef", "0x1"),
        ("0xA", ["0xsig"], good[:170], "0x1", "0xh", "0x5", "0x1", "0x1", "0x1", "0x1", "0x1"),
        ("0xA", [], None, None, None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, RAW_LOG_SCHEMA)
    got = decode.decode_bridge_logs(df).collect()
    assert got[0]["from_address"] is None and got[0]["value_eth"] == 3
    assert got[0]["nonce"] == 9 and got[0]["gas_price"] == 0
    assert got[1]["block_number"] is None
    assert got[1]["from_address"] == "0x" + "ab" * 20 and got[1]["to_address"] is None
    assert got[1]["fee_eth"] is not None and got[1]["nonce"] is None
    assert got[2]["nonce"] is None and got[2]["value_eth"] == 3
    assert got[3]["block_number"] == 0 and got[3]["value_eth"] is None
    bad = decode.bad_log_quarantine(df).collect()
    assert [r["bad_fields"] for r in bad] == [
        ["topics"], ["blockNumber", "topics", "data"], ["topics", "data"], ["topics", "data"]]


def test_quarantine_matches_python(spark, sf_dir):
    import re
    raw = _rows(os.path.join(sf_dir, "raw_bridge_logs.parquet"))
    hex_fields = ["blockNumber", "timeStamp", "gasPrice", "gasUsed", "logIndex",
                  "transactionIndex"]
    expected = []
    for r in raw:
        bad = [f for f in hex_fields
               if r[f] is not None and not re.fullmatch(r"0[xX][0-9a-fA-F]*", r[f])]
        if r["topics"] is None or len(r["topics"]) < 4:
            bad.append("topics")
        d = r["data"]
        if (d is None or len(d) < 194 or brute.word(d, 0) is None or brute.word(d, 1) is None
                or not re.fullmatch(r"[0-9a-fA-F]{64}", d[130:194])):
            bad.append("data")
        if bad:
            expected.append((r["transactionHash"], r["logIndex"], bad))
    got = [(r[0], r[1], list(r[2])) for r in
           decode.bad_log_quarantine(read_table(spark, sf_dir, "raw_bridge_logs")).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_normalize_matches_python_on_tables(spark, data_root):
    cols = RAW_TX_SCHEMA.fieldNames()
    for sf in ("sf0.01", "odd"):
        folder = os.path.join(data_root, sf)
        raw = _rows(os.path.join(folder, "raw_wallet_txns.parquet"))
        kept = brute.first_copy_per_hash(raw, cols)
        expected = _py_rows(brute.normalize_tx(r) for r in kept)
        got = _spark_rows(decode.normalize_transactions(read_table(spark, folder,
                                                                   "raw_wallet_txns")))
        assert got == expected


def test_duplicate_report(spark, sf_dir):
    raw = _rows(os.path.join(sf_dir, "raw_wallet_txns.parquet"))
    by_hash: dict = {}
    for r in raw:
        by_hash.setdefault(r["hash"], []).append(r)
    expected = sorted((h, len(rs), len({tuple(sorted(x.items())) for x in rs}),
                       len({x["wallet"] for x in rs})) for h, rs in by_hash.items() if len(rs) > 1)
    got = sorted(tuple(r) for r in decode.transaction_duplicate_report(
        read_table(spark, sf_dir, "raw_wallet_txns")).collect())
    assert got == expected
