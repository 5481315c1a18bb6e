"""Plain-Python decoders used as independent oracles for the Spark decoders.

They work row by row on Python integers and ``Decimal``, the opposite of
the column expressions under test, and share no code with them.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

HEX = re.compile(r"0[xX][0-9a-fA-F]*")
NUM = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
MAX_LONG = 2 ** 63 - 1
MAX_INT = 2 ** 31 - 1
MIN_EPOCH, MAX_EPOCH = -62135596800, 253402300799


def hex_value(s, limit=MAX_LONG):
    if s is None:
        return 0
    if not HEX.fullmatch(s):
        return None
    v = int(s[2:] or "0", 16)
    return v if v <= limit else None


def to_time(seconds):
    if seconds is None or not MIN_EPOCH <= seconds <= MAX_EPOCH:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


def word(data, i):
    w = data[2 + 64 * i: 2 + 64 * i + 64]
    if len(w) != 64 or not re.fullmatch(r"[0-9a-fA-F]{64}", w):
        return None
    v = int(w, 16)
    return v if v < 10 ** 38 else None


def eth(wei, places=18):
    return None if wei is None else Decimal(wei).scaleb(-places)


def decode_log(r: dict) -> tuple:
    topics = r["topics"]

    def topic(i):
        if topics is None or len(topics) <= i or topics[i] is None:
            return None
        return topics[i]

    def addr(i):
        t = topic(i)
        return None if t is None else "0x" + t[-40:].lower()

    data = r["data"]
    if data is None or len(data) < 130:
        fee = value = nonce = None
    else:
        fee, value, nonce = word(data, 0), word(data, 1), word(data, 2)
        if nonce is not None and nonce > MAX_LONG:
            nonce = None
    ts = hex_value(r["timeStamp"])
    return (r["transactionHash"], hex_value(r["blockNumber"]), ts, to_time(ts), addr(1), addr(2),
            topic(3), eth(value), eth(fee), nonce, hex_value(r["gasPrice"]),
            hex_value(r["gasUsed"]), hex_value(r["logIndex"], MAX_INT),
            hex_value(r["transactionIndex"], MAX_INT))


def parse_number(s):
    """Exact integer of loose numeric text, truncated; 0 for junk; None when huge."""
    if s is None:
        return 0
    t = s.strip(" \t\n\r\f\v")
    if re.fullmatch(r"0[xX][0-9a-fA-F]+", t):
        v = int(t[2:], 16)
        return v if v < 10 ** 39 else None
    if NUM.fullmatch(t):
        try:
            d = Decimal(t)
        except InvalidOperation:
            return 0
        if d == 0:
            return 0
        if d.adjusted() >= 39:
            return None
        return int(d)
    return 0


def bounded(v, lo, hi):
    return v if v is not None and lo <= v <= hi else None


def normalize_tx(r: dict) -> tuple:
    ts_text = r["timeStamp"]
    ts = None
    if ts_text is not None and re.fullmatch(r"[+-]?\d+", ts_text.strip(" \t\n\r\f\v")):
        ts = to_time(int(ts_text.strip(" \t\n\r\f\v")))
    value = parse_number(r["value"])
    price = parse_number(r["gasPrice"])
    to = r["to"].lower() if r["to"] is not None else None
    fn = r["functionName"]

    def flag(x):
        v = parse_number(x)
        return True if v is None else v != 0

    return (ts, bounded(parse_number(r["blockNumber"]), -MAX_LONG - 1, MAX_LONG), r["hash"],
            r["from"].lower() if r["from"] is not None else None, to if to != "" else None,
            eth(bounded(value, -(10 ** 38) + 1, 10 ** 38 - 1)),
            eth(bounded(price, -(10 ** 20) + 1, 10 ** 20 - 1), 9),
            bounded(parse_number(r["gasUsed"]), -MAX_LONG - 1, MAX_LONG),
            bounded(parse_number(r["nonce"]), -MAX_INT - 1, MAX_INT),
            flag(r["isError"]), flag(r["txreceipt_status"]), r["methodId"],
            fn if fn != "" else None)


def first_copy_per_hash(rows: list[dict], columns: list[str]) -> list[dict]:
    """Per hash the least row in column order, NULLs first, text compared as UTF-8 bytes."""
    def key(r):
        return tuple((0, b"") if r[c] is None else (1, r[c].encode("utf-8")) for c in columns)
    best: dict = {}
    for r in rows:
        h = r["hash"]
        if h not in best or key(r) < key(best[h]):
            best[h] = r
    return list(best.values())
