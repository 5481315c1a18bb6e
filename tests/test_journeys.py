"""First activities and activity through another wallet, against loops over made-up rows."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from bridgescope.functions.classify import ACTIVITY_RULES
from bridgescope.operators import journeys

START = dt.datetime(2025, 3, 1)
USER = "user_address string, cohort_month string, user_segment string, first_bridge_timestamp timestamp"


def test_inactive_depositors_with_one_busy_recipient(spark):
    random.seed(3)
    users = [f"u{k}" for k in range(300)]
    # A third of all deposits go to one wallet, which stops sending on day 20.
    deposits = [(random.choice(users), "hub" if k % 3 == 0 else random.choice([*users, None]),
                 START + dt.timedelta(days=random.randrange(40))) for k in range(1500)]
    sent = [("hub", START + dt.timedelta(days=20)) for _ in range(2000)]
    sent += [(u, START + dt.timedelta(days=random.randrange(30))) for u in users[:60]]
    segments = {u: random.choice(["Whale", "Retail"]) for u in users}
    expected = Counter()
    for u in users:
        active = any(s == u for s, _ in sent)
        other = any(d == u and to not in (None, u) and any(s == to and at >= when for s, at in sent[1999:])
                    for d, to, when in deposits)
        expected[segments[u]] += 1
        expected[segments[u], "inactive"] += not active
        expected[segments[u], "through"] += not active and other
    found = journeys.recipient_activity_gap(
        spark.createDataFrame([(u, "2025-03", s, START) for u, s in segments.items()], USER),
        spark.createDataFrame(deposits, "from_address string, to_address string, block_timestamp timestamp"),
        spark.createDataFrame(sent, "from_address string, block_timestamp timestamp")).collect()
    assert {r.user_segment: (r.cohort_size, r.inactive_depositors, r.active_through_recipient) for r in found} == {
        s: (expected[s], expected[s, "inactive"], expected[s, "through"]) for s in ("Whale", "Retail")}
    assert 0 < expected["Retail", "through"] < expected["Retail", "inactive"]


def test_first_activity_of_equal_times_is_the_lowest_hash(spark):
    bridge, swap = (next(p for p in patterns if not p.startswith("~")) for _, patterns in ACTIVITY_RULES[:2])
    day = dt.timedelta(days=1)
    txs = [("a", START - day, "0x0", bridge), ("a", START, "0x2", bridge), ("a", START, "0x1", swap),
           ("a", START + 31 * day, "0x3", None), ("b", START + day, "0x9", bridge), ("b", START + 70 * day, "0x8", swap),
           ("c", START - day, "0x7", swap)]
    staged = spark.createDataFrame(txs, "from_address string, block_timestamp timestamp, transaction_hash string, "
                                        "function_name string")
    users = spark.createDataFrame([(u, "2025-03", "Retail", START) for u in "abcd"], USER)
    months = staged.select(F.col("from_address").alias("user_address"),
                           F.date_format("block_timestamp", "yyyy-MM").alias("activity_month")).distinct()
    found = journeys.first_activity_outcomes(users, staged, months, as_of="2025-07-01").collect()
    assert sorted(tuple(r) for r in found) == [("Bridging", "Retail", 1, 0, 0), ("Swapping", "Retail", 1, 1, 1)]
