"""Wallets that act like scripts, and forecasts of retention, on made-up behaviour."""

import datetime as dt
import random

from pyspark.sql import functions as F

from bridgescope.operators import forecast, scripts

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def test_planted_scripts_are_found_and_people_are_not(spark):
    random.seed(1)
    sent = []
    for k in range(40):  # every so many minutes or hours, a few per cent early or late
        period, at = random.choice([45, 600, 3600, 9000]), 0.0
        for _ in range(random.choice([40, 300])):
            at += period * random.uniform(0.97, 1.03)
            sent.append((f"script{k}", at))
    for k in range(10):  # at random, day and night
        sent += [(f"restless{k}", random.uniform(0, 60 * 86400)) for _ in range(600)]
    for k in range(200):  # in sittings, awake for 16 hours a day
        wakes = random.uniform(0, 86400)
        for _ in range(random.choice([5, 30, 80])):
            at = random.randrange(90) * 86400 + wakes + random.uniform(0, 16 * 3600)
            for _ in range(random.choice([1, 2, 6])):
                sent.append((f"person{k}", at))
                at += random.expovariate(1 / 90)
    txs = spark.createDataFrame([(w, START + dt.timedelta(seconds=s)) for w, s in sent],
                                "from_address string, block_timestamp timestamp")
    found = {r.user_address: r.sign for r in scripts.scripted_wallets(txs).collect()}
    assert {w for w, sign in found.items() if sign == "even gaps"} >= {f"script{k}" for k in range(40)}
    assert {w for w in found if w.startswith("restless")} == {f"restless{k}" for k in range(10)}
    assert sum(w.startswith("person") for w in found) <= 2
    # Histograms of parts of the time add up, but for the gaps between the parts.
    early = F.col("block_timestamp") < F.lit(START + dt.timedelta(days=20))
    parts = sum(scripts.gap_histogram(txs.filter(part)).agg(F.sum("gaps")).first()[0] for part in (early, ~early))
    whole = scripts.gap_histogram(txs).agg(F.sum("gaps")).first()[0]
    assert 0 <= whole - parts <= 250
    assert scripts.scripted_wallets(txs.limit(0)).count() == 0


def test_forecast_beats_an_unchanged_rate(spark):
    random.seed(2)
    rows = []
    for cohort in range(1, 13):
        size = random.randrange(800, 1200)
        rate = random.uniform(0.5, 0.8)
        for n in range(13):
            kept = rate * (1 + n) ** -0.7 * random.uniform(0.97, 1.03)
            rows.append((f"2025-{cohort:02d}", "Retail", n, size, int(size * kept) if cohort + n <= 13 else 0))
    counts = spark.createDataFrame(rows, "cohort_month string, user_segment string, months_since_bridge int, "
                                         "cohort_size long, active_users long")
    found = forecast.retention_forecast(counts, "2026-01-27").collect()
    assert len({(r.cohort_month, r.months_since_bridge) for r in found}) == len(found) == 11 * 12 // 2
    assert all(r.forecast_month >= "2026-01" and 0 <= r.forecast_rate <= 100 for r in found)
    near = [r for r in found if r.months_ahead <= forecast.HELD_OUT_MONTHS]
    assert all(r.mean_error < 3 and r.mean_error < r.unchanged_error / 2 for r in near)
    assert all(r.mean_error is None for r in found if r.months_ahead > forecast.HELD_OUT_MONTHS)
    june = {r.months_since_bridge: r.forecast_rate / r.latest_rate for r in found if r.cohort_month == "2025-06"}
    assert abs(june[10] - (11 / 7) ** -0.7) < 0.1
    assert forecast.retention_forecast(counts.limit(0), "2026-01-27").count() == 0
