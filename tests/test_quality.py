"""Quality checks find planted faults, so an empty report cannot pass by accident."""

import datetime as dt
from decimal import Decimal

from bridgescope.operators import decode, quality
from bridgescope.plans import jobs
from bridgescope.sources.tables import RAW_LOG_SCHEMA, RAW_TX_SCHEMA

UTC = dt.timezone.utc


def _word(v):
    return f"{v:064x}"


def _raw_log(tx, block="0x1406f40", value=10 ** 18, sender="11" * 20):
    # Made-up raw bridge logs.
    data = "0x" + _word(1) + _word(value) + _word(3) + _word(0) + _word(0)
    topics = ["0xsig", "0x" + "0" * 24 + sender, "0x" + "0" * 24 + sender, "0xm"]
    return ("0xc", topics, data, block, "0xb", "0x65000000", "0x1", "0x1", "0x1", tx, "0x1")


def _report(df):
    return {(r.check, r.column): (r.severity, r.violations) for r in df.collect()}


def test_validate_logs_finds_planted_faults(spark):
    rows = [_raw_log("0x1"), _raw_log("0x1"), _raw_log("0x2", block="0x1"),
            _raw_log("0x3", value=10 ** 40), _raw_log(None)]
    raw = spark.createDataFrame(rows, RAW_LOG_SCHEMA)
    report = quality.validate_logs(raw, decode.decode_bridge_logs(raw))
    got = _report(report)
    assert got[("row_count", "*")] == ("error", 0)
    assert got[("unique_key", "tx_hash,log_index")] == ("error", 1)
    assert got[("not_null", "value_eth")] == ("error", 1)
    assert got[("not_null", "tx_hash")] == ("error", 1)
    assert got[("block_range", "block_number")] == ("warning", 1)
    assert not quality.passed(report)
    clean = spark.createDataFrame([_raw_log("0x9")], RAW_LOG_SCHEMA)
    assert quality.passed(quality.validate_logs(clean, decode.decode_bridge_logs(clean)))


def _raw_tx(h, wallet="0xw", value="1", frm="0xa"):
    # Made-up raw wallet transactions.
    return ("100", "1740000000", h, "1", "0xb", "1", frm, "0xt", value, "21000", "1000000000",
            "21000", "0", "1", "0x", "0x", "", wallet)


def test_validate_transactions_only_warns_on_duplicates(spark):
    raw = spark.createDataFrame([_raw_tx("0x1"), _raw_tx("0x1", wallet="0xv"), _raw_tx("0x2")],
                                RAW_TX_SCHEMA)
    report = quality.validate_transactions(raw, decode.normalize_transactions(raw))
    got = _report(report)
    assert got[("row_count", "*")] == ("warning", 1)
    assert got[("unique_key", "hash")] == ("warning", 1)
    assert quality.passed(report)
    bad = spark.createDataFrame([_raw_tx("0x3", value="-5", frm=None)], RAW_TX_SCHEMA)
    bad_report = _report(quality.validate_transactions(bad, decode.normalize_transactions(bad)))
    assert bad_report[("non_negative", "value_eth")] == ("error", 1)
    assert bad_report[("not_null", "from_address")] == ("error", 1)
    # A normalized table that lost rows beyond the duplicates is an error.
    short = decode.normalize_transactions(raw).limit(1)
    assert _report(quality.validate_transactions(raw, short))[("row_count", "*")] == ("error", 2)


def test_model_checks_count_planted_faults(spark):
    users = spark.createDataFrame(
        [("0xa", "Whale"), ("0xa", "Retail"), ("0xb", "Shark"), (None, "Whale")],
        "user_address string, user_segment string")
    assert quality.repeated_keys(users, ("user_address",)).first().violations == 1
    assert quality.accepted_values_violations(users, "user_segment",
                                              ("Whale", "Retail")).first().violations == 1


def test_model_test_report_covers_every_test(spark, sf_dir):
    report = jobs.model_test_report(spark, sf_dir).collect()
    assert len(report) == len(quality.COLUMN_TESTS) + 4 == 46
    by_key = {(r.model, r.test, r.column_name): r.failures for r in report}
    assert by_key[("user_dimension", "accepted_values", "engagement_status")] == 0
    assert by_key[("cohort_retention", "unique",
                   "cohort_month,user_segment,months_since_bridge")] == 0


def test_constraints_of_loads(spark):
    df = spark.createDataFrame([("0x" + "a" * 70, 1, 2, dt.datetime(2025, 1, 1, tzinfo=UTC),
                                 "0xa", None, None, Decimal(1), None, None, None, None, 1, None)],
                               "tx_hash string, block_number long, timestamp long, "
                               "datetime timestamp, from_address string, to_address string, "
                               "message_hash string, value_eth decimal(38,18), "
                               "fee_eth decimal(38,18), nonce long, gas_price long, "
                               "gas_used long, log_index int, tx_index int")
    got = {(r.constraint, r.column): r.violations
           for r in quality.constraint_violations(df, quality.DEPOSIT_CONSTRAINTS).collect()}
    assert got[("max_length_66", "tx_hash")] == 1
    assert sum(got.values()) == 1


def test_single_checks_on_planted_rows(spark):
    # Made-up rows with one fault per check.
    df = spark.createDataFrame([("0x1", 5, 1), ("0x1", -1, None), ("0x2", 200, 3)],
                               "hash string, block_number long, value long")
    rep = {}
    for part in (quality.check_not_null(df, ["value", "absent"]),
                 quality.check_non_negative(df, ["block_number"]),
                 quality.check_block_range(df, 0, 100),
                 quality.check_unique(df, ["hash"])):
        rep.update(_report(part))
    assert rep[("not_null", "value")] == ("error", 1)
    assert rep[("not_null", "absent")] == ("error", -1)
    assert rep[("non_negative", "block_number")] == ("error", 1)
    assert rep[("block_range", "block_number")] == ("warning", 2)
    assert rep[("unique_key", "hash")] == ("error", 1)
    parsed = df.dropDuplicates(["hash"])
    assert _report(quality.reconcile_counts(df, parsed, "hash"))[("row_count", "*")] == \
        ("warning", 1)
    assert _report(quality.reconcile_counts(df, parsed))[("row_count", "*")] == ("error", 1)
