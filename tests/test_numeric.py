from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bridgescope.functions.numeric import (hex_to_integral, parse_integer_text, payload_word,
                                           percent, shift_point)


def _one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("y")).first()["y"]


def test_hex_fields(spark):
    rows = spark.createDataFrame([("0x1f4",), ("0x0",), ("0x",), (None,), ("0X1F4",),
                                  ("0xzz1",), ("1f4",), ("0xffffffffffffffff",)], "x string")
    got = [r["y"] for r in rows.select(hex_to_integral("x").alias("y")).collect()]
    assert got == [500, 0, 0, 0, 500, None, None, None]


def test_int_fields_out_of_range(spark):
    assert _one(spark, hex_to_integral("x", "int"), "0x80000000") is None
    assert _one(spark, hex_to_integral("x", "int"), "0x7fffffff") == 2 ** 31 - 1


def _payload(*words):
    return "0x" + "".join(f"{w:064x}" for w in words)


def test_payload_words(spark):
    data = _payload(100, 10 ** 18, 42) + "0" * 128
    row = spark.createDataFrame([(data,)], "d string").select(
        *[payload_word("d", i).alias(f"w{i}") for i in range(3)]).first()
    assert (row.w0, row.w1, row.w2) == (100, 10 ** 18, 42)


def test_payload_large_values(spark):
    for v, expected in [(2 ** 64, 2 ** 64), (10 ** 38 - 1, 10 ** 38 - 1), (10 ** 38, None),
                        (2 ** 200, None)]:
        got = _one(spark, payload_word("d", 1), _payload(0, v, 0), "d string")
        assert got == expected


def test_wei_to_eth_exact(spark):
    values = [10 ** 18, 5 * 10 ** 17, 0, None, 10 ** 18 + 1]
    rows = spark.createDataFrame([(None if v is None else Decimal(v),) for v in values],
                                 "w decimal(38,0)")
    got = [r["e"] for r in rows.select(shift_point(F.col("w"), 18, "decimal(38,18)")
                                       .alias("e")).collect()]
    assert got == [Decimal(1), Decimal("0.5"), Decimal(0), None,
                   Decimal("1.000000000000000001")]


def test_loose_numbers(spark):
    cases = {"0X10": "16", "1.5e18": "1500000000000000000", "12.7": "12", "-12.7": "-12",
             "abc": "0", "": "0", None: "0", " 42 ": "42", "1e-3": "0", "0x": "0",
             "-0.5": "0", "+7": "7", "1e50": None, "0e99999999999": "0"}
    for text, expected in cases.items():
        assert _one(spark, parse_integer_text("x"), text) == expected, text


def test_percent_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(23, 160), (1, 8), (1, 3), (2, 3), (0, 5), (5, 0)], "a long, b long")
    got = [r["p"] for r in df.select(percent("a", "b").alias("p")).collect()]
    assert got == [Decimal("14.38"), Decimal("12.50"), Decimal("33.33"), Decimal("66.67"),
                   Decimal("0.00"), None]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2 ** 130), min_size=1, max_size=20))
def test_payload_word_matches_python(spark, values):
    rows = [(_payload(0, v, 0),) for v in values]
    got = [r["y"] for r in spark.createDataFrame(rows, "d string")
           .select(payload_word("d", 1).alias("y")).collect()]
    assert got == [v if v < 10 ** 38 else None for v in values]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(
    st.integers(min_value=-(10 ** 30), max_value=10 ** 30).map(str),
    st.integers(min_value=0, max_value=2 ** 64).map(hex),
    st.decimals(min_value=-(10 ** 20), max_value=10 ** 20, allow_nan=False,
                allow_infinity=False).map(lambda d: format(d, "e")),
    st.sampled_from(["", " ", "abc", "0x", "1.", ".5", "-0", "2^64"])), min_size=1, max_size=20))
def test_loose_numbers_match_python(spark, texts):
    import brute
    got = [r["y"] for r in spark.createDataFrame([(t,) for t in texts], "x string")
           .select(parse_integer_text("x").alias("y")).collect()]
    expected = [brute.parse_number(t) for t in texts]
    assert got == [None if e is None else str(e) for e in expected]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=10 ** 9),
                          st.integers(min_value=1, max_value=10 ** 9)), min_size=1, max_size=20))
def test_percent_matches_decimal_rounding(spark, pairs):
    from decimal import ROUND_HALF_UP
    rows = [(min(a, b), b) for a, b in pairs]
    got = [r["p"] for r in spark.createDataFrame(rows, "a long, b long")
           .select(percent("a", "b").alias("p")).collect()]
    expected = [(Decimal(100 * a) / Decimal(b)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
                for a, b in rows]
    assert got == expected
