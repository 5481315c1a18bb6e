"""Exact number decoding as native Spark column expressions.

Explorer responses carry numbers as text: ``0x`` hexadecimal for event logs,
and decimal, hexadecimal or scientific notation for transactions.  Amounts
are 256-bit integers in wei.  Everything here stays inside the JVM (no
Python UDF), so decoding runs in whole-stage code generation.

Spark's ``conv`` is 64-bit and raises on overflow, and decimal division
loses scale, so the helpers below split hex into 64-bit limbs and move the
decimal point by casting ``<digits>E-<n>`` text instead of dividing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEX_TEXT = r"^0[xX][0-9a-fA-F]*$"
NUMBER_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
TWO_POW_64 = "18446744073709551616"

# Epoch seconds that fit a timestamp (years 0001 to 9999).
MIN_EPOCH = -62135596800
MAX_EPOCH = 253402300799


MAX_EXPONENT = 1_000_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_hex_text(c) -> Column:
    """True for ``0x``/``0X`` followed only by hex digits (a bare prefix too)."""
    return _col(c).rlike(HEX_TEXT)


def hex_digits(c) -> Column:
    """The hex digits after the prefix, leading zeros removed."""
    return F.regexp_replace(F.substr(_col(c), F.lit(3)), "^0+", "")


def _limbs_to_decimal(digits: Column) -> Column:
    """Unsigned value of up to 32 hex digits as ``decimal(38,0)``; NULL beyond 10^38-1."""
    padded = F.lpad(digits, 32, "0")
    hi = F.conv(F.substring(padded, 1, 16), 16, 10).cast("decimal(20,0)")
    lo = F.conv(F.substring(padded, 17, 16), 16, 10).cast("decimal(20,0)")
    return F.try_add(F.try_multiply(hi, F.lit(TWO_POW_64).cast("decimal(20,0)")), lo)


def hex_to_integral(c, target: str = "bigint") -> Column:
    """Decode a ``0x`` hex field into ``target``.

    NULL and a bare ``0x`` give 0; text that is not ``0x`` plus hex digits
    gives NULL, and so does a value outside ``target``.
    """
    s = _col(c)
    digits = hex_digits(s)
    unsigned = F.when(F.length(digits) <= 16, F.conv(F.when(F.length(digits) > 0, digits)
                                                         .otherwise(F.lit("0")), 16, 10))
    value = F.when(s.isNull(), F.lit("0")).when(is_hex_text(s), unsigned)
    return value.try_cast(target)


def hex_field_is_bad(c) -> Column:
    """True when a non-NULL hex field is not ``0x`` followed only by hex digits."""
    s = _col(c)
    return s.isNotNull() & ~is_hex_text(s)


def payload_word(data, index: int) -> Column:
    """Word ``index`` (64 hex digits after the ``0x``) of an event payload.

    The word is read as an unsigned integer into ``decimal(38,0)``; an
    incomplete word, a non-hex digit or a value of 10^38 or more gives NULL.
    """
    word = F.substring(_col(data), 3 + 64 * index, 64)
    complete = word.rlike(r"^[0-9a-fA-F]{64}$")
    top_zero = F.substring(word, 1, 32).rlike(r"^0{32}$")
    return F.when(complete & top_zero, _limbs_to_decimal(F.substring(word, 33, 32)))


def payload_word_is_bad(data, index: int) -> Column:
    """True when word ``index`` is missing, holds a non-hex digit or reaches 10^38."""
    word = F.substring(_col(data), 3 + 64 * index, 64)
    return ~word.rlike(r"^[0-9a-fA-F]{64}$") | payload_word(data, index).isNull()


def shift_point(integral: Column, places: int, target: str) -> Column:
    """Exactly ``integral / 10^places`` as ``target``; NULL when it does not fit."""
    text = F.concat(integral.cast("string"), F.lit(f"E-{places}"))
    return F.when(integral.isNotNull(), text.try_cast(target))


def trim_space(c) -> Column:
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def _bounded_exponent(text: Column) -> Column:
    """A decimal exponent as an integer, held within a billion so that sums with lengths fit."""
    far = F.when(text.startswith("-"), F.lit(-MAX_EXPONENT)).otherwise(F.lit(MAX_EXPONENT))
    value = F.coalesce(text.try_cast("bigint"), far)
    return F.greatest(F.least(value, F.lit(MAX_EXPONENT)), F.lit(-MAX_EXPONENT)).cast("int")


def parse_integer_text(c) -> Column:
    """Loose numeric text to an exact integer string, truncated toward zero.

    Surrounding white space is ignored.  ``0x``/``0X`` then hex digits is
    hexadecimal; otherwise decimal or scientific notation is read exactly
    (no floating point) and the fraction is cut off.  NULL, empty and
    unreadable text give ``'0'``.  A magnitude of 10^39 or more gives NULL,
    which every target type rejects anyway.
    """
    t = trim_space(c)
    digits = hex_digits(t)
    hex_value = F.when(F.length(digits) == 0, F.lit("0")).when(
        F.length(digits) <= 32, _limbs_to_decimal(digits).cast("string"))

    sign = F.regexp_extract(t, r"^([+-]?)", 1)
    int_part = F.regexp_extract(t, r"^[+-]?(\d*)", 1)
    frac_part = F.regexp_extract(t, r"^[+-]?\d*(?:\.(\d*))?", 1)
    exp_text = F.regexp_extract(t, r"[eE]([+-]?\d+)$", 1)
    exponent = F.when(exp_text == "", F.lit(0)).otherwise(
        _bounded_exponent(exp_text))
    mantissa = F.concat(int_part, frac_part)
    leading_zeros = F.length(mantissa) - F.length(F.regexp_replace(mantissa, "^0+", ""))
    point = F.length(int_part) + exponent
    magnitude = point - leading_zeros
    whole = (F.when(point <= 0, F.lit(""))
             .when(point >= F.length(mantissa),
                   F.concat(mantissa, F.repeat(F.lit("0"), point - F.length(mantissa))))
             .otherwise(F.substring(mantissa, F.lit(1), point)))
    whole = F.regexp_replace(whole, "^0+", "")
    dec_value = (F.when(~mantissa.rlike("[1-9]"), F.lit("0"))
                 .when(magnitude > 39, F.lit(None).cast("string"))
                 .when(whole == "", F.lit("0"))
                 .when(sign == "-", F.concat(F.lit("-"), whole))
                 .otherwise(whole))

    return (F.when(t.isNull(), F.lit("0"))
            .when(is_hex_text(t) & (F.length(t) > 2), hex_value)
            .when(t.rlike(NUMBER_TEXT), dec_value)
            .otherwise(F.lit("0")))


def with_integer_text(df: DataFrame, sources: dict[str, str]) -> DataFrame:
    """Add one exact integer-text column per entry of ``sources`` (output -> input column).

    Same rules as :func:`parse_integer_text`, computed in a few successive
    projections so each regular expression runs once per value: written as
    one nested expression, the shared pieces (trimmed text, mantissa,
    decimal point) would be re-evaluated inside every branch that uses them.
    """
    def tmp(out: str, part: str) -> str:
        return f"_{out}__{part}"

    step = df
    step = step.withColumns({tmp(o, "t"): trim_space(i) for o, i in sources.items()})
    kinds = {}
    for o in sources:
        t = F.col(tmp(o, "t"))
        kinds[tmp(o, "kind")] = (F.when(t.isNull(), F.lit(0))
                                 .when(is_hex_text(t) & (F.length(t) > 2), F.lit(1))
                                 .when(t.rlike(NUMBER_TEXT), F.lit(2)).otherwise(F.lit(0)))
    step = step.withColumns(kinds)
    # Each value takes only its own path: hex digits for hex text, the
    # decimal pieces for decimal or scientific text.
    parts = {}
    for o in sources:
        t = F.col(tmp(o, "t"))
        is_hex, is_dec = F.col(tmp(o, "kind")) == 1, F.col(tmp(o, "kind")) == 2
        parts[tmp(o, "hex")] = F.when(is_hex, hex_digits(t))
        parts[tmp(o, "sign")] = F.when(is_dec, F.regexp_extract(t, r"^([+-]?)", 1))
        parts[tmp(o, "int")] = F.when(is_dec, F.regexp_extract(t, r"^[+-]?(\d*)", 1))
        parts[tmp(o, "frac")] = F.when(is_dec, F.regexp_extract(t, r"^[+-]?\d*(?:\.(\d*))?", 1))
        parts[tmp(o, "exp")] = F.when(is_dec, F.regexp_extract(t, r"[eE]([+-]?\d+)$", 1))
    step = step.withColumns(parts)
    more = {}
    for o in sources:
        exp_text = F.col(tmp(o, "exp"))
        exponent = F.when(exp_text == "", F.lit(0)).otherwise(
            _bounded_exponent(exp_text))
        mantissa = F.concat(F.col(tmp(o, "int")), F.col(tmp(o, "frac")))
        more[tmp(o, "m")] = mantissa
        more[tmp(o, "point")] = F.length(F.col(tmp(o, "int"))) + exponent
        more[tmp(o, "lz")] = F.length(mantissa) - F.length(F.regexp_replace(mantissa, "^0+", ""))
        digits = F.col(tmp(o, "hex"))
        more[tmp(o, "hexv")] = F.when(F.length(digits) == 0, F.lit("0")).when(
            F.length(digits) <= 16, F.conv(digits, 16, 10)).when(
            F.length(digits) <= 32, _limbs_to_decimal(digits).cast("string"))
    step = step.withColumns(more)
    whole = {}
    for o in sources:
        m, point = F.col(tmp(o, "m")), F.col(tmp(o, "point"))
        w = (F.when(point <= 0, F.lit(""))
             .when(point >= F.length(m), F.concat(m, F.repeat(F.lit("0"), point - F.length(m))))
             .otherwise(F.substring(m, F.lit(1), point)))
        whole[tmp(o, "w")] = F.when(point - F.col(tmp(o, "lz")) <= 39,
                                    F.regexp_replace(w, "^0+", ""))
    step = step.withColumns(whole)
    final = {}
    for o in sources:
        m, w = F.col(tmp(o, "m")), F.col(tmp(o, "w"))
        magnitude = F.col(tmp(o, "point")) - F.col(tmp(o, "lz"))
        dec_value = (F.when(~m.rlike("[1-9]"), F.lit("0"))
                     .when(magnitude > 39, F.lit(None).cast("string"))
                     .when(w == "", F.lit("0"))
                     .when(F.col(tmp(o, "sign")) == "-", F.concat(F.lit("-"), w))
                     .otherwise(w))
        kind = F.col(tmp(o, "kind"))
        final[o] = (F.when(kind == 1, F.col(tmp(o, "hexv")))
                    .when(kind == 2, dec_value).otherwise(F.lit("0")))
    step = step.withColumns(final)
    return step.drop(*[c for c in step.columns if c.startswith("_") and "__" in c])


def epoch_to_timestamp(seconds: Column) -> Column:
    """UTC timestamp of epoch seconds; NULL outside years 1-9999."""
    return F.when(seconds.between(MIN_EPOCH, MAX_EPOCH), F.timestamp_seconds(seconds))


def integer_text_to_epoch(c) -> Column:
    """Epoch seconds from plain integer text (white space allowed); else NULL."""
    t = trim_space(c)
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("bigint"))


def percent(numerator: str, denominator: str) -> Column:
    """``100 * numerator / denominator`` rounded half away from zero, ``decimal(5,2)``.

    Computed in integers as ``(20000*a + b) div (2*b)`` hundredths, so no
    binary floating point and no intermediate decimal rounding is involved.
    NULL when the denominator is 0 or NULL.  Both inputs are non-negative.
    """
    a = f"cast({numerator} as bigint)"
    b = f"cast({denominator} as bigint)"
    hundredths = f"(({a} * 20000 + {b}) div ({b} * 2))"
    return F.expr(
        f"case when {b} > 0 then cast(cast({hundredths} as decimal(38,0)) / 100 "
        f"as decimal(5,2)) end")


def percent_sql(numerator: str, denominator: str) -> str:
    """The same rounding in DuckDB SQL, for oracle queries."""
    hundredths = (f"((cast({numerator} as hugeint) * 20000 + ({denominator})) "
                  f"// (2 * ({denominator})))")
    return (f"case when ({denominator}) > 0 then cast(cast({hundredths} as decimal(38,0)) "
            f"/ 100 as decimal(5,2)) end")
