"""Decoding raw explorer rows into typed deposit and transaction rows.

All decoding is one narrow ``select`` of native expressions per table, so it
fuses with the scan.  Transactions are deduplicated by hash with a
map-side-combined ``min`` over a struct of all raw columns, which picks the
same copy as sorting the copies and keeping the first, without a window
that would sort every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgescope.functions.numeric import (
    epoch_to_timestamp, hex_field_is_bad, hex_to_integral, integer_text_to_epoch,
    payload_word, payload_word_is_bad, shift_point, with_integer_text)
from bridgescope.sources.tables import RAW_TX_FIELDS

# Hex fields of a raw log and the typed column each one becomes.
LOG_HEX_FIELDS = [
    ("blockNumber", "block_number", "bigint"),
    ("timeStamp", "timestamp", "bigint"),
    ("gasPrice", "gas_price", "bigint"),
    ("gasUsed", "gas_used", "bigint"),
    ("logIndex", "log_index", "int"),
    ("transactionIndex", "tx_index", "int"),
]

DECODED_LOG_COLUMNS = ["tx_hash", "block_number", "timestamp", "datetime", "from_address",
                       "to_address", "message_hash", "value_eth", "fee_eth", "nonce",
                       "gas_price", "gas_used", "log_index", "tx_index"]

NORMALIZED_TX_COLUMNS = ["datetime", "block_number", "hash", "from_address", "to_address",
                         "value_eth", "gas_price_gwei", "gas_used_int", "nonce_int", "is_error",
                         "tx_status", "method_id", "function_name"]


def _topic_address(index: int):
    topic = F.get(F.col("topics"), index)
    return F.when(topic.isNotNull(), F.concat(F.lit("0x"), F.lower(F.substring(topic, -40, 40))))


def decode_bridge_logs(raw: DataFrame) -> DataFrame:
    """Raw bridge logs to typed deposit rows, one output row per input row.

    Hex fields: NULL or a bare ``0x`` give 0, bad text or out-of-range
    values give NULL.  Topics 1 and 2 are the sender and recipient (the last
    40 hex digits, lower-cased), topic 3 the message hash.  The payload's
    words 0, 1 and 2 are fee, value and nonce; a payload under 130
    characters gives three NULLs.  Wei become ETH exactly.
    """
    data = F.col("data")
    long_enough = data.isNotNull() & (F.length(data) >= 130)
    fee_wei = F.when(long_enough, payload_word(data, 0))
    value_wei = F.when(long_enough, payload_word(data, 1))
    nonce = F.when(long_enough, payload_word(data, 2)).try_cast("bigint")
    ints = {out: hex_to_integral(src, kind) for src, out, kind in LOG_HEX_FIELDS}
    return raw.select(
        F.col("transactionHash").alias("tx_hash"),
        ints["block_number"].alias("block_number"),
        ints["timestamp"].alias("timestamp"),
        epoch_to_timestamp(ints["timestamp"]).alias("datetime"),
        _topic_address(1).alias("from_address"),
        _topic_address(2).alias("to_address"),
        F.get(F.col("topics"), 3).alias("message_hash"),
        shift_point(value_wei, 18, "decimal(38,18)").alias("value_eth"),
        shift_point(fee_wei, 18, "decimal(38,18)").alias("fee_eth"),
        nonce.alias("nonce"),
        ints["gas_price"].alias("gas_price"),
        ints["gas_used"].alias("gas_used"),
        ints["log_index"].alias("log_index"),
        ints["tx_index"].alias("tx_index"),
    )


def log_decode_report(raw: DataFrame) -> DataFrame:
    """Per raw field, how many values decoding set to NULL (bad text or out of range).

    One global aggregate over the raw rows; rows ``(field, nulled)``.
    """
    data = F.col("data")
    long_enough = data.isNotNull() & (F.length(data) >= 130)
    counts = []
    for src, _, kind in LOG_HEX_FIELDS:
        nulled = hex_to_integral(src, kind).isNull()
        counts.append(F.count_if(nulled).alias(src))
    for name, idx in (("data_fee", 0), ("data_value", 1), ("data_nonce", 2)):
        word = payload_word(data, idx)
        if idx == 2:
            word = word.try_cast("bigint")
        counts.append(F.count_if(long_enough & word.isNull()).alias(name))
    agg = raw.agg(*counts)
    cols = [c for c in agg.columns]
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return agg.selectExpr(f"stack({len(cols)}, {stack}) as (field, nulled)")


def bad_log_quarantine(raw: DataFrame) -> DataFrame:
    """Raw log rows with at least one field that cannot be fully decoded.

    ``bad_fields`` names the faulty raw columns in a fixed order: the six
    hex fields, then ``topics`` (NULL or fewer than 4 elements), then
    ``data`` (NULL, under 194 characters, a non-hex digit in words 0-2, or
    fee or value of 10^38 or more).  Repeated raw rows stay repeated.
    """
    data = F.col("data")
    data_bad = (data.isNull() | (F.length(data) < 194)
                | payload_word_is_bad(data, 0) | payload_word_is_bad(data, 1)
                | ~F.substring(data, 3 + 128, 64).rlike(r"^[0-9a-fA-F]{64}$"))
    topics_bad = F.col("topics").isNull() | (F.size(F.col("topics")) < 4)
    flags = [F.when(hex_field_is_bad(src), F.lit(src)) for src, _, _ in LOG_HEX_FIELDS]
    flags += [F.when(topics_bad, F.lit("topics")), F.when(data_bad, F.lit("data"))]
    marked = raw.select(
        F.col("transactionHash").alias("transaction_hash"),
        F.col("logIndex").alias("log_index"),
        F.filter(F.array(*flags), lambda x: x.isNotNull()).alias("bad_fields"),
    )
    return marked.filter(F.size("bad_fields") > 0)


def dedupe_by_key(raw: DataFrame, key: str, order_columns: list[str]) -> DataFrame:
    """One row per ``key``: the first copy in ascending order of ``order_columns``.

    NULLs sort first, as in struct ordering.  Implemented as ``min`` of a
    struct, which Spark combines map-side before the shuffle, so a hash
    repeated on many pages costs one partial row per task, not a sort.
    """
    packed = F.struct(*[F.col(c) for c in order_columns])
    kept = raw.groupBy(key).agg(F.min(packed).alias("_first"))
    return kept.select(*[F.col(f"_first.{c}").alias(c) for c in order_columns])


def normalize_fields(raw: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Typed transaction columns from raw text, one row per input row, and the columns ``also`` as they are."""
    numbers = {"_n_block": "blockNumber", "_n_value": "value", "_n_price": "gasPrice",
               "_n_nonce": "nonce", "_n_gas": "gasUsed", "_n_error": "isError",
               "_n_status": "txreceipt_status"}
    parsed = with_integer_text(
        raw.select("timeStamp", "hash", "from", "to", "methodId", "functionName", *also,
                   *sorted(set(numbers.values()))), numbers)
    to_lower = F.lower(F.col("to"))
    fn = F.col("functionName")
    return parsed.select(
        epoch_to_timestamp(integer_text_to_epoch("timeStamp")).alias("datetime"),
        F.col("_n_block").try_cast("bigint").alias("block_number"),
        F.col("hash").alias("hash"),
        F.lower(F.col("from")).alias("from_address"),
        F.when(to_lower != "", to_lower).alias("to_address"),
        shift_point(F.col("_n_value").try_cast("decimal(38,0)"), 18, "decimal(38,18)")
        .alias("value_eth"),
        shift_point(F.col("_n_price").try_cast("decimal(38,0)"), 9, "decimal(20,9)")
        .alias("gas_price_gwei"),
        F.col("_n_gas").try_cast("bigint").alias("gas_used_int"),
        F.col("_n_nonce").try_cast("int").alias("nonce_int"),
        F.coalesce(F.col("_n_error") != "0", F.lit(True)).alias("is_error"),
        F.coalesce(F.col("_n_status") != "0", F.lit(True)).alias("tx_status"),
        F.col("methodId").alias("method_id"),
        F.when(fn != "", fn).alias("function_name"),
        *also,
    )


def normalize_transactions(raw: DataFrame) -> DataFrame:
    """Raw wallet transactions to the typed transaction schema, one row per hash.

    Of rows sharing a hash the first in ascending order of all raw columns
    (table order, NULLs first) is kept; ``wallet`` is dropped.
    """
    order = [c for c in raw.columns]
    return normalize_fields(dedupe_by_key(raw, "hash", order))


def duplicate_rows_removed(raw: DataFrame) -> DataFrame:
    """One row: raw rows, distinct hashes and the rows deduplication removes."""
    return raw.agg(F.count(F.lit(1)).alias("raw_rows"),
                   F.count_distinct(F.col("hash")).alias("distinct_hashes"),
                   F.count_if(F.col("hash").isNull()).alias("null_hashes")).select(
        "raw_rows",
        (F.col("distinct_hashes") + F.when(F.col("null_hashes") > 0, 1).otherwise(0))
        .alias("distinct_keys"),
    ).withColumn("duplicates_removed", F.col("raw_rows") - F.col("distinct_keys"))


def transaction_duplicate_report(raw: DataFrame) -> DataFrame:
    """Hashes seen in two or more raw rows: copies, distinct copies, wallets.

    Distinct whole rows treat NULLs as equal (a struct of all columns).
    """
    whole = F.struct(*[F.col(c) for c in raw.columns])
    return (raw.groupBy("hash")
            .agg(F.count(F.lit(1)).alias("raw_rows"),
                 F.count_distinct(whole).alias("distinct_rows"),
                 F.count_distinct(F.col("wallet")).alias("wallets"))
            .filter(F.col("raw_rows") >= 2))


RAW_TX_COLUMNS = RAW_TX_FIELDS + ["wallet"]


def _hex_sql(c: str, kind: str = "bigint") -> str:
    """DuckDB: a 0x hex field as ``kind``; NULL or bare 0x give 0, bad text NULL."""
    digits = f"ltrim(substr({c}, 3), '0')"
    return (f"case when {c} is null or {c} in ('0x', '0X') then 0 "
            f"when regexp_full_match({c}, '0[xX][0-9a-fA-F]+') then "
            f"case when {digits} = '' then 0 else try_cast('0x' || {digits} as {kind}) end end")


def _word_sql(i: int) -> str:
    """DuckDB: payload word ``i`` as an unsigned integer below 10^38, else NULL."""
    w = f"substr(data, {3 + 64 * i}, 64)"
    v = f"try_cast('0x' || {w} as uhugeint)"
    return (f"case when data is not null and length(data) >= 130 "
            f"and regexp_full_match({w}, '[0-9a-fA-F]{{64}}') "
            f"and {v} < cast('100000000000000000000000000000000000000' as uhugeint) then {v} end")


DECODE_BRIDGE_LOGS_SQL = f"""
select transactionHash as tx_hash,
       {_hex_sql('blockNumber')} as block_number,
       {_hex_sql('timeStamp')} as "timestamp",
       case when {_hex_sql('timeStamp')} between -62135596800 and 253402300799
            then to_timestamp({_hex_sql('timeStamp')}) end as datetime,
       case when topics[2] is not null then '0x' || lower(right(topics[2], 40)) end as from_address,
       case when topics[3] is not null then '0x' || lower(right(topics[3], 40)) end as to_address,
       topics[4] as message_hash,
       cast(cast({_word_sql(1)} as decimal(38,0)) * 0.000000000000000001 as decimal(38,18))
         as value_eth,
       cast(cast({_word_sql(0)} as decimal(38,0)) * 0.000000000000000001 as decimal(38,18))
         as fee_eth,
       try_cast({_word_sql(2)} as bigint) as nonce,
       {_hex_sql('gasPrice')} as gas_price,
       {_hex_sql('gasUsed')} as gas_used,
       {_hex_sql('logIndex', 'integer')} as log_index,
       {_hex_sql('transactionIndex', 'integer')} as tx_index
from raw_bridge_logs
"""

_BAD_HEX = ("{c} is not null and not regexp_full_match({c}, '0[xX][0-9a-fA-F]*')")

BAD_LOG_QUARANTINE_SQL = f"""
with f as (
  select transactionHash as transaction_hash, logIndex as log_index,
         list_filter([
           {", ".join(f"case when {_BAD_HEX.format(c=c)} then '{c}' end"
                      for c in ("blockNumber", "timeStamp", "gasPrice", "gasUsed", "logIndex",
                                "transactionIndex"))},
           case when topics is null or len(topics) < 4 then 'topics' end,
           case when data is null or length(data) < 194
                  or not regexp_full_match(substr(data, 3, 192), '[0-9a-fA-F]{{192}}')
                  or ({_word_sql(0)}) is null or ({_word_sql(1)}) is null then 'data' end
         ], lambda x: x is not null) as bad_fields
  from raw_bridge_logs)
select * from f where len(bad_fields) > 0
"""

TRANSACTION_DUPLICATE_REPORT_SQL = f"""
select hash, count(*) as raw_rows, count(distinct r) as distinct_rows,
       count(distinct wallet) as wallets
from (select hash, wallet, row({", ".join('"' + c + '"' for c in RAW_TX_FIELDS + ["wallet"])}) as r
      from raw_wallet_txns) t
group by hash having count(*) >= 2
"""


def _number_parts_sql(c: str) -> str:
    """DuckDB select items splitting the loose number text of column ``c`` into parts."""
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (f"{t} as {c}__t, "
            f"case when {t} is null then 0 "
            f"when regexp_full_match({t}, '0[xX][0-9a-fA-F]+') then 1 "
            f"when regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"then 2 else 0 end as {c}__k")


def _number_value_sql(c: str) -> str:
    """DuckDB: the exact truncated integer of ``c`` as text, from its parts."""
    t = f"{c}__t"
    digits = f"ltrim(substr({t}, 3), '0')"
    int_part = f"regexp_extract({t}, '^[+-]?([0-9]*)', 1)"
    frac = f"regexp_extract({t}, '^[+-]?[0-9]*(\\.([0-9]*))?', 2)"
    exp_text = f"regexp_extract({t}, '[eE]([+-]?[0-9]+)$', 1)"
    exp = (f"(case when {exp_text} = '' then 0 else coalesce(try_cast({exp_text} as integer), "
           f"case when starts_with({exp_text}, '-') then -1000000 else 1000000 end) end)")
    mant = f"({int_part} || {frac})"
    point = f"(length({int_part}) + {exp})"
    lz = f"(length({mant}) - length(ltrim({mant}, '0')))"
    whole = (f"ltrim(case when {point} <= 0 then '' "
             f"when {point} >= length({mant}) then {mant} || repeat('0', {point} - length({mant})) "
             f"else substr({mant}, 1, {point}) end, '0')")
    dec = (f"case when not regexp_matches({mant}, '[1-9]') then '0' "
           f"when {point} - {lz} > 39 then null "
           f"when {whole} = '' then '0' "
           f"when starts_with({t}, '-') then '-' || {whole} else {whole} end")
    hexv = (f"case when {digits} = '' then '0' when length({digits}) <= 32 then "
            f"cast(try_cast('0x' || {digits} as uhugeint) as varchar) end")
    hexv = (f"case when try_cast({hexv} as uhugeint) < "
            f"cast('100000000000000000000000000000000000000' as uhugeint) then {hexv} end")
    return f"case when {c}__k = 1 then {hexv} when {c}__k = 2 then {dec} else '0' end"


_NUMBER_COLUMNS = ["blockNumber", "value", "gasPrice", "nonce", "gasUsed", "isError",
                   "txreceipt_status"]
_ORDER_ALL = ", ".join(f'"{c}" asc nulls first' for c in RAW_TX_FIELDS + ["wallet"])

NORMALIZE_TRANSACTIONS_SQL = f"""
with kept as (
  select * from raw_wallet_txns
  qualify row_number() over (partition by hash order by {_ORDER_ALL}) = 1),
parts as (
  select *, {", ".join(_number_parts_sql(c) for c in _NUMBER_COLUMNS)},
         regexp_replace(timeStamp, '^\\s+|\\s+$', '', 'g') as ts__t
  from kept),
nums as (
  select *, {", ".join(f"{_number_value_sql(c)} as {c}__n" for c in _NUMBER_COLUMNS)},
         case when regexp_full_match(ts__t, '[+-]?[0-9]+') then try_cast(ts__t as bigint) end
           as ts__s
  from parts)
select case when ts__s between -62135596800 and 253402300799 then to_timestamp(ts__s) end
         as datetime,
       try_cast(blockNumber__n as bigint) as block_number,
       hash,
       lower("from") as from_address,
       case when lower("to") <> '' then lower("to") end as to_address,
       try_cast(try_cast(value__n as decimal(38,0)) * 0.000000000000000001 as decimal(38,18))
         as value_eth,
       try_cast(try_cast(gasPrice__n as decimal(38,0)) * 0.000000001 as decimal(20,9))
         as gas_price_gwei,
       try_cast(gasUsed__n as bigint) as gas_used_int,
       try_cast(nonce__n as integer) as nonce_int,
       coalesce(isError__n <> '0', true) as is_error,
       coalesce(txreceipt_status__n <> '0', true) as tx_status,
       methodId as method_id,
       case when functionName <> '' then functionName end as function_name
from nums
"""

TRANSACTION_DEDUPE_SUMMARY_SQL = """
select count(*) as raw_rows,
       count(distinct hash) + max(case when hash is null then 1 else 0 end) as distinct_keys,
       count(*) - count(distinct hash) - max(case when hash is null then 1 else 0 end)
         as duplicates_removed
from raw_wallet_txns
"""

LOG_DECODE_REPORT_SQL = f"""
with d as ({DECODE_BRIDGE_LOGS_SQL}),
r as (select * from raw_bridge_logs),
c as (
  select
    (select count(*) from d where block_number is null) as blockNumber,
    (select count(*) from d where "timestamp" is null) as timeStamp,
    (select count(*) from d where gas_price is null) as gasPrice,
    (select count(*) from d where gas_used is null) as gasUsed,
    (select count(*) from d where log_index is null) as logIndex,
    (select count(*) from d where tx_index is null) as transactionIndex,
    (select count(*) from r where data is not null and length(data) >= 130
       and ({_word_sql(0)}) is null) as data_fee,
    (select count(*) from r where data is not null and length(data) >= 130
       and ({_word_sql(1)}) is null) as data_value,
    (select count(*) from r where data is not null and length(data) >= 130
       and try_cast(({_word_sql(2)}) as bigint) is null) as data_nonce)
select v.* from c, lateral (values
  ('blockNumber', c.blockNumber), ('timeStamp', c.timeStamp), ('gasPrice', c.gasPrice),
  ('gasUsed', c.gasUsed), ('logIndex', c.logIndex), ('transactionIndex', c.transactionIndex),
  ('data_fee', c.data_fee), ('data_value', c.data_value), ('data_nonce', c.data_nonce)
) v(field, nulled)
"""
