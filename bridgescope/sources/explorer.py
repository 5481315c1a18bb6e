"""Landed explorer responses: pages to raw rows, and scans over raw logs.

The explorer returns pages of JSON records.  Pages are landed as rows (one
per response) and unwrapped here with ``from_json`` and ``inline``, one
task per input split, so paging, retries and rate limits stay outside the
data path.  A page that failed or whose body does not parse goes to a
separate error DataFrame instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bridgescope.sources.tables import RAW_LOG_FIELDS, RAW_TX_FIELDS

LOG_RECORD_SCHEMA = T.ArrayType(T.StructType(
    [T.StructField("address", T.StringType()),
     T.StructField("topics", T.ArrayType(T.StringType()))]
    + [T.StructField(n, T.StringType()) for n in RAW_LOG_FIELDS[2:]]))

TX_RECORD_SCHEMA = T.ArrayType(T.StructType([T.StructField(n, T.StringType())
                                             for n in RAW_TX_FIELDS]))

# Messages of an empty but successful answer.
NO_LOGS_MESSAGE = "No records found"
NO_TXS_MESSAGE = "No transactions found"

STRICT_HEX = r"^0[xX][0-9a-fA-F]+$"
MAX_BLOCK = (1 << 63) - 1


def _unwrap(pages: DataFrame, action: str, empty_message: str, schema: T.DataType):
    # Parsed as a field of an object, the body must be one whole array: a lone object or text after
    # the array makes it unreadable.
    body = F.concat(F.lit('{"records":'), F.col("result"), F.lit("}"))
    parsed = F.from_json(body, T.StructType([T.StructField("records", schema)]))
    chosen = pages.filter(F.col("action") == action).withColumn(
        "_records", F.when(F.col("result").rlike(r"(?s)^\s*\[.*\]\s*$"), parsed["records"]))
    ok = (F.col("status") == "1") & F.col("_records").isNotNull()
    empty = (F.col("status") == "0") & (F.col("message") == empty_message)
    records = chosen.filter(ok)
    errors = chosen.filter(~ok & ~empty).select("page_id", "status", "message")
    return records, errors


def land_log_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Successful ``getLogs`` pages to raw log rows, plus the failed pages.

    Rows carry the page id and the record's own text; pages landed twice
    give their records twice.
    """
    records, errors = _unwrap(pages, "getLogs", NO_LOGS_MESSAGE, LOG_RECORD_SCHEMA)
    rows = records.select("page_id", F.inline("_records"))
    return rows.select("page_id", *RAW_LOG_FIELDS), errors


def land_wallet_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Successful ``txlist`` pages to raw transaction rows tagged with the wallet."""
    records, errors = _unwrap(pages, "txlist", NO_TXS_MESSAGE, TX_RECORD_SCHEMA)
    rows = records.select("page_id", F.lower("address").alias("wallet"), F.inline("_records"))
    return rows.select("page_id", "wallet", *RAW_TX_FIELDS), errors


def block_of(c: str = "blockNumber"):
    """Block number of ``0x`` hex text; NULL when missing, bare or bad."""
    s = F.col(c)
    digits = F.regexp_replace(F.substr(s, F.lit(3)), "^0+", "")
    value = F.when(F.length(digits) == 0, F.lit("0")).when(
        F.length(digits) <= 16, F.conv(digits, 16, 10))
    return F.when(s.rlike(STRICT_HEX), value.try_cast("bigint"))


def scan_event_logs(logs: DataFrame, address: str, topic0: str, from_block: int = 0,
                    to_block: int = MAX_BLOCK) -> DataFrame:
    """Raw logs of one contract and event signature in an inclusive block range.

    Address and signature match ignoring case.  Rows without topics or with
    a missing or bad block number are dropped; values are returned as given.
    """
    block = block_of("blockNumber")
    keep = ((F.lower("address") == F.lit(address.lower()))
            & (F.lower(F.get(F.col("topics"), 0)) == F.lit(topic0.lower()))
            & block.between(from_block, to_block))
    return logs.filter(keep)


def land_bridge_logs(pages: DataFrame, address: str, topic0: str, from_block: int = 0,
                     to_block: int = MAX_BLOCK) -> tuple[DataFrame, DataFrame]:
    """Landed log pages to the raw logs of one contract and event, plus failed pages."""
    rows, errors = land_log_pages(pages)
    return scan_event_logs(rows, address, topic0, from_block, to_block), errors


def block_chunk_counts(logs: DataFrame, from_block: int, to_block: int,
                       chunk_size: int = 100_000) -> DataFrame:
    """Raw logs per fixed-size block chunk, empty chunks included, with a running total.

    The chunk grid is ``spark.range`` (one row per chunk, so its size is set
    by the range, not the data); logs are counted per chunk with a
    partially aggregated group-by and joined to the grid.  The running total
    is a window over the grid alone.
    """
    if chunk_size <= 0 or to_block < from_block:
        raise ValueError("need chunk_size > 0 and from_block <= to_block")
    spark = logs.sparkSession
    grid = spark.range(from_block, to_block + 1, chunk_size).select(
        F.col("id").alias("chunk_start"),
        F.least(F.col("id") + F.lit(chunk_size - 1), F.lit(to_block)).alias("chunk_end"))
    block = block_of("blockNumber")
    counted = (logs.select(block.alias("_b"))
               .filter(F.col("_b").between(from_block, to_block))
               .groupBy(F.expr(f"{int(from_block)} + ((_b - {int(from_block)}) div {int(chunk_size)})"
                               f" * {int(chunk_size)}").cast("bigint").alias("chunk_start"))
               .agg(F.count(F.lit(1)).alias("logs")))
    joined = grid.join(counted, "chunk_start", "left").withColumn(
        "logs", F.coalesce("logs", F.lit(0).cast("bigint")))
    running = F.sum("logs").over(Window.orderBy("chunk_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    return joined.withColumn("running_total", running).select(
        "chunk_start", "chunk_end", "logs", "running_total")


def _busiest_pair_sql() -> str:
    return ("select lower(address) as a, lower(topics[1]) as t from raw_bridge_logs "
            "where topics[1] is not null group by all order by count(*) desc, a, t limit 1")


_BLOCK_SQL = ("case when regexp_full_match({c}, '0[xX][0-9a-fA-F]+') then "
              "case when ltrim(substr({c}, 3), '0') = '' then 0 "
              "else try_cast('0x' || ltrim(substr({c}, 3), '0') as bigint) end end")

SCAN_EVENT_LOGS_SQL = f"""
with p as ({_busiest_pair_sql()})
select r.address, r.topics, r.data, r.blockNumber, r.blockHash, r.timeStamp, r.gasPrice,
       r.gasUsed, r.logIndex, r.transactionHash, r.transactionIndex
from raw_bridge_logs r, p
where lower(r.address) = p.a and lower(r.topics[1]) = p.t
  and ({_BLOCK_SQL.format(c='r.blockNumber')}) is not null
"""

_LOG_JSON = ('[{"address":"VARCHAR","topics":["VARCHAR"],"data":"VARCHAR","blockNumber":"VARCHAR",'
             '"blockHash":"VARCHAR","timeStamp":"VARCHAR","gasPrice":"VARCHAR","gasUsed":"VARCHAR",'
             '"logIndex":"VARCHAR","transactionHash":"VARCHAR","transactionIndex":"VARCHAR"}]')
_TX_JSON = "[{" + ",".join(f'"{n}":"VARCHAR"' for n in RAW_TX_FIELDS) + "}]"

LAND_BRIDGE_LOGS_SQL = f"""
with p as ({_busiest_pair_sql()}),
ok as (select page_id, unnest(json_transform(result, '{_LOG_JSON}')) as rec
       from explorer_pages
       where action = 'getLogs' and status = '1' and json_valid(result)
         and json_type(result) = 'ARRAY'),
rows as (select page_id, rec.* from ok)
select rows.* from rows, p
where lower(rows.address) = p.a and lower(rows.topics[1]) = p.t
  and ({_BLOCK_SQL.format(c='rows.blockNumber')}) is not null
"""

LAND_WALLET_PAGES_SQL = f"""
with ok as (select page_id, lower(address) as wallet,
                   unnest(json_transform(result, '{_TX_JSON}')) as rec
            from explorer_pages
            where action = 'txlist' and status = '1' and json_valid(result)
              and json_type(result) = 'ARRAY')
select page_id, wallet, rec.* from ok
"""

BLOCK_CHUNK_COUNTS_SQL = f"""
with g as (select unnest(generate_series(17000000, 30000000, 100000)) as chunk_start),
b as (select ({_BLOCK_SQL.format(c='blockNumber')}) as blk from raw_bridge_logs),
c as (select 17000000 + (blk - 17000000) // 100000 * 100000 as chunk_start, count(*) as logs
      from b where blk between 17000000 and 30000000 group by 1)
select g.chunk_start, least(g.chunk_start + 99999, 30000000) as chunk_end,
       coalesce(c.logs, 0) as logs,
       sum(coalesce(c.logs, 0)) over (order by g.chunk_start) as running_total
from g left join c using (chunk_start)
"""


def judged_pages(pages: DataFrame) -> DataFrame:
    """Landed pages of logs and transactions with lower-cased address, number of records, and ``good``.

    A page is good if it is a success whose whole body is a JSON array, or the answer that nothing was
    found, which holds no records.  ``records`` is NULL if the body is no array.
    """
    body = F.concat(F.lit('{"records":'), F.col("result"), F.lit("}"))
    array = F.when(F.col("result").rlike(r"(?s)^\s*\[.*\]\s*$"), F.from_json(body, "records array<string>")["records"])
    nothing = (F.col("status") == "0") & F.when(F.col("action") == "getLogs", F.col("message") == NO_LOGS_MESSAGE).otherwise(
        F.col("message") == NO_TXS_MESSAGE)
    landed = pages.filter(F.col("action").isin("getLogs", "txlist")).select(
        "page_id", "fetched_at", "action", F.lower("address").alias("address"), "from_block", "to_block", "page",
        "page_size", "message", nothing.alias("nothing"), (F.col("status") == "1").alias("success"),
        F.when(array.isNotNull(), F.size(array)).alias("records"))
    return landed.select("*", (F.col("nothing") | (F.col("success") & F.col("records").isNotNull())).alias("good"))


def pages_to_refetch(pages: DataFrame) -> DataFrame:
    """The requests still to be made so that no page is missing.

    A request is an action, address (lower-cased), block range and page number, and one good page settles
    it.  ``failed`` requests landed without a good page.  ``next_page`` requests never landed, although the
    page before them came back full.  Pages are reduced to a row per request first, so bodies don't move.
    """
    request = ["action", "address", "from_block", "to_block", "page"]
    asked = judged_pages(pages).groupBy(*request).agg(
        F.count("*").alias("attempts"), F.bool_or("good").alias("good"),
        F.bool_or(F.col("good") & (F.col("records") >= F.col("page_size"))).alias("full"),
        F.max_by("message", F.struct("fetched_at", "page_id")).alias("last_message"))
    failed = asked.filter(~F.col("good")).select(*request, F.lit("failed").alias("reason"), "attempts", "last_message")
    following = asked.filter("full").withColumn("page", F.col("page") + 1).select(*request)
    missing = following.join(asked.select(*request), request, "left_anti").select(
        *request, F.lit("next_page").alias("reason"), F.lit(0).cast("long").alias("attempts"),
        F.lit(None).cast("string").alias("last_message"))
    return failed.unionByName(missing)


def fetched_ranges(pages: DataFrame) -> DataFrame:
    """(address, from_block, to_block) of the log ranges whose pages all came back, up to one that wasn't full."""
    key = ["address", "from_block", "to_block", "page_size"]
    good = judged_pages(pages).filter((F.col("action") == "getLogs") & F.col("good") & (F.col("page") >= 1)).groupBy(
        *key, "page").agg(F.bool_or(F.col("nothing") | (F.col("records") < F.col("page_size"))).alias("last"))
    # Pages 1 to k are all there exactly if the k-th good page is page k.
    place = F.row_number().over(Window.partitionBy(*key).orderBy("page"))
    return good.withColumn("_place", place).filter((F.col("_place") == F.col("page")) & F.col("last")).select(
        "address", "from_block", "to_block").distinct()


def _islands(ranges: DataFrame, *group: str) -> DataFrame:
    """Join ranges of a group that overlap or touch."""
    order = Window.partitionBy(*group).orderBy("from_block", "to_block")
    reached = F.max("to_block").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("from_block") <= F.col("_reached") + 1, 0).otherwise(1)
    return ranges.withColumn("_reached", reached).withColumn("_island", F.sum(opens).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow))).groupBy(*group, "_island").agg(
        F.min("from_block").alias("from_block"), F.max("to_block").alias("to_block")).drop("_island")


def extraction_gaps(pages: DataFrame, first_block: int | None, last_block: int | None,
                    bucket: int = 100_000) -> DataFrame:
    """Per address the runs of blocks from ``first_block`` to ``last_block`` whose logs were never fully fetched.

    Ranges are joined within buckets of blocks first, so a much-fetched address isn't sorted by one task.
    Without a first or last block there are no gaps to speak of and no rows.
    """
    ranges = fetched_ranges(pages).filter(F.col("from_block") <= F.col("to_block")).withColumn(
        "_bucket", F.floor(F.col("from_block") / bucket))
    joined = _islands(ranges, "address", "_bucket").select("address", "from_block", "to_block")
    ends = judged_pages(pages).filter(F.col("action") == "getLogs").select("address").distinct().withColumn(
        "from_block", F.explode(F.array(F.lit(first_block).cast("long") - 1, F.lit(last_block).cast("long") + 1)))
    islands = _islands(joined.unionByName(ends.withColumn("to_block", F.col("from_block"))), "address")
    before = F.lag("to_block").over(Window.partitionBy("address").orderBy("from_block"))
    gaps = islands.select("address", F.greatest(before + 1, F.lit(first_block)).alias("gap_start"),
                          F.least(F.col("from_block") - 1, F.lit(last_block)).alias("gap_end"), before.alias("_before"))
    return gaps.filter(F.col("_before").isNotNull() & (F.col("gap_start") <= F.col("gap_end"))).select(
        "address", F.col("gap_start").cast("long").alias("gap_start"), F.col("gap_end").cast("long").alias("gap_end"),
        (F.col("gap_end") - F.col("gap_start") + 1).cast("long").alias("blocks"))


PAGES_TO_REFETCH_SQL = f"""
with p as (select action, lower(address) as address, from_block, to_block, page, page_size, message, fetched_at, page_id,
                  coalesce(json_type(case when json_valid(result) then result end) = 'ARRAY', false) as whole,
                  case when json_valid(result) then json_array_length(result) end as records, status
           from explorer_pages where action in ('getLogs', 'txlist')),
g as (select *, (status = '1' and whole) or (status = '0' and message =
                 case action when 'getLogs' then '{NO_LOGS_MESSAGE}' else '{NO_TXS_MESSAGE}' end) as good from p),
a as (select action, address, from_block, to_block, page, count(*) as attempts, bool_or(good) as good,
             bool_or(good and whole and records >= page_size) as "full",
             (list(message order by fetched_at desc, page_id desc))[1] as last_message
      from g group by all)
select action, address, from_block, to_block, page, 'failed' as reason, attempts, last_message from a where not good
union all
select action, address, from_block, to_block, page + 1, 'next_page', 0, null from a
where "full" and not exists (select 1 from a b where b.action = a.action and b.address = a.address
  and b.from_block = a.from_block and b.to_block = a.to_block and b.page = a.page + 1)
"""


def _extraction_gaps_sql() -> str:
    from bridgescope.sources.blocks import BLOCK_AT_DATE_SQL
    return f"""
with b as ({BLOCK_AT_DATE_SQL}),
w as (select (select block_number from b where chain_id = 1 and date = date '2025-01-27') as lo,
             (select block_number from b where chain_id = 1 and date = date '2026-01-27') as hi),
p as (select lower(address) as address, from_block, to_block, page_size, page, status, message,
             coalesce(json_type(case when json_valid(result) then result end) = 'ARRAY', false) as whole,
             case when json_valid(result) then json_array_length(result) end as records
      from explorer_pages where action = 'getLogs'),
g as (select * exclude (records), case when status = '0' then 0 else records end as records from p
      where (status = '1' and whole) or (status = '0' and message = '{NO_LOGS_MESSAGE}')),
f as (select distinct address, from_block, to_block from g k where k.page >= 1 and k.records < k.page_size
      and (select count(distinct q.page) from g q where q.address = k.address and q.from_block = k.from_block
           and q.to_block = k.to_block and q.page_size = k.page_size and q.page between 1 and k.page) = k.page),
a as (select distinct address from p),
starts as (select address, lo as x from a, w union select address, to_block + 1 from f),
s as (select distinct starts.address, x, lo, hi from starts, w where x between lo and hi and not exists (
        select 1 from f where f.address = starts.address and x between f.from_block and f.to_block)),
e as (select s.address, s.x as gap_start, least(s.hi, coalesce((select min(f.from_block) - 1 from f
        where f.address = s.address and f.from_block > s.x and f.to_block >= f.from_block), s.hi)) as gap_end from s)
select address, gap_start, gap_end, gap_end - gap_start + 1 as blocks from e
"""


EXTRACTION_GAPS_SQL = _extraction_gaps_sql()
