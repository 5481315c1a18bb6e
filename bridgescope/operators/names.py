"""Function names that the explorer left out, taken from other calls of the same method."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgescope.functions.classify import activity_bucket, activity_bucket_sql

METHOD_ID = r"^0[xX][0-9a-fA-F]{8}$"


def method_names(staged_txs: DataFrame) -> DataFrame:
    """(method, recovered_name): the most frequent name of each method, the first in text order of equals."""
    named = staged_txs.filter(F.col("function_name").isNotNull() & F.col("method_id").rlike(METHOD_ID))
    counts = named.groupBy(F.lower("method_id").alias("method"), "function_name").agg(F.count("*").alias("calls"))
    return counts.groupBy("method").agg(
        F.min(F.struct(-F.col("calls"), "function_name")).alias("best")).select(
        "method", F.col("best.function_name").alias("recovered_name"))


def recover_function_names(staged_txs: DataFrame) -> DataFrame:
    """The transactions without a name whose method has one, with that name and its activity bucket."""
    nameless = staged_txs.filter(F.col("function_name").isNull() & F.col("method_id").rlike(METHOD_ID)).select(
        "transaction_hash", "method_id", F.lower("method_id").alias("method"))
    return nameless.join(method_names(staged_txs), "method").select(
        "transaction_hash", "method_id", "recovered_name", activity_bucket("recovered_name").alias("activity_bucket"))


RECOVER_FUNCTION_NAMES_SQL = f"""
with t as (select *, case when regexp_full_match(method_id, '0[xX][0-9a-fA-F]{{8}}') then lower(method_id) end as method
           from staged_transactions),
n as (select method, function_name, row_number() over (partition by method order by count(*) desc, function_name) as k
      from t where method is not null and function_name is not null group by method, function_name)
select t.transaction_hash, t.method_id, n.function_name as recovered_name,
       {activity_bucket_sql("n.function_name")} as activity_bucket
from t join n on n.method = t.method and n.k = 1 where t.function_name is null
"""
