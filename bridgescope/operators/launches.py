"""Product launches beside the activity around them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bridgescope.functions.calendar import month_index

MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def launch_month_activity(lines: DataFrame, months: DataFrame) -> DataFrame:
    """Each timeline entry with new depositors and active senders a month before, in its month and after.

    ``lines`` is the raw timeline; lines that don't begin with a month are left out.  ``months`` has a row
    per month with the two figures; a month without a row has none of either.
    """
    parts = F.split("line", ",")
    entries = lines.select(F.get(parts, 0).alias("date_year_month"), F.get(parts, 1).alias("product_feature")).filter(
        F.col("date_year_month").rlike(MONTH)).withColumn("_month", month_index("date_year_month"))
    figures = months.select(month_index("month").alias("_month"), "new_depositors", "active_senders")
    for suffix, offset in (("_before", -1), ("", 0), ("_after", 1)):
        entries = entries.join(figures.select(
            (F.col("_month") - offset).alias("_month"), *(
                F.col(c).alias(c + suffix) for c in ("new_depositors", "active_senders"))), "_month", "left")
    columns = [c + suffix for c in ("new_depositors", "active_senders") for suffix in ("_before", "", "_after")]
    return entries.select("date_year_month", "product_feature",
                          *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in columns))


def _launch_month_activity_sql() -> str:
    from bridgescope.operators.activity import MONTHLY_ACTIVE_DEPOSITORS_SQL
    columns = ", ".join(
        f"coalesce((select {c} from m where month = strftime(day + interval ({k}) month, '%Y-%m')), 0) as {c}{suffix}"
        for c in ("new_depositors", "active_senders") for k, suffix in ((-1, "_before"), (0, ""), (1, "_after")))
    return f"""
with m as ({MONTHLY_ACTIVE_DEPOSITORS_SQL}),
e as (select split_part(line, ',', 1) as date_year_month,
             case when contains(line, ',') then split_part(line, ',', 2) end as product_feature from product_timeline),
d as (select *, cast(date_year_month || '-01' as date) as day from e
      where regexp_full_match(date_year_month, '[0-9]{{4}}-(0[1-9]|1[0-2])'))
select date_year_month, product_feature, {columns} from d
"""


LAUNCH_MONTH_ACTIVITY_SQL = _launch_month_activity_sql()
