"""The product timeline seed: raw text lines to typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIMELINE_HEADER = "Date_year_month,Product/Feature,Short Description"


def read_product_timeline(lines: DataFrame, header: str = TIMELINE_HEADER) -> DataFrame:
    """Split each line on its first two commas; the rest is the description.

    Descriptions may hold unquoted commas, which a CSV reader would cut, so
    the split is ``split(line, ',', 3)``.  The header line yields no row.
    """
    parts = F.split(F.col("line"), ",", 3)
    return lines.filter(F.col("line") != F.lit(header)).select(
        F.get(parts, 0).alias("date_year_month"),
        F.get(parts, 1).alias("product_feature"),
        F.get(parts, 2).alias("short_description"))


def read_timeline_text(spark, path: str) -> DataFrame:
    """The seed as a text file, one row per line."""
    return spark.read.text(path).withColumnRenamed("value", "line")


READ_PRODUCT_TIMELINE_SQL = """
select regexp_extract(line, '^([^,]*)', 1) as date_year_month,
       case when contains(line, ',') then regexp_extract(line, '^[^,]*,([^,]*)', 1) end
         as product_feature,
       case when regexp_matches(line, '^[^,]*,[^,]*,') then
         regexp_extract(line, '(?s)^[^,]*,[^,]*,(.*)$', 1) end as short_description
from product_timeline
where line <> 'Date_year_month,Product/Feature,Short Description'
"""
