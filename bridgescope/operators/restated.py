"""Retention figures that changed after they were published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["cohort_month", "user_segment", "months_since_bridge"]
FIGURES = ["cohort_size", "active_users", "retention_rate"]


def loaded_before(published_at) -> Column:
    """Whether a row was in the warehouse at that time; rows without a load time always were."""
    return F.coalesce(F.col("loaded_at") < F.lit(published_at), F.lit(True))


def restated_retention(published: DataFrame, current: DataFrame) -> DataFrame:
    """The cells of two retention matrices that differ or that only one has, with both values."""
    sides = [matrix.select(*KEY, F.struct(*FIGURES).alias(name))
             for name, matrix in (("published", published), ("current", current))]
    both = sides[0].join(sides[1], KEY, "full").filter(~F.col("published").eqNullSafe(F.col("current")))
    return both.select(*KEY, *(F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in FIGURES
                               for side in ("published", "current")))


def _restated_retention_sql() -> str:
    from bridgescope.operators.retention import COHORT_RETENTION_SQL
    from bridgescope.plans.models import self_contained
    earlier = {name: f"select * from main.{name} where coalesce(loaded_at < timestamptz '2026-02-01 00:00:00+00', true)"
               for name in ("bridge_deposits", "l2_transactions")}
    columns = ", ".join(f"{side[0]}.{c} as {side}_{c}" for c in FIGURES for side in ("published", "current"))
    same = " and ".join(f"p.{c} is not distinct from c.{c}" for c in FIGURES)
    return f"""
with p as ({self_contained(COHORT_RETENTION_SQL, earlier)}), c as ({self_contained(COHORT_RETENTION_SQL)})
select {", ".join(KEY)}, {columns} from p full join c using ({", ".join(KEY)}) where not ({same})
"""


RESTATED_RETENTION_SQL = _restated_retention_sql()
