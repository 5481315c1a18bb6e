"""The model graph: staging, intermediate models and marts over two warehouse tables.

``Models`` wires the operators the way the warehouse publishes them.  Every
attribute is a lazy DataFrame, so a mart's whole lineage is one logical plan
that Catalyst optimizes end to end; nothing runs until an action.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgescope.operators import activity, cohorts, marts, retention, staging
from bridgescope.sources.tables import read_table


# The models that others are built on.
SHARED_MODELS = ("user_cohorts", "user_segments", "monthly_activity")


def write_models(folder: str, names: tuple[str, ...] | None = None) -> Callable[[str, DataFrame], DataFrame]:
    """A ``store`` for :class:`Models` that keeps the named models, or all, as Parquet below ``folder``."""
    def store(name: str, df: DataFrame) -> DataFrame:
        if names is not None and name not in names:
            return df
        path = os.path.join(folder, name)
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)
    return store


class Models:
    """Lazily built models over a deposit table and a transaction table.

    Jobs that read several models give ``store``, which writes a named table and returns it as read
    back.  The models that others build on then go through it, so each is computed once.
    """

    def __init__(self, deposits: DataFrame, transactions: DataFrame,
                 as_of: str = activity.DEFAULT_AS_OF,
                 window_start: str = staging.WINDOW_START,
                 window_end: str = staging.WINDOW_END,
                 whale_threshold=cohorts.WHALE_THRESHOLD,
                 excluded_sender: str = retention.BRIDGE_CONTRACT,
                 store: Callable[[str, DataFrame], DataFrame] | None = None):
        self.deposits = deposits
        self.transactions = transactions
        self.as_of = as_of
        self.window_start = window_start
        self.window_end = window_end
        self.whale_threshold = whale_threshold
        self.excluded_sender = excluded_sender
        self.store = store or (lambda name, df: df)
        self.stored = store is not None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **params) -> "Models":
        return cls(read_table(spark, folder, "bridge_deposits"),
                   read_table(spark, folder, "l2_transactions"), **params)

    @cached_property
    def staged_deposits(self) -> DataFrame:
        return staging.stage_deposits(self.deposits, self.window_start, self.window_end)

    @cached_property
    def staged_transactions(self) -> DataFrame:
        return staging.stage_transactions(self.transactions)

    @cached_property
    def classified_transactions(self) -> DataFrame:
        return staging.classify_transactions(self.staged_transactions)

    @cached_property
    def user_cohorts(self) -> DataFrame:
        return self.store("user_cohorts", cohorts.user_cohorts(self.staged_deposits))

    @cached_property
    def segmented_users(self) -> DataFrame:
        """Cohorts with segment and tier but without the rank (no sort needed)."""
        return cohorts.segment_users(self.user_cohorts, self.whale_threshold)

    @cached_property
    def user_segments(self) -> DataFrame:
        return self.store("user_segments", cohorts.user_segments(self.user_cohorts, self.whale_threshold))

    @cached_property
    def monthly_activity(self) -> DataFrame:
        return self.store("monthly_activity", activity.monthly_activity(self.staged_transactions))

    @cached_property
    def wallet_months(self) -> DataFrame:
        if self.stored:
            return self.monthly_activity.select("user_address", "activity_month")
        return retention.wallet_months(self.staged_transactions)

    @cached_property
    def user_dimension(self) -> DataFrame:
        return self.store("user_dimension", activity.user_dimension(
            self.user_segments, self.monthly_activity, self.as_of))

    @cached_property
    def user_dimension_unranked(self) -> DataFrame:
        """The user dimension without the volume rank, for readers that do not use it.

        Same rows and values otherwise; it skips the sort the rank needs.
        """
        unranked = self.segmented_users.withColumn(
            "volume_rank_in_cohort", F.lit(None).cast("int"))
        return activity.user_dimension(unranked, self.monthly_activity, self.as_of)

    def cohort_retention(self, group: str = "user_segment", consecutive: bool = False,
                         horizon: int = retention.HORIZON) -> DataFrame:
        # Every cohort user is in the user dimension with the same cohort and
        # segment, so the matrix reads the unranked segments directly.
        return retention.cohort_retention(self.segmented_users, self.wallet_months, group,
                                          horizon, consecutive, self.excluded_sender)

    @cached_property
    def retention_matrix(self) -> DataFrame:
        """The cohort retention matrix by segment, as published and tested."""
        return self.store("cohort_retention", self.cohort_retention())

    @cached_property
    def relative_activity(self) -> DataFrame:
        return retention.relative_activity(self.segmented_users, self.wallet_months)

    @cached_property
    def wallet_trading_sessions(self) -> DataFrame:
        return self.store("wallet_trading_sessions", marts.wallet_trading_sessions(self.staged_deposits))

    @cached_property
    def activity_buckets(self) -> DataFrame:
        return marts.activity_buckets(self.classified_transactions, self.segmented_users)

    def views(self) -> dict[str, DataFrame]:
        """The staging and intermediate models, published as views."""
        return {"staged_deposits": self.staged_deposits,
                "staged_transactions": self.staged_transactions,
                "classified_transactions": self.classified_transactions,
                "user_cohorts": self.user_cohorts,
                "user_segments": self.user_segments,
                "monthly_activity": self.monthly_activity}

    def marts(self) -> dict[str, DataFrame]:
        """The four marts, published as tables."""
        return {"user_dimension": self.user_dimension,
                "cohort_retention": self.retention_matrix,
                "activity_buckets": self.activity_buckets,
                "wallet_trading_sessions": self.wallet_trading_sessions}

    def all_models(self) -> dict[str, DataFrame]:
        return {**self.views(), **self.marts()}

    def checked_models(self) -> dict[str, DataFrame]:
        """All models for column tests that do not read the volume rank."""
        models = self.all_models()
        models["user_segments"] = self.segmented_users
        models["user_dimension"] = self.user_dimension_unranked
        return models

    def invariants(self) -> dict[str, DataFrame]:
        """Queries that must return no rows."""
        matrix = self.retention_matrix
        return {
            "active_users_not_exceed_cohort": retention.active_within_cohort_check(matrix),
            "month_zero_has_activity": retention.month_zero_check(self.segmented_users, matrix),
            "retention_rate_valid_range": retention.rate_range_check(matrix),
            "whale_threshold_correct": cohorts.whale_threshold_check(self.segmented_users,
                                                                     self.whale_threshold),
        }


# The model chain in DuckDB SQL, over the two warehouse tables registered as
# views under their own names.  Oracle queries name the models they read and
# ``self_contained`` prepends the definitions as common table expressions.
MODEL_SQL = [
    ("staged_deposits", staging.STAGED_DEPOSITS_SQL),
    ("staged_transactions", staging.STAGED_TRANSACTIONS_SQL),
    ("classified_transactions", staging.CLASSIFIED_TRANSACTIONS_SQL),
    ("user_cohorts", cohorts.USER_COHORTS_SQL),
    ("user_segments", cohorts.USER_SEGMENTS_SQL),
    ("monthly_activity", activity.MONTHLY_ACTIVITY_SQL),
    ("user_dimension", activity.USER_DIMENSION_SQL),
]


def self_contained(sql: str, inputs: dict[str, str] | None = None) -> str:
    """Prefix ``sql`` with the model definitions it needs, as one statement.

    ``inputs`` optionally replaces the warehouse tables by named statements
    (for example deposits decoded from raw logs); they come first, so the
    models read them instead of the tables.
    """
    body = sql.strip()
    ctes = [f"{name} as ({text.strip()})" for name, text in (inputs or {}).items()]
    ctes += [f"{name} as ({text.strip()})" for name, text in MODEL_SQL]
    if body[:14].lower() == "with recursive":
        return "with recursive " + ",\n".join(ctes) + ",\n" + body[14:].lstrip()
    if body[:4].lower() == "with":
        return "with " + ",\n".join(ctes) + ",\n" + body[4:].lstrip()
    return "with " + ",\n".join(ctes) + "\n" + body
