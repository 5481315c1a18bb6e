"""bridgescope: on-chain bridge and layer-2 user analytics on Apache Spark.

The package turns explorer responses about bridge deposits (L1) and the
layer-2 (L2) transactions of the depositing wallets into typed warehouse
tables, checks their quality, and builds the analytical models on top of
them: first-deposit cohorts, volume segments, monthly activity, the user
dimension, the cohort retention matrix, activity buckets and time-of-day
deposit profiles.

Every operator is a function from DataFrames to a DataFrame made of
built-in Spark expressions, so Catalyst can push filters into the Parquet
scans, prune columns and fuse narrow stages.
"""

__version__ = "0.1.0"
