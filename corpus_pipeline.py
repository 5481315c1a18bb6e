"""Prepare a corpus for training: clean, keep known languages, drop near duplicates, pack.

Each stage takes (spark, docs, folder) and returns what the next one works on.  All but the last
return the columns that they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgescope.llm import language, near_duplicates, packing, quality
from bridgescope.llm.tables import read_table, tokenizer_folder
from bridgescope.session import run_folder


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove condemned lines, and the documents that fail as a whole or lose too much text."""
    return quality.keep_clean(docs).withColumn("n_chars", F.length("text").cast("long"))


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents near enough to a language of the labelled ones."""
    return language.keep_identified(docs, language.fit_languages(docs))


def unique_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_unique(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    ranks = os.path.join(tokenizer_folder(), "byte_bpe_50k.tiktoken")
    return packing.pack_documents(docs, ranks)


STAGES = [
    ("quality rules", clean_documents),
    ("language identification", known_languages),
    ("near duplicates", unique_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each result is written to the shared folder and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
