"""Jobs over the ``documents`` and ``pages`` tables: one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bridgescope.llm import (byte_bpe, collocations, fingerprints, language, likelihood, manifest,
                             near_duplicates, packing, quality, sharding, token_counts, toxicity,
                             url_filter)
from bridgescope.llm.tables import read_table, tokenizer_folder

SHARDS = 8

URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def _ranks(name: str) -> str:
    return os.path.join(tokenizer_folder(), name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter by id is held out from fitting to measure accuracy."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.fit_languages(docs.filter(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def document_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness."""
    return fingerprints.compare_versions(_documents(spark, folder))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be crawled, by rule or by the record of its URL's template."""
    return url_filter.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document and its place there, and the shard if one more is added."""
    return sharding.shard_documents(_documents(spark, folder), SHARDS)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, by shingles of four words."""
    return near_duplicates.near_duplicates(_documents(spark, folder), shingle_words=4)


def edited_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document before and after masking numbers and dropping repeated lines."""
    return token_counts.count_edited(_documents(spark, folder), _ranks("byte_bpe_50k.tiktoken"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    return quality.clean_lines(_documents(spark, folder), with_text=False).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_lines", "n_bad_lines", "kept_chars")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in training sequences of 2,048 tokens, beside documents like it."""
    return packing.pack_documents(_documents(spark, folder), _ranks("byte_bpe_50k.tiktoken"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by byte-level BPE and decoded again, as digests."""
    return byte_bpe.encode_and_decode(_documents(spark, folder), _ranks("byte_bpe_multi_50k.tiktoken"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The pseudo-likelihood of every document under a network and counts of words from all of them."""
    return likelihood.score_documents(_documents(spark, folder))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a Merkle manifest; a third of them is checked with its text altered."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    copy = F.when(altered, F.translate("text", upper, upper.lower())).otherwise(F.col("text"))
    return manifest.prove_documents(_documents(spark, folder), copy)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is; a quarter by id is held out from fitting to measure accuracy."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels").filter(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def corpus_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 firmest phrases of each language of the corpus."""
    return collocations.mine_collocations(_documents(spark, folder))
