"""Corpus jobs over a folder of Parquet tables, each with its production parameters.

Every function takes ``(spark, data_dir)`` and covers the whole table it reads.
Tokenizer files lie in the folder that the environment variable ``TOKENIZER_DIR``
names on the driver; they reach the executors as broadcasts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rare_events.llm import exact_dedup, fingerprints, line_runs, mixing, near_dedup, pieces, quality, token_counts, toxicity


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, against its source's target."""
    return mixing.mix_sources(_documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of equal texts and whether it is the one that stays."""
    return exact_dedup.exact_copies(_documents(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's component of near copies: five-word shingles, similarity 0.75 or more."""
    return near_dedup.near_copies(_documents(spark, data_dir))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SentencePiece ids and whether decoding gives the text again."""
    return pieces.encode_texts(_documents(spark, data_dir), _tokenizer("piece_bpe_32k.model"))


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of tokens, and whether it exceeds a context of 2048."""
    return token_counts.count_tokens(_documents(spark, data_dir), _tokenizer("word_bpe_49k.json"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score, learned from the labels outside the held-out fold."""
    return quality.score_quality(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def fingerprint_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint against those of an edited copy and of the next document."""
    return fingerprints.fingerprint_stability(_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity score, learned from the labels outside the held-out fold."""
    return toxicity.score_toxicity(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without later copies of line runs of 50 words or more, and the lines it lost."""
    return line_runs.drop_repeated_lines(_documents(spark, data_dir))
