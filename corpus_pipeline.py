"""From raw documents to token ids, in stages.

Each stage is a function of the session, the documents its predecessor kept, and
the folder with the other tables. Its result is written before the next begins,
so a failed run can go on from the last written stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopstar.llm import bpe, credentials, decontaminate, near_duplicates, repetition
from shopstar.llm.batches import written


def drop_repetitive(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are too short, repetitive or full of symbols."""
    return repetition.keep_readable(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word runs."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials that look live; widely copied examples stay."""
    return credentials.mask_live_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, by the rank file in TOKENIZER_DIR."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return bpe.encode_texts(docs, bpe.tokenizer_from_ranks(ranks))


STAGES = [
    ("quality rules", drop_repetitive),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
