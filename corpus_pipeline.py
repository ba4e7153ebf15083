"""Prepare a text corpus for training a language model.

Each stage takes the documents that the one before has kept. All but the last
return documents with the same columns; the last returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genosurv.llm import bpe_tree, decontamination, jaccard_join, secrets, toxicity
from genosurv.llm.store import stored
from genosurv.session import table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    return toxicity.without_toxic(docs, table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard_join.without_copies(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that repeat passages of the benchmark."""
    return decontamination.without_benchmark(docs, table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace live-looking credentials; every document stays."""
    return secrets.redact(docs, F.col("source"), F.concat_ws("/", "source", "lang"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives back the text."""
    ranks = bpe_tree.read_ranks()
    text = F.coalesce("text", F.lit("")).alias("text")
    coded = bpe_tree.encode_texts(docs.select(F.struct("doc_id", F.sha2(text, 256).alias("digest")).alias("key"), text), ranks, key="key")
    # Stored here, so that a task runs one Python worker at a time: encoding and decoding in one go would hold two in memory.
    coded = stored(coded, "token_ids", "zstd")
    decoded = bpe_tree.decode_ids(coded.select("key.*", "token_ids", F.col("token_ids").alias("ids")), ranks, ids="ids")
    exact = F.sha2("decoded", 256) == F.col("digest")
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids", exact.alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_benchmark),
    ("secrets", hide_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents through all stages; each result is stored before the next stage reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
