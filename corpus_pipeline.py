"""From raw documents to packed token sequences, in five stages.

Each stage takes the session, the documents that the stage before has left,
and the folder with the tables of labels.  All but the last return documents
with their columns unchanged.  ``run`` writes every stage's result to the
shared folder and goes on from there, so a lost executor costs at most the
stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm import mixing, near_copies, packing, quality_model, secret_scan
from starmart.sources.locations import job_root


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the learned model finds good enough."""
    return quality_model.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.keep_first_copies(docs)


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with passwords and keys taken out of their texts."""
    return secret_scan.remove_secrets(docs)


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents at the rates that give each domain its share of the tokens."""
    return mixing.keep_mix(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens, placed in sequences of 4096."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", quality),
    ("near-duplicate removal", near_duplicates),
    ("secret removal", secrets),
    ("mixing to target weights", mixture),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the documents in ``folder``."""
    root = job_root(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
