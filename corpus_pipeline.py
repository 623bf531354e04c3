"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage is a function ``(spark, docs, root)`` that returns a DataFrame; ``root``
holds the tables a stage needs besides the documents. What a stage returns is
written as Parquet before the next one reads it, so a lost executor or a stopped
run costs one stage at most.

1. ``quality_rules``: documents that break a quality rule go.
2. ``near_duplicates``: one document of every group of near-copies stays.
3. ``decontamination``: documents that hold a passage of the benchmark go.
4. ``secrets``: credentials in the texts are blanked out; no document goes.
5. ``tokens``: the texts become token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kasira.llm import byte_pairs, contamination, near_duplicates, quality_rules, secrets
from kasira.session import job_dir


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_rules.drop_rejected(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group that shares 80 % of its five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs, size=5, percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without ten words in a row of any benchmark item."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def blank_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with credentials replaced by the name of their kind."""
    return secrets.redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``(doc_id, n_tokens, token_ids)``: packed 32-bit token ids of every document."""
    return byte_pairs.encode_documents(docs).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secrets", blank_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Take ``documents`` through all stages, each written to the shared folder, and return the last result."""
    folder = job_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
