"""Turn raw documents into a training corpus: judge quality, drop near copies and benchmark leaks, redact, mix.

Each stage is a function of (spark, docs, tables_dir). It works on all documents that the stage before has kept and returns
them with the same columns; the last one adds ``epochs``, how often a document is to be read. ``run`` applies the stages
to the documents table and writes every intermediate corpus to the shared folder, so that a stage restarts from there
when executors are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import decontamination, mixing, quality, secrets, simhash
from strata.llm.staging import written


def judge_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on the labelled ones among them, scores under one half."""
    model = quality.train_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality.keep_good(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    return simhash.keep_representatives(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark table."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return secrets.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw the mix of sources, documents labelled good first."""
    return mixing.mixed_corpus(docs, mixing.label_quality(spark.read.parquet(f"{tables_dir}/labels.parquet")))


STAGES = [
    ("quality classifier", judge_quality),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret redaction", redact_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training corpus made from the documents table in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
