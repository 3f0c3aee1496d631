"""Cleaning a text corpus for training, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. ``run`` stores
each result as Parquet in the shared folder and hands it to the next stage, so a lost
executor repeats one stage's tasks at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm import decontamination, near_duplicates, packing, quality_rules, surrogates
from procurelake.sources.staging import Stages


def _columns(docs: DataFrame) -> list[str]:
    return [f"`{c}`" for c in docs.columns]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a decision list learned from quality labels rejects."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    labelled = quality_rules.labelled_statistics(docs, labels)
    rules = quality_rules.learn_decision_list(labelled)
    return quality_rules.keep_good(docs, rules)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = near_duplicates.near_duplicates(docs.select("doc_id", "text"), Stages(spark, "near_duplicates"))
    copies = groups.where("doc_id > component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*_columns(docs))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item.

    Items of fewer words are left out: a common phrase is no sign of contamination.
    """
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    benchmark = benchmark.where(F.size(decontamination.index_words(F.col("text"))) >= 10)
    found = decontamination.contamination(docs, benchmark, Stages(spark, "decontamination"))
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(*_columns(docs))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data."""
    replaced = surrogates.replace_personal_data(docs, "corpus", Stages(spark, "surrogates"))
    if "n_chars" in docs.columns:
        replaced = replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return replaced.select(*_columns(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the texts and pack them into windows of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", keep_one_of_each),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    stages = Stages(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    previous = None
    for _, stage in STAGES:
        docs = stages.store(stage(spark, docs, data_dir))
        if previous is not None:
            stages.drop(previous)
        previous = docs
    return docs
