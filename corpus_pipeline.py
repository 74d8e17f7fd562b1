"""Prepares a training corpus: the stages that every document passes.

Each stage reads what the one before it has written, so a lost executor
never costs more than one stage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.llm.decontamination import remove_benchmark_text
from shipwise.llm.mixing import mixed_documents
from shipwise.llm.near_duplicates import drop_near_duplicates
from shipwise.llm.quality import keep_good_documents
from shipwise.llm.site_lines import drop_site_lines
from shipwise.session import state_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _recount(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else docs


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return keep_good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def without_site_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that repeat across their source."""
    cleaned = drop_site_lines(docs).select(F.col("row"), F.col("text").alias("cleaned"))
    columns = [F.col("cleaned").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns]
    return _recount(cleaned.select(*columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of texts that are 80% alike or more."""
    return drop_near_duplicates(docs, min_percent=80)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no more than traces of benchmark items."""
    return _recount(remove_benchmark_text(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the mix, with the words and copies it takes of each."""
    return mixed_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality", good_quality),
    ("site_lines", without_site_lines),
    ("near_duplicates", without_near_duplicates),
    ("benchmark", without_benchmark_text),
    ("mix", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    out = state_dir(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
