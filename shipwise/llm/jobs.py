"""Jobs over a folder of corpus tables, one function of (spark, folder) each."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shipwise.llm import (
    archives, decontamination, fingerprints, licenses, mixing, near_duplicates, pages, personal_data, quality, secrets,
    site_lines, whitening,
)
from shipwise.session import state_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document so that sources meet their weights."""
    return mixing.mix_sources(_table(spark, data_dir, "documents"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and tokens left in the documents."""
    return secrets.secret_report(_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return decontamination.contamination_report(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and labels of every document."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def drop_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without lines that repeat across their source."""
    return site_lines.site_line_report(_table(spark, data_dir, "documents"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from labelled good texts."""
    return quality.score_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents and the one that stands for each."""
    return near_duplicates.near_duplicate_report(_table(spark, data_dir, "documents"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints, compared with an edited text and the next document."""
    return fingerprints.fingerprint_report(_table(spark, data_dir, "documents"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses, cards, phone and document numbers of persons in the documents."""
    return personal_data.personal_data_report(_table(spark, data_dir, "documents"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract_pages(_table(spark, data_dir, "pages"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page as a record of the WARC archives written for them."""
    return archives.archive_pages(_table(spark, data_dir, "pages"), state_dir(spark, "archives", uuid.uuid4().hex))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings' leading components, scaled to equal variance."""
    return whitening.whiten_vectors(_table(spark, data_dir, "embeddings"))
