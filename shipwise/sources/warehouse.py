"""The stored warehouse: seven Parquet tables written as one full refresh.

Each load writes a new run folder and only then appends the run to a commit
log.  Readers take the newest committed run, so a load that stops half way
leaves the previous tables whole and current.  Runs with the same input
write the same tables.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipwise.schemas import TABLE_NAMES
from shipwise.session import read_if_exists

COMMIT_LOG = "_commits"


def new_run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_dir(root: str, run_id: str) -> str:
    return f"{root}/runs/{run_id}"


def write_tables(tables: dict[str, DataFrame], folder: str) -> None:
    """Write each table as Parquet under ``folder/<name>``, replacing it."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}")


def read_tables(spark: SparkSession, folder: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{folder}/{name}") for name in (names or TABLE_NAMES)}


def commit_run(spark: SparkSession, root: str, run_id: str, fingerprint: str, kind: str = "load") -> None:
    """Publish a finished run: one appended row in the commit log."""
    row = [(run_id, fingerprint, kind, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))]
    spark.createDataFrame(row, "run_id string, fingerprint string, kind string, committed_at timestamp_ntz") \
        .coalesce(1).write.mode("append").parquet(f"{root}/{COMMIT_LOG}")


def latest_run(spark: SparkSession, root: str, fingerprint: str | None = None, kind: str = "load") -> str | None:
    """The newest committed run id (optionally for one input fingerprint)."""
    log = read_if_exists(spark, f"{root}/{COMMIT_LOG}")
    if log is None:
        return None
    log = log.where(F.col("kind") == kind)
    if fingerprint is not None:
        log = log.where(F.col("fingerprint") == fingerprint)
    row = log.orderBy(F.col("committed_at").desc(), F.col("run_id").desc()).select("run_id").first()
    return row["run_id"] if row else None


def read_warehouse(spark: SparkSession, root: str, fingerprint: str | None = None) -> dict[str, DataFrame]:
    """The seven tables of the newest committed load under ``root``."""
    run_id = latest_run(spark, root, fingerprint)
    if run_id is None:
        raise FileNotFoundError(f"no committed warehouse under {root}")
    return read_tables(spark, run_dir(root, run_id))


def query_tables(spark: SparkSession, folder: str, sql: str) -> DataFrame:
    """Answer an ad-hoc Spark SQL query over the stored tables under
    ``folder``, each registered as a temporary view under its table name.

    The views live in a fresh session that shares this session's context,
    so they never replace views of the same name the caller has made."""
    isolated = spark.newSession()
    for row in spark.sql("SET").collect():  # the caller's settings hold for the query too
        if row["key"].startswith("spark.sql.") and spark.conf.isModifiable(row["key"]):
            isolated.conf.set(row["key"], row["value"])
    for name in TABLE_NAMES:
        isolated.read.parquet(f"{folder}/{name}").createOrReplaceTempView(name)
    return isolated.sql(sql)
