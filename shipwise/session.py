"""Session-level settings the jobs read: where shared job state lives."""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Version of the stored layout (tables, reports, run folders).  State
# written by another layout version is never reused.
STATE_LAYOUT = "9"


def state_dir(spark: SparkSession, kind: str, key: str) -> str:
    """Folder for one kind of stored job state and one input key."""
    return f"{shared_dir(spark)}/shipwise/v{STATE_LAYOUT}/{kind}/{key}"


# Fallback folders this module chose, per Spark application.
_FALLBACK: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Warehouse runs, streaming progress and lineage cuts are written below
    it, so every executor (and a restarted job) sees them.  Where the
    setting is unset, the session's SQL warehouse folder (the managed-table
    location, shared by the cluster) is used instead and becomes the
    session's checkpoint folder too, so ``DataFrame.checkpoint`` works.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        return path.rstrip("/")
    app = spark.sparkContext.applicationId
    if app in _FALLBACK:
        return _FALLBACK[app]
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    on_one_machine = spark.sparkContext.master.split("[")[0] == "local"
    if not warehouse or not on_one_machine and warehouse.startswith(("file:", "/", "spark-warehouse")):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    path = f"{warehouse.rstrip('/')}/_shipwise_checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    _FALLBACK[app] = path
    return path


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """A short hash of the files under ``paths`` (names, sizes, modification
    times), computed by a Spark job over file metadata only.  Hashes of the
    files are combined without regard to order, so no task holds a list."""
    files = spark.read.format("binaryFile").load(list(paths)).select("path", "length", "modificationTime")
    entry = F.xxhash64("path", "length", "modificationTime")
    row = files.agg(F.count(F.lit(1)), F.bit_xor(entry), F.sum(entry.cast("decimal(38,0)"))).first()
    return hashlib.md5("|".join(map(str, row)).encode()).hexdigest()[:16] if row[0] else "empty"


def path_key(*paths: str) -> str:
    """A short hash of the paths themselves, whatever files they hold."""
    return hashlib.md5("|".join(paths).encode()).hexdigest()[:16]


def source_state(spark: SparkSession, kind: str, *paths: str) -> str:
    """Folder for a job's progress on the files under ``paths``.

    It stays the same while files are added.  Once a file that was there
    before has changed or gone, what was made of it no longer holds, and the
    job starts over in a new folder.
    """
    root = state_dir(spark, kind, path_key(*paths))
    files = spark.read.format("binaryFile").load(list(paths)).select("path", "length", "modificationTime")
    known = read_if_exists(spark, f"{root}/files")
    turn, seen = 1, None
    if known is not None:
        turn = known.agg(F.max("turn")).first()[0]
        seen = known.where(F.col("turn") == turn).select(*files.columns)
        if not seen.join(files, files.columns, "left_anti").isEmpty():
            turn, seen = turn + 1, None
    new = files if seen is None else files.join(seen, files.columns, "left_anti")
    if seen is None or not new.isEmpty():  # only what isn't listed yet is added
        new.withColumn("turn", F.lit(turn)).coalesce(1).write.mode("append").parquet(f"{root}/files")
    return f"{root}/turn={turn}"


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where there is no such path.
    Any other failure is raised: a table that can't be read isn't empty."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there
    (a reliable checkpoint: it survives the loss of any executor)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
