"""Merkle manifests: one hash that vouches for every document of a dataset.

Documents are the leaves.  They are hashed in runs, one per language, and the
runs' own roots are hashed into the dataset's root.  A document with the
hashes of its siblings on the way up proves that it belongs to the dataset
unchanged, without any other document.

The built levels are stored as rows that name the row above them.  A recursive
query climbs them from the leaves and appends the siblings it meets.  A stored
row spans eight levels, so even billions of documents are climbed in a few steps.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipwise.llm.frames import small_side
from shipwise.operators.ids import assign_dense_ids
from shipwise.session import state_dir

LEAF_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
# Levels that one stored row spans; 2**8 nodes share the row above them.
LEVELS = 8
# The number of the tree above all runs, which count from 1.
TOP = 0


def leaf_hash(columns: list[Column]) -> Column:
    """SHA-256 of some values, each written as ``bytes:value``, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    ]), 256)


def _levels(hashes: Column, n: Column) -> Column:
    """The hashes of up to 256 neighbours, then those of each level above them.
    A tree of ``n`` nodes ends at the level where one is left."""
    def above(levels: Column, level: Column) -> Column:
        nodes = F.element_at(levels, -1)
        pairs = F.transform(
            F.sequence(F.lit(1), F.size(nodes), F.lit(2)),
            lambda i: F.sha2(F.concat(F.element_at(nodes, i), F.coalesce(F.get(nodes, i), F.lit(""))), 256),
        )
        return F.when(n > F.pow(F.lit(2), level), F.concat(levels, F.array(pairs))).otherwise(levels)

    return F.aggregate(F.sequence(F.lit(0), F.lit(LEVELS - 1)), F.array(hashes), above)


def _path(levels: Column, place: Column) -> Column:
    """What stands before and after the node at ``place`` (and then after its
    parents) when they are hashed: a sibling on one side, or none."""
    def step(below: Column, level: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(2), level)).cast("int")
        return F.struct(
            F.when(at % 2 == 1, F.get(below, at - 1)).otherwise("").alias("before"),
            F.when(at % 2 == 0, F.coalesce(F.get(below, at + 1), F.lit(""))).otherwise("").alias("after"),
        )

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), step)


def _node(tree: Column, level: int, at: Column) -> Column:
    return F.concat_ws(":", tree, F.lit(level), at)


def _build(nodes: DataFrame, folder: str, most: int) -> list[DataFrame]:
    """Hash trees upwards and store their rows below ``folder``.

    ``nodes``: ``tree, at`` (from 0), ``n`` (nodes of the tree), ``hash`` and
    ``own`` (whatever goes with the node).  ``most`` is the largest ``n``.  Returns
    the stored rows from the leaves upwards: ``tree, n, up`` (the place one row
    higher), the ``nodes`` that meet there, all ``levels`` up to there, their
    ``hash``, and whether that is the ``last`` one of its tree.
    """
    spark, stored = nodes.sparkSession, []
    while True:
        rows = nodes.groupBy("tree", "n", F.floor(F.col("at") / 2**LEVELS).alias("up")).agg(
            F.array_sort(F.collect_list(F.struct("at", "hash", "own"))).alias("nodes")
        )
        rows = rows.withColumn("levels", _levels(F.col("nodes.hash"), F.col("n")))
        rows.write.parquet(f"{folder}/{len(stored)}")
        stored.append(spark.read.parquet(f"{folder}/{len(stored)}").select(
            "*", F.element_at("levels", -1)[0].alias("hash"), (F.col("n") <= 2**LEVELS).alias("last")))
        if most <= 2**LEVELS:
            return stored
        nodes = stored[-1].where(~F.col("last")).select(
            "tree", F.col("up").alias("at"), F.ceil(F.col("n") / 2**LEVELS).alias("n"), "hash",
            F.lit(None).cast("string").alias("own"),
        )
        most = -(-most // 2**LEVELS)


def _parents(stored: list[DataFrame], levels: range) -> DataFrame:
    """The stored nodes of some levels: ``node``, the node ``up`` from it, the
    ``path`` there, and its ``own`` text.  A run's root leads on to its place in
    the tree above."""
    parts = []
    for level in levels:
        nodes = stored[level].select("*", F.explode("nodes").alias("child"))
        parts.append(nodes.select(
            _node(F.col("tree"), level, F.col("child.at")).alias("node"), _up(level).alias("up"),
            _path(F.col("levels"), F.col("child.at") % 2**LEVELS).alias("path"), F.col("child.own").alias("own"),
        ))
    return reduce(DataFrame.unionByName, parts)


def _up(level: int) -> Column:
    tree = F.col("tree")
    above = F.when(tree != TOP, _node(F.lit(TOP), 0, tree - 1))
    return F.when(F.col("last"), above).otherwise(_node(tree, level + 1, F.col("up")))


def verify_documents(documents: DataFrame, received: Column | None = None) -> DataFrame:
    """Build the manifest of ``documents`` and check what was received against it.

    ``received`` is the :func:`leaf_hash` of each document as it is now; by
    default it is the document's own.  Returns per document ``doc_id``, its
    ``leaf`` hash, the ``subroot`` of its language, the dataset's ``root``,
    ``proof`` (its siblings' hashes from the leaf upwards, joined), ``folded_root``
    (the root that ``received`` leads to with that proof) and ``verified``.

    Leaves stand by ``doc_id`` in their language, null first; equal ids are
    ordered by their hash, and each repeated row is a leaf of its own.  Nulls
    and empty texts have hashes that differ.  An empty table has no root and
    no rows.
    """
    spark = documents.sparkSession
    folder = state_dir(spark, "manifest", uuid.uuid4().hex)
    leaf = leaf_hash([F.col(c) for c in LEAF_COLUMNS])
    # Texts are read once; from here on only hashes travel.
    documents.select(
        "doc_id", F.col("lang").alias("run"), leaf.alias("leaf"),
        (leaf if received is None else received).alias("received"), F.monotonically_increasing_id().alias("row"),
    ).write.parquet(f"{folder}/leaves")
    leaves = assign_dense_ids(
        spark.read.parquet(f"{folder}/leaves").withColumn("key", F.struct("run", "doc_id", "leaf", "row")), "key", "place"
    ).drop("key")

    runs = leaves.groupBy("run").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    runs = small_side(assign_dense_ids(runs, "run", "tree").withColumnRenamed("run", "of"))
    most, n_runs = runs.agg(F.max("n"), F.count(F.lit(1))).first()
    nodes = leaves.join(runs, F.col("run").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("place") - F.col("first")).alias("at"), "n", F.col("leaf").alias("hash"),
        F.struct("doc_id", "leaf", "received").alias("own"),
    )
    by_run = _build(nodes, f"{folder}/runs", most or 0)
    subroots = reduce(DataFrame.unionByName, [rows.where("last").select("tree", "hash") for rows in by_run])
    by_top = _build(
        subroots.select(F.lit(TOP).cast("bigint").alias("tree"), (F.col("tree") - 1).alias("at"),
                        F.lit(n_runs).cast("bigint").alias("n"), "hash", F.col("hash").alias("own")),
        f"{folder}/top", n_runs,
    )
    root = by_top[-1].first()

    # Neighbouring leaves share all siblings above their stored row, so the
    # query climbs once for each such row, and hashes are folded leaf by leaf.
    parents = _parents(by_top, range(len(by_top)))
    if len(by_run) > 1:
        parents = parents.unionByName(_parents(by_run, range(1, len(by_run))))
    climbed = spark.sql(
        """
        WITH RECURSIVE climb (tree, place, up, path, subroot) AS (
            SELECT tree, up, next, CAST(array() AS ARRAY<STRUCT<before: STRING, after: STRING>>), CAST(NULL AS STRING)
            FROM {leaves}
            UNION ALL
            SELECT tree, place, p.up, concat(c.path, p.path), coalesce(subroot, own)
            FROM climb c JOIN {parents} p ON c.up = p.node
        )
        SELECT tree, place AS up, path AS above, subroot FROM climb WHERE up IS NULL LIMIT ALL
        """,
        leaves=by_run[0].select("tree", "up", _up(0).alias("next")), parents=parents,
    )
    found = by_run[0].join(climbed, ["tree", "up"]).select("*", F.explode("nodes").alias("child")).select(
        "child.own.*", "subroot",
        F.concat(_path(F.col("levels"), F.col("child.at") % 2**LEVELS), F.col("above")).alias("path"),
    )
    root_hash = F.lit(root["hash"] if root else None).cast("string")
    folded = F.aggregate("path", F.col("received"), lambda below, s: F.sha2(F.concat(s["before"], below, s["after"]), 256))
    proof = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    return found.select(
        "doc_id", "leaf", "subroot", root_hash.alias("root"), proof.alias("proof"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
