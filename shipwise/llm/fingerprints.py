"""SimHash fingerprints of texts, and the search for near ones.

Every term of a text votes on each bit of its fingerprint with its weight:
for a bit that is set in the term's hash, against one that is clear.  Similar
texts share most votes, so their fingerprints differ in few bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.llm.near_duplicates import WordHashes, whole_groups
from shipwise.session import cut_lineage

BITS = 256
_FACTORS = np.random.default_rng(9).integers(1, 2**63, (2, BITS // 64), dtype=np.uint64) | np.uint64(1)
# Terms of very long texts vote in turns of this many, which bounds the memory.
TURN = 4096

# Of 48 pairs of texts with at least 80% of their runs of five words in common,
# the fingerprints differed in 10 to 33 bits, half of them in 22 or fewer.
RADIUS = 34
# The search looks fingerprints up by blocks of 16 bits.
BLOCKS = BITS // 16
# Queries, and fingerprints, that a task compares at once.  A query takes about
# as long among few fingerprints as among LEAST_ROWS.
CELL_ROWS, LEAST_ROWS = 1_000_000, 5000


def fingerprint(text: bytes, hashes: dict[bytes, int]) -> np.ndarray:
    """The fingerprint of a whole text, as bytes.

    Terms are pairs of neighbouring words between white space, A-Z in lower
    case, and a single word if there is no other.  A term met n times weighs
    the root of n.  A text without words has the fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(BITS // 8, np.uint8)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    pairs = values[:-1] * np.uint64(3) + values[1:] if len(values) > 1 else values
    terms, counts = np.unique(pairs, return_counts=True)
    weights, votes = np.sqrt(counts).astype(np.float32), np.zeros(BITS, np.float32)
    for at in range(0, len(terms), TURN):
        mixed = (terms[at:at + TURN, None] ^ (terms[at:at + TURN, None] >> np.uint64(31))) * _FACTORS[0]
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _FACTORS[1]
        mixed ^= mixed >> np.uint64(32)
        votes += weights[at:at + TURN] @ np.unpackbits(mixed.view(np.uint8), axis=1).astype(np.float32)
    return np.packbits(votes * 2 > weights.sum())


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of bits that two fingerprints have in common."""
    return 1 - float(np.bitwise_count(a ^ b).sum()) / BITS


def in_id_order(documents: DataFrame, parts: int) -> DataFrame:
    """``doc_id, text, part, borrowed`` in descending order of id, dealt over
    tasks: every part ends with a copy of the document that comes after it.

    Parts are ranges of ids with about equally many documents.  After the
    last document comes the first.  Rows without id come after all others.
    """
    placed = documents.select("doc_id", "text", F.coalesce(F.col("doc_id"), F.lit(-2**63)).alias("place"))
    shares = [i / parts for i in range(1, parts)]
    bounds = sorted(set(placed.agg(F.percentile_approx("place", shares, 10_000)).first()[0] or [])) if shares else []
    own = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col("place"))) if bounds else F.lit(0)
    dealt = placed.withColumn("part", own)

    # One row per part: its first document goes to the part before it too.
    firsts = sorted(tuple(row) for row in dealt.groupBy("part").agg(F.max("place")).collect())
    lent = {first: firsts[(i + 1) % len(firsts)][0] for i, (_, first) in enumerate(firsts)}
    to = F.try_element_at(F.create_map(*[F.lit(x) for pair in lent.items() for x in pair]), F.col("place")) if lent else F.lit(None)
    copies = F.filter(
        F.array(F.struct("part", F.lit(False).alias("borrowed")),
                F.struct(to.cast("int").alias("part"), F.lit(True).alias("borrowed"))),
        lambda c: c["part"].isNotNull(),
    )
    return (
        dealt.select("doc_id", "text", "place", F.inline(copies)).repartition("part")
        .sortWithinPartitions(F.desc("part"), "borrowed", F.desc("place"), "text").drop("place")
    )


def _with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Lists of (id, text, text of the next document)."""
    waiting = None
    for batch in batches:
        found = []
        for doc_id, text, part, borrowed in zip(*(c.to_pylist() for c in batch.columns)):
            text = text or ""
            if waiting and waiting[2] == part:
                found.append((waiting[0], waiting[1], text))
            # Of a part's borrowed rows only the first follows a document.
            waiting = None if borrowed else (doc_id, text, part)
        yield found


RESULT = pa.schema([
    ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.binary()),
    ("edited_fingerprint", pa.binary()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for rows in _with_next(batches):
        ids, results = [], []
        for doc_id, text, following in rows:
            half = len(text) // 2
            edited = (text[:len(text) - half] + following[:half]).encode()
            own, changed, other = (fingerprint(t, hashes) for t in (text.encode(), edited, following.encode()))
            ids.append(doc_id)
            results.append((len(text), hashlib.sha256(edited).hexdigest(), own.tobytes(), changed.tobytes(),
                            likeness(own, changed), likeness(own, other)))
        columns = list(zip(*results)) or [()] * len(RESULT)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), *[pa.array(c, f.type) for c, f in zip(columns, RESULT)]],
            ["doc_id", *RESULT.names],
        )


def _lookups(radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Where to look for fingerprints within ``radius`` bits: numbers of
    blocks, and the bits to change in each.

    Block i is looked up with fewer than a_i changes, and the a_i add up to
    ``radius`` + 1.  As near fingerprints can't differ in a_i bits or more of
    every block, they are found in some block.
    """
    each, more = divmod(radius + 1, BLOCKS)
    bits = np.bitwise_count(np.arange(1 << 16, dtype=np.uint16))
    changes = [np.flatnonzero(bits < each + (i < more)) for i in range(BLOCKS)]
    return np.repeat(np.arange(BLOCKS), [len(c) for c in changes]), np.concatenate(changes)


def _near_members(asked: np.ndarray, members: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each asked fingerprint, which members lie within ``radius`` bits,
    and their distances.  Fingerprints are rows of bytes."""
    block, change = _lookups(radius)
    keys = (members.view(np.uint16) + (np.arange(BLOCKS) << 16)).ravel()
    order = np.argsort(keys, kind="stable") // BLOCKS
    starts = np.concatenate([[0], np.cumsum(np.bincount(keys, minlength=BLOCKS << 16))])
    words = members.view(np.uint64)
    for blocks, own in zip(asked.view(np.uint16), asked.view(np.uint64)):
        at = (blocks[block] ^ change) + (block << 16)
        first, n = starts[at], starts[at + 1] - starts[at]
        first, n = first[n > 0], n[n > 0]
        found = order[np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)]
        distance = np.bitwise_count(words[found] ^ own).sum(axis=1, dtype=np.int64)
        near, one = np.unique(found[distance <= radius], return_index=True)
        yield near, distance[distance <= radius][one]


def _in_cells(queries: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """``cell, asked, value, n``: both inputs in blocks, and every block of
    queries in a cell with each block of fingerprints."""
    parts = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = fingerprints.count()
    across = max(min(parts, -(-n // LEAST_ROWS)), -(-n // CELL_ROWS), 1)
    down = -(-queries.count() // CELL_ROWS) or 1
    place = lambda n: F.pmod(F.xxhash64("value"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.select("value", F.lit(0).cast("bigint").alias("n"), place(down).alias("row"), every(across).alias("column"))
    others = fingerprints.select("value", "n", every(down).alias("row"), place(across).alias("column"))
    cell = (F.col("row") * across + F.col("column")).alias("cell")
    both = asked.select(cell, F.lit(True).alias("asked"), "value", "n").union(
        others.select(cell, F.lit(False).alias("asked"), "value", "n")
    )
    return both.repartition("cell").sortWithinPartitions("cell", "asked")


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Queries, fingerprints and the fingerprints' ``n`` of each cell that has both."""
    for table, starts in whole_groups(batches, ["cell"]):
        asked, n = table.column("asked").to_numpy(), table.column("n").to_numpy()
        values = np.frombuffer(b"".join(table.column("value").to_pylist()), np.uint8).reshape(-1, BITS // 8)
        for start, end in zip(starts, np.append(starts[1:], len(table))):
            middle = start + int(np.count_nonzero(~asked[start:end]))
            if start < middle < end:
                yield values[middle:end], values[start:middle], n[start:middle]


def near_fingerprints(queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs of a query and another fingerprint that differ in at most
    ``radius`` bits: ``query, fingerprint, distance``.

    Both inputs have one binary column of distinct fingerprints.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for asked, members, _ in _cells(batches):
            for own, (near, distance) in zip(asked, _near_members(asked, members, radius)):
                near, distance = near[distance > 0], distance[distance > 0]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([own.tobytes()] * len(near), pa.binary()),
                     pa.array([members[i].tobytes() for i in near], pa.binary()), pa.array(distance)],
                    ["query", "fingerprint", "distance"],
                )

    cells = _in_cells(queries.toDF("value"), fingerprints.toDF("value").withColumn("n", F.lit(1).cast("bigint")))
    return cells.mapInArrow(search, "query binary, fingerprint binary, distance bigint")


def count_near(queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """How many documents lie within ``radius`` bits of each query, those with
    an equal fingerprint included: ``fingerprint, n``.

    ``queries`` has one binary column of distinct fingerprints, and
    ``fingerprints`` has distinct ones with their number of documents.  No
    list of pairs is made.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for asked, members, n in _cells(batches):
            sums = [(own.tobytes(), int(n[near].sum()))
                    for own, (near, _) in zip(asked, _near_members(asked, members, radius)) if len(near)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([own for own, _ in sums], pa.binary()), pa.array([k for _, k in sums], pa.int64())],
                ["fingerprint", "n"],
            )

    found = _in_cells(queries.toDF("value"), fingerprints.toDF("value", "n")).mapInArrow(search, "fingerprint binary, n bigint")
    return found.groupBy("fingerprint").agg(F.sum("n").alias("n"))


def fingerprint_report(documents: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Fingerprints of every whole text and of an edited one, whose second
    half is the beginning of the next document (by descending id).

    ``near_edited`` and ``near_next`` are the shares of bits that a text's
    fingerprint has in common with those of the edited text and of the next
    document.  ``n_near`` tells for every 20th id how many other documents of
    the corpus have an equal fingerprint or one within ``radius`` bits; it is
    null for the others.
    Null texts count as empty.  Repeated rows follow each other.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    compared = cut_lineage(in_id_order(documents, parts).mapInArrow(
        _compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint binary, "
                  "edited_fingerprint binary, near_edited double, near_next double"
    ))
    asked = F.col("doc_id") % 20 == 0
    queries = compared.where(asked).select("fingerprint").distinct()
    counts = count_near(queries, compared.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n")), radius)
    text = lambda name: F.lower(F.hex(name)).alias(name)
    return compared.join(counts, "fingerprint", "left").select(
        "doc_id", "n_chars", "edited_sha256", text("fingerprint"), text("edited_fingerprint"), "near_edited", "near_next",
        F.when(asked, F.col("n") - 1).alias("n_near"),
    )
