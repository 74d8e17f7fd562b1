"""Near-duplicate documents by a multi-index join of MinHash signatures.

A signature holds a few bits of each of 44 MinHashes, in chunks of four.  Two
signatures that differ in at most ``SIGNATURE_DISTANCE`` values agree, in at
least one chunk, in all values but one, as otherwise each chunk would add two
differences.  So every chunk is looked up once for each value left out, which
finds all pairs within that distance.

No list of pairs is made.  Signatures that are near each other are tied into
families, and the full shingle sets of a family's documents then tell which
of them are linked; only the links that hold its parts together are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipwise.llm.components import connected_components
from shipwise.llm.text import text_bytes
from shipwise.session import cut_lineage

SHINGLE_WORDS = 5

# At a similarity of 0.8 a value differs with probability 0.2; more than 21 of
# 44 values differ in about one pair of 100,000.  Below it, more pairs are missed.
LEAST_PERCENT = 80
CHUNKS, CHUNK_VALUES, VALUE_BITS = 11, 4, 16
SIGNATURE_DISTANCE = 2 * CHUNKS - 1

# Documents of a family that a task compares at once (with as many others).
BLOCK_DOCUMENTS = 1000
# Signatures under one key that a task compares at once (with as many others).
BLOCK_SIGNATURES = 4000

_draw = np.random.default_rng(20)
_MIX = _draw.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_HASHES = _draw.integers(1, 2**63, CHUNKS * CHUNK_VALUES, dtype=np.uint64) | np.uint64(1)


class WordHashes(dict):
    """Hashes of the words met so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _scatter(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX[0]
    return values ^ (values >> np.uint64(29))


def shingles(words: list[bytes], hashes: dict[bytes, int]) -> np.ndarray:
    """Distinct 64-bit hashes of all runs of five words, or of the whole
    sequence if it is shorter; none without words."""
    if not words:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(values))
    runs = np.full(len(values) - size + 1, size, np.uint64)
    for i in range(size):
        runs = _scatter(runs) * _MIX[1] + values[i:len(values) - size + 1 + i]
    return np.unique(_scatter(runs))


def signature(found: np.ndarray) -> np.ndarray:
    """Some bits of the smallest value of a shingle set under each hash."""
    smallest = np.full(len(_HASHES), np.iinfo(np.uint64).max)
    for at in range(0, len(found), 2048):
        smallest = np.minimum(smallest, (found[at:at + 2048, None] * _HASHES).min(axis=0))
    return (_scatter(smallest) >> np.uint64(64 - VALUE_BITS)).astype(np.uint16)


def _signatures(column: pa.Array) -> np.ndarray:
    """One row of values for each signature of a batch."""
    data = b"".join(column.to_pylist())
    return np.frombuffer(data, np.uint16).reshape(-1, CHUNKS * CHUNK_VALUES)


@F.arrow_udf(T.ArrayType(T.LongType()))
def lookup_keys(signatures: pa.Array) -> pa.Array:
    """A key for each chunk and each value left out of it."""
    values = _signatures(signatures).astype(np.int64)
    keys = np.empty((len(values), CHUNKS * CHUNK_VALUES), np.int64)
    for left_out in range(CHUNKS * CHUNK_VALUES):
        first = left_out // CHUNK_VALUES * CHUNK_VALUES
        keys[:, left_out] = left_out
        for i in range(first, first + CHUNK_VALUES):
            if i != left_out:
                keys[:, left_out] = keys[:, left_out] << VALUE_BITS | values[:, i]
    return pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1], keys.ravel())


def _row_key() -> Column:
    """128 bits that stand for a row's id and text."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("doc_id", "text")]
    return F.unhex(F.md5(F.concat_ws(" ", *parts)))


def sign_texts(documents: DataFrame) -> DataFrame:
    """Each row's ``doc_id``, ``row_key``, ``text_class`` (128 bits that
    stand for its words; null without words), ``n_shingles`` and
    ``signature``, from the whole text.  Words stand between white space,
    with A-Z in lower case."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            classes, sizes, signatures = [], [], []
            for text in text_bytes(batch.column("text")):
                words = text.lower().split()
                found = shingles(words, hashes)
                classes.append(xxhash.xxh3_128_digest(b" ".join(words)) if words else None)
                sizes.append(len(found))
                signatures.append(signature(found).tobytes() if words else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), pa.array(classes, pa.binary()),
                 pa.array(sizes, pa.int64()), pa.array(signatures, pa.binary())],
                ["doc_id", "row_key", "text_class", "n_shingles", "signature"],
            )

    return documents.select("doc_id", _row_key().alias("row_key"), "text").mapInArrow(sign, T.StructType([
        documents.schema["doc_id"], T.StructField("row_key", T.BinaryType()), T.StructField("text_class", T.BinaryType()),
        T.StructField("n_shingles", T.LongType()), T.StructField("signature", T.BinaryType()),
    ]))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups with the offsets where their groups start.

    Batches come sorted by ``keys``.
    """
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        starts = _starts(table, keys)
        last = int(starts[-1])
        if last:
            yield table.slice(0, last), starts[:-1]
        rest = table.slice(last)
    if rest is not None and len(rest):
        yield rest, np.zeros(1, np.int64)


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    changes = np.zeros(len(table), bool)
    changes[:1] = True
    for key in keys:
        values = table.column(key).to_numpy()
        changes[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changes)


def _ties(near, n: int) -> list[tuple[int, int]]:
    """Links that hold together what ``near`` connects among ``n`` members:
    ``near(i, others)`` tells which of the others are near member i."""
    links, left, found, root = [], np.arange(1, n), [0], 0
    while len(left):
        if not found:
            root, left = left[0], left[1:]
            found = [root]
            continue
        hit = near(found.pop(), left)
        links += [(root, i) for i in left[hit]]
        found += left[hit].tolist()
        left = left[~hit]
    return links


def _tie_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ties between near signatures that share a key (batches sorted by key)."""
    for table, starts in whole_groups(batches, ["key", "low", "high"]):
        nodes = table.column("node").to_numpy()
        values = _signatures(table.column("signature"))
        ends = np.append(starts[1:], len(table))
        pairs = starts[ends - starts == 2]
        pairs = pairs[(values[pairs] != values[pairs + 1]).sum(axis=1) <= SIGNATURE_DISTANCE]
        a, b = [nodes[pairs]], [nodes[pairs + 1]]
        for start, end in zip(starts, ends):
            if end - start > 2:
                own = values[start:end]
                links = _ties(lambda i, others: (own[others] != own[i]).sum(axis=1) <= SIGNATURE_DISTANCE, len(own))
                if links:
                    first, second = np.array(links).T
                    a.append(nodes[start + first])
                    b.append(nodes[start + second])
        found = np.unique(np.column_stack([np.concatenate(a), np.concatenate(b)]), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])


def _in_blocks(rows: DataFrame, member: str) -> DataFrame:
    """``rows`` dealt over their number of ``blocks``: every block meets
    itself and each other one, named by ``low`` and ``high``."""
    dealt = rows.withColumn("block", F.pmod(F.xxhash64(member), F.col("blocks"))).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    low, high = F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    return dealt.select(*[c for c in rows.columns if c != "blocks"], low, high)


def families(classes: DataFrame) -> DataFrame:
    """Families of texts with near signatures: ``node, family``.

    ``classes`` has ``node`` (64 bits of the text class) and ``signature``.
    Texts near no other have no row.
    """
    keyed = classes.select("node", F.explode(lookup_keys("signature")).alias("key"))
    # Most keys belong to one text; only the others take signatures along.
    shared = keyed.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_SIGNATURES).alias("blocks")
    met = _in_blocks(shared.join(classes, "node").select("key", "node", "signature", blocks), "node")
    met = met.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "node")
    return connected_components(met.mapInArrow(_tie_signatures, "a bigint, b bigint")).toDF("node", "family")


def _link_texts(min_percent: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for table, starts in whole_groups(batches, ["family", "low", "high"]):
            a, b = [], []
            texts = table.column("text").combine_chunks()
            classes = table.column("text_class").to_pylist()
            for start, end in zip(starts, np.append(starts[1:], len(table))):
                sets = [shingles(t.lower().split(), hashes) for t in text_bytes(texts.slice(start, end - start))]
                linked = similar(sets, min_percent)
                for i, j in _ties(lambda i, others: linked[i, others], len(sets)):
                    a.append(classes[start + i])
                    b.append(classes[start + j])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["a", "b"])

    return link


def similar(sets: list[np.ndarray], min_percent: int) -> np.ndarray:
    """Which shingle sets have an intersection of at least ``min_percent``
    percent of their union."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, number, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = counts[number] > 1
    owner, number = owner[common], (np.cumsum(counts > 1) - 1)[number[common]]
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(number[-1]) + 1 if len(number) else 0, 4096):
        part = slice(*np.searchsorted(number, [first, first + 4096]))
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[part], number[part] - first] = 1
        both += held @ held.T
    either = sizes[:, None] + sizes[None, :] - both
    return 100 * both >= min_percent * either


def near_duplicate_components(documents: DataFrame, min_percent: int = 85) -> DataFrame:
    """Groups of documents linked by similar texts.

    A text's set are its distinct runs of five words (with fewer words, the
    whole sequence).  Documents are linked if the intersection of their sets
    is at least ``min_percent`` percent (80 or more) of the union.  Returns per row
    ``doc_id, row_key, n_shingles, component_id, component``: the smallest
    doc_id that can be reached over links, itself included, and 128 bits that
    stand for the group.  Null texts and texts without words are linked with
    nothing: their ``component`` is null and their ``component_id`` their own
    id.  Rows without id belong to groups like others but never name them.
    """
    if min_percent < LEAST_PERCENT:
        raise ValueError(f"min_percent must be at least {LEAST_PERCENT}")
    signed = cut_lineage(sign_texts(documents))
    node = F.conv(F.substring(F.hex("text_class"), 1, 15), 16, 10).cast("bigint")
    classes = cut_lineage(
        signed.where(F.col("text_class").isNotNull())
        .groupBy("text_class")
        .agg(F.min("doc_id").alias("least_id"), F.min(F.struct("row_key", "signature")).alias("one"))
        .select("text_class", node.alias("node"), "least_id", "one.row_key", "one.signature")
    )
    grouped = families(classes.select("node", "signature"))

    # Each family's texts meet in blocks: every block with itself and each other.
    size = grouped.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS).alias("blocks"))
    members = classes.join(grouped, "node").join(size, "family").select("row_key", "text_class", "family", "blocks")
    texts = documents.select(_row_key().alias("row_key"), "text").join(members, "row_key").dropDuplicates(["row_key"])
    meeting = _in_blocks(texts.select("family", "text_class", "text", "blocks"), "text_class")
    links = (
        meeting.repartition("family", "low", "high").sortWithinPartitions("family", "low", "high")
        .mapInArrow(_link_texts(min_percent), "a binary, b binary")
    )
    joined = connected_components(links).toDF("text_class", "component")

    by_class = classes.select("text_class", "least_id").join(joined, "text_class", "left").select(
        "text_class", "least_id", F.coalesce("component", "text_class").alias("component")
    )
    least = by_class.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = by_class.drop("least_id").join(least, "component")
    return signed.drop("signature").join(named, "text_class", "left").select(
        "doc_id", "row_key", "n_shingles",
        F.when(F.col("text_class").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        "component",
    )


def near_duplicate_report(documents: DataFrame) -> DataFrame:
    """Per document its group of near-duplicates and whether it stands for it."""
    found = near_duplicate_components(documents)
    return found.select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def drop_near_duplicates(documents: DataFrame, min_percent: int = 85) -> DataFrame:
    """One document of each group of near-duplicates, with all columns: the
    one with the smallest id (null last; of repeated rows any one).

    ``min_percent`` is that of :func:`near_duplicate_components`.  Texts
    without words are no duplicates of anything and all stay.
    """
    found = near_duplicate_components(documents, min_percent).where(F.col("component").isNotNull())
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    chosen = found.groupBy("component").agg(F.min(order).alias("one")).select("one.row_key")
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    rows = documents.where(has_words).select(F.struct("*").alias("row"), _row_key().alias("row_key"))
    one_each = rows.join(chosen, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")
    return one_each.unionByName(documents.where(~has_words))
