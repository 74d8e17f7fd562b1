import random
from hashlib import sha256

from pyspark.sql import functions as F

from shipwise.llm.manifest import LEAF_COLUMNS, leaf_hash, verify_documents
from tests.llm.rows import documents, odd_rows


def digest(*parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    values = [None if row[c] is None else str(row[c]) for c in LEAF_COLUMNS]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def tree(hashes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over some hashes, and each one's siblings."""
    proofs, places = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        for i, at in enumerate(places):
            proofs[i] += hashes[at ^ 1:(at ^ 1) + 1]
            places[i] = at // 2
        hashes = [digest(*hashes[i:i + 2]) for i in range(0, len(hashes), 2)]
    return hashes[0], proofs


def expected(rows) -> list[tuple]:
    runs = {}
    for row in rows:
        runs.setdefault(row.lang, []).append((row.doc_id is not None, row.doc_id, leaf_of(row)))
    order = sorted(runs, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [tree([leaf for *_, leaf in sorted(runs[lang])]) for lang in order]
    root, above = tree([subroot for subroot, _ in trees])
    return [
        (doc_id, leaf, subroot, root, "".join(proof + top))
        for lang, (subroot, proofs), top in zip(order, trees, above)
        for (_, doc_id, leaf), proof in zip(sorted(runs[lang]), proofs)
    ]


def check(docs):
    found = verify_documents(docs).collect()
    assert all(r.verified and r.folded_root == r.root for r in found)
    key = lambda r: (r[0] is not None, *r)
    assert sorted([tuple(r[:5]) for r in found], key=key) == sorted(expected(docs.collect()), key=key)


def test_proofs_equal_a_plain_tree(spark):
    draw = random.Random(1)
    sizes = {"en": 700, "fr": 257, "de": 256, "es": 3, "é": 1, "": 2, None: 5}
    rows = [(i, f"text {i}", "s") for i in range(sum(sizes.values()))]
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    draw.shuffle(langs)
    langs = spark.createDataFrame(list(enumerate(langs)), "doc_id bigint, of string")
    docs = documents(spark, rows).join(langs, "doc_id").drop("lang").withColumnRenamed("of", "lang")
    check(docs)


def test_odd_rows(spark):
    check(documents(spark, odd_rows()))
    check(documents(spark, [(1, "alone", "s")]))
    assert verify_documents(documents(spark, [])).collect() == []


def test_changed_documents_fail(spark):
    docs = documents(spark, [(i, f"text {i}", "s") for i in range(300)])
    text = F.when(F.col("doc_id") == 77, "changed for the test").otherwise(F.col("text"))
    received = leaf_hash([text if c == "text" else F.col(c) for c in LEAF_COLUMNS])
    found = verify_documents(docs, received).collect()
    assert [r.doc_id for r in found if not r.verified] == [77]
    assert len({r.root for r in found}) == 1 and len({r.folded_root for r in found}) == 2
