import random
from collections import Counter, defaultdict

import numpy as np

from shipwise.llm import near_duplicates
from shipwise.llm.components import connected_components
from shipwise.llm.near_duplicates import (
    CHUNK_VALUES, CHUNKS, SIGNATURE_DISTANCE, drop_near_duplicates, near_duplicate_report,
)
from tests.llm.rows import documents, odd_rows, words


def _components(links):
    """Smallest node reachable from each node."""
    least = {x: x for link in links for x in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def _expected(rows):
    sets = {}
    for i, text, _ in rows:
        own = (text or "").lower().split()
        sets[i] = {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    least = _components(links)
    return {i: (len(sets[i]), least.get(i, i)) for i in sets}


def _copies(draw, n, base, first):
    """``n`` copies of a text, each with some words changed."""
    rows = []
    for i in range(n):
        own = base.split()
        for _ in range(draw.randrange(8)):
            own[draw.randrange(len(own))] = f"x{draw.randrange(10**6)}"
        rows.append((first + i, " ".join(own), "s"))
    return rows


def _corpus():
    draw = random.Random(12)
    rows = [(i, words(draw, draw.randrange(1, 80), 5000), "s") for i in range(100)]
    rows += _copies(draw, 150, words(draw, 200, 5000), 1000) + _copies(draw, 20, words(draw, 90, 5000), 2000)
    rows += [(3000 + i, "Exactly  the same\nwords in every one", "s") for i in range(60)]
    draw.shuffle(rows)
    return rows


def test_groups_equal_comparison_of_all_pairs(spark, monkeypatch):
    rows = _corpus()
    expected = _expected(rows)
    found = near_duplicate_report(documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    # Families and lookups that fill several blocks give the same groups.
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 40)
    monkeypatch.setattr(near_duplicates, "BLOCK_SIGNATURES", 30)
    assert sorted(near_duplicate_report(documents(spark, rows)).collect()) == sorted(found)


def test_lookup_finds_all_signatures_within_the_distance(spark):
    draw = np.random.default_rng(5)
    for _ in range(30):
        a = draw.integers(0, 4096, CHUNKS * CHUNK_VALUES).astype(np.uint16)
        b = a.copy()
        b[draw.choice(len(a), SIGNATURE_DISTANCE, replace=False)] ^= 1
        chunks = (a != b).reshape(CHUNKS, CHUNK_VALUES).sum(axis=1)
        assert chunks.min() <= 1
    frame = spark.createDataFrame([(1, bytearray(a.tobytes())), (2, bytearray(b.tobytes()))], "id int, signature binary")
    first, second = (set(r[0]) for r in frame.orderBy("id").select(near_duplicates.lookup_keys("signature")).collect())
    assert first & second and len(first) == CHUNKS * CHUNK_VALUES


def test_texts_under_a_frequent_key_all_meet(spark):
    draw = np.random.default_rng(6)
    values = draw.integers(0, 4096, (9000, CHUNKS * CHUNK_VALUES)).astype(np.uint16)
    values[:, 1:CHUNK_VALUES] = 7  # one key for all
    # The last is near the second, and agrees in no other chunk in all values but one.
    values[-1] = values[1]
    values[-1, 0] ^= 1
    for chunk in range(1, CHUNKS):
        values[-1, chunk * CHUNK_VALUES:chunk * CHUNK_VALUES + 2] ^= 1
    rows = [(i, bytearray(own.tobytes())) for i, own in enumerate(values)]
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "2000")
    try:
        found = near_duplicates.families(spark.createDataFrame(rows, "node bigint, signature binary")).collect()
    finally:
        spark.conf.set(batch, before)
    assert {tuple(r) for r in found} == {(1, 1), (len(rows) - 1, 1)}


def test_one_document_of_each_group_stays(spark):
    rows = _corpus()
    docs = documents(spark, rows)
    least = {component for _, component in _expected(rows).values()}
    kept = drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == least


def test_odd_rows(spark):
    found = near_duplicate_report(documents(spark, odd_rows())).collect()
    assert len(found) == len(odd_rows())
    assert all(r.n_shingles == 0 and r.component_id == r.doc_id for r in found if r.doc_id in (1, 2, 3))
    kept = Counter(r.doc_id for r in drop_near_duplicates(documents(spark, odd_rows())).collect())
    assert kept == {None: 2, 1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, -7: 1}
    assert near_duplicate_report(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_connected_components(spark):
    draw = random.Random(9)
    links = [(i, i + 1) for i in range(60)] + [(200, x) for x in range(201, 260)]
    links += [(draw.randrange(300, 500), draw.randrange(300, 500)) for _ in range(90)]
    draw.shuffle(links)
    frame = spark.createDataFrame([*links, (None, 3), (7, 7)], "a bigint, b bigint")
    found = defaultdict(list)
    for node, component in connected_components(frame).collect():
        found[node].append(component)
    assert {n: c for n, [c] in found.items()} == {n: c for n, c in _components([x for x in links if x[0] != x[1]]).items()}
