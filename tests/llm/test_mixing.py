import pytest

from shipwise.llm.mixing import mix_sources, mixed_documents
from tests.llm.rows import documents, odd_rows


def _targets(sizes, weights=(5, 2, 1), share=1.5):
    """Share the words by weight, again and again, until no source is above twice its size."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = dict.fromkeys(order, 0.0), share * sum(sizes.values()), set(order)
    while open_ and left > 1e-9:
        total = sum(weight[s] for s in open_)
        given = {s: target[s] + left * weight[s] / total for s in open_}
        left = 0.0
        for s, words in given.items():
            target[s] = min(words, 2 * sizes[s])
            left += words - target[s]
        open_ = {s for s in open_ if target[s] < 2 * sizes[s]}
    return target


def test_sources_meet_their_targets(spark):
    rows = [(i, "w " * (1 + i * 7 % 40), f"s{i % 5}" if i % 11 else None) for i in range(400)]
    rows += [(1000 + i, "w " * 50, "s1") for i in range(200)]  # one source has a third of all rows
    found = mix_sources(documents(spark, rows)).collect()
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    expected, source_of = _targets(sizes), {i: s for i, _, s in rows}
    taken = dict.fromkeys(sizes, 0)
    for row in found:
        assert row.target == pytest.approx(expected[source_of[row.doc_id]])
        assert 0 <= row.taken <= 2 * row.size
        taken[source_of[row.doc_id]] += row.taken
    for source, words in taken.items():
        assert abs(words - expected[source]) <= 1


def test_reruns_and_partitions_agree(spark):
    docs = documents(spark, [(i, "w " * (i % 30), f"s{i % 3}") for i in range(300)])
    first = sorted(mix_sources(docs).collect())
    assert sorted(mix_sources(docs.repartition(7)).collect()) == first


def test_odd_rows(spark):
    rows = odd_rows()
    found = mix_sources(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    assert [r.taken for r in found if r.size == 0] == [0] * 4
    mixed = mixed_documents(documents(spark, rows))
    assert mixed.columns.count("taken") == 1 and "row" in mixed.columns
    assert all(r.taken > 0 for r in mixed.collect())


def test_no_documents(spark):
    assert mix_sources(documents(spark, [])).collect() == []
    assert mixed_documents(documents(spark, [])).collect() == []
