import hashlib
import random
from collections import Counter

from shipwise.llm.fingerprints import BITS, fingerprint_report, near_fingerprints
from tests.llm.rows import documents, odd_rows, words


def _edited(rows):
    order = sorted(rows, key=lambda r: (-(r[0] if r[0] is not None else -2**63), r[1] or ""))
    texts = [text or "" for _, text, _ in order]
    found = Counter()
    for (i, _, _), text, following in zip(order, texts, texts[1:] + texts[:1]):
        half = len(text) // 2
        found[i, len(text), hashlib.sha256((text[:len(text) - half] + following[:half]).encode()).hexdigest()] += 1
    return found


def test_edited_texts_follow_the_order_of_ids(spark):
    draw = random.Random(7)
    rows = [(draw.randrange(10**6), words(draw, draw.randrange(40)) + " é", "s") for _ in range(200)] + odd_rows()
    found = fingerprint_report(documents(spark, rows)).collect()
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in found) == _edited(rows)
    one = fingerprint_report(documents(spark, rows[:1])).collect()
    assert [(r.doc_id, r.near_next) for r in one] == [(rows[0][0], 1.0)]
    assert fingerprint_report(documents(spark, [])).collect() == []


def test_likeness_tells_edited_from_other_texts(spark):
    draw = random.Random(8)
    rows = [(i, words(draw, 300, 3000), "s") for i in range(60)] + [(900, words(draw, 50), "s")] * 2
    found = fingerprint_report(documents(spark, rows)).collect()
    assert all(r.near_edited > 0.57 and r.near_next < 0.62 for r in found if r.doc_id < 900)
    assert len({r.fingerprint for r in found if r.doc_id == 900}) == 1


def test_search_finds_all_within_the_radius(spark):
    draw = random.Random(9)
    values = []
    for _ in range(40):
        base = draw.getrandbits(BITS)
        values += [base] + [base ^ sum(1 << b for b in draw.sample(range(BITS), draw.randrange(1, 12))) for _ in range(5)]
    frame = spark.createDataFrame([(bytearray(v.to_bytes(BITS // 8, "big")),) for v in values], "f binary")
    for radius in (3, 7, 34):
        found = {(int.from_bytes(a, "big"), int.from_bytes(b, "big"), d) for a, b, d in
                 near_fingerprints(frame, frame, radius).collect()}
        assert found == {(a, b, (a ^ b).bit_count()) for a in values for b in values if 0 < (a ^ b).bit_count() <= radius}


def test_near_and_equal_documents_count(spark):
    draw = random.Random(10)
    base = words(draw, 400, 3000).split()
    rows = [(20 * i, " ".join(base[:200] + [f"x{i}"] + base[201:]), "s") for i in range(5)]
    rows += [(1000 + i, "the same words in every copy", "s") for i in range(30)]
    rows += [(2000, words(draw, 300, 3000), "s")]
    found = {r.doc_id: r.n_near for r in fingerprint_report(documents(spark, rows)).collect()}
    assert [found[20 * i] for i in range(5)] == [4] * 5
    assert (found[1000], found[1001], found[1020], found[2000]) == (29, None, 29, 0)
