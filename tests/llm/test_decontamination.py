import random

from shipwise.llm.decontamination import ItemAutomaton, contamination_report, remove_benchmark_text
from tests.llm.rows import documents, odd_rows, words


def _by_comparison(text, items, window):
    hit, found = set(), set()
    for item, own in items:
        size = min(window, len(own))
        for run in {tuple(own[i:i + size]) for i in range(len(own) - size + 1)}:
            for at in range(len(text) - size + 1):
                if tuple(text[at:at + size]) == run:
                    hit |= set(range(at, at + size))
                    found.add(item)
    return hit, found


def test_automaton_equals_comparison_of_all_windows():
    draw = random.Random(8)
    for _ in range(1500):
        letters = [b"a", b"b", b"c", b"d"][:draw.randint(2, 4)]
        window = draw.randint(2, 5)
        items = [(str(k), [draw.choice(letters) for _ in range(draw.randint(1, 9))]) for k in range(draw.randrange(5))]
        text = [draw.choice([*letters, b"z"]) for _ in range(draw.randrange(25))]
        spans, found = ItemAutomaton(items, window).hits(text)
        assert ({x for start, end in spans for x in range(start, end)}, found) == _by_comparison(text, items, window)


def _benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string")


def test_report_and_removal(spark):
    draw = random.Random(1)
    long_item, short_item = words(draw, 60), "only four Words here"
    benchmark = _benchmark(spark, [(1, long_item), (2, short_item), (2, short_item), (3, None), (None, "!")])
    rows = [
        (1, f"{words(draw, 20, 9)} {long_item.upper()}", "s"),
        (2, f"{words(draw, 2000, 9)}; {long_item}. {words(draw, 9, 9)}", "s"),
        (3, "so only, four words: HERE", "s"), (4, words(draw, 50, 9), "s"), (5, " ".join(long_item.split()[:12]), "s"),
    ]
    found = {r.doc_id: r for r in contamination_report(documents(spark, rows), benchmark).collect()}
    assert {i: (r.n_hit, r.n_items, r.contaminated) for i, r in found.items()} == {
        1: (60, 1, True), 2: (60, 1, False), 3: (4, 1, True), 4: (0, 0, False), 5: (0, 0, False)
    }
    docs = documents(spark, rows)
    left = {r.doc_id: r.text for r in remove_benchmark_text(docs, benchmark).collect()}
    assert set(left) == {2, 4, 5} and left[4] == rows[3][1]
    assert left[2] == rows[1][1].replace(long_item, "")


def test_short_items_are_cut_from_long_documents(spark):
    draw = random.Random(5)
    items = [(n, words(draw, n)) for n in (12, 13, 30, 50)]
    text = lambda parts: " ; ".join([parts[0], *[f"{words(random.Random(6), 900, 9)} {p}" for p in parts[1:]]])
    rows = [(1, text(["begin", *[t for _, t in items], "end"]), "s")]
    left = remove_benchmark_text(documents(spark, rows), _benchmark(spark, items)).first().text
    assert left == text(["begin", items[0][1], "", "", "", "end"])


def test_items_in_several_blocks(spark, monkeypatch):
    draw = random.Random(2)
    items = [(k, words(draw, 20)) for k in range(6)]
    rows = [(k, f"{words(draw, 30)} {text} {items[k - 1][1]}", "s") for k, text in items]
    at_once = sorted(contamination_report(documents(spark, rows), _benchmark(spark, items)).collect())
    monkeypatch.setattr("shipwise.llm.decontamination.BLOCK_WORDS", 45)
    assert sorted(contamination_report(documents(spark, rows), _benchmark(spark, items)).collect()) == at_once
    assert all(r.n_items == 2 for r in at_once)


def test_odd_rows_and_empty_tables(spark):
    benchmark = _benchmark(spark, [(1, "the same row twice here")])
    assert contamination_report(documents(spark, odd_rows()), benchmark).where("contaminated").count() == 2
    assert contamination_report(documents(spark, odd_rows()), _benchmark(spark, [])).where("n_hit > 0").count() == 0
    assert contamination_report(documents(spark, []), benchmark).count() == 0
    docs = documents(spark, odd_rows())
    assert remove_benchmark_text(docs, benchmark).schema == docs.schema
