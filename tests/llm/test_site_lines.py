from collections import Counter

from shipwise.llm.site_lines import drop_site_lines, site_line_report
from tests.llm.rows import documents, odd_rows


def test_frequent_lines_go(spark):
    rows = [(i, f"Menu\n\nown line {i}\n menu item \n{'rare' if i < 4 else i}", "a") for i in range(40)]
    rows += [(100 + i, f"Menu\ntext {i}", "b") for i in range(4)]  # too few pages to tell
    rows += [(200 + i, f"Menu\ntext {i}" if i < 8 else f"text {i}", None) for i in range(100)]  # just the ratio
    found = {r.doc_id: r for r in site_line_report(documents(spark, rows)).collect()}
    assert found[0].text == "\nown line 0\nrare" and (found[0].n_lines, found[0].n_dropped) == (5, 2)
    assert found[100].text == "Menu\ntext 0"
    assert found[200].text == "Menu\ntext 0"


def test_copies_of_a_text_are_no_boilerplate(spark):
    rows = [(i, f"Menu\nown line {i}", "a") for i in range(60)]
    rows += [(100 + i, "Menu\na text met often\nand its end", "a") for i in range(30)]  # a third of the rows
    found = {r.doc_id: r.text for r in site_line_report(documents(spark, rows)).collect()}
    assert found == {i: f"own line {i}" if i < 100 else "a text met often\nand its end" for i, _, _ in rows}


def test_odd_rows(spark):
    docs = documents(spark, odd_rows())
    found = drop_site_lines(docs).select("row.*", "n_lines", "n_dropped").collect()
    assert Counter(tuple(r)[:-2] for r in found) == Counter(map(tuple, docs.collect()))
    assert {r.n_lines for r in found if r.text is None} == {0}
    assert site_line_report(documents(spark, [])).collect() == []
