import random
import time
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shipwise.llm.pages import RUN_PAGES, RUN_WORDS, extract_pages, page_blocks, run_keys, unique_runs


def test_parts_around_the_article_go():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>x";</script></head>
    <body class="no-sidebar"><header>H</header><nav><ul><li>N</li></ul></nav><div class="cookie-notice">C<p>C</div>
    <article class="post"><header><h1>A &amp; B&nbsp;&eacute;</h1></header><p>one <b>two</b>three<br>four
    <p>five<!-- no --> <i>six <form>F<input value=1></form><aside>S</aside><div id="ad-1">D</div>seven</article>
    <section id="comments"><article>R</article></section><footer>&copy;</footer>"""
    assert page_blocks(page) == ["A & B é", "one twothree four", "five six", "seven"]


def test_names_never_remove_the_main_article():
    comments = "<section class='post-comments'><article>a reader's opinion</article></section>"
    for before, after in (
        ("<article class='post category-social'>", "</article>"), ("<article class='post social'>", "</article>"),
        ("<div class='layout has-sidebar'><article>", "</article></div>"), ("<div class='widget'><article>", "</article></div>"),
        ("<div id='comments'><article>", "</article></div>"),
    ):
        page = f"<p>left over</p>{before}<h1>Title</h1><p>the text</p>{after}{comments}<div class='site-footer'>end</div>"
        assert page_blocks(page) == ["Title", "the text"], before
    assert page_blocks(f"<div class='widget'><article>a text without heading</article></div>{comments}") == ["a text without heading"]
    assert page_blocks(f"<main><p>short</p>{comments}</main>") == ["short"]


def test_broken_markup():
    assert page_blocks("") == [] and page_blocks("a < b <p>c") == ["a < b", "c"]
    assert page_blocks("</div><article><p>cut off <b") == ["cut off"]
    assert page_blocks("<main>m<nav>n</nav></main>x") == ["m"]


def test_pages_without_article_markup_lose_what_their_host_repeats(spark):
    menu = "home products prices about the company contact imprint"
    tail = "all texts on this site are free to read for everyone"
    own = [" ".join(f"w{i}x{k}" for k in range(20)) for i in range(6)]
    rows = [(i, f"https://Host.example/{i}", f"<p>{menu}<p>{text} {tail}<p>short line") for i, text in enumerate(own)]
    rows += [(10 + i, f"http://copy.example/{i}", f"<p>{own[0]}") for i in range(5)]  # copies aren't boilerplate
    rows += [(20, None, None), (21, "x", ""), (22, "x", ""), (None, "x", "<article>a</article>")]
    found = extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    expected = Counter({(i, text): 1 for i, text in enumerate(own)})
    expected += Counter([(10 + i, own[0]) for i in range(5)] + [(20, ""), (21, ""), (22, ""), (None, "a")])
    assert Counter((r.page_id, r.text) for r in found) == expected
    assert all(r.n_chars == len(r.text) for r in found)


def test_articles_lose_blocks_that_nearly_all_of_their_host_repeat(spark):
    notice = "all texts on this site are free to read for everyone"
    own = [" ".join(f"w{i}x{k}" for k in range(30)) for i in range(20)]
    page = lambda *blocks: "<article>" + "".join(f"<p>{b}" for b in blocks) + "</article>"
    rows = [(i, "http://all.example/", page("Ingredients", text, notice)) for i, text in enumerate(own[:19])]
    rows += [(19, "http://all.example/", page("Ingredients", own[19]))]
    rows += [(100 + i, "http://half.example/", page(text, *[notice] * (i % 2))) for i, text in enumerate(own)]
    rows += [(200 + i, "http://few.example/", page(text, notice)) for i, text in enumerate(own[:9])]
    rows += [(300 + i, "http://copies.example/", page(own[0], notice)) for i in range(20)]
    rows += [(400 + i, "http://versions.example/", page(own[0], f"version {i} of this text with a line of its own")) for i in range(20)]
    expected = {i: f"Ingredients\n{text}" for i, text in enumerate(own)}
    expected |= {i: "\n".join(html[12:-10].split("<p>")) for i, _, html in rows if i >= 100}
    found = extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == expected and len(found) == len(rows)


def test_runs_are_cut_word_by_word():
    common = "a b c d e f g h i"
    assert unique_runs(f"x y {common} z", set(run_keys(common))) == "x y z"


def test_no_pages(spark):
    assert extract_pages(spark.createDataFrame([], "page_id bigint, url string, html string")).collect() == []


def test_end_tags_may_be_left_out():
    for page, blocks in {
        "<ul><li class='promo'>ad<li>real item</ul>": ["real item"],
        "<ul><li>a<ul><li class='ad'>x<li>b</ul>c<li>d</ul>e": ["a", "b", "c", "d", "e"],
        "<dl><dt class='ad'>x<dd>y<dt>z</dl>": ["y", "z"],
        "<table><tr><td class='ad'>x<td>y<tr class='ad'><td>z<tr><td>w</table>v": ["y", "w", "v"],
        "<div><table><td>a</div>b</table>c</div>": ["a", "b", "c"],
        "<head><title>T</title><body><p>text": ["text"], "<head><title>T</title><p>text": ["text"],
        "<p class='ad'>x<div>y</div>": ["y"], "<b><p class='ad'>x</b>y</p>z": ["z"],
    }.items():
        assert page_blocks(page) == blocks, page


def test_images_and_scripts_do_not_split_a_block():
    page = "<p>one <img src='a.png'>two<script>x</script> <svg><title>t</title><path/></svg>three <noscript><p>n<br></noscript>four"
    assert page_blocks(page) == ["one two three four"]
    assert page_blocks("<p>one<button>b</button></p>two") == ["one", "two"]


def test_many_open_elements_take_linear_time():
    for part in ("<li>x ", "<div>x ", "<b>x ", "<div><article>x</article>", "</p>x "):
        start = time.monotonic()
        assert sum(len(b.split()) for b in page_blocks(part * 100_000)) == 100_000
        assert time.monotonic() - start < 30, part


def test_comparison_equals_search_for_all_runs(spark):
    draw = random.Random(8)
    shared = [" ".join(f"s{i}x{k}" for k in range(draw.randrange(5, 20))) for i in range(6)]
    rows = [
        (i, f"http://h{i % 3}.example/", " ".join(draw.choice([*shared, f"own{i} text{i}"]) for _ in range(6))) for i in range(60)
    ]
    pages_with = defaultdict(set)
    runs = lambda words: [tuple(words[i:i + RUN_WORDS]) for i in range(max(1, len(words) - RUN_WORDS + 1))]
    for _, host, text in rows:
        for run in runs(text.split()):
            pages_with[host, run].add(text)
    expected = {}
    for i, host, text in rows:
        words = text.split()
        covered = {k for at, run in enumerate(runs(words)) if len(pages_with[host, run]) >= RUN_PAGES for k in range(at, at + RUN_WORDS)}
        expected[i] = " ".join(w for k, w in enumerate(words) if k not in covered)
    docs = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    # Extra columns named like those used inside.
    docs = docs.select("*", *[F.lit("x").alias(c) for c in ("text", "key", "row_id", "blocks", "host", "content")])
    assert {r.page_id: r.text for r in extract_pages(docs).collect()} == expected
    assert any(expected.values()) and any(len(expected[i]) < len(t) for i, _, t in rows)
