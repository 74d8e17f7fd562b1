import itertools
import json
import random
import re
import time
from hashlib import sha256

import numpy as np

from shipwise.llm.crf import Field
from shipwise.llm.personal_data import Tagger, pattern_spans, personal_data_report
from shipwise.llm.text import code_points
from tests.llm.rows import documents, odd_rows

# Made-up addresses and numbers, and parts of some.
PARTS = [
    "a.b", "@", "mail", ".com", "-", "é", "\n", "\t", " ", "12", "255", "256", ".", "4111111111111111",
    "4111 1111-1111 1111", "+1", "(555)", "01234567", "+49 30 1234-567", "0",
]


def _luhn(match):
    digits = [int(c) for c in match if c.isdigit()]
    total = sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits)))
    return 16 <= len(digits) <= 19 and total % 10 == 0


EXPECTED = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+){3}", lambda m: all(int(x) <= 255 for x in m.split("."))),
    ("card", r"[0-9]([ -]?[0-9])+", _luhn),
    ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
]


def test_patterns_on_bytes_equal_those_on_text():
    draw, n = random.Random(2), 0
    for _ in range(5000):
        text = "".join(draw.choice(PARTS) for _ in range(draw.randrange(12)))
        found = pattern_spans(text.encode())
        place = code_points(text.encode(), [x for span in found for x in span[1:]])
        expected = [(k, *m.span()) for k, p, holds in EXPECTED for m in re.finditer(p, text) if holds(m[0])]
        assert [(k, place[a], place[b]) for k, a, b in found] == expected
        n += len(expected)
    assert n > 500


def test_decoding_equals_trying_all_labels():
    draw = np.random.default_rng(3)
    field = Field(draw.normal(size=(9, 3)), draw.normal(size=(3, 3)))
    features, lengths = draw.integers(0, 9, (20, 6, 2)), draw.integers(1, 7, 20)
    labels = field.decode(features, np.arange(6) < lengths[:, None])
    emit = field.weights[features].sum(axis=2)
    for i, n in enumerate(lengths):
        score = lambda way: sum(emit[i, t, b] + field.moves[a, b] for t, (a, b) in enumerate(zip((0, *way), way)))
        assert tuple(labels[i, :n]) == max(itertools.product(range(3), repeat=int(n)), key=score)


def test_model_on_sentences_it_has_not_seen():
    # Made-up persons' data; the other numbers are nobody's.
    cases = {
        "her phone is (030) 555-0188 now": ["(030) 555-0188"], "born on 11/05/1979 , male": ["11/05/1979"],
        "ssn 123-45-6789": ["123-45-6789"], "passport no Y7654321 .": ["Y7654321"],
        "the year 2005 had 12 months": [], "it needs version 2.1 of the tool": [], "no numbers at all": [],
    }
    texts = [t.encode() for t in cases]
    for text, spans in zip(texts, Tagger.train().spans(texts)):
        assert [text[a:b].decode() for _, a, b in spans] == cases[text.decode()]


def test_report(spark):
    rows = [(50, "é a.b@mail.example.com wrote\nher phone is (030) 555-0188 now\n+49 30 1234-567", "s"), *odd_rows()]
    found = {r.doc_id: r for r in personal_data_report(documents(spark, rows)).collect()}
    assert (found[50].n_email, found[50].n_ip, found[50].n_card, found[50].n_phone) == (1, 0, 0, 1)
    assert found[50].spans == "email:2:22,phone:42:56,phone:61:76" and found[1].spans == ""
    assert found[50].base_sha256 == sha256(b"email:2:22,phone:61:76").hexdigest()
    assert personal_data_report(documents(spark, [])).collect() == []


def test_very_long_texts():
    # made up: endless numbers and names, and JSON without white space
    digits, letters = "7" * 1_000_000, "a" * 1_000_000
    data = json.dumps([{"id": i, "tel": f"555{i:04}"} for i in range(20_000)], separators=(",", ":"))
    texts = [f"1.2.3.{digits}", digits, f"{letters}(x@", f"{letters}@{letters}", "1.2.3." * 100_000, data, *["a 1"] * 255]
    start = time.monotonic()
    assert pattern_spans(b"x 0001.2.3.000255") == [("ip", 2, 17)]
    found = Tagger.train().spans([t.encode() for t in texts])
    assert len(found) == len(texts) and not any(pattern_spans(t.encode()) for t in texts[1:4])
    assert time.monotonic() - start < 60


def test_labels_do_not_depend_on_distance():
    phrase = "her phone is (030) 555-0188 now "
    text = (phrase * 300).encode()  # one stretch of 9,600 bytes
    assert len(Tagger.train().spans([text])[0]) == 300
