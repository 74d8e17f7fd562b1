import random
import re

from shipwise.llm.licenses import TEMPLATES, scan_licenses
from tests.llm.rows import documents, odd_rows

PHRASES = {"gpl": "gnu general public license", "apache": "apache license", "cc-by": "cc by", "mit": "mit license"}


def _expected(text):
    own = [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    places = [
        (i, label) for label, phrase in PHRASES.items() for i in range(len(own))
        if own[i:i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in places]
    return len(own), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_places_equal_comparison_of_all_words(spark):
    draw = random.Random(3)
    parts = ["GNU", "General", "public", "License", "license.", "Apache", "CC", "BY", "cc-by", "MIT", "mit", "é", ",", "the"]
    rows = [(1000 + i, " ".join(draw.choice(parts) for _ in range(draw.randrange(60))), "s") for i in range(300)]
    rows += [r for r in odd_rows() if r[0] is not None]
    text_of = {i: t for i, t, _ in rows}
    found = scan_licenses(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == _expected(text_of[r.doc_id])
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_wording_around_the_key_phrase_sets_the_score(spark):
    rows = [
        (1, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "s"),
        (2, "permission is hereby granted free of charge to nobody", "s"),
        (3, "permission was granted free of charge to any person obtaining a copy of this software", "s"),
    ]
    found = {r.doc_id: r for r in scan_licenses(documents(spark, rows)).collect()}
    assert found[1].labels == found[2].labels == "mit" and found[3].labels == ""
    assert found[1].score == 1 > found[2].score > found[3].score == 0


def test_no_documents(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_index_finds_what_comparing_every_template_at_every_word_finds(spark):
    draw = random.Random(9)

    def text():
        parts = []
        for _ in range(draw.randrange(1, 5)):
            own = list(draw.choice(TEMPLATES).words)
            for _ in range(draw.randrange(3)):
                own[draw.randrange(len(own))] = draw.choice(["the", "software", "license"])
            parts += own[draw.randrange(3) * (len(own) > 6):] + ["filler"] * draw.randrange(3)
        return " ".join(parts)

    rows = [(i, text(), "s") for i in range(300)]
    found = {r.doc_id: r for r in scan_licenses(documents(spark, rows)).collect()}
    for i, own, _ in rows:
        own, labels, score = own.split(), set(), 0.0
        for t in TEMPLATES:
            key = t.key.split()
            for start in range(len(own)):
                if own[start:start + len(key)] == key:
                    labels.add(t.label)
                    at = start - t.key_at
                    same = sum(0 <= at + k < len(own) and own[at + k] == w for k, w in enumerate(t.words))
                    score = max(score, same / len(t.words))
        assert found[i].labels == ",".join(sorted(labels)) and abs(found[i].score - score) < 1e-12
