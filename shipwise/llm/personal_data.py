"""Personal data in texts: exact patterns, and a sequence model for the rest.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers
with a country code.  A conditional random field over word shapes adds what
has no fixed pattern, such as local phone numbers, birth dates and document
numbers, which only the words around them tell from other numbers.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.llm.crf import Field, fit_field
from shipwise.llm.text import code_points, text_bytes

Span = tuple[str, int, int]


def _is_ip(match: bytes) -> bool:
    parts = [part.lstrip(b"0") for part in match.split(b".")]
    return all(len(part) <= 3 and int(part or b"0") <= 255 for part in parts)


def _is_card(match: bytes) -> bool:
    digits = [b - 48 for b in match if 48 <= b <= 57][::-1]
    doubled = [d * 2 - 9 * (d > 4) for d in digits[1::2]]
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(match: bytes) -> bool:
    return 8 <= sum(48 <= b <= 57 for b in match) <= 15


_LOCAL = bytes(b for b in range(128) if chr(b).isalnum() or chr(b) in "._%+-")
_DOMAIN = re.compile(rb"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")

# Matches that fail their test are dropped, and the search goes on behind them.
# A match can only begin where a run of digits does, so long runs are read once.
PATTERNS: dict[str, tuple[re.Pattern[bytes], Callable[[bytes], bool]]] = {
    "ip": (re.compile(rb"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"), _is_ip),
    "card": (re.compile(rb"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": (re.compile(rb"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
FOUND_KINDS = ["email", *PATTERNS]


def _emails(text: bytes) -> Iterator[Span]:
    """``name@host.tld``, read backwards and forwards from each ``@``."""
    end, at = 0, text.find(b"@")
    while at >= 0:
        before = text[end:at]
        start = end + len(before.rstrip(_LOCAL))
        host = _DOMAIN.match(text, at + 1) if start < at else None
        end = host.end() if host else at + 1
        if host:
            yield "email", start, end
        at = text.find(b"@", end)


def pattern_spans(text: bytes) -> list[Span]:
    """Matches of the patterns in byte offsets, kind by kind."""
    return [*_emails(text), *[
        (kind, *m.span()) for kind, (pattern, holds) in PATTERNS.items() for m in pattern.finditer(text) if holds(m[0])
    ]]


# Sentences made up to train the model, with the personal data in braces.
EXAMPLES = """
call me at {phone (020) 555-0142} after six
phone : {phone 555-0199} or come by
tel. {phone 030 5550 1234} mo - fr
you can reach her on {phone 07700 900123} today
mobile {phone (415) 555-0100} , office {phone (415) 555-0101}
fax {phone 555 0177} please
telefon {phone 0151 5550123} abends
teléfono {phone 91 555 01 23} tardes
he was born on {birthdate 12/03/1980} in the north
date of birth : {birthdate 1975-11-02}
dob {birthdate 03.04.1991} , single
geboren am {birthdate 24.12.1968} in der stadt
born {birthdate 7/9/2001}
passport no {document X1234567} was lost
passport number : {document 533380006}
id card {document L01X00T47} expired
ssn {document 078-05-1120} on file
social security number {document 219-09-9999}
iban {document DE44500105175407324931} bank
driver license {document D1234562} issued
the meeting is on 12/03/2019 at noon
released under version 2.0 of the license
licensed under cc by-nc 4.0 .
version 3 .
in 1999 there were 300 people and 25 dogs
the price rose from 1200 to 1,450 dollars
page 12 of 340
chapter 3 , section 4.2
it costs 555 dollars in 2020
see figure 12-4 and table 7
the order 4519-22 was shipped on 2017-06-05
about 1000000 rows in 39 batches
score 3-2 after 90 minutes
room 101 on floor 5
at 10:30 on monday 24 may
token = 9f86d081884c7d659a2feaa0c55ad015 here
build 20170605 passed
the 16 bit value 65535 is the largest
9807915762804490 en esarbo
and 4521940886194967 of the
see http://example.com/a/12 for more
route 66 is 3940 km long
copyright 2012 - 2015
model T1000 and part X-12
"""

_TOKEN = re.compile(rb"[^\W_]+(?:[-./:_,@+][^\W_]+)*|[^\s]".replace(rb"[^\W_]", rb"[0-9A-Za-z\x80-\xff]"))
_RUNS = re.compile(r"9+|[aA]+")


def _signs(token: bytes) -> tuple[str, str, str]:
    """A token's word, exact shape and short shape."""
    word = token.decode("utf-8", "replace").lower()
    shape = "".join("9" if c.isdigit() else "a" if c.isalpha() else c for c in word)
    return ("0" if any(c.isdigit() for c in word) else word), shape, _RUNS.sub(lambda m: m[0][0], shape)


@dataclass
class Tagger:
    """Labels tokens with kinds of personal data."""

    kinds: list[str]
    numbers: dict[tuple[int, str], int]
    field: Field

    @staticmethod
    def _features(tokens: list[bytes]) -> list[list[tuple[int, str]]]:
        signs = [("", "", "")] * 2 + [_signs(t) for t in tokens] + [("", "", "")]
        return [
            [(0, here[0]), (1, here[1]), (2, here[2]), (3, before[0]), (4, before[2]), (5, after[0]), (6, first[0])]
            for first, before, here, after in zip(signs, signs[1:], signs[2:], signs[3:])
        ]

    @staticmethod
    def _padded(rows: list[list], width: tuple[int, ...]) -> np.ndarray:
        out = np.zeros((len(rows), max(map(len, rows)), *width), np.int64)
        for i, row in enumerate(rows):
            out[i, :len(row)] = row
        return out

    @classmethod
    def train(cls, examples: str = EXAMPLES) -> Tagger:
        """Fit to sentences with ``{kind data}`` in braces."""
        sentences = []
        for line in examples.strip().splitlines():
            tokens, labels = [], []
            for kind, inside, outside in re.findall(r"\{(\w+) ([^}]+)\}|([^{]+)", line):
                for token in _TOKEN.findall((inside or outside).encode()):
                    tokens.append(token)
                    labels.append(kind)
            sentences.append((tokens, labels))
        kinds = ["", *sorted({k for _, labels in sentences for k in labels} - {""})]
        numbers: dict[tuple[int, str], int] = {}
        rows = [
            [[numbers.setdefault(f, len(numbers) + 1) for f in token] for token in cls._features(tokens)]
            for tokens, _ in sentences
        ]
        mask = cls._padded([[1] * len(row) for row in rows], ()) > 0
        labels = cls._padded([[kinds.index(k) for k in labels] for _, labels in sentences], ())
        return cls(kinds, numbers, fit_field(cls._padded(rows, (7,)), mask, labels, len(numbers) + 1, len(kinds)))

    def spans(self, texts: list[bytes]) -> list[list[Span]]:
        """Personal data in each text, in byte offsets.

        Only numbers are ever labelled, so the model reads each stretch of
        text with numbers and the words next to it.
        """
        found: list[list[Span]] = [[] for _ in texts]
        stretches = [(i, part) for i, text in enumerate(texts) for part in _stretches(text)]
        for part in _batches(sorted(stretches, key=lambda s: len(s[1]))):
            rows = [[[self.numbers.get(f, 0) for f in t] for t in self._features([m[0] for m in s])] for _, s in part]
            mask = self._padded([[1] * len(row) for row in rows], ()) > 0
            for (i, tokens), labels in zip(part, self.field.decode(self._padded(rows, (7,)), mask)):
                before = 0
                for token, label in zip(tokens, labels):
                    if label and label == before:
                        found[i][-1] = (self.kinds[label], found[i][-1][1], token.end())
                    elif label:
                        found[i].append((self.kinds[label], *token.span()))
                    before = label
        return [[s for s in spans if re.search(rb"[0-9]", text[s[1]:s[2]])] for text, spans in zip(texts, found)]


def _batches(stretches: list[tuple], most: int = 20_000) -> Iterator[list[tuple]]:
    """Stretches by rising length, together while they have up to ``most``
    tokens once padded to the longest; a longer one comes alone."""
    batch: list[tuple] = []
    for stretch in stretches:
        if batch and (len(batch) + 1) * len(stretch[1]) > most:
            yield batch
            batch = []
        batch.append(stretch)
    if batch:
        yield batch


def _stretches(text: bytes, around: int = 40) -> Iterator[list[re.Match[bytes]]]:
    """Tokens of the stretches with digits: numbers at most ``around`` bytes
    apart share one, however long it gets."""
    start = end = None
    for m in re.finditer(rb"[0-9][^\s]*", text):
        if start is not None and m.start() - end > around:
            yield _tokens(text, start, end, around)
            start = None
        start, end = m.start() if start is None else start, m.end()
    if start is not None:
        yield _tokens(text, start, end, around)


def _tokens(text: bytes, start: int, end: int, around: int) -> list[re.Match[bytes]]:
    """Whole tokens from ``around`` bytes before to as many after, on one line."""
    farthest = max(0, start - 3 * around)
    low = max(text.rfind(b"\n", farthest, start) + 1, start - around, 0)
    while low > farthest and not text[low - 1:low].isspace():
        low -= 1
    stops = [text.find(b" ", end + around, end + 3 * around), text.find(b"\n", end, end + 3 * around), end + 3 * around]
    return list(_TOKEN.finditer(text, low, min(x for x in stops if x >= 0)))


def _apart(spans: list[Span], others: list[Span]) -> Iterator[Span]:
    """The spans that share no character with any of the others."""
    others = sorted((start, end) for _, start, end in others)
    reach = list(accumulate((end for _, end in others), max, initial=0))
    for kind, start, end in spans:
        if reach[bisect_left(others, (end,))] <= start:
            yield kind, start, end


def find_personal_data(documents: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """All personal data in each whole text.

    Returns ``doc_id``, ``found`` (pattern matches) and ``added`` (what the
    model finds elsewhere), arrays of ``kind, start, end`` in code points,
    end exclusive, by kind and start; the model's own kinds come last.  Null and empty texts have none; rows
    are kept as they are, repeated ones too.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tagger or Tagger.train())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = list(text_bytes(batch.column("text")))
            all_found, all_added = [], []
            for text, tagged in zip(texts, shared.value.spans(texts)):
                found = pattern_spans(text)
                added = sorted(_apart(tagged, found))
                place = code_points(text, [x for span in found + added for x in span[1:]])
                for spans, out in ((found, all_found), (added, all_added)):
                    out.append([{"kind": k, "start": place[a], "end": place[b]} for k, a, b in spans])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(all_found, SPANS), pa.array(all_added, SPANS)],
                ["doc_id", "found", "added"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<kind: string, start: bigint, end: bigint>>"
    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, found {spans}, added {spans}")


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Per document the number of matches of each pattern, a hash of their
    spans, and the text of all spans."""
    text = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    # the patterns' kinds in their order, then the model's own
    place = lambda kind: F.coalesce(F.nullif(F.array_position(F.lit(FOUND_KINDS), kind), F.lit(0)), F.lit(len(FOUND_KINDS) + 1))
    ordered = F.array_sort(F.transform(F.concat("found", "added"), lambda s: F.struct(
        place(s["kind"]).alias("place"), F.when(place(s["kind"]) > len(FOUND_KINDS), s["kind"]).alias("own"),
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return find_personal_data(documents).select(
        "doc_id", *map(count, FOUND_KINDS), F.sha2(text("found"), 256).alias("base_sha256"),
        text(ordered).alias("spans"),
    )
