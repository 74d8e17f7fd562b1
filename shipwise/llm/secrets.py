"""Secret scans: every rule in one pass over the bytes of a text.

The rules compile into one automaton that tells, byte by byte, where any of
them first ends.  Two small automata of the rule that fired then give the
match's start (reading backwards) and its longest end (reading on).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.llm.automata import Automaton, compile_patterns
from shipwise.llm.text import code_points, text_bytes


@dataclass(frozen=True)
class Rule:
    """One kind of secret.  A match that fails ``holds`` is dropped, and the
    search goes on behind it."""

    kind: str
    pattern: str
    any_case: bool = False
    holds: Callable[[bytes], bool] = field(default=lambda match: True)


def _long_value(match: bytes) -> bool:
    value = re.search(rb"[:=] *[\"']?(.+)", match, re.S)
    return value is not None and len(value[1]) >= 6


RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        any_case=True, holds=_long_value,
    ),
    Rule("access", "AKIA[A-Z0-9]+", holds=lambda match: len(match) >= 20),
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("private_key", "-----BEGIN ([A-Z]+ )*PRIVATE KEY-----"),
    Rule("git_token", "gh[oprsu]_[A-Za-z0-9]+", holds=lambda match: len(match) >= 40),
)



@dataclass
class Scanner:
    """Finds the matches of ``rules``; built once and sent to the tasks."""

    rules: tuple[Rule, ...]
    search: Automaton
    starts: list[Automaton]
    ends: list[Automaton]

    @classmethod
    def of(cls, rules: tuple[Rule, ...] = RULES) -> Scanner:
        either = lambda rule: (0,) if rule.any_case else ()
        return cls(
            rules,
            compile_patterns([r.pattern for r in rules], search=True,
                             any_case=tuple(i for i, r in enumerate(rules) if r.any_case)),
            [compile_patterns([r.pattern], any_case=either(r), backwards=True) for r in rules],
            [compile_patterns([r.pattern], any_case=either(r)) for r in rules],
        )

    def ready(self) -> Scanner:
        """Turn the transition arrays into lists, which plain loops read faster."""
        self._table, self._accepts = self.search.table.tolist(), self.search.accepts.tolist()
        self._fires = [bool(x) for x in self._accepts]
        return self

    def matches(self, text: bytes) -> list[tuple[int, int, int]]:
        """(start, rule number, end) of all matches that hold, in byte offsets."""
        table, fires, state = self._table, self._fires, 0
        behind, found = [0] * len(self.rules), []
        for at, byte in enumerate(text):
            state = table[state][byte]
            if fires[state]:
                for k, rule in enumerate(self.rules):
                    if self._accepts[state] >> k & 1 and at >= behind[k]:
                        start = _last_accept(self.starts[k], text, range(at, behind[k] - 1, -1))
                        if start is None:  # it would begin inside the match before
                            continue
                        end = _last_accept(self.ends[k], text, range(start, len(text))) + 1
                        behind[k] = end
                        if rule.holds(text[start:end]):
                            found.append((start, k, end))
        return sorted(found)


def _last_accept(automaton: Automaton, text: bytes, places: range) -> int | None:
    state, last = 0, None
    for at in places:
        state = automaton.table[state, text[at]]
        if state == automaton.dead:
            break
        if automaton.accepts[state]:
            last = at
    return last


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All secrets in each whole text.

    Returns ``doc_id`` and ``secrets``, an array of ``kind, start, end``
    (code points, end exclusive) ordered by start, then by rule.  Null and
    empty texts have an empty array; rows are kept as they are, repeated
    ones too.
    """
    shared = documents.sparkSession.sparkContext.broadcast(_plain(Scanner.of(rules)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules, *shared.value).ready()
        for batch in batches:
            rows = []
            for text in text_bytes(batch.column("text")):
                found = scanner.matches(text)
                place = code_points(text, [x for start, _, end in found for x in (start, end)])
                rows.append([{"kind": rules[k].kind, "start": place[s], "end": place[e]} for s, k, e in found])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, SPANS)], ["doc_id", "secrets"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {id_type}, secrets array<struct<kind: string, start: bigint, end: bigint>>"
    )


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _plain(scanner: Scanner) -> tuple:
    return scanner.search, scanner.starts, scanner.ends


def spans_text(spans: F.Column) -> F.Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(documents: DataFrame) -> DataFrame:
    """Per document the number of assigned secrets, access keys and long hex
    strings, a hash of these spans, and the text of all spans."""
    base = ["assign", "access", "hex"]
    found = find_secrets(documents)
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    known = F.filter("secrets", lambda s: s["kind"].isin(base))
    return found.select(
        "doc_id", *[of_kind(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(spans_text(known), 256).alias("base_sha256"), spans_text(F.col("secrets")).alias("spans"),
    )
