"""Benchmark decontamination with a suffix automaton of the test items.

The automaton holds every run of words of every item.  A document's words
stream through it once; at each word it knows the longest run ending there
that some item holds too.  Runs of at least a window's length are hits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipwise.llm.text import WORD_BYTES, text_bytes
from shipwise.session import cut_lineage

# Item words held by one automaton; more items are matched in further passes.
BLOCK_WORDS = 200_000


def words_of(text: bytes) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return text.translate(WORD_BYTES).split()


class ItemAutomaton:
    """Suffix automaton over the words of several items.

    A window is ``window`` consecutive words of an item; an item with fewer
    words is one window.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int) -> None:
        self.window = window
        self.moves: list[dict[bytes, int]] = [{}]
        self.shorter, self.longest = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)

        # Items by the state that stands for one of their windows, with the window's length.
        self.windows: dict[int, dict[int, set[str]]] = {}
        for item, words in items:
            size = min(window, len(words))
            state = length = 0
            for word in words:
                state, length = self.step(state, length, word)
                if length >= size:
                    self.windows.setdefault(self._holder(state, size), {}).setdefault(size, set()).add(item)
        self.shortest = min((size for found in self.windows.values() for size in found), default=window)
        # For each state the windows that end where its runs end.
        self.ending: dict[int, list[tuple[int, tuple[str, ...]]]] = {}
        for state in range(len(self.moves)):
            found, s = [], state
            while s >= 0:
                found += [(size, tuple(names)) for size, names in self.windows.get(s, {}).items()]
                s = self.shorter[s]
            if found:
                self.ending[state] = found

    def _add(self, moves: dict[bytes, int], shorter: int, longest: int) -> int:
        self.moves.append(moves)
        self.shorter.append(shorter)
        self.longest.append(longest)
        return len(self.moves) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state reached by ``word`` that holds only runs one word longer
        than those of ``state``, made from a copy if need be."""
        target = self.moves[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        copy = self._add(dict(self.moves[target]), self.shorter[target], self.longest[state] + 1)
        self.shorter[target] = copy
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = copy
            state = self.shorter[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.moves[last]:
            return self._split(last, word)
        new = self._add({}, 0, self.longest[last] + 1)
        while last >= 0 and word not in self.moves[last]:
            self.moves[last][word] = new
            last = self.shorter[last]
        if last >= 0:
            self.shorter[new] = self._split(last, word)
        return new

    def _holder(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a run that ends in ``state``."""
        while self.longest[self.shorter[state]] >= size:
            state = self.shorter[state]
        return state

    def step(self, state: int, length: int, word: bytes) -> tuple[int, int]:
        """Read one word: the new state and the longest matching length."""
        while word not in self.moves[state]:
            state = self.shorter[state]
            if state < 0:
                return 0, 0
            length = self.longest[state]
        return self.moves[state][word], length + 1

    def hits(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Word spans covered by windows, and the items they belong to."""
        moves, shorter, longest, ending, shortest = self.moves, self.shorter, self.longest, self.ending, self.shortest
        spans: list[list[int]] = []
        items: set[str] = set()
        state, length, here = 0, 0, moves[0]
        for at, word in enumerate(words):
            # The same as step(), written out: this loop reads every word.
            while word not in here and state:
                state = shorter[state]
                length, here = longest[state], moves[state]
            if word not in here:
                continue
            state, length = here[word], length + 1
            here = moves[state]
            if length >= shortest and state in ending:
                for size, names in ending[state]:
                    if size <= length:
                        items.update(names)
                        add_span(spans, at + 1 - size, at + 1)
        return spans, items


def add_span(spans: list[list[int]], start: int, end: int) -> None:
    """Append a span that ends last, merged with those it touches."""
    while spans and spans[-1][1] >= start:
        start = min(start, spans.pop()[0])
    spans.append([start, end])


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items with their words, in blocks of bounded size; one at least."""
    block, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator()
    for item, text in rows:
        words = words_of((text or "").encode())
        if size and size + len(words) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        if words:
            block.append((item or "", words))
            size += len(words)
    yield block


def mark_benchmark_text(documents: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Where documents hold text of benchmark items.

    Returns one row per document: ``row`` (all its columns, untouched),
    ``n_words``, ``spans`` (word positions covered by windows, end exclusive,
    merged) and ``items`` (ids of the items found, as text).  Null and empty
    texts have no words.  Items without words match nothing, an item without
    id has the id "", repeated items count once.
    """
    spark = documents.sparkSession
    marked = documents.select(
        F.struct("*").alias("row"), F.lit(0).cast("bigint").alias("n_words"),
        F.array().cast("array<array<bigint>>").alias("spans"), F.array().cast("array<string>").alias("items"),
    )
    for i, block in enumerate(_blocks(benchmark)):
        marked = cut_lineage(marked) if i else marked
        marked = marked.mapInArrow(_matcher(spark.sparkContext.broadcast(ItemAutomaton(block, window))), marked.schema)
    return marked


def _matcher(automaton):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, all_spans, all_items = [], [], []
            rows, _, spans_before, items_before = batch.columns
            for text, spans, items in zip(text_bytes(rows.field("text")), spans_before.to_pylist(), items_before.to_pylist()):
                words = words_of(text)
                new_spans, new_items = automaton.value.hits(words)
                merged: list[list[int]] = []
                for start, end in sorted(spans + new_spans):
                    add_span(merged, start, max(end, merged[-1][1] if merged else 0))
                counts.append(len(words))
                all_spans.append(merged)
                all_items.append(sorted(new_items.union(items)))
            yield pa.RecordBatch.from_arrays(
                [rows, pa.array(counts, pa.int64()), pa.array(all_spans, pa.list_(pa.list_(pa.int64()))),
                 pa.array(all_items, pa.list_(pa.string()))],
                batch.schema.names,
            )

    return match


def _words_hit():
    return F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s[1] - s[0])


def contaminated(n_hit, n_words, least_share: int = 20):
    """Whether hits cover at least one word in ``least_share``."""
    return (n_hit > 0) & (n_hit * least_share >= n_words)


def contamination_report(documents: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Per document how many of its words benchmark windows cover, how many
    items they come from, and whether that makes it contaminated."""
    marked = mark_benchmark_text(documents, benchmark, window).withColumn("n_hit", _words_hit())
    return marked.select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def remove_benchmark_text(
    documents: DataFrame, benchmark: DataFrame, window: int = 13
) -> DataFrame:
    """Documents without benchmark text.

    Contaminated documents go.  From the others, every covered span of at least
    ``window`` words is cut out of the text.  Shorter spans come from items of a
    few words, which also occur by chance, and stay.  All columns and repeated
    rows stay; null and empty texts, and documents without such spans, are
    returned as they were.
    """
    marked = mark_benchmark_text(documents, benchmark, window).where(~contaminated(_words_hit(), F.col("n_words")))
    names = documents.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, _, spans, _ = batch.columns
            columns = rows.flatten()
            texts = columns[names.index("text")].to_pylist()
            for i, found in enumerate(spans.to_pylist()):
                cuts = [s for s in found if s[1] - s[0] >= window]
                if cuts:
                    texts[i] = _without(texts[i].encode(), cuts).decode()
            columns[names.index("text")] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    return marked.mapInArrow(cut, documents.schema)


def _without(text: bytes, spans: list[list[int]]) -> bytes:
    """``text`` less the word spans."""
    places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(WORD_BYTES))]
    parts, at = [], 0
    for start, end in spans:
        parts.append(text[at:places[start][0]])
        at = places[end - 1][1]
    return b"".join([*parts, text[at:]])
