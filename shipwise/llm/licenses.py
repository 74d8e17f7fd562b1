"""License scans with a positional index of rare license words.

The index holds, for the rarest words of every template's key phrase, where
in which template they stand.  Each index word in a text proposes a start for
its templates; starts that two words agree on are candidates.  A candidate
counts if the whole key phrase stands there, and its score is the share of the
template's wording found at its relative positions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """``key`` must stand in the text; ``around`` is the usual wording that
    holds it.  ``base`` templates are the phrases whose places are counted."""

    label: str
    key: str
    around: str = ""
    base: bool = False

    @property
    def words(self) -> list[str]:
        return (self.around or self.key).split()

    @property
    def key_at(self) -> int:
        """Position of the key phrase among the template's words."""
        key, words = self.key.split(), self.words
        return next(i for i in range(len(words)) if words[i:i + len(key)] == key)


TEMPLATES = (
    Template("gpl", "gnu general public license", base=True),
    Template("apache", "apache license", base=True),
    Template("cc-by", "cc by", base=True),
    Template("mit", "mit license", base=True),
    Template("mit", "permission is hereby granted free of charge",
             "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("bsd", "source and binary forms",
             "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("mpl", "mozilla public license",
             "this source code form is subject to the terms of the mozilla public license"),
    Template("lgpl", "gnu lesser general public license",
             "under the terms of the gnu lesser general public license"),
    Template("creative-commons", "creative commons", "this work is licensed under a creative commons"),
    Template("public-domain", "released into the public domain",
             "this is free and unencumbered software released into the public domain"),
    Template("all-rights-reserved", "all rights reserved"),
    # Paragraphs of the licenses' own texts and notices.
    Template("mit", "substantial portions of the software",
             "the above copyright notice and this permission notice shall be included in all copies or substantial "
             "portions of the software"),
    Template("mit", "shall the authors or copyright holders be liable",
             "in no event shall the authors or copyright holders be liable for any claim damages or other liability whether "
             "in an action of contract tort or otherwise arising from out of or in connection with the software or the use or "
             "other dealings in the software"),
    Template("bsd", "redistributions in binary form must reproduce",
             "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
             "following disclaimer in the documentation and or other materials provided with the distribution"),
    Template("isc", "permission to use copy modify and or distribute this software",
             "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
             "granted provided that the above copyright notice and this permission notice appear in all copies"),
    Template("zlib", "altered source versions must be plainly marked",
             "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    Template("apache", "you may not use this file except in compliance with the license",
             "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    Template("gpl", "terms of the gnu general public license",
             "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
             "license as published by the free software foundation"),
)


def words_of(text: Column) -> Column:
    """Runs of letters, digits and non-ASCII characters in lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NO_WORD), "")


def document_frequencies(words: DataFrame, vocabulary: set[str]) -> dict[str, int]:
    """In how many documents (column ``words``) each word of the vocabulary stands."""
    known = F.array(*[F.lit(w) for w in sorted(vocabulary)])
    counts = words.select(F.explode(F.array_intersect("words", known)).alias("word")).groupBy("word").count()
    return {row["word"]: row["count"] for row in counts.collect()}


def _index(templates: tuple[Template, ...], frequency: dict[str, int]) -> dict[str, list[tuple[int, int, int]]]:
    """Postings of the two rarest words of each key phrase: the template's
    number, the word's place in the key phrase, and whether it is the first or
    second rarest.  A key phrase of one word has it twice."""
    postings: dict[str, list[tuple[int, int, int]]] = {}
    for number, template in enumerate(templates):
        key = template.key.split()
        places = sorted(range(len(key)), key=lambda i: (frequency.get(key[i], 0), i))
        for rank, at in enumerate((places[0], places[min(1, len(key) - 1)])):
            postings.setdefault(key[at], []).append((number, at, rank))
    return postings


def _proposed(postings: dict[str, list[tuple[int, int, int]]]) -> Column:
    """The template starts that the index words among ``words`` propose."""
    index = F.create_map(*[c for word, places in postings.items() for c in (F.lit(word), F.array(*[
        F.struct(F.lit(number).alias("template"), F.lit(at).alias("at"), F.lit(rank).alias("rank"))
        for number, at, rank in places
    ]))])
    rare = F.array_compact(F.transform(
        "words", lambda w, i: F.when(w.isin(list(postings)), F.struct(w.alias("word"), i.alias("place")))
    ))
    return F.flatten(F.transform(rare, lambda r: F.transform(index[r["word"]], lambda p: F.struct(
        p["template"].alias("template"), (r["place"] - p["at"]).alias("start"), p["rank"].alias("rank")
    ))))


def _agreed(proposed: Column, templates: int) -> Column:
    """The starts that both index words of a template propose, each as
    start * templates + template: Spark hashes numbers, but compares all structs
    of an array with each other."""

    def starts(rank: int) -> Column:
        return F.transform(
            F.filter(proposed, lambda p: p["rank"] == rank), lambda p: p["start"].cast("bigint") * templates + p["template"]
        )

    return F.array_intersect(starts(0), starts(1))


def _verified(agreed: Column, templates: tuple[Template, ...]) -> Column:
    """The starts where the whole key phrase stands: label, start, score and
    whether it is a base phrase."""
    wordings = F.array(*[F.struct(
        F.lit(t.label).alias("label"), F.lit(t.base).alias("base"), F.lit(t.key.split()).alias("key"),
        F.lit(t.words).alias("words"), F.lit(t.key_at).alias("key_at"),
    ) for t in templates])

    def in_place(wording: Column, start: Column) -> Column:
        """Number of words of a wording that stand where it has them."""
        return F.size(F.filter(wording, lambda w, i: F.get("words", start + i) == w))

    places = F.transform(agreed, lambda c: F.struct(
        wordings[F.pmod(c, F.lit(len(templates))).cast("int")].alias("of"),
        F.floor(c / len(templates)).cast("int").alias("start"),
    ))
    whole = F.filter(places, lambda c: in_place(c["of"]["key"], c["start"]) == F.size(c["of"]["key"]))
    return F.transform(whole, lambda c: F.struct(
        c["of"]["label"].alias("label"), c["start"].cast("bigint").alias("start"),
        (in_place(c["of"]["words"], c["start"] - c["of"]["key_at"]) / F.size(c["of"]["words"])).alias("score"),
        c["of"]["base"].alias("base"),
    ))


def scan_licenses(documents: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """License phrases in each whole text.

    Returns ``doc_id, n_words, n_base`` (places of base phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start, from
    0; else null), ``base_labels`` and ``labels`` (distinct, sorted,
    comma-joined) and ``score`` (0 to 1: how much of the best matching
    template's wording stands in place).  Null and empty texts have no words;
    rows are kept as they are, repeated ones too.
    """
    words = documents.select("doc_id", words_of(F.col("text")).alias("words"))
    frequency = document_frequencies(words, {w for t in templates for w in t.key.split()})
    found = (
        words.withColumn("proposed", _proposed(_index(templates, frequency)))
        .select(
            "doc_id", F.size("words").cast("bigint").alias("n_words"),
            _verified(_agreed(F.col("proposed"), len(templates)), templates).alias("found"),
        )
        .withColumn("base", F.filter("found", lambda p: p["base"]))
    )
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")
    return found.select(
        "doc_id", "n_words", F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").alias("first_word"), F.array_max("base.start").alias("last_word"),
        labels(F.col("base")).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max("found.score"), F.lit(0.0)).alias("score"),
    )
