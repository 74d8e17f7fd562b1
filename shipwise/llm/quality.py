"""Text quality scores learned from trusted good texts and unlabelled text.

The classifier sees texts marked good and a sample of the corpus in which
good and bad are mixed.  It minimises the non-negative unbiased risk: the
risk on bad texts is that on the corpus less the part the good texts
contribute, given their estimated share, and is kept from falling below zero.
The share is estimated from the same two kinds of text.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipwise.llm.text import text_bytes

SYMBOLS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _byte_groups() -> np.ndarray:
    """Which bytes each share counts: every symbol alone, then capitals,
    small letters, digits, spaces, line breaks and non-ASCII bytes."""
    groups = [[b] for b in SYMBOLS]
    groups += [range(65, 91), range(97, 123), range(48, 58), [32, 9], [10, 13], range(128, 256)]
    table = np.zeros((256, len(groups)))
    for i, members in enumerate(groups):
        table[list(members), i] = 1
    return table


BYTE_GROUPS = _byte_groups()


def features(text: bytes) -> np.ndarray:
    """What the classifier sees of a whole text: shares of characters, word
    lengths and repetition."""
    counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    shares = np.sqrt(counts @ BYTE_GROUPS / max(len(text), 1))
    words, lines = text.split(), text.splitlines()
    n, n_lines = max(len(words), 1), max(len(lines), 1)
    return np.append(shares, [
        np.log1p(len(words)), np.log1p(len(text) / n), np.log1p(n / n_lines),
        len(set(words)) / n, len(set(words)) / n ** 0.75, sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / n_lines, not words,
    ])


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def text_features(texts: pa.Array) -> pa.Array:
    return pa.array([features(t).tolist() for t in text_bytes(texts)], pa.list_(pa.float64()))


@dataclass
class Network:
    """One hidden layer between standardised features and a score."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def _layers(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = np.clip((rows - self.mean) / self.scale, -8, 8)
        h = np.tanh(x @ self.hidden + self.hidden_bias)
        return x, h, 1 / (1 + np.exp(-np.clip(h @ self.output + self.output_bias[0], -30, 30)))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; higher: likelier a good text."""
        return self._layers(rows)[2]

    def slopes(self, rows: np.ndarray, by_output: np.ndarray) -> list[np.ndarray]:
        """Change of a loss with each weight, given its change with the output."""
        x, h, _ = self._layers(rows)
        by_hidden = by_output[:, None] * self.output * (1 - h * h)
        return [x.T @ by_hidden, by_hidden.sum(0), h.T @ by_output, np.array([by_output.sum()])]


def risk_and_slopes(
    net: Network, good: np.ndarray, mixed: np.ndarray, prior: float | None
) -> tuple[float, list[np.ndarray]]:
    """Risk of a batch and how it changes with each weight, under the logistic loss.

    Risk = prior * good-as-good + max(0, mixed-as-bad - prior * good-as-bad).
    Where the second part is negative, the slopes lead away from it, which
    undoes overfitting.  With no prior it is the plain loss of telling good
    texts from mixed ones.
    """
    weight, removed = (1.0, 0.0) if prior is None else (prior, prior)
    p, u = net.score(good), net.score(mixed)
    as_good = -weight * np.log(p + 1e-12).mean()
    as_bad = -np.log(1 - u + 1e-12).mean() + removed * np.log(1 - p + 1e-12).mean()
    # Slopes of the losses with the output: p - 1 as good, p as bad.
    bad_part = [a + b for a, b in zip(net.slopes(mixed, u / len(u)), net.slopes(good, -removed * p / len(p)))]
    if as_bad < 0:
        return as_good, [-b for b in bad_part]
    return as_good + as_bad, [a + b for a, b in zip(net.slopes(good, weight * (p - 1) / len(p)), bad_part)]


def fit_positive_unlabelled(
    good: np.ndarray, mixed: np.ndarray, prior: float | None, *, width: int = 16, steps: int = 500, batch: int = 512,
    rate: float = 0.005, decay: float = 1e-3, seed: int = 1,
) -> Network:
    """Fit to ``good`` texts and ``mixed`` ones of which ``prior`` are good."""
    draw = np.random.default_rng(seed)
    n = mixed.shape[1]
    net = Network(mixed.mean(0), mixed.std(0) + 1e-3, draw.normal(0, n ** -0.5, (n, width)), np.zeros(width),
                  draw.normal(0, width ** -0.5, width), np.zeros(1))
    weights = [net.hidden, net.hidden_bias, net.output, net.output_bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        some, others = (rows[draw.integers(0, len(rows), batch)] for rows in (good, mixed))
        for w, g, m, v in zip(weights, risk_and_slopes(net, some, others, prior)[1], first, second):
            g = g + decay * w
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def good_share(good: np.ndarray, mixed: np.ndarray) -> float:
    """Estimated share of good texts among ``mixed`` ones, from trusted texts alone.

    Two classifiers learn to tell the two apart, each on every other row, and score
    the rows they haven't seen.  The mixed texts above a score that are good number
    the share times the trusted ones above it, and are nearly all of them where bad
    texts don't score as high.  So the share is the lowest ratio of the two, taken
    at the score where the ratio's upper confidence bound is lowest.
    """
    if len(good) < 2 or len(mixed) < 2:
        return 0.5  # nothing to learn the share from
    models = [fit_positive_unlabelled(good[i::2], mixed[i::2], None, steps=300) for i in (0, 1)]
    trusted, others = (
        np.sort(np.concatenate([models[i].score(rows[1 - i::2]) for i in (0, 1)])) for rows in (good, mixed)
    )
    above_trusted = 1 - np.searchsorted(trusted, trusted) / len(trusted)
    above_others = 1 - np.searchsorted(others, trusted) / len(others)
    margin = sum(np.sqrt(np.log(40) / 2 / len(scores)) for scores in (trusted, others))
    best = np.argmin((above_others + margin) / above_trusted)
    return float(np.clip(above_others[best] / above_trusted[best], 0.01, 0.99))


def held_out(doc_id: Column) -> Column:
    """Rows that are never learnt from: a fixed quarter of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def _sample(texts: DataFrame, rows: int, most: int) -> np.ndarray:
    """Features of about ``most`` of the ``rows`` texts, chosen by a hash of
    their ids; all of them if there are no more.  They are sorted, so that the
    order in which Spark returns rows has no influence."""
    if rows > most:
        texts = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * most / rows))
    found = texts.select(text_features("text").alias("features")).toArrow().column("features").combine_chunks()
    rows = found.flatten().to_numpy().reshape(len(found), len(features(b"")))
    return rows[np.lexsort(rows.T)]


def train_quality_model(documents: DataFrame, labels: DataFrame, max_sample: int = 20_000) -> Network | None:
    """Learn from texts labelled good and from unlabelled corpus text.

    Learns from at most about ``max_sample`` texts of either kind, and from
    no held-out row.  Labels of bad texts aren't needed: the share of good texts
    is estimated from the texts themselves.  None if no text is labelled good.
    """
    known = labels.where(~held_out(F.col("doc_id")) & (F.col("quality") == 1)).select("doc_id").distinct()
    corpus = documents.select("doc_id", "text").where(~held_out(F.col("doc_id")))
    trusted = _sample(corpus.join(known, "doc_id", "left_semi"), known.count(), max_sample)
    if not len(trusted):
        return None
    mixed = _sample(corpus, corpus.count(), max_sample)
    return fit_positive_unlabelled(trusted, mixed, good_share(trusted, mixed))


def quality_score(model: Network | None, text: Column) -> Column:
    """How likely a whole text is good, from 0 to 1.

    Null and empty texts are scored as texts without words.  Without a model
    nothing speaks against any text: each scores 1.
    """
    if model is None:
        return F.lit(1.0)

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        # Sums differ in their last bits with the size of a batch; reruns should agree.
        return pa.array(model.score(np.array([features(t) for t in text_bytes(texts)])).round(9), pa.float64())

    return score(text)


def score_documents(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``."""
    scored = documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"),
        quality_score(train_quality_model(documents, labels), F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good_documents(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that score at least ``threshold``, with all columns.

    Null and empty texts are judged as texts without words; repeated rows score
    alike, so all of them stay or go.  Without a text labelled good, all stay.
    """
    model = train_quality_model(documents, labels)
    return documents.where(quality_score(model, F.col("text")) >= threshold)
