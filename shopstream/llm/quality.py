"""Score texts for quality with a byte-level convolutional network.

FILTERS learned filters look at WIDTH bytes each.  A document is read in chunks
that overlap by WIDTH - 1 bytes, so every place of the whole text is seen.  Each
filter's strongest response in a chunk counts, and the means over all chunks are
combined into one probability.

The network learns from the whole texts of at most ``rows`` labelled documents,
chosen by a hash of their ids.  Null and empty texts are scored as one
empty chunk.  With labels of one kind only, or none, every score is their mean
or 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.tables import slices

WIDTH, FILTERS, CHUNK = 5, 16, 128
STEPS, BATCH, RATE = 600, 64, 0.01
BYTES_AT_ONCE = 1 << 18


class Network(NamedTuple):
    """``filters``: a response for each place in the window, byte and filter."""

    filters: np.ndarray
    weights: np.ndarray
    bias: float


def chunks(text: str | None) -> np.ndarray:
    """The bytes of a text as rows of CHUNK places and the bytes after them that filters see from there."""
    raw = np.frombuffer((text or "").encode(), np.uint8)
    n = max(1, -(-len(raw) // CHUNK))
    padded = np.zeros(n * CHUNK + WIDTH - 1, np.uint8)
    padded[:len(raw)] = raw
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK + WIDTH - 1)[::CHUNK]


def responses(filters: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Each filter's response at each place of each chunk."""
    total = filters[0][rows[:, :CHUNK]]
    for j in range(1, WIDTH):
        total += filters[j][rows[:, j:j + CHUNK]]
    return total


def scores(net: Network, texts: list[str | None]) -> np.ndarray:
    """The probability of good quality of each text."""
    out = [np.zeros(0)]
    for part in slices([len(t or "") + CHUNK for t in texts], BYTES_AT_ONCE):
        parts = [chunks(t) for t in texts[part]]
        counts = np.array([len(p) for p in parts])
        rows, step = np.concatenate(parts), BYTES_AT_ONCE // CHUNK
        pooled = np.concatenate([np.tanh(responses(net.filters, rows[i:i + step]).max(axis=1))
                                 for i in range(0, len(rows), step)]).astype(np.float64)
        means = np.add.reduceat(pooled, np.cumsum(counts) - counts) / counts[:, None]
        out.append(1 / (1 + np.exp(-(means @ net.weights + net.bias))))
    return np.concatenate(out)


def train(samples: list[np.ndarray], labels: np.ndarray) -> Network:
    """Fit the network to chunks of documents by stochastic gradients (Adam)."""
    rng = np.random.default_rng(0)
    filters = rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32)
    weights, bias = rng.normal(0, 0.3, FILTERS), np.zeros(1)
    share = labels.mean() if len(labels) else 0.5
    if share in (0.0, 1.0) or not len(labels):
        return Network(filters, np.zeros(FILTERS), float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    bias[0] = np.log(share / (1 - share))
    state = [(p, np.zeros_like(p), np.zeros_like(p)) for p in (filters, weights, bias)]
    for step in range(1, STEPS + 1):
        picked = rng.integers(0, len(labels), BATCH)
        parts = [s if len(s) <= 8 else s[rng.choice(len(s), 8, replace=False)] for s in (samples[i] for i in picked)]
        rows, doc = np.concatenate(parts), np.repeat(np.arange(BATCH), [len(p) for p in parts])
        each = 1 / np.bincount(doc)[doc][:, None]
        found = responses(filters, rows)
        place = found.argmax(axis=1)
        pooled = np.tanh(np.take_along_axis(found, place[:, None], 1)[:, 0])
        means = np.zeros((BATCH, FILTERS))
        np.add.at(means, doc, pooled * each)
        error = (1 / (1 + np.exp(-(means @ weights + bias))) - labels[picked]) / BATCH
        back = (error[doc][:, None] * weights * each * (1 - pooled ** 2)).astype(np.float32)
        slope = np.zeros_like(filters)
        for j in range(WIDTH):
            np.add.at(slope[j], (np.take_along_axis(rows, place + j, 1), np.arange(FILTERS)), back)
        for (p, m, v), g in zip(state, (slope, means.T @ error + 1e-4 * weights, error.sum(keepdims=True)), strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return Network(filters, weights, float(bias[0]))


def fit(documents: DataFrame, labels: DataFrame, rows: int = 4000, key: str = "doc_id", text: str = "text",
        label: str = "quality") -> Network:
    """Learn from ``labels`` (``key`` and a 0 or 1 in ``label``); rows with a null in either are left out.

    Of rows that share an id, the first text in order counts.
    """
    chosen = (labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("label")).dropna()
              .orderBy(F.xxhash64("id"), "id", "label").limit(rows))
    known = documents.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    # at most ``rows`` texts
    got = sorted(known.groupBy("id", "label").agg(F.min("text").alias("text")).collect(), key=lambda r: (r.id, r.label))
    return train([chunks(r.text) for r in got], np.array([r.label for r in got], float))


def quality_score(net: Network, text: Column) -> Column:
    """The score of a text, from 0 to 1."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(scores(net, batch.tolist()))
    # typed for Spark, which picks the kind of function by its hints
    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, "double")(text)


def keep_good(documents: DataFrame, net: Network, least: float = 0.3, text: str = "text") -> DataFrame:
    """``documents`` without those that score below ``least``."""
    return documents.where(quality_score(net, F.col(text)) >= least)
