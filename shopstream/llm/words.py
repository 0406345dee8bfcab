"""Words of texts as 64-bit names, and naming of longer strings of words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def word_names(text: Column, gap: str) -> Column:
    """The hash of each word of ``text``; ``gap`` matches what separates words.  A null text has none."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), gap), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """What stands between ASCII white space in all texts of a batch, and how many words each text has."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = split.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    text = pc.filter(pc.list_parent_indices(split), filled).to_numpy()
    return words.filter(filled), np.bincount(text, minlength=len(texts)).astype(np.int64)


def flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All names of a batch in a row, and how many each document has."""
    values = column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    return values, column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit names over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The names of pairs of neighbours."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


def strings(words: np.ndarray, n: int) -> np.ndarray:
    """The names of all strings of ``n`` consecutive words, by repeated doubling."""
    if len(words) < n:
        return words[:0]
    count = len(words) - n + 1
    name, done, power, size = None, 0, words, 1
    while True:
        if n & size:
            part = power[done:done + count]
            name = part if name is None else joined(name, part)
            done += size
        if done == n:
            return name
        power, size = joined(power[:-size], power[size:]), 2 * size
