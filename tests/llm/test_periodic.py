"""Repeated strings of words against trying every period, and odd rows."""

import random

import numpy as np
import pytest

from shopstream.llm.periodic import collapse_runs, find_runs


def every_run(words: list) -> set[tuple[int, int, int]]:
    found = set()
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            start = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            stretch = words[start:start + length]
            smaller = any(stretch[:-p] == stretch[p:] for p in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                found.add((start, length, period))
            at += 1
    return found


def repetitive(rng: random.Random) -> list[int]:
    words = []
    for _ in range(rng.randint(0, 3)):
        kinds = range(rng.choice([2, 3, 50]))
        string = rng.choices(kinds, k=rng.randint(1, 25))
        words += (string * 9)[:rng.randint(1, 8 * len(string))]
        words += rng.choices(kinds, k=rng.randint(0, 20))
        if rng.random() < .3:
            words += words[-rng.randint(1, 40):] * 4
    return words


@pytest.mark.parametrize("seed", range(8))
def test_runs_are_those_found_by_trying_every_period(seed):
    rng = random.Random(seed)
    for _ in range(6):
        texts = [repetitive(rng) for _ in range(rng.randint(1, 6))]
        got = find_runs(np.array(sum(texts, []), np.int64), np.array([len(t) for t in texts]))
        expected = [(i, *run) for i, t in enumerate(texts) for run in sorted(every_run(t), key=lambda r: (r[0], r[2]))]
        assert list(map(tuple, got.tolist())) == expected


def test_texts_keep_one_copy_of_a_repeated_string(spark):
    long = " ".join(f"w{i % 30_000}" for i in range(130_000))
    rows = [(1, "so  it goes\non and on and on and on and on", 0), (2, None, 0), (3, "", 0), (4, " \t ", 0), (5, "a " * 5, 0),
            (6, "a " * 6, 0), (None, "é " * 7, 0), (6, "a " * 6, 0), (7, long, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int").repartition(2)
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs).collect()), key=str)
    assert got == sorted([
        (1, [(3, 9, 2)], "so it goes on and"), (2, [], ""), (3, [], ""), (4, [], ""), (5, [], "a a a a a"), (6, [(0, 6, 1)], "a"),
        (None, [(0, 7, 1)], "é"), (6, [(0, 6, 1)], "a"), (7, [(0, 130_000, 30_000)], long[:long.index(" w0 ")])], key=str)
    assert collapse_runs(docs.limit(0)).count() == 0
