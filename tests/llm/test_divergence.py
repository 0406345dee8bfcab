"""The divergence of sources against a direct computation, and odd rows."""

import random
import re
from collections import Counter, defaultdict

from shopstream.llm import divergence


def brute(rows) -> set[tuple]:
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sources[lang].add(source)
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    found = set()
    for lang, own in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= 10]

        def share(group: Counter, kept=kept) -> dict[str, int]:
            total = sum(group[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (group[t] + 2) // (total + 2 * len(kept)) for t in kept}

        whole = share(sum((counts[lang, s] for s in own), Counter()))
        for source in own:
            p = share(counts[lang, source])
            pairs = [(sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), other)
                     for other in own - {source} for q in [share(counts[lang, other])]]
            terms = [((p[t] - whole[t]) ** 2 // (p[t] + whole[t]), t) for t in kept
                     if counts[lang, source][t] and p[t] > whole[t]]
            for part, values, top in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(values, key=lambda v: (-v[0], v[1].encode()))[:top]
                found |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return found


def test_divergences_equal_a_direct_computation(spark):
    rng = random.Random(3)
    words = [*"ABcdé", "the", "The", "ÄB", "x1y", "漢", "no-one", *(f"w{c}" for c in "abcdefghijkl")]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", None, ""]), " ".join(rng.choices(words, k=20)))
            for _ in range(150)] + [("en", "empty", None), ("fr", "a", "rare"), ("fr", "b", ""), ("xx", "alone", " ")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "lang string, source string, text string, n int").repartition(3)
    got = divergence.audit_sources(docs, entries=50)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert {tuple(r) for r in got.collect()} == brute(rows)
    assert got.count() == len(brute(rows))
    assert divergence.audit_sources(docs.limit(0)).count() == 0
