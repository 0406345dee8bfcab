"""Find licence statements in texts by ordered signature rules.

A keyword prefilter lets through the few texts that may name a licence.  In
those, every word that starts a rule's phrase is an anchor: the rules of that
word are tried in order on the words from there on, and the first that fits
gives a detection, an interval of words with a label and a priority.  A
detection inside a longer one of the same or a better priority is suppressed.

All work on a text stays in its row, so repeated rows get the same result.  A
null text counts as empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.tables import set_aside

#: Characters between words, once A-Z are lower case; a word is any other run.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same in texts that still have their capitals.
RAW_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that always count, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: A lower-case text that holds none of these, nor CC_BY, names no licence.
KEYWORDS = ("licen", "public", "copyleft", "gpl", "commons", "cc0", "wtfpl", "reserved", "bsd", "gfdl", "permission",
            "redistribution")
CC_BY = r"cc[^0-9a-z]+by"

#: No rule looks at more words than this.
REACH = 24

#: Confidence by priority: a licence with its version, a licence, a mention.
CONFIDENCE = (1.0, 0.9, 0.6)


def _rules() -> list[tuple[str, str, str, int]]:
    """(first word, pattern of the words after it, label, priority), most specific first."""
    rules = []

    def add(first: str, rest: str, label: str, priority: int) -> None:
        rules.append((first, rest, label, priority))

    or_later = r"(?:or(?: at your option)?(?: any)? later(?: version)?|and later)"
    later = f" {or_later}"
    licence = r"licen[cs]e"
    version = r"(?: version| v)? ?"
    # the usual notice in source files: "... as published by ...; either version 2 of the License, or ..."
    notice = "(?: as published by the free software foundation(?: either)?)?"
    of_it = f"(?: of the {licence})?"
    for name, short, versions in ((r"general public", "gpl", ("3", "2", "1")),
                                  (r"lesser general public", "lgpl", ("3", "2 1", "2")),
                                  (r"library general public", "lgpl", ("2",)),
                                  (r"affero general public", "agpl", ("3", "1")),
                                  (r"free documentation", "gfdl", ("1 3", "1 2", "1 1"))):
        for v in versions:
            spdx = f"{short}-{v.replace(' ', '.')}" + ("" if " " in v else ".0")
            number = v if " " in v else f"{v}(?: 0)?"
            add("gnu", f"{name} {licence}{notice}{version}{number}{of_it}{later}", f"{spdx}-or-later", 0)
            add("gnu", f"{name} {licence}{notice}{version}{number}{of_it}", f"{spdx}-only", 0)
            add(short, f"(?:version |v ?)?{number}{later}", f"{spdx}-or-later", 0)
            add(short, f"(?:version |v ?)?{number}", f"{spdx}-only", 0)
            # in one word, as in GPLv3 or LGPLv2.1
            major, _, minor = v.partition(" ")
            joined = f"{short}v{major}"
            for rest in (minor,) if minor else ("0", ""):
                add(joined, f"{rest} {or_later}".lstrip(), f"{spdx}-or-later", 0)
                add(joined, rest, f"{spdx}-only", 0)
        add("gnu", f"{name} {licence}", short, 1)
        add(short, "", short, 2)
    for terms, short in (("attribution noncommercial sharealike", "by-nc-sa"),
                         ("attribution noncommercial noderiv(?:ative)?s", "by-nc-nd"),
                         ("attribution noncommercial", "by-nc"), ("attribution sharealike", "by-sa"),
                         ("attribution noderiv(?:ative)?s", "by-nd"), ("attribution", "by")):
        for v in ("4 0", "3 0", "2 5", "2 0", "1 0"):
            label = f"cc-{short}-{v.replace(' ', '.')}"
            add("creative", f"commons {terms}(?: international| unported)? {v}", label, 0)
            add("cc", f"{short.replace('-', ' ')} {v}", label, 0)
        add("creative", f"commons {terms}", f"cc-{short}", 1)
        add("cc", short.replace("-", " "), f"cc-{short}", 1)
    add("cc0", "(?:1 0)?", "cc0-1.0", 1)
    add("creative", f"commons zero(?: {licence})?", "cc0-1.0", 1)
    add("creative", f"commons {licence}", "cc", 2)
    for first, name, short, versions in (
            ("apache", f"(?:software )?{licence}", "apache", ("2 0", "1 1", "1 0")),
            ("mozilla", f"public {licence}", "mpl", ("2 0", "1 1", "1 0")),
            ("eclipse", f"public {licence}", "epl", ("2 0", "1 0")),
            ("european", f"union public {licence}", "eupl", ("1 2", "1 1", "1 0")),
            ("common", f"development and distribution {licence}", "cddl", ("1 1", "1 0")),
            ("boost", f"software {licence}", "bsl", ("1 0",)),
            ("sil", f"open font {licence}", "ofl", ("1 1", "1 0")),
            ("academic", f"free {licence}", "afl", ("3 0", "2 1", "2 0", "1 2", "1 1")),
            ("open", f"software {licence}", "osl", ("3 0", "2 1", "2 0", "1 1", "1 0")),
            ("artistic", licence, "artistic", ("2 0", "1 0")),
            ("zope", f"public {licence}", "zpl", ("2 1", "2 0", "1 1")),
            ("php", licence, "php", ("3 01", "3 0")),
            ("python", f"(?:software foundation )?{licence}", "psf", ("2 0",)),
            ("open", f"database {licence}", "odbl", ("1 0",))):
        for v in versions:
            add(first, f"{name}{version}{v}", f"{short}-{v.replace(' ', '.')}", 0)
        add(first, name, short, 1)
    for n, word in ((4, "four"), (3, "three"), (2, "two"), (0, "zero")):
        add("bsd", f"{n} clause(?: {licence})?", f"bsd-{n}-clause", 0)
        add(str(n), f"clause bsd(?: {licence})?", f"bsd-{n}-clause", 0)
        add(word, f"clause bsd(?: {licence})?", f"bsd-{n}-clause", 0)
    for first, rest, label in (
            ("mit", f"(?:expat )?{licence}", "mit"), ("bsd", licence, "bsd"), ("isc", licence, "isc"),
            ("zlib", licence, "zlib"), ("expat", licence, "mit"), ("unlicense", "", "unlicense"),
            ("wtfpl", "", "wtfpl"), ("microsoft", f"public {licence}", "ms-pl"),
            ("microsoft", f"reciprocal {licence}", "ms-rl"), ("beerware", licence, "beerware")):
        add(first, rest, label, 1)
    for first, rest, label in (
            ("public", "domain", "public-domain"), ("all", "rights reserved", "proprietary"),
            ("mit", f"style {licence}", "mit"), ("bsd", f"style {licence}", "bsd"),
            ("permission", "is hereby granted free of charge", "mit"),
            ("redistribution", "and use in source and binary forms with or without modification are permitted", "bsd")):
        add(first, rest, label, 2)
    return rules


def _fits(context: Column, phrase: str) -> Column:
    return context.rlike(f"^{phrase}(?: |$)")


def _detection(context: Column, first: Column, at: Column) -> Column:
    """The first rule that fits, as (label, priority, start, end); null if none does."""
    by_word: dict[str, list[Column]] = {}
    for word, rest, label, priority in _rules():
        phrase = f"{word} {rest}" if rest else word
        matched = F.regexp_extract(context, f"^(?:{phrase})(?= |$)", 0)
        found = F.struct(F.lit(label).alias("label"), F.lit(priority).alias("priority"), at.alias("start"),
                         (at + F.size(F.split(F.trim(matched), " "))).alias("end"))
        by_word.setdefault(word, []).append(F.when(_fits(context, f"(?:{phrase})"), found))
    return reduce(lambda case, item: case.when(first == item[0], F.coalesce(*item[1])),
                  by_word.items(), F.when(F.lit(False), F.lit(None)))


def scan_licenses(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` without the text, with ``n_words``, ``places`` and ``detections``.

    ``places`` holds the start and label of each phrase that always counts;
    ``detections`` holds label, priority, start and end (in words) of what the
    rules found and did not suppress.  A column named like one of these gives way
    to it.
    """
    documents, restore = set_aside(documents, text)
    body = F.coalesce(F.col(text), F.lit(""))
    lower = F.translate(body, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.filter(F.split(lower, GAP), lambda w: w != "")
    firsts = sorted({r[0] for r in _rules()} | {p.split()[0] for p in PHRASES})

    anchors = F.filter(F.transform("_words", lambda w, i: F.struct(i.alias("at"), w.alias("word"))),
                       lambda x: x["word"].isin(firsts))
    anchors = F.transform(anchors, lambda x: F.struct(
        x["at"].alias("at"), x["word"].alias("word"),
        F.array_join(F.slice("_words", x["at"] + 1, F.lit(REACH)), " ").alias("context")))
    def label_of(context: Column) -> Column:
        return reduce(lambda case, p: case.when(_fits(context, p[0]), F.lit(p[1])),
                      list(PHRASES.items())[1:], F.when(_fits(context, next(iter(PHRASES))),
                                                        F.lit(next(iter(PHRASES.values())))))

    places = F.filter(F.transform("_anchors", lambda x: F.struct(
        x["at"].alias("start"), label_of(x["context"]).alias("label"))), lambda x: x["label"].isNotNull())
    found = F.filter(F.transform("_anchors", lambda x: _detection(x["context"], x["word"], x["at"])),
                     lambda x: x.isNotNull())
    # anchors are in order, and no detection is longer than REACH words, so a longer one starts close by
    kept = F.filter("_found", lambda d, i: ~F.exists(
        F.slice("_found", F.greatest(i - REACH + 2, F.lit(1)), F.least(i, F.lit(REACH - 1))),
        lambda e: (e["end"] >= d["end"]) & (e["priority"] <= d["priority"])))
    folded = F.lower(body)
    hit = reduce(Column.__or__, (F.contains(folded, F.lit(k)) for k in KEYWORDS),
                 F.contains(folded, F.lit("cc")) & folded.rlike(CC_BY))
    none = F.array().cast("array<string>")
    return restore(
            documents.withColumn("_hit", hit)
            .withColumn("_words", F.when(F.col("_hit"), words).otherwise(none))
            .withColumn("n_words", F.when(F.col("_hit"), F.size("_words"))
                        .otherwise(F.size(F.array_remove(F.split(body, RAW_GAP), ""))).cast("long"))
            .withColumn("_anchors", anchors)
            .withColumn("places", places).withColumn("_found", found).withColumn("detections", kept)
            .drop(text, "_hit", "_words", "_anchors", "_found"))


def summarise(scanned: DataFrame) -> DataFrame:
    """Counts, first and last place, labels and the best confidence of each scanned row."""
    base = F.transform("places", lambda p: p["label"])
    more = F.transform("detections", lambda d: d["label"])
    confidence = F.transform("detections", lambda d: F.element_at(F.array(*map(F.lit, CONFIDENCE)), d["priority"] + 1))
    return scanned.withColumns({
        "n_base": F.size("places").cast("long"),
        "first_word": F.array_min(F.transform("places", lambda p: p["start"])).cast("long"),
        "last_word": F.array_max(F.transform("places", lambda p: p["start"])).cast("long"),
        "base_labels": F.array_join(F.array_sort(F.array_distinct(base)), ","),
        "labels": F.array_join(F.array_sort(F.array_union(base, more)), ","),
        "score": F.greatest(F.coalesce(F.array_max(confidence), F.lit(0.0)),
                            F.when(F.size("places") > 0, CONFIDENCE[1]).otherwise(0.0)),
    }).drop("places", "detections")
