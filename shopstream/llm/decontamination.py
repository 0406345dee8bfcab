"""Find documents that hold passages of benchmark items, with other names and numbers or not.

Template canonicalisation: numbers, names and the units of measure become
typed slots, everything else is lower-cased, and WINDOW words in a row are a
template.  A slot also carries where in the window its value first stands, so
two windows are equal only if their values correspond one to one: "Ann has 3
apples, Ann eats 3" fits "Tom has 5 apples, Tom eats 5" but not "Tom has 5
apples, Bob eats 7".  Windows of documents and benchmark meet in a hash join.

Windows start at every word on both sides, so any WINDOW words that both have in
a row are found.  An item shorter than that is one window as a whole.  If it has
fewer than PLAIN words besides its slots, such as "In 1999" or "Paris", it would turn
up in ordinary text, so it counts only where it is the whole document, word for word.

Names are capitalised words, wherever they stand, except for OPENERS, which
are capitalised at the start of sentences and in titles.  Windows with more
slots than plain words are compared by their actual words, since any list of
numbers or names would fit their template.  Null or empty texts match nothing.
Repeated documents are counted together under their id.  Other columns are not used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.llm.tables import written

WINDOW, PLAIN = 8, 4

UNITS = ("mm", "cm", "m", "km", "inch", "inches", "feet", "foot", "yards", "miles", "mg", "g", "kg", "grams", "tons",
         "pounds", "ounces", "ml", "l", "liters", "litres", "gallons", "seconds", "minutes", "hours", "days", "weeks",
         "months", "years", "cents", "dollars", "euros", "usd", "eur", "percent", "degrees", "mph", "kmh", "watts")

#: Common words that are no names with a capital either.  Those that are names too, like Will or May, are left out.
OPENERS = tuple("""
    a about after all also although an and another any are as at be because before both but by calculate can choose
    compute consider could did do does during each either every few find first for from given had has have he her here
    his how however if in into is it its last let many more most my next no not now of on one only or other our over she
    should since so some such suppose than that the their them then there these they this those through to two under
    until was we were what when where whether which while who whom whose why with would write yes yet you your
""".split())

#: Marks in front of a slot's value; they sort below every letter and digit.
NUMBER, UNIT, NAME = "\x01", "\x02", "\x03"
WHOLE = (1 << 31) - 1


def template_words(text: Column) -> Column:
    """The words of a text, lower-cased, with a mark in front of each slot's value."""
    named = F.regexp_replace(text, r"(?<![\p{L}\p{N}])(?=\p{Lu}\p{Ll})", NAME)
    words = F.array_remove(F.split(F.lower(named), r"[^\p{L}\p{N}\x03]+"), "")
    return F.transform(words, lambda w: F.when((w >= "0") & (w < ":"), F.concat(F.lit(NUMBER), w))
                       .when(w.isin(*UNITS), F.concat(F.lit(UNIT), w))
                       .when(w.isin(*(NAME + o for o in OPENERS)), F.substring(w, 2, WHOLE)).otherwise(w))


def _is_slot(word: Column) -> Column:
    return word < "\x04"


def window_names(words: Column, length: Column) -> Column:
    """The hashes of the windows of ``length`` words that start at each word."""
    def name(window: Column) -> Column:
        slots = F.size(F.filter(window, _is_slot))
        template = F.transform(window, lambda w: F.when(
            _is_slot(w), F.concat(F.substring(w, 1, 1), F.array_position(window, w).cast("string"))).otherwise(w))
        return F.when(slots.between(1, length / 2), F.xxhash64(template)).otherwise(F.xxhash64(window))

    # a transform of its own, so that each window is cut out once and not for each of its words
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - length + 1), lambda i: F.slice(words, i, length))
    return F.when((length < 1) | (F.size(words) < length), F.array().cast("array<bigint>")).otherwise(
        F.transform(windows, name))


def find_leaks(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", item: str = "item_id",
               text: str = "text") -> DataFrame:
    """``key``, ``item`` and ``windows``, the number of the document's windows that the item has too."""
    items = benchmark.select(item, template_words(F.col(text)).alias("words"))
    plain = F.size(F.filter("words", lambda w: ~_is_slot(w)))
    length = F.when((F.size("words") >= WINDOW) | (plain >= PLAIN), F.least(F.size("words"), F.lit(WINDOW))).otherwise(0)
    items = items.withColumn("length", length)
    whole = F.array(F.xxhash64(F.lit("whole"), "words"))
    few = (F.size("words") > 0) & (F.size("words") < WINDOW)
    # written first, so that Spark knows the size when it chooses how to join
    known = written(items.select(item, "length", F.explode(F.when((F.col("length") == 0) & few, whole).otherwise(
        window_names(F.col("words"), F.col("length")))).alias("window")).distinct(), "leaks")
    lengths = [r.length for r in known.select("length").distinct().collect() if r.length]  # at most WINDOW rows
    names = F.concat(*(window_names(F.col("words"), F.lit(n)) for n in sorted(lengths)),
                     F.when(few, whole).otherwise(F.array().cast("array<bigint>")))
    # explode() would have the array computed twice, to filter out empty ones first
    windows = (documents.select(key, template_words(F.col(text)).alias("words"))
               .select(key, F.explode_outer(names).alias("window")))
    return windows.join(known, "window").groupBy(key, item).agg(F.count("*").alias("windows"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """``documents`` without those that hold a passage of the benchmark."""
    return documents.join(find_leaks(documents, benchmark, key).select(key).distinct(), key, "left_anti").select(
        *documents.columns)
