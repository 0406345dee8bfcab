"""Turn raw documents into packed training sequences, stage by stage.

Each stage works on all that the one before it kept, which is written to the
shared job folder in between, so a stage can be repeated without the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm import decontamination, near_duplicates, packing, quality, substrings
from shopstream.llm.queries import word_tokenizer
from shopstream.llm.tables import read, set_aside, written


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, quality.fit(docs, read(spark, folder, "labels")))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def unrepeated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that stand earlier; texts that lose nothing keep their white space."""
    rows, restore = set_aside(docs, "doc_id", "text", "n_chars")
    left = substrings.remove_repeats(rows)
    changed = {"text": F.col("kept"), "n_chars": F.length("kept")}
    left = left.withColumns({c: F.when(F.col("n_removed") > 0, value).otherwise(F.col(c))
                             for c, value in changed.items() if c in docs.columns})
    return restore(left.drop("n_words", "n_removed", "kept")).select(*(F.col(f"`{c}`") for c in docs.columns))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document's pieces in sequences of 4096 tokens."""
    return packing.pack(docs, word_tokenizer())


STAGES = [
    ("quality classifier", good_quality),
    ("near-duplicate removal", one_of_each),
    ("repeated passage removal", unrepeated),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the table ``documents``."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder), "corpus")
    return docs
