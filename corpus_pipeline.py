"""A text corpus from raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)`` and returns what is left of ``docs``, with
the same columns; the last returns packed pieces.  ``root`` holds the tables
``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pensionlake.llm import boilerplate, decontamination, near_duplicates, packing, toxicity
from pensionlake.llm.jobs import table, vocabulary_path
from pensionlake.llm.storage import stored

TOXIC_FROM = 0.5
#: Texts that a stage's Python function gets at a time; whole texts of more rows fill the workers' memory.
TEXTS = 1000


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the labelled ones don't suggest are toxic."""
    model = toxicity.learn_toxicity(docs, table(spark, root, "labels"), F.lit(True))
    score = "toxicity_of_" + "_".join(docs.columns)  # a name that no column has
    return toxicity.with_toxicity(docs, model, score).filter(F.col(score) < TOXIC_FROM).drop(score)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages."""
    return boilerplate.drop_boilerplate(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of benchmark items, or not at all if they are mostly such."""
    return decontamination.remove_leaks(docs, table(spark, root, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All remaining documents as pieces of training sequences, with their token ids."""
    return packing.pack_texts(docs, vocabulary_path())


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_boilerplate),
    ("n-gram Jaccard join", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each result is stored for the next."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"), TEXTS)
    return docs
