"""Corpus jobs by name: each takes ``(spark, root)`` over a folder of tables.

``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic) and ``benchmark`` (item_id, text) are Parquet tables in the folder.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pensionlake.llm import decontamination, hard_negatives, language_model, near_duplicates, packing, quality, resampling, search, toxicity
from pensionlake.llm.boilerplate import drop_boilerplate
from pensionlake.llm.secret_scan import KINDS, find_secrets
from pensionlake.llm.storage import new_path
from pensionlake.llm.token_ledger import TokenLedger, count_tokens

VOCABULARY = "word_bpe_49k.json"
TOKEN_RANKS = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def id_remainder(doc_id: str, parts: int) -> Column:
    """A stable number from 0 to ``parts - 1`` for each id, to set texts aside by."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % parts


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a third of the ids is kept out of training."""
    held_out = id_remainder("doc_id", 3) == 1
    scores = quality.score_quality(table(spark, root, "documents"), table(spark, root, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near copies of every document, over word 5-grams."""
    return near_duplicates.near_duplicate_groups(table(spark, root, "documents"))


def boilerplate_removal(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    return drop_boilerplate(table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, one row per piece."""
    pieces = packing.pack_texts(table(spark, root, "documents"), vocabulary_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that stand in benchmark items, and those items."""
    leaks = decontamination.find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return leaks.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is kept out of training."""
    held_out = id_remainder("doc_id", 5) == 0
    docs = table(spark, root, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    model = toxicity.learn_toxicity(docs, table(spark, root, "labels"), ~held_out)
    scores = toxicity.with_toxicity(docs, model, "score")
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document; a tenth of the ids is kept out of training."""
    held_out = id_remainder("doc_id", 10) == 0
    scores = language_model.score_texts(table(spark, root, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    return search.top_inner_products(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def hard_negative_triplets(spark: SparkSession, root: str) -> DataFrame:
    """Close vectors of another label for every fiftieth vector and its nearest of the same label.

    A seventh of the labels is taken to be wrong and moved on to the next of ten classes.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, label)


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of all documents by source, language and tokenizer.

    Documents enter a new ledger with an estimate of a token for every four
    characters, as on arrival; exact counts then revise the estimates.
    """
    docs, name = table(spark, root, "documents"), F.lit(VOCABULARY.removesuffix(".json")).alias("tokenizer")
    estimate = F.ceil(F.coalesce(F.length("text"), F.lit(0)) / 4)
    ledger = TokenLedger(spark, new_path(spark, "token-ledger"))
    ledger.commit("arrival", docs.select(F.lit("insert").alias("action"), "source", "lang", name, estimate.alias("n_tokens"), F.lit(0).alias("old_tokens")))
    counted = count_tokens(docs, vocabulary_path())
    exact = counted.select(F.lit("revise").alias("action"), "source", "lang", name, "n_tokens", F.lit(0).alias("old_tokens"))
    guessed = docs.select(F.lit("revise").alias("action"), "source", "lang", name, F.lit(0).alias("n_tokens"), estimate.alias("old_tokens"))
    ledger.commit("exact-counts", exact.unionByName(guessed))
    return ledger.totals()


def target_sample(spark: SparkSession, root: str) -> DataFrame:
    """Weight of every document towards the benchmark texts, and the rank of the 5 % drawn by it."""
    return resampling.resample(table(spark, root, "documents"), table(spark, root, "benchmark"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: their number by kind, and where they stand."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], TOKEN_RANKS)
    found = table(spark, root, "documents").select("doc_id", find_secrets("text", ranks).alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("found", lambda s: s["kind"] != KINDS[-1])
    return found.select("doc_id", *map(number, KINDS), F.sha2(joined(fixed), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
