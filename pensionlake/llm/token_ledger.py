"""Token totals kept up to date by signed changes.

A corpus changes all the time, and counting it anew each time is too dear.  The
ledger holds one small table of signed sums per batch of changes; totals by
source, language and tokenizer version are the sums over all batches.  A
batch counts once however often it is committed, so a failed or repeated job
can simply run again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pensionlake.llm.tokens import encoder

KEYS = ("source", "lang", "tokenizer")


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``doc_id``, ``source``, ``lang`` and ``n_tokens`` of every row; null texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        for batch in batches:
            sizes = [len(encode(value.as_py() or "")) // 4 for value in batch[3]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sizes, pa.int64())], ["doc_id", "source", "lang", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("lang").cast("string"), text)
            .mapInArrow(count, "doc_id long, source string, lang string, n_tokens long"))


def signed_changes(changes: DataFrame) -> DataFrame:
    """Signed sums by key of changes ``(action, source, lang, tokenizer, n_tokens, old_tokens)``.

    ``insert`` adds a text and its tokens, ``delete`` takes both away, and
    ``revise`` replaces ``old_tokens`` by ``n_tokens``.  Null counts are zero, other
    actions change nothing, and null keys are a key of their own.
    """
    new, old = F.coalesce("n_tokens", F.lit(0)), F.coalesce("old_tokens", F.lit(0))
    texts = F.when(F.col("action") == "insert", 1).when(F.col("action") == "delete", -1).otherwise(0)
    tokens = F.when(F.col("action") == "insert", new).when(F.col("action") == "delete", -new).when(F.col("action") == "revise", new - old).otherwise(0)
    return changes.groupBy(*KEYS).agg(F.sum(texts).cast("long").alias("texts"), F.sum(tokens).cast("long").alias("tokens"))


class TokenLedger:
    """Batches of signed sums in a shared folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)  # nothing committed yet

    def _commits(self) -> DataFrame:
        """The attempt that counts for each batch."""
        return self._read("commits", "batch string, attempt string").groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of changes; False if it is in the ledger already.

        The sums are written first and count only once the batch's commit row is
        there.  Should two jobs commit a batch at the same time, one of them counts.
        """
        if self._commits().filter(F.col("batch") == batch).count():
            return False
        attempt = uuid.uuid4().hex
        names = (F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"))
        signed_changes(changes).select(*names, *KEYS, "texts", "tokens").write.mode("append").parquet(f"{self.path}/sums")
        self.spark.range(1).select(*names).write.mode("append").parquet(f"{self.path}/commits")
        return True

    def totals(self) -> DataFrame:
        """``source``, ``lang``, ``tokenizer``, ``texts`` and ``tokens``; keys without texts are left out."""
        sums = self._read("sums", "batch string, attempt string, source string, lang string, tokenizer string, texts long, tokens long")
        return (sums.join(self._commits(), ["batch", "attempt"]).groupBy(*KEYS)
                .agg(F.sum("texts").alias("texts"), F.sum("tokens").alias("tokens")).filter("texts <> 0 or tokens <> 0"))
