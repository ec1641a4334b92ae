"""Exact top-k search by inner product.

Vectors are compared as integers.  They are sorted by length and packed into
blocks, longest first, and rotated so that most of their length lies in the
first components.  A block compares those first; by the Cauchy-Schwarz
inequality the rest can add no more than the product of the remaining lengths,
so vectors that can't reach a query's worst result so far are skipped.  The
others are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pensionlake.llm.storage import stored

BLOCK, QUERIES, SLICE = 4096, 1024, 512
NO_ID = (1 << 63) - 1


def _integers(vector: str, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def _valid(vector: str) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False))


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all vectors, from the summed products of their components."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = _matrix(batch[0], width)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["cell", "value"])

    total = np.zeros(width * width)
    for cell, value in vectors.select("v").mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect():
        total[cell] = value
    return np.linalg.svd(total.reshape(width, width))[2].T


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of a list array, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in enumerate(vectors):
        values = vector.values.to_numpy(zero_copy_only=False)
        out[row, : len(values)] = values
    return out


def _packed(vectors: DataFrame, width: int, most: int) -> DataFrame:
    """Rows of ``(row_id, vec_id, v)`` as blocks of a bounded number of vectors, in the given order."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), most):
                part = batch.slice(start, most)
                x = _matrix(part[2], width)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([float(np.sqrt((x * x).sum(axis=1).max()))]),
                     *(pa.array([np.ascontiguousarray(c).tobytes()], pa.binary()) for c in (np.asarray(part[0]), np.asarray(part[1]), x))],
                    ["longest", "row_ids", "vec_ids", "x"])

    return (vectors.select("row_id", "vec_id", "v")
            .mapInArrow(pack, "longest double, row_ids binary, vec_ids binary, x binary"))


class _Best:
    """The k best (score, smallest id) so far for each query of a block."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), NO_ID, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take ``scores[query, candidate]``; minus infinity marks those that don't count."""
        k = min(self.k, scores.shape[1])
        worst = np.maximum(self.scores[:, -1], np.partition(scores, -k, axis=1)[:, -k] if k == self.k else -np.inf)
        for query in np.flatnonzero(scores.max(axis=1) >= self.scores[:, -1]):
            new = np.flatnonzero((scores[query] >= worst[query]) & (scores[query] > -np.inf))
            all_scores = np.concatenate([self.scores[query], scores[query, new]])
            all_ids = np.concatenate([self.ids[query], ids[new]])
            order = np.lexsort((all_ids, -all_scores))[: self.k]
            self.scores[query], self.ids[query] = all_scores[order], all_ids[order]


def _exact(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of integer rows: floating point is exact up to 2**53."""
    bound = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if bound < 2**53:
        return queries @ vectors.T
    whole = [[int(a) for a in row] for row in vectors]
    return np.array([[float(sum(int(a) * b for a, b in zip(q, v))) for v in whole] for q in queries])


def search_block(queries: np.ndarray, query_rows: np.ndarray, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                 rotation: np.ndarray, k: int, floor: np.ndarray) -> _Best:
    """Best ``k`` of a block for each query; ``floor``: scores below it can't matter."""
    best, head = _Best(len(queries), k), max(1, queries.shape[1] // 4)
    turned_q, turned_x = queries @ rotation, vectors @ rotation
    rest_q = np.sqrt((turned_q[:, head:] ** 2).sum(axis=1))
    rest_x = np.sqrt((turned_x[:, head:] ** 2).sum(axis=1))
    lengths, long_q = np.sqrt((vectors**2).sum(axis=1)), np.sqrt((queries**2).sum(axis=1))
    for start in range(0, len(vectors), SLICE):
        part = slice(start, start + SLICE)
        worst = np.maximum(best.scores[:, -1], floor)
        slack = 1e-6 * (1 + long_q * lengths[start])
        if not (asking := long_q * lengths[start] + slack >= worst).any():
            break  # later vectors are shorter still
        most = turned_q[:, :head] @ turned_x[part, :head].T + np.outer(rest_q, rest_x[part]) + slack[:, None]
        alive = np.flatnonzero(((most >= worst[:, None]) & asking[:, None]).any(axis=0)) + start
        if len(alive):
            scores = _exact(queries, vectors[alive])
            scores[query_rows[:, None] == rows[alive]] = -np.inf
            best.add(scores, ids[alive])
    return best


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best rows.

    Component x counts as floor(scale * x).  ``is_query`` is a condition on the id
    column; a query's own row is no candidate, but other rows with the same id are.
    Ties go to the smaller id.  Vectors that are null or hold null or
    non-finite components take no part, nor do rows without an id; missing
    components of shorter vectors count as zero.
    """
    rows = stored(vectors.filter(_valid(vector_col) & F.col(id_col).isNotNull())
                  .select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col).cast("long").alias("vec_id"),
                          _integers(vector_col, scale).alias("v"), is_query.alias("is_query")), "integer-vectors")
    width = max(1, rows.agg(F.max(F.size("v"))).first()[0] or 1)
    shared = vectors.sparkSession.sparkContext.broadcast(_rotation(rows, width))
    length = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    parts = max(1, rows.count() // (8 * BLOCK))
    by_length = rows.withColumn("length", length).repartitionByRange(parts, F.desc("length"), "row_id").sortWithinPartitions(F.desc("length"), "row_id")
    blocks = stored(_packed(by_length, width, BLOCK), "vector-blocks")
    asked = stored(_packed(rows.filter("is_query").coalesce(max(1, parts // 8)), width, QUERIES)
                   .withColumn("block", F.monotonically_increasing_id()), "query-blocks")

    def arrays(row: dict, *names: str) -> list[np.ndarray]:
        return [np.frombuffer(row[n], float).reshape(-1, width) if n.endswith("x") else np.frombuffer(row[n], np.int64) for n in names]

    longest = blocks.orderBy(F.desc("longest")).limit(1).collect()
    first = vectors.sparkSession.sparkContext.broadcast(longest[0].asDict() if longest else None)

    def floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                best = search_block(*arrays(row, "x", "row_ids"), *arrays(first.value, "x", "row_ids", "vec_ids"), shared.value, k, np.float64(-np.inf))
                yield pa.RecordBatch.from_arrays([pa.array([row[n]]) for n in names] + [pa.array([best.scores[:, -1].tobytes()])], [*names, "floors"])

    names = ["block", "row_ids", "vec_ids", "x"]
    asked = stored(asked.select(*names).mapInArrow(floors, "block long, row_ids binary, vec_ids binary, x binary, floors binary"), "query-floors")
    query_blocks = [row["block"] for row in asked.select("block").collect()]
    pairs = (blocks.withColumn("block", F.explode(F.array(*map(F.lit, query_blocks)).cast("array<bigint>")))
             .join(asked.select("block", *(F.col(n).alias(f"query_{n}") for n in names[1:]), "floors"), "block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                queries, query_rows, query_ids = arrays(row, "query_x", "query_row_ids", "query_vec_ids")
                best = search_block(queries, query_rows, *arrays(row, "x", "row_ids", "vec_ids"), shared.value, k, np.frombuffer(row["floors"], float))
                query, place = np.nonzero(best.scores > -np.inf)
                yield pa.RecordBatch.from_arrays([pa.array(query_rows[query]), pa.array(query_ids[query]), pa.array(best.ids[query, place]),
                                                  pa.array(best.scores[query, place].astype(np.int64))], ["query_row", "query_id", "vec_id", "score"])

    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(search, "query_row long, query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
