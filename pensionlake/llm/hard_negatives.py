"""Hard negatives: other-label vectors almost as close to an anchor as its positives are.

Candidates are laid out along a Hilbert curve, so that neighbours share a block, and
each block keeps the least and greatest value of every component (a zone map).
For an anchor, interval arithmetic over a zone map bounds every inner product in
the block; only blocks whose interval meets the anchor's windows of wanted scores
are compared.  The most promising block of each anchor goes first and raises the
windows' lower ends, which rules out others where vectors cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pensionlake.llm.storage import stored
from pensionlake.llm.vectors import as_matrix, inner_products, is_finite, whole_components

#: Vectors in a candidate block, anchors compared with it at once, and zone maps (with their blocks) in one task.
BLOCK, ANCHORS, ZONES = 2048, 256, 32
#: The curve runs through so many components, cut into 2**BITS cells each.
CURVE, BITS = 15, 4
LEAST, MOST = -(1 << 63), (1 << 63) - 1


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each row of cell numbers (below ``2**bits``) along the Hilbert curve.

    Works on all rows at once: undo the turns and reflections of every level from
    the coarsest on, then read the Gray code across the components.
    """
    x = cells.T.astype(np.int64)
    last = len(x) - 1
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i in range(len(x)):
            turn = np.where(x[i] >> level & 1, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(x[i] >> level & 1, below, turn)
            x[i] ^= turn
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(x[last] >> level & 1, (1 << level) - 1, 0)
    x ^= turned
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> level & 1)
    return key


def _along_curve(rows: DataFrame, width: int) -> DataFrame:
    """``rows`` with the ``place`` of their vectors ``v`` on a curve through the components that vary most."""
    at = [F.coalesce(F.get("v", F.lit(i)), F.lit(0.0)) for i in range(width)]
    moments = rows.agg(*map(F.avg, at), *map(F.stddev_pop, at)).first()
    mean, spread = (np.array([value or 0.0 for value in part]) for part in (moments[:width], moments[width:]))
    used = np.argsort(-spread, kind="stable")[:CURVE]

    def place(vectors: pa.Array) -> pa.Array:
        away = (as_matrix(vectors, width)[:, used] - mean[used]) / np.maximum(spread[used], 1e-300)
        cells = np.clip((away + 2) * (1 << BITS) / 4, 0, (1 << BITS) - 1)  # two deviations to either side
        return pa.array(hilbert_keys(np.nan_to_num(cells).astype(np.int64), BITS))

    place.__annotations__ = {"vectors": pa.Array, "return": pa.Array}
    return rows.withColumn("place", F.arrow_udf(place, "bigint")("v"))


def _blocks(rows: DataFrame, width: int) -> DataFrame:
    """Candidates in blocks along the curve, each sorted by id, with its zone map."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.slice(start, BLOCK).sort_by("vec_id")
                x = as_matrix(part["v"], width)
                columns = [np.asarray(part[name]) for name in ("row_id", "vec_id", "label")]
                yield pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in (*columns, x, x.min(axis=0), x.max(axis=0))],
                                                 ["row_ids", "vec_ids", "labels", "x", "least", "greatest"])

    packed = rows.select("row_id", "vec_id", "label", "v").mapInArrow(
        pack, "row_ids binary, vec_ids binary, labels binary, x binary, least binary, greatest binary")
    return stored(packed.withColumn("block", F.monotonically_increasing_id()), "candidate-blocks")


def _matrix(data: bytes | list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(data if isinstance(data, bytes) else b"".join(data)).reshape(-1, width)


def score_bounds(anchors: np.ndarray, least: np.ndarray, greatest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each anchor with any vector inside each box."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    rounding = 1e-12 * (np.abs(anchors) @ np.maximum(np.abs(least), np.abs(greatest)).T)
    return up @ least.T + down @ greatest.T - rounding, up @ greatest.T + down @ least.T + rounding


def _window_ends(anchors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper ends of the anchors' windows; anchors with fewer windows than others get empty ones."""
    lows, highs = anchors["low"].to_pylist(), anchors["high"].to_pylist()
    most = max(map(len, lows), default=0)
    return (np.array([row + [MOST] * (most - len(row)) for row in lows], np.int64).reshape(-1, most),
            np.array([row + [LEAST] * (most - len(row)) for row in highs], np.int64).reshape(-1, most))


def _first(k: int, ids: np.ndarray, scores: np.ndarray, *groups: np.ndarray) -> np.ndarray:
    """Places of the ``k`` highest scores of each group, in order; ties go to the smaller id."""
    order = np.lexsort((ids, ~scores, *groups))  # ~ reverses the order, the least long included
    new = np.ones(len(order), bool)
    new[1:] = np.any([np.diff(group[order]) != 0 for group in groups], axis=0)
    starts = np.flatnonzero(new)
    return order[np.arange(len(order)) - np.repeat(starts, np.diff([*starts, len(order)])) < k]


def best_of_blocks(anchors: pa.Table, blocks: pa.Table, width: int, same_label: bool, k: int) -> pa.Table:
    """The ``k`` best candidates of some blocks for every window of some anchors.

    An anchor skips the blocks whose scores can't meet its windows.  Its most promising
    block goes first, and each block with ``k`` scores in a window raises the window's lower end.
    """
    x, (low, high) = _matrix(anchors["x"].to_pylist(), width), _window_ends(anchors)
    own, label = np.asarray(anchors["row_id"]), np.asarray(anchors["label"])
    lower, upper = score_bounds(x, *(_matrix(blocks[name].to_pylist(), width) for name in ("least", "greatest")))
    promising, found = upper.argmax(axis=1), [np.zeros((5, 0), np.int64)]
    for first in (True, False):
        for block in range(len(blocks)):
            meets = ((upper[:, block, None] >= low) & (lower[:, block, None] <= high)).any(axis=1)
            asking = np.flatnonzero(meets & ((promising == block) == first))
            if not len(asking):
                continue
            rows, ids, labels = (np.frombuffer(blocks[name][block].as_py(), np.int64) for name in ("row_ids", "vec_ids", "labels"))
            vectors = _matrix(blocks["x"][block].as_py(), width)
            for start in range(0, len(asking), ANCHORS):
                part = asking[start : start + ANCHORS]
                scores = inner_products(x[part], vectors)
                anchor, candidate = np.nonzero(scores >= low[part].min(axis=1)[:, None])
                score, anchor = scores[anchor, candidate], part[anchor]
                allowed = ((label[anchor] == labels[candidate]) == same_label) & (own[anchor] != rows[candidate])
                anchor, candidate, score = anchor[allowed], candidate[allowed], score[allowed]
                for window in range(low.shape[1]):
                    inside = np.flatnonzero((score >= low[anchor, window]) & (score <= high[anchor, window]))
                    inside = inside[_first(k, ids[candidate[inside]], score[inside], anchor[inside])]
                    some = anchor[inside]
                    found.append(np.array([some, np.full(len(some), window), rows[candidate[inside]], ids[candidate[inside]], score[inside]]))
                    full = np.flatnonzero(some[k - 1 :] == some[: max(0, len(some) - k + 1)]) + k - 1
                    low[some[full], window] = score[inside[full]]
    anchor, window, rows, ids, score = np.concatenate(found, axis=1)
    best = _first(k, ids, score, window, anchor)
    return pa.table({"row_id": own[anchor[best]], "window": window[best], "found_row": rows[best], "vec_id": ids[best], "score": score[best]})


def best_in_windows(anchors: DataFrame, blocks: DataFrame, width: int, same_label: bool, k: int) -> DataFrame:
    """``row_id``, ``window`` (from 0), ``vec_id``, ``score`` and ``rank`` of the ``k`` best scores in each window.

    ``anchors`` holds row_id, label, x, and arrays with the windows' ends (both inside).
    Anchors and blocks are dealt to groups of a bounded size, and every group of
    anchors meets every group of blocks in a task of its own.
    """
    count, cores = blocks.count(), anchors.sparkSession.sparkContext.defaultParallelism
    sides = max(1, -(-count // ZONES), min(count, 2 * cores)), max(1, -(-anchors.count() // (4 * ZONES * ANCHORS)))

    def dealt(rows: DataFrame, key: str, own: int) -> DataFrame:
        places = [F.pmod(F.xxhash64(key), F.lit(sides[own])), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(sides[1 - own] - 1).cast("long")))]
        names = ["block_group", "anchor_group"]
        return rows.select("*", places[own].alias(names[0]), places[1 - own].alias(names[1])).groupBy(*names)

    def compare(some: pa.Table, near: pa.Table) -> pa.Table:
        if not len(some) or not len(near):
            return pa.table({name: pa.array([], pa.int64()) for name in ("row_id", "window", "found_row", "vec_id", "score")})
        return best_of_blocks(some, near, width, same_label, k)

    found = dealt(anchors, "row_id", 1).cogroup(dealt(blocks, "block", 0)).applyInArrow(
        compare, "row_id long, window long, found_row long, vec_id long, score long")
    order = Window.partitionBy("row_id", "window").orderBy(F.desc("score"), "vec_id", "found_row")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, label: str | Column = "label", positives: int = 5, negatives: int = 3,
                        scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The first ``negatives`` for each anchor and each of its first ``positives``.

    Component x counts as floor(scale * x) and scores are inner products with the
    anchor; higher ones come first, ties by smaller id.  Positives are other rows
    of the anchor's label; negatives have another label and between 50 % and 95 %
    of the positive's score.  ``is_anchor`` is a condition on the given columns.

    Rows without an id or label, and vectors that are null or hold null or
    non-finite components, take no part.  Repeated rows each count;
    missing components of shorter vectors count as zero.  An anchor without
    positives, or a positive without negatives, returns nothing.
    """
    label = F.col(label) if isinstance(label, str) else label
    rows = stored(vectors.filter(is_finite(vector_col) & F.col(id_col).isNotNull() & label.isNotNull())
                  .select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col).cast("long").alias("vec_id"), label.cast("long").alias("label"),
                          whole_components(vector_col, scale).alias("v"), is_anchor.alias("is_anchor")), "whole-vectors")
    total, width = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    width = max(1, width or 1)
    parts = max(1, total // (4 * BLOCK))
    placed = _along_curve(rows, width).repartitionByRange(parts, "place", "row_id").sortWithinPartitions("place", "row_id")
    blocks = _blocks(placed, width)

    @F.arrow_udf("binary")
    def packed(v: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in as_matrix(v, width)], pa.binary())

    asked = stored(rows.filter("is_anchor").select("row_id", F.col("vec_id").alias("anchor_id"), "label", packed("v").alias("x")), "anchors")
    ends = [F.array(F.lit(end)).cast("array<bigint>").alias(name) for end, name in ((LEAST, "low"), (MOST, "high"))]
    close = stored(best_in_windows(asked.select("row_id", "label", "x", *ends), blocks, width, True, positives)
                   .filter(F.col("score") >= 0).select("row_id", "vec_id", "score", "rank"), "positives")
    windows = (close.groupBy("row_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("close"))
               .withColumn("low", F.expr("transform(close, p -> p.score div 2 + p.score % 2)"))
               .withColumn("high", F.expr("transform(close, p -> p.score - p.score div 20 - if(p.score % 20 > 0, 1, 0))")))
    wanted = stored(asked.join(windows, "row_id"), "score-windows")
    found = best_in_windows(wanted.select("row_id", "label", "x", "low", "high"), blocks, width, False, negatives)
    positive = F.element_at("close", (F.col("window") + 1).cast("int"))
    return (found.join(wanted.select("row_id", "anchor_id", "close"), "row_id")
            .select("anchor_id", positive["vec_id"].alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
                    positive["score"].alias("positive_score"), F.col("score").alias("negative_score")))
