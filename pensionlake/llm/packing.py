"""Packing of training examples into sequences under several limits at once.

A sequence has room for so many tokens, so many segments and so many
loss-bearing tokens.  Each placement takes the pending example whose demand
vector has the largest dot product with the room left, among those that fit
whole.  When nothing fits and cutting is allowed, the longest pending example
is cut to fill the sequence exactly.

Every Spark partition packs its own rows from a pool of bounded size (enough
examples to choose from, and enough tokens for a sequence), so
nothing is shuffled and no task holds more than the pool and one example.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pensionlake.llm.tokens import encoder

POOL = 256
BATCH_PIECES = 2_000
END_ID = 2


@dataclass(frozen=True)
class Limits:
    """What one sequence can hold; None: as many as tokens."""

    tokens: int = 4096
    segments: int | None = None
    loss_tokens: int | None = None


class Packer:
    """Places examples one after another; finished sequences come back as lists of
    ``(key, start, length, offset)``."""

    def __init__(self, limits: Limits, cut: bool):
        self.cut = cut
        self.room = np.array([limits.tokens, limits.segments or limits.tokens, limits.loss_tokens or limits.tokens], float)
        self.keys: list = []
        self.starts: list[int] = []
        self.losses: list[np.ndarray | None] = []  # running counts of loss-bearing tokens; None: all
        self.need = np.zeros((POOL + limits.tokens + 1, 3))

    def add(self, key, length: int, loss: np.ndarray | None = None) -> Iterator[list[tuple]]:
        """Take an example of ``length`` tokens; ``loss`` marks its loss-bearing ones (None: all)."""
        total = float(length if loss is None else loss.sum())
        if not self.cut and (length > self.room[0] or total > self.room[2]):
            yield [(key, 0, length, 0)]  # can't share a sequence, and can't be cut
            return
        self.keys.append(key)
        self.starts.append(0)
        self.losses.append(None if loss is None else np.concatenate([[0], np.cumsum(loss)]))
        self.need[len(self.keys) - 1] = length, 1, total
        while self.keys and (self.need[len(self.keys) - 1, 0] >= self.room[0] or self._enough()):
            yield self._fill(self.room, first=len(self.keys) - 1 if self.need[len(self.keys) - 1, 0] >= self.room[0] else None)

    def _enough(self) -> bool:
        """Whether the pool is large, and what it holds fills a sequence."""
        return len(self.keys) > POOL and bool((self.need[: len(self.keys)].sum(axis=0) >= self.room).any())

    def finish(self) -> Iterator[list[tuple]]:
        """Place what is pending.  Cut examples end in sequences of power-of-two
        lengths, which need no padding."""
        while self.keys:
            left, room = int(self.need[: len(self.keys), 0].sum()), self.room.copy()
            if self.cut and left < room[0]:
                room[0] = 1 << (left.bit_length() - 1)
            yield self._fill(room)

    def _fill(self, room: np.ndarray, first: int | None = None) -> list[tuple]:
        size, room, placed = room, room.copy(), []
        while self.keys and room[0] > 0 and room[1] > 0:
            need = self.need[: len(self.keys)]
            fits = (need <= room).all(axis=1)
            if self.cut and room[1] == 1:
                fits &= need[:, 0] == room[0]  # the last segment fills the sequence if it can
            if first is None and fits.any():
                chosen = int(np.argmax(np.where(fits, (need / size) @ (room / size), -1)))
                take = int(need[chosen, 0])
            elif self.cut:
                chosen = int(np.argmax(need[:, 0])) if first is None else first
                take = self._most(chosen, room)
            else:
                break
            if not take:
                break
            first = None
            placed.append((self.keys[chosen], self.starts[chosen], take, int(size[0] - room[0])))
            room -= (take, 1, self._take(chosen, take))
        return placed

    def _most(self, chosen: int, room: np.ndarray) -> int:
        """Tokens of an example that the room left can take."""
        most = int(min(self.need[chosen, 0], room[0]))
        loss, start = self.losses[chosen], self.starts[chosen]
        if loss is None:
            return int(min(most, room[2]))
        return min(most, int(np.searchsorted(loss, loss[start] + room[2], "right")) - 1 - start)

    def _take(self, chosen: int, take: int) -> float:
        """Remove ``take`` tokens from an example; returns the loss-bearing ones."""
        loss, start = self.losses[chosen], self.starts[chosen]
        bearing = float(take if loss is None else loss[start + take] - loss[start])
        self.need[chosen] -= take, 0, bearing
        self.starts[chosen] += take
        if self.need[chosen, 0] <= 0:  # the last one takes its place
            last = len(self.keys) - 1
            self.need[chosen] = self.need[last]
            for column in (self.keys, self.starts, self.losses):
                column[chosen] = column[last]
                column.pop()
        return bearing


def pack_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
               limits: Limits = Limits(), end_id: int = END_ID) -> DataFrame:
    """Tokenise every text and pack all of them, cutting freely.

    One row per piece: ``doc_id``, ``start`` (ids of its text before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  Each text ends with
    ``end_id``; a null or empty text is that id alone.  Rows are packed as they
    come: repeated ids are packed once per row, null ids stay null, an empty
    table gives no rows, and further columns are not read.  Sequence ids are
    unique, and stay the same when a task is run again on stored input.
    """
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(vocabulary), Packer(limits, cut=True)
        end, sequence, rows = int(end_id).to_bytes(4, "little"), TaskContext.get().partitionId() << 33, []

        def place(full: Iterator[list[tuple]]) -> None:
            nonlocal sequence
            for pieces in full:
                for (doc, ids), start, length, offset in pieces:
                    rows.append((doc, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4, sequence, offset))
                sequence += 1

        for batch in batches:
            for doc, text in zip(batch[0].to_pylist(), batch[1]):
                ids = encode(text.as_py() or "") + end
                place(packer.add((doc, ids), len(ids) // 4))
                if len(rows) >= BATCH_PIECES:
                    yield _batch(rows, schema_of)
                    rows = []
        place(packer.finish())
        yield _batch(rows, schema_of)

    schema_of = pa.schema([(n, pa.binary() if n == "ids" else pa.int64()) for n in
                           ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")])
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(pack, schema)


def pack_conversations(turns: DataFrame, vocabulary: str, limits: Limits = Limits(loss_tokens=3072)) -> DataFrame:
    """Pack whole conversations of ``(conv_id, turn, role, text)`` without cutting.

    Only the assistant's tokens bear loss.  One row per conversation:
    ``conv_id``, ``n_tokens``, ``n_loss``, ``sequence_id``, ``offset``.  A
    conversation beyond a limit gets a sequence of its own.  Null texts are
    empty; a null conversation id is a conversation like any other.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(vocabulary), Packer(limits, cut=False)
        sequence, rows = TaskContext.get().partitionId() << 33, []

        def place(full: Iterator[list[tuple]]) -> None:
            nonlocal sequence
            for pieces in full:
                rows.extend((*key, sequence, offset) for key, _, _, offset in pieces)
                sequence += 1

        for batch in batches:
            for conv, said in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                parts = [(len(encode(x["text"] or "")) // 4 + 1, x["role"] == "assistant") for x in said]
                loss = np.repeat([bears for _, bears in parts], [n for n, _ in parts])
                place(packer.add((conv, len(loss), int(loss.sum())), len(loss), loss))
            yield _batch(rows, schema_of)
            rows = []
        place(packer.finish())
        yield _batch(rows, schema_of)

    names = ("conv_id", "n_tokens", "n_loss", "sequence_id", "offset")
    schema_of = pa.schema([(n, pa.int64()) for n in names])
    said = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("said"))
    return said.mapInArrow(pack, ", ".join(f"{n} long" for n in names))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
