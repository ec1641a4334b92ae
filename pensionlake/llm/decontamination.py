"""Removal of benchmark passages that leaked into training texts.

The normalised items form a generalised suffix automaton over words.  Each
text streams through it, and the automaton's state gives the longest run of
words ending here that also stands in some item.  A run as long as the window
(or a whole item, if that is shorter) is a hit, and all its words count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 10
#: Words of items in one automaton; larger item sets are matched in several rounds.
BLOCK_WORDS = 500_000
#: Lower-cases A-Z, keeps 0-9, a-z and bytes above 0x7F, and blanks out the rest.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                   for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Normalised words of a UTF-8 text."""
    return text.translate(WORD_BYTES).split()


class ItemAutomaton:
    """Suffix automaton of several word sequences, and the items behind each window."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        self.vocabulary: dict[bytes, int] = {}
        self.windows: dict[tuple[int, ...], set[str | None]] = {}
        for item, text in items:
            ids = tuple(self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text))
            last = 0
            for word in ids:
                last = self._extend(last, word)
            for start in range(max(1, len(ids) - window + 1) if ids else 0):
                self.windows.setdefault(ids[start : start + window], set()).add(item)
        self.lengths = sorted({len(w) for w in self.windows})

    def _extend(self, last: int, word: int) -> int:
        """Append a word to the sequence that ends in state ``last``."""
        known = self.next[last].get(word)
        if known is not None and self.longest[known] == self.longest[last] + 1:
            return known
        if known is not None:
            return self._split(last, known, word)
        state = self._state({}, self.longest[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            target = self.next[last][word]
            fits = self.longest[target] == self.longest[last] + 1
            self.link[state] = target if fits else self._split(last, target, word)
        return state

    def _split(self, last: int, target: int, word: int) -> int:
        """Give the shorter sequences of ``target`` a state of their own."""
        state = self._state(dict(self.next[target]), self.longest[last] + 1, self.link[target])
        self.link[target] = state
        while last >= 0 and self.next[last].get(word) == target:
            self.next[last][word] = state
            last = self.link[last]
        return state

    def _state(self, edges: dict[int, int], longest: int, link: int) -> int:
        self.next.append(edges)
        self.longest.append(longest)
        self.link.append(link)
        return len(self.next) - 1

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Word spans of ``words`` that items cover (merged), and those items."""
        if not self.lengths or len(words) < self.lengths[0]:
            return [], set()
        look = self.vocabulary.get
        ids = [look(word, 0) for word in words]
        spans: list[tuple[int, int]] = []
        found: set[str | None] = set()
        for start, end in _known_runs(ids, self.lengths[0]):
            state = length = 0
            for at in range(start, end):
                word = ids[at]
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.longest[state]
                state = self.next[state].get(word, 0)
                length = length + 1 if state else 0
                for size in self.lengths:
                    if size > length:
                        break
                    if items := self.windows.get(tuple(ids[at + 1 - size : at + 1])):
                        found |= items
                        _cover(spans, at + 1 - size, at + 1)
        return spans, found


def _known_runs(ids: list[int], least: int) -> list[tuple[int, int]]:
    """Runs of at least ``least`` words that all stand in some item."""
    breaks = np.flatnonzero(np.array([0, *ids, 0]) == 0)
    long = np.flatnonzero(np.diff(breaks) > least)
    return [(int(breaks[i]), int(breaks[i + 1]) - 1) for i in long]


def _cover(spans: list[tuple[int, int]], start: int, end: int) -> None:
    """Add a span whose end isn't before the last one's."""
    while spans and spans[-1][1] >= start:
        start = min(start, spans.pop()[0])
    spans.append((start, end))


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str | None, bytes]]]:
    """Items in blocks of bounded size; the driver holds one block at a time."""
    block, size = [], 0
    rows = benchmark.select(F.col(id_col).cast("string"), F.col(text_col).cast("binary")).distinct()
    for item, text in rows.toLocalIterator():
        words = len(words_of(bytes(text or b"")))
        if block and size + words > BLOCK_WORDS:
            yield block
            block, size = [], 0
        if words:
            block.append((item, bytes(text)))
            size += words
    if block:
        yield block


def _automata(spark: SparkSession, benchmark: DataFrame, id_col: str, text_col: str, window: int) -> list:
    """One broadcast automaton for each block of items."""
    return [spark.sparkContext.broadcast(ItemAutomaton(block, window)) for block in _blocks(benchmark, id_col, text_col)]


def _matches(automata: list, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
    spans, found = [], set()
    for automaton in automata:
        some, items = automaton.value.hits(words)
        spans += some
        found |= items
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged, found


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, doc_id: str = "doc_id",
               text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per text: ``doc_id``, ``n_words``, ``n_hit`` and ``items`` (sorted ids).

    A null or empty text has no words and no hits.  Items without words match
    nothing; repeated items count once, and an item without an id marks words
    but isn't listed.  Rows with repeated or null ids each get their own row;
    further columns of either table are not read.
    """
    automata = _automata(docs.sparkSession, benchmark, item_id, item_text, window)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, hits, items = [], [], []
            for value in batch[1]:
                words = words_of(value.as_py() or b"")
                spans, found = _matches(automata, words)
                counts.append(len(words))
                hits.append(sum(end - start for start, end in spans))
                items.append(sorted(found - {None}))
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array(counts, pa.int64()), pa.array(hits, pa.int64()), pa.array(items, pa.list_(pa.string()))],
                ["doc_id", "n_words", "n_hit", "items"])

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary"))
            .mapInArrow(scan, "doc_id long, n_words long, n_hit long, items array<string>"))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_coverage: float = 0.5,
                 text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Cut covered spans out of the texts; drop texts covered beyond ``max_coverage``.

    Text around a span stays as it was.  Columns and their order are kept;
    ``n_chars``, if there, follows the new text.  Texts without hits, null and
    empty ones included, pass unchanged.
    """
    automata = _automata(docs.sparkSession, benchmark, item_id, item_text, window)
    place = docs.columns.index(text)
    chars = docs.columns.index("n_chars") if "n_chars" in docs.columns else None

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, texts, changed = [], [], []
            for value in batch[place]:
                old = value.as_py()
                raw = (old or "").encode()
                words = words_of(raw)
                spans, _ = _matches(automata, words)
                keep.append(sum(end - start for start, end in spans) <= max_coverage * len(words))
                texts.append(_without(raw, spans).decode() if spans else old)
                changed.append(bool(spans))
            columns = list(batch.columns)
            columns[place] = pa.array(texts, columns[place].type)
            if chars is not None:
                old_sizes = columns[chars].to_pylist()
                sizes = [len(t) if new else n for t, new, n in zip(texts, changed, old_sizes)]
                columns[chars] = pa.array(sizes, columns[chars].type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema).filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)


def _without(raw: bytes, spans: list[tuple[int, int]]) -> bytes:
    """A text without the given word spans."""
    letters = np.frombuffer(raw.translate(WORD_BYTES), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], letters, [False]])))
    starts, ends, out, at = edges[::2], edges[1::2], [], 0
    for first, last in spans:
        out.append(raw[at : starts[first]])
        at = int(ends[last - 1])
    return b"".join([*out, raw[at:]])

