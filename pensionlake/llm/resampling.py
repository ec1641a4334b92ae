"""Importance resampling of documents towards a target text distribution.

A document weighs as much as its word n-grams are commoner in the target texts
than in the corpus.  N-grams are hashed to a fixed number of buckets; a bucket's
gain is the log ratio of its two smoothed shares, and a document's weight is the
sum over its n-grams.  With a Gumbel draw added to each weight, the documents of
the highest scores are a sample without replacement in proportion to the weights.

Inside a task, n-grams are interned per batch in an open-addressed NumPy table, so
that each different one is verified and hashed to its bucket once.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pensionlake.llm.storage import stored
from pensionlake.operators.windows import rank_by_size

BUCKETS, LONGEST = 10_000, 3
#: Words whose n-grams are interned together, and characters of texts read at once.
BLOCK_WORDS, BATCH_BYTES = 1 << 16, 1 << 22
#: Lower-cases A-Z and turns every byte that no word holds into a blank.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
#: Multipliers of the xxHash64 algorithm.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))


def _shift_tables(most: int = 64) -> np.ndarray:
    """``[n, k, b]``: CRC-32 remainder of byte b at place k after n more zero bytes."""
    step = np.array([zlib.crc32(bytes([b ^ 255])) ^ 0xFF000000 for b in range(256)], np.uint32)
    tables = np.empty((most, 4, 256), np.uint32)
    tables[0] = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for n in range(1, most):
        tables[n] = step[tables[n - 1] & 255] ^ (tables[n - 1] >> 8)
    return tables


_SHIFTS = _shift_tables()


def _shifted(crc: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The part that a prefix with this CRC-32 has in that of the whole, ``n`` bytes further on."""
    return (_SHIFTS[n, 0, crc & 255] ^ _SHIFTS[n, 1, (crc >> 8) & 255]
            ^ _SHIFTS[n, 2, (crc >> 16) & 255] ^ _SHIFTS[n, 3, crc >> 24])


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


class Words:
    """The words of several texts, one blank apart, in one buffer."""

    def __init__(self, texts: list[bytes]):
        words = [text.translate(_PLAIN).split() for text in texts]
        self.data = b"\n".join(map(b" ".join, words)) + b"\n" + bytes(8)
        self.crcs = np.array([crc for some in words for crc in map(zlib.crc32, some)], np.uint32)
        letters = np.frombuffer(self.data, np.uint8)[:-8]
        ends = np.flatnonzero(letters <= 32)
        starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
        texts_of = np.cumsum(letters[ends] == 10) - (letters[ends] == 10)
        real = ends > starts  # an empty text leaves an empty word
        self.starts, self.ends, self.text = starts[real], ends[real], texts_of[real]
        sizes = self.ends - self.starts + 1
        self.steps = np.minimum(sizes, len(_SHIFTS) - 1)
        self.after_blank = _shifted(np.uint32(zlib.crc32(b" ")), self.steps - 1) ^ self.crcs
        self.long_before = np.concatenate([[0], np.cumsum(sizes >= len(_SHIFTS))])
        self.bytes = np.frombuffer(self.data, np.uint8)
        self.lanes = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        self.halves = np.ndarray(len(self.data) - 3, "<u4", self.data, strides=(1,))

    def ngrams(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """First and last word of all n-grams that begin at the words ``first`` to ``last - 1``."""
        parts = []
        for extra in range(LONGEST):
            begin = np.arange(first, max(first, min(last, len(self.starts) - extra)))
            begin = begin[self.text[begin] == self.text[begin + extra]]
            parts.append((begin, begin + extra))
        return tuple(map(np.concatenate, zip(*parts)))

    def buckets(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """CRC-32 of each n-gram modulo the number of buckets, put together from those of its words."""
        out = self.crcs[first]
        for extra in range(1, LONGEST):
            at = np.flatnonzero(last - first >= extra)
            word = first[at] + extra
            out[at] = _shifted(out[at], self.steps[word]) ^ self.after_blank[word]
        for i in np.flatnonzero(self.long_before[last + 1] > self.long_before[first]):
            out[i] = zlib.crc32(self.data[self.starts[first[i]] : self.ends[last[i]]])
        return out % BUCKETS

    def hashes(self, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """xxHash64 of each slice; those of 32 bytes and more are left to the library."""
        out = _P5 + length.astype(np.uint64)
        for lane in range(3):
            at = np.flatnonzero((length >= 8 * lane + 8) & (length < 32))
            value = _turned(self.lanes[start[at] + 8 * lane] * _P2, 31) * _P1
            out[at] = _turned(out[at] ^ value, 27) * _P1 + _P4
        done = length & ~7
        at = np.flatnonzero((length - done >= 4) & (length < 32))
        out[at] = _turned(out[at] ^ (self.halves[start[at] + done[at]].astype(np.uint64) * _P1), 23) * _P2 + _P3
        done = length & ~3
        for byte in range(3):
            at = np.flatnonzero((length - done > byte) & (length < 32))
            out[at] = _turned(out[at] ^ (self.bytes[start[at] + done[at] + byte].astype(np.uint64) * _P5), 11) * _P1
        out ^= out >> np.uint64(33)
        out *= _P2
        out ^= out >> np.uint64(29)
        out *= _P3
        out ^= out >> np.uint64(32)
        for i in np.flatnonzero(length >= 32):
            out[i] = xxhash.xxh64_intdigest(self.data[start[i] : start[i] + length[i]])
        return out

    def same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the slices of ``length`` at ``a`` and ``b`` hold the same bytes."""
        equal = np.ones(len(a), bool)
        for i in np.flatnonzero(length > 64):
            equal[i] = self.data[a[i] : a[i] + length[i]] == self.data[b[i] : b[i] + length[i]]
        for done in range(0, 64, 8):
            left = np.flatnonzero((length > done) & (length <= 64))
            if not len(left):
                break
            unread = np.uint64(8) * np.maximum(0, done + 8 - length[left]).astype(np.uint64)
            equal[left] &= ((self.lanes[a[left] + done] ^ self.lanes[b[left] + done]) << unread) == 0
        return equal


def intern(words: Words, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(slot of each n-gram, first n-gram of each slot)``; equal n-grams share a slot.

    The table has at least twice as many places as n-grams.  An n-gram takes the
    first place from its hash on that is free or holds the same bytes.
    """
    keys = words.hashes(start, length)
    size = 1 << max(4, (2 * len(start)).bit_length())
    table = np.full(size, -1, np.int32)
    place = (keys & np.uint64(size - 1)).astype(np.int64)
    owner, left = np.empty(len(start), np.int32), np.arange(len(start), dtype=np.int32)
    while len(left):
        at = place[left]
        free = table[at] < 0
        table[at[free]] = left[free]  # of several, one stays
        held = table[at]
        match = (keys[held] == keys[left]) & (length[held] == length[left])
        match[match] = words.same(start[held[match]], start[left[match]], length[left[match]])
        owner[left[match]] = held[match]
        left = left[~match]
        place[left] = (place[left] + 1) & (size - 1)
    firsts = np.flatnonzero(owner == np.arange(len(start)))
    slots = np.empty(len(start), np.int32)
    slots[firsts] = np.arange(len(firsts))
    return slots[owner], firsts


def _blocks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(text, slot)`` of every n-gram and the bucket of every slot, for a bounded number of words at a time."""
    words = Words(texts)
    for first in range(0, len(words.starts), BLOCK_WORDS):
        begin, end = words.ngrams(first, first + BLOCK_WORDS)
        slots, new = intern(words, words.starts[begin], words.ends[end] - words.starts[begin])
        yield words.text[begin], slots, words.buckets(begin[new], end[new])


def _groups(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of a bounded size together; nulls are empty."""
    first, group, held = 0, [], 0
    for at, text in enumerate(texts):
        group.append(text.as_py() or b"")
        held += len(group[-1])
        if held >= BATCH_BYTES:
            yield first, group
            first, group, held = at + 1, [], 0
    if group:
        yield first, group


def bucket_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many n-grams of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, group in _groups(batch[0]):
                for _, slots, buckets in _blocks(group):
                    np.add.at(total, buckets, np.bincount(slots, minlength=len(buckets)))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    sums = (texts.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in sums:
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` (the summed gains) of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, weights = np.zeros((2, len(batch)), np.int64)
            for first, group in _groups(batch[1]):
                for text, slots, buckets in _blocks(group):
                    np.add.at(features, first + text, 1)
                    np.add.at(weights, first + text, shared.value[buckets][slots])
            # n words have n + (n - 1) + (n - 2) n-grams, but one has 1 and two have 3
            words = np.where(features < 3, features, (features + 3) // 3)
            yield pa.RecordBatch.from_arrays([batch[0], *map(pa.array, (words, features, weights))],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary"))
            .mapInArrow(measure, "doc_id long, n_words long, n_features long, weight long"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents so that their n-grams follow the ``target`` texts.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row.
    ``rank`` is null for rows not drawn; only those with ``least_words`` can be.
    The draw depends on ``seed`` and the id alone, so it can be repeated.  Null
    and empty texts have no n-grams and weigh nothing; null ids are drawn as
    if they were empty, and repeated rows are each drawn, in any order among
    themselves.  An empty target makes rare n-grams weigh more.  Further columns are not read.
    """
    weights = weigh(docs, bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col)), id_col, text_col)
    draw = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(seed).cast("string"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    chance = (draw.cast("double") + 0.5) / 4294967296.0
    scores = stored(weights.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "resampling-scores")
    able = F.col("n_words") >= least_words
    drawn = scores.filter(able).count() * percent // 100
    ranked = rank_by_size(scores.filter(able), "score", "doc_id", "rank").withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return (ranked.unionByName(scores.filter(~able).withColumn("rank", F.lit(None).cast("long")))
            .select("doc_id", "n_features", "weight", "score", "rank"))
