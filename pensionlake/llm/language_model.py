"""Language-model scores from a log-bilinear neural model.

The model predicts a word's class from the classes of the words before it: each
of them has a vector, position weights add them up, and the product with every
class's own vector, after a softmax, gives normalised probabilities.  Frequent
words are classes of their own; the others share classes by their endings, and
within a class a word's probability follows its count.

Counts cover every training text.  Training does too: each partition improves
the shared parameters on its own texts by noise-contrastive estimation, and the
results are averaged, weighted by their tokens.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pensionlake.llm.storage import stored

#: Stands for the end of a text; no word holds a line break.
END = b"\n"
SMOOTHING = 0.1
#: Frequent words whose counts every task holds; other words' counts are joined.
HELD_WORDS = 100_000
OWN_CLASSES, ENDING_CLASSES = 128, 63
CLASSES = 1 + OWN_CLASSES + ENDING_CLASSES  # the first takes all other endings
CONTEXT, WIDTH, NOISE, BATCH = 4, 16, 24, 2048
#: Largest change of a parameter in one training step.
STEP = 0.05
FLUSH_WORDS = 400_000


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text between ASCII blanks, A-Z as a-z."""
    return (text or b"").lower().split()


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (binary) and ``n`` over all rows of a single binary text column, ends included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch[0]:
                counts.update(words_of(text.as_py()))
                counts[END] += 1
                if len(counts) > FLUSH_WORDS:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    def rows(counts: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return texts.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Lexicon:
    """Classes and log10 probabilities of words, as far as every task holds them."""

    tokens: int
    types: int
    places: dict[bytes, int]  # of the held words in the next three arrays
    classes: np.ndarray
    base: np.ndarray
    within: np.ndarray  # given the class
    endings: dict[bytes, int]
    class_sizes: np.ndarray  # tokens, smoothed

    @property
    def base_size(self) -> float:
        return float(np.log10(self.tokens + SMOOTHING * (self.types + 1)))

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, float, float, int, list[bytes]]:
        """Class ids, the known parts of both log10 sums, held words, and the words whose counts are to be joined."""
        places = np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))
        held = places[places >= 0]
        classes = np.zeros(len(words), np.uint8)
        classes[places >= 0] = self.classes[held]
        rare = []
        for at in np.flatnonzero(places < 0):
            rare.append(words[at])
            classes[at] = self.endings.get(words[at][-2:], 0)
        base = self.base[held].sum() - len(rare) * self.base_size
        within = self.within[held].sum() - np.log10(self.class_sizes[classes[places < 0]]).sum()
        return classes, float(base), float(within), len(held), rare


def _least_held(counts: DataFrame) -> int:
    """The smallest count that no more than ``HELD_WORDS`` words reach.

    Words per count are few rows, so that no task sends its frequent words to the driver.
    """
    words, least = 0, 1 << 62
    for n, types in counts.groupBy("n").agg(F.count(F.lit(1))).orderBy(F.desc("n")).limit(HELD_WORDS).collect():
        words += types
        if words > HELD_WORDS:
            break
        least = n
    return least


def build_lexicon(counts: DataFrame) -> Lexicon:
    """Summarise stored word counts; the driver takes up to ``HELD_WORDS`` rows and a few sums."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = sorted(counts.filter(F.col("n") >= _least_held(counts)).collect(), key=lambda row: (-row["n"], bytes(row["word"])))
    ends = counts.filter(F.col("word") == F.lit(END)).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    own = {END} | {bytes(row["word"]) for row in top[: OWN_CLASSES - 1]}
    rest = counts.filter(~F.col("word").isin([F.lit(w) for w in own])) if top else counts
    sums = (rest.groupBy(F.substring("word", -2, 2).alias("ending")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("types"))
            .orderBy(F.desc("n"), "ending"))
    others = rest.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    largest = sums.limit(ENDING_CLASSES).collect()
    endings = {bytes(row["ending"]): 1 + OWN_CLASSES + i for i, row in enumerate(largest)}
    sizes = np.full(CLASSES, SMOOTHING)
    sizes[0] += others[0] - sum(r["n"] for r in largest) + SMOOTHING * (others[1] - sum(r["types"] for r in largest))
    for i, row in enumerate(largest):
        sizes[1 + OWN_CLASSES + i] += row["n"] + SMOOTHING * row["types"]
    held = {bytes(row["word"]): row["n"] for row in top}
    held[END] = ends
    n = np.array(list(held.values()), float)
    classes = np.empty(len(held), np.uint8)
    for i, word in enumerate(held):
        classes[i] = endings.get(word[-2:], 0)
    places = {word: i for i, word in enumerate(held)}
    for i, word in enumerate(sorted(own)):
        classes[places[word]] = 1 + i
        sizes[1 + i] = held[word] + SMOOTHING
    base = np.log10(n + SMOOTHING) - np.log10(total[0] + SMOOTHING * (total[1] + 1))
    return Lexicon(total[0], total[1], places, classes, base, np.log10(n + SMOOTHING) - np.log10(sizes[classes]), endings, sizes)


class LogBilinear:
    """Parameters as one flat array: context vectors, class vectors, position weights, biases."""

    SIZE = 2 * CLASSES * WIDTH + CONTEXT * WIDTH + CLASSES

    def __init__(self, flat: np.ndarray):
        self.flat = flat.astype(np.float32)
        cut = CLASSES * WIDTH
        self.context = self.flat[:cut].reshape(CLASSES, WIDTH)
        self.target = self.flat[cut : 2 * cut].reshape(CLASSES, WIDTH)
        self.position = self.flat[2 * cut : 2 * cut + CONTEXT * WIDTH].reshape(CONTEXT, WIDTH)
        self.bias = self.flat[2 * cut + CONTEXT * WIDTH :]

    @classmethod
    def start(cls, sizes: np.ndarray) -> LogBilinear:
        """Small random vectors; the biases give the plain class frequencies."""
        flat = np.random.default_rng(0).normal(0, 0.1, cls.SIZE)
        model = cls(flat)
        model.position[:] = 1 / CONTEXT
        model.bias[:] = np.log(sizes / sizes.sum())
        return model

    def predicted(self, before: np.ndarray) -> np.ndarray:
        return np.einsum("bjw,jw->bw", self.context.take(before, axis=0), self.position)

    def log_probabilities(self, before: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Normalised natural-log probabilities of ``words`` after their contexts."""
        scores = self.predicted(before) @ self.target.T
        scores += self.bias
        np.clip(scores, -80, 80, out=scores)  # what 32-bit exponentials hold
        chosen = scores[np.arange(len(words)), words]
        return chosen - np.log(np.exp(scores, out=scores) @ np.ones(CLASSES, np.float32))

    def train(self, before: np.ndarray, words: np.ndarray, noise: np.ndarray, odds: np.ndarray, rate: float) -> None:
        """One noise-contrastive step; ``odds``: log of the noise samples expected for each class."""
        context = self.context.take(before, axis=0)
        predicted = np.einsum("bjw,jw->bw", context, self.position)
        of_words = self.target.take(words, axis=0)
        true = _sigmoid((predicted * of_words).sum(axis=1) + self.bias[words] - odds[words]) - 1
        false = _sigmoid(predicted @ self.target[noise].T + self.bias[noise] - odds[noise])
        back = true[:, None] * of_words + false @ self.target[noise]
        scale = rate / len(words)
        to_target = _summed(words, true[:, None] * predicted) + _summed(noise, false.T @ predicted)
        to_bias = np.bincount(words, true, CLASSES) + np.bincount(noise, false.sum(axis=0), CLASSES)
        to_context = sum(_summed(before[:, place], back * weights) for place, weights in enumerate(self.position))
        to_position = np.einsum("bw,bjw->jw", back, context)
        for values, slope in ((self.position, to_position), (self.target, to_target), (self.context, to_context), (self.bias, to_bias)):
            values -= np.clip(scale * slope, -STEP, STEP)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _summed(classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of the rows of each class."""
    cells = (classes.astype(np.int64)[:, None] * WIDTH + np.arange(WIDTH)).ravel()
    return np.bincount(cells, rows.ravel(), CLASSES * WIDTH).reshape(CLASSES, WIDTH)


def _contexts(texts: list[np.ndarray], end: int) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of several texts, each with the classes before it; texts start after ends."""
    gap = np.full(CONTEXT, end, np.uint8)
    joined = np.concatenate([part for text in texts for part in (gap, text)])
    keep = np.concatenate([part for text in texts for part in (np.zeros(CONTEXT, bool), np.ones(len(text), bool))])
    at = np.flatnonzero(keep)
    return joined[at[:, None] - np.arange(1, CONTEXT + 1)], joined[at]


def _texts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for start in range(0, len(batch), 200):  # whole texts, a bounded number of tokens in most cases
            part = batch.slice(start, 200)
            yield part, [np.frombuffer(text.as_py(), np.uint8) for text in part[column]]


def train_model(encoded: DataFrame, lexicon: Lexicon, rounds: int = 2, rate: float = 1.0) -> LogBilinear:
    """Average of what each partition learns from its texts, renewed ``rounds`` times.

    ``encoded`` has one column ``classes``.  Each round uses another share of the
    texts, so all rounds together make one pass over them.
    """
    model = LogBilinear.start(lexicon.class_sizes)
    share = lexicon.class_sizes / lexicon.class_sizes.sum()
    odds = np.log(NOISE * share).astype(np.float32)
    end = int(lexicon.classes[lexicon.places[END]])

    def learner(flat: np.ndarray, number: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, random, seen = LogBilinear(flat), np.random.default_rng(number), 0
            for _, texts in _texts(batches, 0):
                before, words = _contexts(texts, end)
                for at in range(0, len(words), BATCH):
                    some = words[at : at + BATCH]
                    own.train(before[at : at + BATCH], some, random.choice(CLASSES, NOISE, p=share), odds,
                              rate / (1 + seen / 2e6) ** 0.5 * len(some) / BATCH)
                    seen += len(some)
            values = np.append(own.flat.astype(float), 1.0) * seen
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["cell", "value"])
        return run

    for number in range(rounds):
        texts = encoded.filter(F.abs(F.xxhash64("classes")) % rounds == number).select("classes")
        sums = np.zeros(LogBilinear.SIZE + 1)
        for cell, value in texts.mapInArrow(learner(model.flat, number), "cell long, value double").groupBy("cell").agg(F.sum("value")).collect():
            sums[cell] = value
        if sums[-1]:
            model = LogBilinear(sums[:-1] / sums[-1])
    return model


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    ``train`` is a condition on the id column that picks the texts to learn from.
    Both scores are log10 probabilities of the whole text and its end:
    ``base_score`` from smoothed word counts alone, ``score`` from the model.  A
    null text is empty, so only its end counts.  Repeated and null ids keep a
    row each; without training texts every word is unknown.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    known = docs.filter(train).select(F.col(text_col).cast("binary").alias("text"))
    counts = stored(count_words(known), "word-counts")
    lexicon = build_lexicon(counts)
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch[1]:
                words = [*words_of(text.as_py()), END]
                classes, base, within, held, rare = shared.value.encode(words)
                rows.append((len(words), held - (not shared.value.tokens), base, within, classes.tobytes(), rare))
            columns = zip(*rows) if rows else [[]] * 6
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([batch[0], *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             ["doc_id", "n_tokens", "held", "base", "within", "classes", "rare"])

    encoded = stored(source.mapInArrow(encode, "doc_id long, n_tokens long, held long, base double, within double, classes binary, rare array<binary>")
                     .withColumn("row_id", F.monotonically_increasing_id()), "encoded-texts")
    model = docs.sparkSession.sparkContext.broadcast(train_model(encoded.filter(train).select("classes"), lexicon).flat)
    end = int(lexicon.classes[lexicon.places[END]])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = LogBilinear(model.value)
        for part, texts in _texts(batches, 1):
            before, words = _contexts(texts, end)
            logs = np.concatenate([network.log_probabilities(before[at : at + BATCH], words[at : at + BATCH])
                                   for at in range(0, len(words), BATCH)]).astype(float)
            starts = np.cumsum([0, *(len(t) for t in texts[:-1])])
            yield pa.RecordBatch.from_arrays([part[0], pa.array(np.add.reduceat(logs, starts) / np.log(10))], ["row_id", "by_class"])

    by_class = encoded.select("row_id", "classes").mapInArrow(score, "row_id long, by_class double")
    rare = (encoded.select("row_id", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row_id")
            .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("of_rare"), F.count("n").alias("rare_known")))
    none = F.lit(0.0)
    return (encoded.drop("classes", "rare").join(by_class, "row_id").join(rare, "row_id", "left")
            .select("doc_id", "n_tokens", (F.col("held") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                    F.lit(lexicon.tokens).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("of_rare", none)).alias("base_score"),
                    (F.col("by_class") + F.col("within") + F.coalesce("of_rare", none)).alias("score")))
