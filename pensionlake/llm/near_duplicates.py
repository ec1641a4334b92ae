"""Exact join of texts whose sets of word n-grams are similar.

A text's set holds the 64-bit hashes of its distinct word n-grams.  Two sets
with a Jaccard similarity of at least 0.75 differ in few members,
a number that follows from their sizes.  The join uses that three times:

1. *Which sets can have a partner?*  The hash universe is split into segments,
   as many as the size band of a set asks for.  If fewer members differ than
   there are segments, some segment is equal; so each set sends hashes of its
   most telling segments, some more than may differ, and needs so many in common.  Small sets have too few
   members for that.  They use half as many segments and also send each segment
   with one member left out.  Sets with too few hashes in common
   with others have no partner.  Nearly all texts end here.
2. *Which pairs?*  Among the remaining sets the rarest members come first, and
   only as many as must hold a common one are looked at.  Every member's most
   central set is compared with the others.  Then only sets that are still in
   different groups are compared, so copies are never expanded into all pairs.
3. Every pair that is looked at is verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pensionlake.llm.components import connected_components
from pensionlake.llm.storage import stored

WORDS = 5
#: Sets below this size use segments with one member left out.
SMALL = 16
#: Segment hashes that a task holds and texts that it reads at once, and words whose hashes it remembers.
FLUSH, TEXTS, KEPT_WORDS = 250_000, 1_000, 100_000
#: Signals given to a set that must be looked at in any case: as many as any set needs.
ALWAYS = 64
#: Rows of ids up to which a list is sent to every executor (8 bytes each).
BROADCAST_ROWS = 2_000_000
_STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63,
                   0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], np.uint64)


class _WordHashes(dict):
    """64-bit hashes of words; the first ones seen are kept."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < KEPT_WORDS and len(word) < 60:
            self[word] = value
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _STEPS[5]
    x = (x ^ (x >> np.uint64(29))) * _STEPS[6]
    return x ^ (x >> np.uint64(32))


def shingle_set(text: bytes, known: _WordHashes | None = None) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams of a UTF-8 text; A-Z count as a-z.

    A text with fewer words is one n-gram; without words the set is empty.
    ``known`` remembers word hashes from text to text.
    """
    known = _WordHashes() if known is None else known
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    width, steps = (WORDS, _STEPS) if len(words) >= WORDS else (len(words), _STEPS[4:])
    count = len(words) - width + 1
    total = np.zeros(count, np.uint64)
    for place in range(width):
        total += hashes[place : place + count] * steps[place]
    total = np.sort(_mixed(total))
    return total[np.concatenate([[True], total[1:] != total[:-1]])]


def _set_key(members: np.ndarray) -> int:
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(members.tobytes()))))


def _most_different(size: int) -> int:
    """Members in which a set and its largest possible partner may differ."""
    return (size + 4 * size // 3) // 7


def _bands(size: int) -> list[tuple[int, int]]:
    """Size bands in which a set may meet a partner, and how many members they may differ in.

    Larger partners from the next band come down to the set's own.
    """
    band = size.bit_length() - 1
    found = [(band, _most_different(size))]
    if band and 3 * size < 4 << band:
        found.append((band - 1, (size + (1 << band) - 1) // 7))
    return found


def _least_common(band: int, differ: int) -> int:
    """Hashes that a set has in common with any similar one of this band."""
    return 1 if 1 << band < SMALL else 1 + differ // 4


def least_signals(size: int) -> int:
    """Common hashes below which a set of this size has no partner.

    The smallest partner that may meet it in a band sends the fewest.
    """
    smallest = -(-3 * size // 4)
    return min(_least_common(band, min(differ, _most_different(max(smallest, 1 << band)))) for band, differ in _bands(size)) if size else 0


def segment_hashes(members: np.ndarray) -> tuple[np.ndarray, bool]:
    """Hashes of which similar sets share ``least_signals``; True if this set has too few of them."""
    found, short = zip(*(_of_band(members, *band) for band in _bands(len(members))))
    return np.concatenate(found), any(short)


def _of_band(members: np.ndarray, band: int, differ: int) -> tuple[np.ndarray, bool]:
    small = 1 << band < SMALL
    top = (2 << band) - 1
    segments = (top + 4 * top // 3) // 7 // 2 + 1 if small else 1 << band
    place = (members >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    sizes = np.diff(np.append(starts, len(members)))
    sums = np.add.reduceat(members * _STEPS[7], starts)
    salt = place * _STEPS[0] + np.uint64(band + 1) * _STEPS[1]
    whole = _mixed(sums + salt[starts])
    if small:
        less = _mixed(np.repeat(sums, sizes) - members * _STEPS[7] + salt)
        return np.concatenate([whole, less]), bool(len(starts) < segments or sizes.min() < 2)
    sent = differ + _least_common(band, differ)
    if len(starts) < sent:
        return whole, True
    return whole[np.lexsort((whole, -sizes))[:sent]], False


def _signals(docs: DataFrame, text: str, buckets: int) -> DataFrame:
    """Segment hashes of all texts, packed by hash range; sets that share one within
    a task are already marked, and only one of them goes on."""
    shift = np.uint64(64 - (buckets.bit_length() - 1))

    def pack(hashes: list[np.ndarray], keys: list[int], live: list[int]) -> pa.RecordBatch:
        sizes = [len(h) for h in hashes]
        all_hashes = np.concatenate([*hashes, np.empty(0, np.uint64)])
        owners = np.repeat(np.array(keys, np.int64), sizes)
        order = np.argsort(all_hashes, kind="stable")
        all_hashes, owners = all_hashes[order], owners[order]
        first, shared = _shared(all_hashes, owners)
        marked = np.sort(np.concatenate([shared, np.repeat(np.array(live, np.int64), ALWAYS)]))
        all_hashes, owners = all_hashes[first], owners[first]
        used, edges = np.unique((all_hashes >> shift).astype(np.int64), return_index=True)
        low = all_hashes.astype("<u4")  # with the bucket's bits enough: a chance match only costs a later look
        rows = [(int(b), low[start:end].tobytes(), owners[start:end].tobytes(), part.tobytes())
                for b, start, end, part in zip(used, edges, [*edges[1:], len(low)], np.array_split(marked, max(1, len(used))))]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, kinds)],
                                          ["bucket", "hashes", "owners", "live"])

    kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, keys, live, size, seen, known = [], [], [], 0, set(), _WordHashes()
        for batch in batches:
            for value in batch[0]:
                members = shingle_set(value.as_py(), known)
                key = _set_key(members)
                if not len(members) or key in seen:
                    continue  # equal sets are one set
                seen.add(key)
                found, short = segment_hashes(members)
                hashes.append(found)
                keys.append(key)
                size += len(found)
                if short:
                    live.append(key)
                if size >= FLUSH:
                    yield pack(hashes, keys, live)
                    hashes, keys, live, size, seen = [], [], [], 0, set()
        yield pack(hashes, keys, live)

    return (docs.filter(F.col(text).isNotNull()).select(F.col(text).cast("binary"))
            .mapInArrow(run, "bucket int, hashes binary, owners binary, live binary"))


def _shared(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of sorted hashes: where each first stands, and the owners of those that several sets have."""
    if not len(hashes):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    several = np.minimum.reduceat(owners, first) != np.maximum.reduceat(owners, first)
    sizes = np.diff(np.append(first, len(hashes)))
    return first, owners[np.repeat(several, sizes)]


def sets_with_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """``set_key`` and ``signals`` of every set that shares segment hashes with others.

    A set with fewer than ``least_signals`` has no similar one for certain.
    """
    buckets = 1 << max(3, (4 * docs.rdd.getNumPartitions()).bit_length())

    def find(table: pa.Table) -> pa.Table:
        def whole(name: str, kind: str) -> np.ndarray:
            return np.concatenate([np.frombuffer(v.as_py(), kind) for v in table[name]] or [np.empty(0, kind)])

        hashes, owners = whole("hashes", "<u4"), whole("owners", "<i8")
        order = np.argsort(hashes, kind="stable")
        _, shared = _shared(hashes[order], owners[order])
        keys, signals = np.unique(np.concatenate([shared, whole("live", "<i8")]), return_counts=True)
        return pa.table({"set_key": keys, "signals": signals})

    return (_signals(docs, text, buckets).groupBy("bucket").applyInArrow(find, "set_key long, signals long")
            .groupBy("set_key").agg(F.sum("signals").alias("signals")))


def _measured(docs: DataFrame, id_col: str, text: str, members: bool) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (null: empty set), the signals ``needed``, and the members if asked for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in batches:
            sets = [shingle_set(value.as_py() or b"", known) for value in batch[1]]
            columns = [batch[0], pa.array([len(s) for s in sets], pa.int64()),
                       pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64()),
                       pa.array([min(least_signals(len(s)), ALWAYS) for s in sets], pa.int64())]
            if members:
                flat = np.concatenate([*sets, np.empty(0, np.uint64)]).view(np.int64)
                ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
                columns.append(pa.ListArray.from_arrays(ends, flat))
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "n_shingles", "set_key", "needed", "members"][: 4 + members]
    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text).cast("binary"))
            .mapInArrow(run, "doc_id long, n_shingles long, set_key long, needed long" + ", members array<long>" * members))


def _small_side(frame: DataFrame) -> DataFrame:
    """A stored list of ids: broadcast if it is short enough, else joined by a shuffle."""
    return F.broadcast(frame) if frame.count() <= BROADCAST_ROWS else frame


def _rare_members(sets: DataFrame) -> DataFrame:
    """The rarest members of each set, as many as must hold one that a similar set shares.

    ``member``, ``set_key``, ``n``, ``place`` in the set's order of rarity, and
    ``central``: how much of the set other sets have too.
    """
    owned = sets.select("set_key", F.col("n_shingles").alias("n"), F.explode("members").alias("member"))
    shares = owned.groupBy("member").agg(F.count(F.lit(1)).alias("df")).filter("df > 1")
    shared = (owned.join(shares, "member").groupBy("set_key", "n")
              .agg(F.sort_array(F.collect_list(F.struct("df", "member"))).alias("shared")))
    alone = F.col("n") - F.size("shared")
    looked_at = F.col("n") - F.ceil(F.col("n") * 3 / 4) + 1 - alone
    return (shared.filter(looked_at > 0)
            .select("set_key", "n", alone.alias("alone"), (F.size("shared") / F.col("n")).alias("central"),
                    F.posexplode(F.slice("shared", F.lit(1), looked_at.cast("int"))).alias("at", "m"))
            .select("m.member", "set_key", "n", (F.col("alone") + F.col("at")).alias("place"), "central"))


def _can_link(a: str, b: str):
    """Whether what follows a common member leaves room for enough further ones."""
    return F.expr(f"7 * least({a}.n - {a}.place, {b}.n - {b}.place) >= 3 * ({a}.n + {b}.n)")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of sets whose similarity is 0.75 or more."""
    left = sets.select(F.col("set_key").alias("a"), F.col("members").alias("of_a"))
    right = sets.select(F.col("set_key").alias("b"), F.col("members").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "a").join(right, "b")
            .filter(100 * common >= 75 * (F.size("of_a") + F.size("of_b") - common)).select("a", "b"))


def link_sets(sets: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the stored sets that are similar to others."""
    rare = stored(_rare_members(sets), "rare-members")
    hubs = rare.groupBy("member").agg(F.max(F.struct("central", "set_key", "n", "place")).alias("hub"), F.count(F.lit(1)).alias("k"))
    hubs = hubs.filter("k > 1").select("member", "hub.*")
    stars = (rare.alias("x").join(hubs.alias("h"), "member").filter(F.expr("x.set_key <> h.set_key") & _can_link("x", "h"))
             .select(F.least("x.set_key", "h.set_key").alias("a"), F.greatest("x.set_key", "h.set_key").alias("b")).distinct())
    links = stored(_verified(stars, sets), "links")
    groups = connected_components(links)
    placed = stored(rare.join(groups, rare.set_key == groups.node, "left")
                    .withColumn("component", F.coalesce("component", "set_key")).drop("node"), "placed-members")
    main = (placed.groupBy("member", "component").agg(F.count(F.lit(1)).alias("k")).groupBy("member")
            .agg(F.max_by("component", F.struct("k", "component")).alias("main"), F.count(F.lit(1)).alias("components"))
            .filter("components > 1").select("member", "main"))
    split = placed.join(main, "member")
    others = split.filter("component <> main")
    rest = (others.alias("x").join(split.alias("y"), "member")
            .filter(F.expr("x.component <> y.component and (y.component = y.main or x.set_key < y.set_key)") & _can_link("x", "y"))
            .select(F.least("x.set_key", "y.set_key").alias("a"), F.greatest("x.set_key", "y.set_key").alias("b")).distinct())
    more = _verified(rest.join(stars, ["a", "b"], "left_anti"), sets)
    return connected_components(links.union(more))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links of similarity 0.75 or more
    lead to, the text's own included.  Null texts and texts without words have
    an empty set and link with nothing.  Repeated rows count as equal texts; a
    text without an id takes part, and its group is named by the others.
    Further columns are not read.
    """
    rows = stored(_measured(docs, id_col, text, members=False), "shingle-counts", TEXTS)
    live = stored(sets_with_candidates(docs, text), "sets-with-candidates", TEXTS)
    chosen = stored(rows.join(_small_side(live), "set_key").filter("signals >= needed").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
                    .select(F.col("doc_id").alias("chosen_id")).distinct(), "chosen-texts")
    texts = docs.join(_small_side(chosen), docs[id_col].eqNullSafe(chosen["chosen_id"]), "left_semi")
    sets = stored(_measured(texts, id_col, text, members=True).filter("set_key is not null")
                  .select("set_key", "n_shingles", "members"), "shingle-sets", TEXTS)
    again = stored(sets.groupBy("set_key").count().filter("count > 1").select("set_key"), "repeated-sets")  # of repeated ids
    sets = sets.join(again, "set_key", "left_anti").union(sets.join(again, "set_key", "left_semi").dropDuplicates(["set_key"]))
    groups = link_sets(sets)
    least = rows.filter("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("least_id"), F.count(F.lit(1)).alias("copies"))
    named = least.join(groups, least.set_key == groups.node, "left").withColumn("component", F.coalesce("component", "set_key"))
    lowest = named.filter("node is not null").groupBy("component").agg(F.min("least_id").alias("lowest_id"))
    named = (named.join(lowest, "component", "left").filter("copies > 1 or lowest_id is not null")
             .select("set_key", F.coalesce("lowest_id", "least_id").alias("component_id")))
    return (rows.join(stored(named, "group-names"), "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The texts without near copies: of each group the one with the smallest id stays.

    Rows and columns stay as they are.  Of rows that repeat a kept id one stays.
    Texts without words stay, and so do texts without an id unless their group
    has one.
    """
    groups = stored(near_duplicate_groups(docs, id_col, text), "near-duplicate-groups")
    gone = groups.filter("component_id is not null and not (doc_id <=> component_id)").select(F.col("doc_id").alias("gone_id")).distinct()
    kept = docs.join(gone, docs[id_col].eqNullSafe(gone["gone_id"]), "left_anti")
    again = groups.filter("doc_id is not null").groupBy(F.col("doc_id").alias("again_id")).count().filter("count > 1").select("again_id")
    again = stored(again, "repeated-ids")
    once = kept.join(again, kept[id_col] == again["again_id"], "left_anti")
    return once.unionByName(kept.join(again, kept[id_col] == again["again_id"], "left_semi").dropDuplicates([id_col]))
