"""Secrets in texts: assigned credentials, access keys, long hexadecimal strings, random strings.

The first three have a fixed shape.  Random strings have none, but a vocabulary
learned from ordinary text needs many tokens for them: letters and digits drawn
at random take a token for every one or two characters, words one for three or
more.  Strings with a low number of characters per token are reported, except
those that merely look random: digests of usual lengths, UUIDs and numbers.
"""

from __future__ import annotations

import base64
import functools
import re

import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS, HEX = re.compile("AKIA[A-Z0-9]{16,}"), re.compile("[0-9a-f]{24,}")
STRING = re.compile("[A-Za-z0-9+/_=-]{16,}")
#: Hexadecimal digests of 128, 160, 224, 256, 384 and 512 bits, UUIDs, and numbers with or without marks.
KNOWN = re.compile("(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
                   "|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9+/_=-]+)", re.IGNORECASE)
#: How the vocabulary's makers split texts before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


@functools.lru_cache(maxsize=2)
def _vocabulary(ranks: str) -> tiktoken.Encoding:
    """One vocabulary per Python worker, from a file of base64 tokens and their ranks."""
    with open(ranks, "rb") as file:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def secrets_of(text: str, vocabulary: tiktoken.Encoding, least_ratio: float = 2.0) -> list[tuple[int, int, int]]:
    """``(start, place in KINDS, end)`` of all secrets in a text, in order; ends are exclusive.

    Random strings are only reported where no other kind found anything.
    """
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), kind, m.end()) for kind, shape in ((1, ACCESS), (2, HEX)) for m in shape.finditer(text)]
    fixed = list(found)
    for m in STRING.finditer(text):
        if (not KNOWN.fullmatch(m[0]) and len(m[0]) < least_ratio * len(vocabulary.encode_ordinary(m[0]))
                and not any(start < m.end() and m.start() < end for start, _, end in fixed)):
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def find_secrets(text: str | Column, ranks: str, least_ratio: float = 2.0) -> Column:
    """Secrets of a text column as an array of ``(kind, start, end)``, in characters and by start.

    ``ranks`` is a vocabulary's rank file, at the same path on every machine; strings
    with fewer than ``least_ratio`` characters per token count as random.
    Null and empty texts have no secrets.
    """
    @F.arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def scan(texts: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(ranks)
        return pa.array([[{"kind": KINDS[kind], "start": start, "end": end}
                          for start, kind, end in secrets_of(t.as_py() or "", vocabulary, least_ratio)] for t in texts], SPANS)

    return scan(text)


def mask_secrets(text: str | Column, spans: str | Column, mask: str = "[secret]") -> Column:
    """The text with every found secret replaced by ``mask``; overlapping ones share a mask."""
    @F.arrow_udf("string")
    def replace(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for t, spans_of in zip(texts.to_pylist(), found.to_pylist()):
            parts, done = [], 0
            for span in spans_of or () if t else ():
                if span["start"] >= done:
                    parts += [t[done : span["start"]], mask]
                done = max(done, span["end"])
            out.append("".join(parts) + t[done:] if t else t)
        return pa.array(out, pa.string())

    return replace(text, spans)
