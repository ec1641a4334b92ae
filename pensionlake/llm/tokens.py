"""Exact token ids of texts, several times faster than encoding whole texts.

Most words of a corpus repeat, so ids are looked up per blank-separated chunk
and per letter run, and only unseen runs go through the vocabulary's merges.
That is exact for vocabularies that drop white space before merging.
"""

from __future__ import annotations

import functools
import json
import re
import struct
import unicodedata
from collections.abc import Callable

import regex
from tokenizers import Tokenizer

KEPT_CHUNKS = 300_000
KEPT_RUNS = 500_000
#: Characters that libraries may normalise, lower-case or count as blanks differently.
NEEDS_CARE = re.compile("[^\x21-\x7e\u00a1-\u024f]|\u0130").search


class WordEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids.

    Chunks between blanks never share a token, and within a chunk neither do
    the matches of the vocabulary's split pattern.  The first chunks and runs
    seen are kept (frequent ones come early); later ones are encoded anew, so
    memory stays bounded.  Chunks naming a special token, and vocabularies
    with other normalising steps, are left to the tokenizer itself.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = [token["content"] for token in spec.get("added_tokens", [])]
        steps = [s["type"] for s in (spec.get("normalizer") or {}).get("normalizers", [])]
        splits = [s for s in (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
                  if s["type"] == "Split"]
        self.by_runs = steps == ["NFC", "Replace", "Lowercase"] and len(splits) == 1
        if not self.by_runs:
            raise ValueError(f"{path} doesn't drop white space and split words by a pattern")
        self.runs_of = regex.compile(splits[0]["pattern"]["Regex"]).findall
        self.letters = _byte_letters()
        self.chunks = Kept(self.chunk, KEPT_CHUNKS)
        self.runs = Kept(self.run, KEPT_RUNS)

    def __call__(self, text: str) -> bytes:
        return b"".join(map(self.chunks.__getitem__, text.replace("\n", " ").split(" ")))

    def chunk(self, word: str) -> bytes:
        if NEEDS_CARE(word) or "<|" in word and any(token in word for token in self.special):
            return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        plain = word.lower() if word.isascii() else unicodedata.normalize("NFC", word).lower()
        if plain.isalpha():
            return self.runs[plain]
        if plain[:-1].isalpha() and plain[-1] in ".,":
            return self.runs[plain[:-1]] + self.runs[plain[-1]]
        return b"".join(map(self.runs.__getitem__, self.runs_of(plain)))

    def run(self, run: str) -> bytes:
        mapped = run if run.isascii() else run.encode().decode("latin-1").translate(self.letters)
        return _packed([token.id for token in self.tokenizer.model.tokenize(mapped)])


class Kept(dict):
    """A function's results for the first ``most`` short arguments seen."""

    def __init__(self, function: Callable[[str], bytes], most: int):
        self.function, self.most = function, most

    def __missing__(self, word: str) -> bytes:
        value = self.function(word)
        if len(self) < self.most and len(word) < 40:
            self[word] = value
        return value


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write a byte as a printable character: printable
    Latin-1 bytes as themselves, the others from U+0100 on in byte order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(256 + place) for place, byte in enumerate(others)}


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder per Python worker and vocabulary file."""
    return WordEncoder(path)
