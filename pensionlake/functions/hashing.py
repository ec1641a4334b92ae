"""Stable identifiers derived from names, built from native hash functions.

The temporary company id is ``IN`` + Base32 of the first 10 bytes of
HMAC-SHA1(salt, name).  HMAC is expressed as two nested ``sha1`` calls over
binary concatenations with the padded key, and Base32 via ``conv`` to base
32 plus a ``translate`` onto the RFC 4648 alphabet, so no Python runs per row.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

from pensionlake.functions.text import col_, strip_ws

SHA1_BLOCK = 64
# Digits produced by conv(..., 32) and the RFC 4648 Base32 alphabet.
CONV_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
RFC4648_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
# Names that never get a temporary id.
NO_ID_NAMES = ("", "0", "空白")


def _padded_keys(salt: str) -> tuple[bytes, bytes]:
    key = salt.encode("utf-8")
    if len(key) > SHA1_BLOCK:
        key = hashlib.sha1(key).digest()
    key = key.ljust(SHA1_BLOCK, b"\x00")
    inner = bytes(b ^ 0x36 for b in key)
    outer = bytes(b ^ 0x5C for b in key)
    return inner, outer


def hmac_sha1_hex(message: Column, salt: str) -> Column:
    """Hex HMAC-SHA1 of a UTF-8 string column under ``salt``."""
    inner_key, outer_key = _padded_keys(salt)
    inner = F.unhex(F.sha1(F.concat(F.lit(inner_key), F.encode(message, "UTF-8"))))
    return F.sha1(F.concat(F.lit(outer_key), inner))


def _base32_40bits(hex10: Column) -> Column:
    digits = F.lpad(F.conv(hex10, 16, 32), 8, "0")
    return F.translate(digits, CONV_BASE32_DIGITS, RFC4648_BASE32)


def temp_company_id(name, salt: str) -> Column:
    """'IN' + Base32 (no padding) of the first 10 HMAC-SHA1 bytes; null for blanks."""
    n = col_(name)
    digest = hmac_sha1_hex(n, salt)
    b32 = F.concat(_base32_40bits(F.substring(digest, 1, 10)),
                   _base32_40bits(F.substring(digest, 11, 10)))
    no_id = n.isNull() | strip_ws(n).isin(list(NO_ID_NAMES)) | (n == "空白")
    return F.when(~no_id, F.concat(F.lit("IN"), b32))


def legacy_hash_code(name, is_branch: bool = False) -> Column:
    """'GM' (or 'GC' for a branch) + first 14 upper-case hex digits of MD5."""
    n = strip_ws(name)
    prefix = "GC" if is_branch else "GM"
    return F.when(n != "", F.concat(F.lit(prefix), F.upper(F.substring(F.md5(F.encode(n, "UTF-8")), 1, 14))))
