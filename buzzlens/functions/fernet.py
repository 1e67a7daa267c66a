"""Fernet tokens built from Spark's own functions.

A token is URL-safe base64 (with padding) of::

    0x80 | 8-byte big-endian Unix time | 16-byte IV | AES-128-CBC ciphertext | HMAC

where the HMAC is HMAC-SHA256 over everything before it. The 32-byte key's first half
signs and its second half encrypts. Spark's ``aes_encrypt`` in CBC mode draws a fresh
random IV per value and returns IV followed by ciphertext. Spark has no HMAC function,
so RFC 2104 is composed from two ``sha2`` calls over the padded key.

The ciphertext is used twice (payload and HMAC input). It is bound once through a
one-element ``transform`` so Spark cannot evaluate the encryption twice with two
different IVs. Only column values are encrypted: an encrypted literal would be
constant-folded into one IV for every row.

A key given as text becomes literals, which Spark writes into its event log. Jobs pass a
column instead, made by ``with_key`` from a one-row table, so that keys are data and
appear in no plan.
"""

from __future__ import annotations

import base64
import binascii
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = 0x80
BLOCK = 64  # SHA-256 block size in bytes


def decode_key(key: str | bytes) -> tuple[bytes, bytes]:
    """(signing key, encryption key) of a URL-safe base64 32-byte Fernet key."""
    if not key:
        raise ValueError("a Fernet key is required")
    raw = key.encode("ascii") if isinstance(key, str) else key
    try:
        decoded = base64.urlsafe_b64decode(raw)
    except (binascii.Error, ValueError) as e:
        raise ValueError("the Fernet key is not URL-safe base64") from e
    if len(decoded) != 32:
        raise ValueError("a Fernet key decodes to exactly 32 bytes")
    return decoded[:16], decoded[16:]


def _key_parts(key: str | bytes) -> dict[str, bytearray]:
    """The encryption key, and the signing key as HMAC's inner and outer pads."""
    signing_key, encryption_key = decode_key(key)
    block = signing_key.ljust(BLOCK, b"\x00")
    inner, outer = (bytearray(b ^ pad for b in block) for pad in (0x36, 0x5C))
    return {"inner": inner, "outer": outer, "cipher": bytearray(encryption_key)}


def key_table(spark: SparkSession, key: str | bytes) -> DataFrame:
    """One row with the parts of ``key``, for ``with_key``."""
    parts = _key_parts(key)
    return spark.createDataFrame([(tuple(parts.values()),)], f"key struct<{', '.join(f'{p}: binary' for p in parts)}>")


def with_key(df: DataFrame, **keys: DataFrame) -> DataFrame:
    """``df`` with a column for each key table, which the functions below take as ``key``."""
    return df.select("*", *[table.scalar().alias(name) for name, table in keys.items()])


def _parts_of(key: str | bytes | Column) -> Column | dict[str, Column]:
    return key if isinstance(key, Column) else {part: F.lit(value) for part, value in _key_parts(key).items()}


def _hmac_sha256(key: Column | dict[str, Column], message: Column) -> Column:
    inner = F.unhex(F.sha2(F.concat(key["inner"], message), 256))
    return F.unhex(F.sha2(F.concat(key["outer"], inner), 256))


def _urlsafe_b64(c: Column) -> Column:
    return F.translate(F.base64(c), "+/\r\n", "-_")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` evaluated once however often it is used."""
    return F.transform(F.array(value), use)[0]


def encrypt_column(value: Column, key: str | bytes | Column, at: int | None = None) -> Column:
    """Fernet token of the UTF-8 text of ``value``; NULL stays NULL.

    ``at`` is the Unix time stamped into every token (default: now, once per call).
    """
    parts = _parts_of(key)
    stamp = int(time.time()) if at is None else int(at)
    header = bytes([VERSION]) + stamp.to_bytes(8, "big")
    plain = value.cast("string").cast("binary")
    iv_and_ct = F.aes_encrypt(plain, parts["cipher"], F.lit("CBC"), F.lit("PKCS"))
    body = F.concat(F.lit(bytearray(header)), iv_and_ct)
    return _urlsafe_b64(_bound(body, lambda b: F.concat(b, _hmac_sha256(parts, b))))


def _urlsafe_unb64(c: Column) -> Column:
    return F.unbase64(F.translate(c, "-_", "+/"))


def _verifies(raw: Column, parts: Column | dict[str, Column]) -> Column:
    n = F.octet_length(raw)
    body = F.substring(raw, F.lit(1), n - 32)
    mac = F.substring(raw, n - 31, F.lit(32))
    return (F.substring(raw, 1, 1) == F.lit(bytearray([VERSION]))) & (_hmac_sha256(parts, body) == mac)


def verify_column(token: Column, key: str | bytes | Column) -> Column:
    """True when the token's HMAC matches under ``key`` (NULL for a NULL token)."""
    parts = _parts_of(key)
    return _bound(_urlsafe_unb64(token), lambda raw: _verifies(raw, parts))


def decrypt_column(token: Column, key: str | bytes | Column, verified: bool = False) -> Column:
    """Plain text of a token, NULL when it does not verify or decrypt under ``key``.

    ``verified`` states that the token is known to verify, which is then not checked again.
    """
    parts = _parts_of(key)

    def opened(raw: Column) -> Column:
        iv_and_ct = F.substring(raw, F.lit(10), F.octet_length(raw) - 9 - 32)
        plain = F.try_aes_decrypt(iv_and_ct, parts["cipher"], F.lit("CBC"), F.lit("PKCS")).cast("string")
        return plain if verified else F.when(_verifies(raw, parts), plain)

    return _bound(_urlsafe_unb64(token), opened)
