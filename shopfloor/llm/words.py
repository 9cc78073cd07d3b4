"""Words of whole texts as arrays of 64-bit hashes.

Two different runs of words share a hash with a probability of 2**-64 for each pair that is
compared; the operators treat equal hashes as equal words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

_MULTIPLIER = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
# Lower-cases A-Z and turns ASCII characters other than letters and digits into spaces.
_PLAIN = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in bytes(range(256)).lower()
)


def utf8(column: pa.Array) -> list[bytes | None]:
    """The texts of an Arrow string column as UTF-8 bytes."""
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


def spaced_words(text: bytes | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, A-Z in lower case."""
    return text.lower().split() if text else []


def plain_words(text: bytes | None) -> list[bytes]:
    """Runs of digits, letters and characters beyond ASCII, A-Z in lower case."""
    return text.translate(_PLAIN).split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the result depends on every bit given."""
    x = values + np.uint64((seed + 1) * _MULTIPLIER & _MASK)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` consecutive words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total += hashes[i : i + n] * np.uint64(pow(_MULTIPLIER, i + 1, 1 << 64))
    return mix(total, size)


def signed(values: np.ndarray) -> pa.Array:
    """Unsigned hashes as the long integers that Spark has."""
    return pa.array(values.view(np.int64))
