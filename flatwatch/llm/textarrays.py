"""Words and their hashes for whole Arrow batches of texts, without a Python loop over words.

Texts stay in Arrow's own UTF-8 buffer.  A word's hash comes from prefix sums
of a polynomial over its bytes, so a batch costs a few numpy passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15  # odd, so powers have an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20240131).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Folded bytes without digits and signs: letters stay, every other ASCII byte is a space.
LETTERS = np.full(256, 32, dtype=np.uint8)
LETTERS[97:123] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and its n + 1 offsets into them; a null is an empty text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 1 << 20,
           most_rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most ``most_rows`` and ``most_bytes`` of text, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start = filled = 0
    for i, size in enumerate(sizes):
        if i > start and (filled + size > most_bytes or i - start == most_rows):
            yield batch.slice(start, i - start)
            start, filled = i, 0
        filled += int(size)
    if len(sizes) > start:
        yield batch.slice(start)


@dataclass
class Words:
    """Words of a batch: byte range, 64-bit hash of the case-folded word, and the text they belong to."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    text: np.ndarray


def fold(raw: np.ndarray) -> np.ndarray:
    """Lower-case ASCII and Latin-1 letters in UTF-8 bytes."""
    low = LOWER[raw]
    if len(raw) > 1:
        upper = (raw[:-1] == 0xC3) & (raw[1:] >= 0x80) & (raw[1:] <= 0x9E) & (raw[1:] != 0x97)
        low[1:][upper] += 0x20
    return low


def unspaced(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where characters of scripts without spaces start, and which bytes are East Asian punctuation.

    These are Chinese characters, kana, Thai, Lao, Burmese and Khmer, all of three or four UTF-8 bytes.
    """
    lead = np.flatnonzero(raw >= 0xE0)
    padded = np.concatenate([raw, np.zeros(2, np.uint8)])
    a, b, c = padded[lead], padded[lead + 1], padded[lead + 2]
    marks = ((a == 0xE3) & (b == 0x80) & ((c <= 0x84) | (c >= 0x88))) | (
        (a == 0xEF) & (((b == 0xBC) & ((c <= 0x8F) | (c >= 0x9A) & (c <= 0xA0))) | ((b == 0xBD) & (c >= 0x9B) & (c <= 0xA5))))
    alone = ((a >= 0xE3) & (a <= 0xE9) | (a == 0xE0) & (b >= 0xB8) & (b <= 0xBB) | (a == 0xF0) & (b >= 0xA0)
             | (a == 0xE1) & ((b >= 0x80) & (b <= 0x82) | (b == 0x9E) | (b == 0x9F))) & ~marks
    punctuation = np.zeros(len(raw) + 2, dtype=bool)
    for k in range(3):
        punctuation[lead[marks] + k] = True
    return lead[alone], punctuation[:len(raw)]


def words_of(raw: np.ndarray, offsets: np.ndarray, is_word: np.ndarray, split_unspaced: bool = False) -> Words:
    """Runs of bytes for which the 256-entry table ``is_word`` is true, never across two texts.

    With ``split_unspaced``, each character of a script without spaces is a word.
    """
    inside = is_word[raw]
    cuts = offsets[1:-1]
    if split_unspaced:
        alone, punctuation = unspaced(raw)
        inside &= ~punctuation
        cuts = np.concatenate([cuts, alone, alone + np.where(raw[alone] >= 0xF0, 4, 3)])
    if not inside.any():
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), none)
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = cuts[(cuts > 0) & (cuts < len(raw))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[fold(raw)] * powers(BASE, len(raw)), out=sums[1:])
    hashed = mix((sums[end] - sums[start]) * powers(INVERSE, len(raw))[start])
    return Words(start, end, hashed, np.searchsorted(offsets, start, side="right") - 1)


def byte_table(letters: bool = True, digits: bool = True) -> np.ndarray:
    """Which bytes belong to a word: ASCII letters or digits, and every byte of a non-ASCII character."""
    table = np.zeros(256, dtype=bool)
    table[128:] = letters
    if letters:
        table[65:91] = table[97:123] = True
    if digits:
        table[48:58] = True
    return table
