"""Words of whole texts as 64-bit codes, computed for many documents at once.

A word is a run of bytes other than space and the control characters 0x09 to 0x0D; A-Z count as a-z
where a caller asks for it. Two equal words have equal codes in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_ODD = 0x9E3779B97F4A7C15  # an odd multiplier with well-spread bits
_INVERSE = pow(_ODD, -1, 1 << 64)
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, np.uint64)
_BYTE_CODES[SPACES] = 0
_FOLDED = _BYTE_CODES.copy()
_FOLDED[65:91] = _BYTE_CODES[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


_UP = _powers(_ODD, 2 * BLOCK_BYTES)
_DOWN = _powers(_INVERSE, 2 * BLOCK_BYTES)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes; different codes stay different."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text, b"" for null."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def _pieces(text: bytes) -> Iterator[bytes]:
    """A long text in pieces that end at white space; a single word longer than a block stays whole."""
    at = 0
    while len(text) - at > BLOCK_BYTES:
        window = SPACES[np.frombuffer(text, np.uint8, BLOCK_BYTES, at)]
        cut = at + BLOCK_BYTES - int(window[::-1].argmax()) if window.any() else at
        if cut == at:
            later = SPACES[np.frombuffer(text, np.uint8, offset=at)]
            cut = at + int(later.argmax()) + 1 if later.any() else len(text)
        yield text[at:cut]
        at = cut
    yield text[at:]


def _hash(parts: list[bytes], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words in the parts, and the number of words of each part."""
    data = np.frombuffer(b" ".join([b"", *parts, b""]), np.uint8)
    space = SPACES[data]
    edge = space[1:] != space[:-1]
    edges = np.flatnonzero(edge) + 1
    starts, ends = edges[::2], edges[1::2]
    up, down = (_UP, _DOWN) if len(data) <= len(_UP) else (_powers(_ODD, len(data)), _powers(_INVERSE, len(data)))
    sums = table[data]
    sums *= up[: len(data)]
    np.cumsum(sums, out=sums)
    codes = mix((sums[ends - 1] - sums[starts - 1]) * down[starts])
    offsets = np.cumsum([0] + [len(p) + 1 for p in parts])
    return codes, np.diff(np.searchsorted(starts, offsets + 1))


def word_codes(texts: list[bytes], fold: bool = True) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of consecutive texts: index of the first text, codes of all words, words per text."""
    table = _FOLDED if fold else _BYTE_CODES
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        if held and size + len(text) > BLOCK_BYTES:
            yield first, *_hash(held, table)
            first, held, size = i, [], 0
        if len(text) > BLOCK_BYTES:
            codes = [_hash([piece], table)[0] for piece in _pieces(text)]
            whole = np.concatenate(codes)
            yield i, whole, np.array([len(whole)])
            first = i + 1
        else:
            held.append(text)
            size += len(text) + 1
    if held:
        yield first, *_hash(held, table)
