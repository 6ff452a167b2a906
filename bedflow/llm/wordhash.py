"""Vectorised hashing of words and of runs of consecutive words, inside one task.

Words are maximal runs of bytes other than ASCII white space (0x20, 0x09-0x0D) in
the UTF-8 text.  All hashes are polynomial sums modulo 2**64, so the hash of any
run is a difference of two prefix sums; nothing loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_BASE = 0xC2B2AE3D27D4EB4F | 1
# Texts are hashed in groups of about this many characters, so that the
# temporary arrays stay small; a longer text forms a group of its own.
GROUP_CHARS = 1 << 18

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LETTER = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LETTER_LOWER = _LETTER[_LOWER]


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up = self._table(self.base, size)
            self.down = self._table(self.inverse, size)
        return self.up, self.down

    @staticmethod
    def _table(base: int, size: int) -> np.ndarray:
        out = np.full(size, base, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)


_byte_powers, _word_powers = _Powers(_BASE), _Powers(_WORD_BASE)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def groups(texts: Sequence[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges [from, to) of neighbouring texts of about GROUP_CHARS characters each."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text) if text else 0
        if size and size + n > GROUP_CHARS:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def split_words(texts: Sequence[str | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, where each text's words start, the joined bytes, and where each word starts and ends there.

    The second array has one entry more than there are texts.  NULL counts as
    empty.  With ``lower`` the letters A-Z are hashed as a-z.
    """
    encoded = [t.encode("utf-8", "surrogatepass") if t else b"" for t in texts]
    data = np.frombuffer(b" ".join([b"", *encoded, b""]), dtype=np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    up, down = _byte_powers.get(len(data))
    sums = np.cumsum((_LETTER_LOWER if lower else _LETTER)[data] * up[: len(data)])
    words = mix((sums[ends - 1] - sums[starts - 1]) * down[starts])
    lengths = np.fromiter((len(e) + 1 for e in encoded), dtype=np.int64, count=len(encoded))
    offsets = np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)]) + 1)
    return words, offsets, data, starts, ends


def hash_words(texts: Sequence[str | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and where each text's words start; see ``split_words``."""
    return split_words(texts, lower)[:2]


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on; the last positions are absent."""
    if len(words) < length:
        return np.zeros(0, dtype=np.uint64)
    up, down = _word_powers.get(len(words) + 1)
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(words * up[: len(words)])])
    return mix((sums[length:] - sums[:-length]) * down[: len(words) - length + 1])


def hash_spans(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash of ``lengths[i]`` words from ``starts[i]`` on; for one length, the same values as hash_runs."""
    up, down = _word_powers.get(len(words) + 1)
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(words * up[: len(words)])])
    return mix((sums[starts + lengths] - sums[starts]) * down[starts])
