"""Context-triggered piecewise hashes: fingerprints that stay alike when texts are edited.

A rolling hash of a few bytes decides where a text is cut, so an edit moves only
the cuts near it.  Each chunk gives one character of a signature.  Longer texts
need longer chunks: the block size is a power of two, and a fingerprint holds
signatures for three sizes in a row so that texts of somewhat different length
still have one in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedflow.llm.neighbours import map_neighbours
from bedflow.llm.wordhash import mix

_ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", dtype=np.uint8)
_LETTER = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
WINDOW = 7
# The finest signature has at most this many chunks.
CHUNKS = 64
# Most block sizes in a chunk.
LONGEST = 8
SIZES = 3
# Signatures without a common run of this many chunks, or of half the shorter one, count as unrelated.
COMMON_RUN = 5
# Bytes hashed at once, so that a very long text needs little memory.
_STEP = 1 << 20


def _window_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the last WINDOW bytes up to each byte; the start is padded with zeros."""
    letters = _LETTER[np.concatenate([np.zeros(WINDOW - 1, dtype=np.uint8), data])]
    total = letters[WINDOW - 1 :].copy()
    for back in range(1, WINDOW):
        total += letters[WINDOW - 1 - back : len(letters) - back] << np.uint64(back * 5)
    return total * np.uint64(0x9E3779B97F4A7C15)


def _scan(data: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Piece by piece: where it starts, the window hash at each byte, and the sum of all hashes up to it."""
    before = np.zeros(1, dtype=np.uint64)
    for start in range(0, len(data), _STEP):
        lead = min(start, WINDOW - 1)
        hashes = _window_hashes(data[start - lead : start + _STEP])[lead:]
        total = before + np.cumsum(hashes ^ (hashes >> np.uint64(31)))
        yield start, hashes >> np.uint64(24), total
        before = total[-1:]


@lru_cache(maxsize=8)
def fingerprint(text: str) -> str:
    """``size:signature:signature:signature`` with the exponent of the smallest block size.

    Equal texts have equal fingerprints.  The empty text has empty signatures.  A text that
    repeats itself has either very many cuts of a size or none.  So a cut that looks like one of
    the last few doesn't count, and a chunk of LONGEST block sizes ends without a cut.
    """
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    if not len(data):
        return ":".join(["0", *[""] * SIZES])
    size = max(0, (len(data) // CHUNKS).bit_length() - 2)
    places, marks, totals = [], [], []
    for start, high, total in _scan(data):
        cuts = np.flatnonzero((high & np.uint64((1 << size) - 1)) == 0)
        places.append(start + cuts)
        marks.append(high[cuts])
        totals.append(total[cuts])
    last = total[-1:]
    places, marks, totals = map(np.concatenate, (places, marks, totals))

    def chunk_ends(exponent: int) -> tuple[np.ndarray, np.ndarray]:
        """Which cuts count at a block size, and where chunks end without a cut."""
        kept = np.flatnonzero((marks & np.uint64((1 << exponent) - 1)) == 0)
        again = np.zeros(len(kept), dtype=bool)
        for back in range(1, 5):
            again[back:] |= marks[kept[back:]] == marks[kept[:-back]]
        kept = kept[~again]
        edges = np.concatenate([[-1], places[kept], [len(data) - 1]])
        extra = np.maximum(np.diff(edges) - 1, 0) // (LONGEST << exponent)
        step = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
        return kept, np.repeat(edges[:-1], extra) + step * (LONGEST << exponent)

    while sum(map(len, chunk_ends(size))) > CHUNKS:
        size += 1
    parts = []
    for exponent in range(size, size + SIZES):
        kept, forced = chunk_ends(exponent)
        at, sums = np.append(places[kept], len(data)), [totals[kept], last]
        if len(forced):
            at = np.concatenate([at, forced])
            sums += [total[forced[(forced >= start) & (forced < start + len(total))] - start] for start, _, total in _scan(data)]
        chunks = np.diff(np.concatenate(sums)[np.argsort(at, kind="stable")], prepend=np.uint64(0))
        parts.append(_ALPHABET[(mix(chunks) >> np.uint64(58)).astype(np.int64)].tobytes().decode())
    return ":".join([str(size), *parts])


def _common_length(a: str, b: str) -> int:
    """Length of the longest common subsequence, one bit per character of ``a``."""
    where: dict[str, int] = {}
    for i, c in enumerate(a):
        where[c] = where.get(c, 0) | 1 << i
    full = (1 << len(a)) - 1
    free = full
    for c in b:
        matched = free & where.get(c, 0)
        free = (free + matched | free - matched) & full
    return len(a) - free.bit_count()


def likeness(a: str, b: str) -> float:
    """1 for equal fingerprints, else 1 minus the share of edits at the finest block size both have.

    Edits are insertions and deletions of chunks.  0 if no block size is common or
    no run of COMMON_RUN chunks is, as of texts that share nothing; half of a shorter signature will do.
    """
    if a == b:
        return 1.0
    (size_a, *parts_a), (size_b, *parts_b) = a.split(":"), b.split(":")
    shift = int(size_a) - int(size_b)
    if abs(shift) >= SIZES:
        return 0.0
    x, y = parts_a[max(0, -shift)], parts_b[max(0, shift)]
    run = min(COMMON_RUN, max(1, min(len(x), len(y)) // 2))
    runs = {x[i : i + run] for i in range(len(x) - run + 1)}
    if not any(y[i : i + run] in runs for i in range(len(y) - run + 1)):
        return 0.0
    return 2 * _common_length(x, y) / (len(x) + len(y))


def _compare(before: dict | None, row: dict, after: dict | None) -> dict:
    text, following = row["text"] or "", before["text"] or ""
    half = len(text) // 2
    edited = text[: len(text) - half] + following[:half]
    own, changed = fingerprint(text), fingerprint(edited)
    return {
        "doc_id": row["doc_id"], "n_chars": len(text),
        "edited_sha256": hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
        "fingerprint": own, "edited_fingerprint": changed,
        "near_edited": likeness(own, changed), "near_next": likeness(own, fingerprint(following)),
    }


def edit_resistance(documents: DataFrame) -> DataFrame:
    """Fingerprint every text, and the text with its second half replaced from the next document.

    The next document is that with the next smaller doc_id; after the smallest
    comes the largest.  The last floor(n / 2) characters give way to as many of the
    next text's first ones, or all of them if it is shorter.

    ``documents`` needs ``doc_id`` and ``text``.  NULL texts count as empty.  Rows
    with one doc_id follow each other in an order fixed by their text; rows without
    a doc_id come after all others.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("tie"), "text")
    return map_neighbours(
        rows, ["doc_id", "tie"], _compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
        circular=True)
