"""Packing token runs into as few sequences of a fixed capacity as possible.

Only the length of a run matters for packing, and there are no more lengths than
the capacity.  So the instance is a table of counts by length, whatever the size of
the corpus, and a solution is a list of patterns with the number of sequences that
follow each.

1. Dominance reduction after Martello and Toth: the longest open run and a small set
   of others are fixed together for good if no other sequence with that run could be
   better.  That is so if the run fills the sequence alone, if one other run fills the
   gap exactly, or if at most one other run fits and it is the longest that does.
2. What remains is packed best-fit, longest first: each run goes where the least room
   is left.  Equal runs and equal sequences are handled together.

Each run then finds its sequence by its number among the runs of its length.  The
numbers come from counts of slices, so no length is sorted in one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedflow.llm.wordhash import groups, split_words
from bedflow.session import written

# What a task remembers of words: slots for their hashes, room for their ids, and common
# words that others are made of.  Together about 80 MB.
_SLOT_BITS = 21
_ROOM = 1 << 24
_COMMON_WORDS = 50_000
# Words of Latin-1 letters, and a sign behind them.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


class _Words:
    """Encodes new words, most of which are plain: letters, in capitals or not, and perhaps a comma or full stop.

    If the tokenizer treats the parts of plain words alone, so do we.  Other words are encoded
    as they are: normalising may leave a letter with a mark, which tokenizers take together with
    the sign behind it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        # How byte-level vocabularies spell the letters that take two bytes.
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = str.maketrans({c: spell(c)[0][0] for c in map(chr, range(128, 256)) if c.isalpha()})
        self.signs = {sign: self.whole(sign) for sign in ("", ",", ".")}
        self.common: dict[str, list[int]] = {}
        self.parted = all(self.whole(w) == self.letters(w[:-1].lower()) + self.whole(w[-1]) for w in ("Word,", "An.", "xylem.", "Ýéß,"))

    def whole(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def letters(self, word: str) -> list[int]:
        ids = self.common.get(word)
        if ids is None:
            ids = [t.id for t in self.tokenizer.model.tokenize(word if word.isascii() else word.translate(self.spelling))]
            if len(self.common) < _COMMON_WORDS:
                self.common[word] = ids
        return ids

    def encode(self, words: list[str]) -> list[list[int]]:
        if not self.parted:
            return [self.whole(w) for w in words]
        return [self.letters(m[1].lower()) + self.signs[m[2]] if m else self.whole(w) for w, m in zip(words, map(_PLAIN.fullmatch, words))]


class WordIds:
    """Token ids of texts, put together from those of their words.

    Words are found by a 64-bit hash.  A word may push another one out of its slot, and all
    are forgotten when the room for ids is full, so memory stays the same for any text.
    """

    def __init__(self, path: str):
        self.words = _Words(path)
        self.kind = np.uint16 if self.words.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(1 << _SLOT_BITS, dtype=np.uint64)
        self.starts, self.sizes = np.zeros((2, 1 << _SLOT_BITS), dtype=np.int32)
        self.ids, self.used = np.zeros(_ROOM, dtype=self.kind), 0

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        for start, end in groups(texts):
            yield from self._encode_group(texts[start:end])

    def _encode_group(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        hashes, offsets, data, begins, ends = split_words(texts)
        distinct, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        slots = (distinct >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        starts, sizes = self.starts[slots], self.sizes[slots]
        new = np.flatnonzero(self.keys[slots] != distinct)
        if len(new):
            content = data.tobytes()
            spans = zip(begins[first[new]].tolist(), ends[first[new]].tolist())
            found = self.words.encode([content[a:b].decode("utf-8", "surrogatepass") for a, b in spans])
            sizes[new] = [len(ids) for ids in found]
            flat = np.fromiter(chain.from_iterable(found), dtype=self.kind)
            if self.used + len(flat) > len(self.ids):
                kept = np.setdiff1d(np.arange(len(distinct)), new)
                old = [self.ids[a : a + n] for a, n in zip(starts[kept].tolist(), sizes[kept].tolist())]
                self._forget()
                starts[kept] = len(flat) + np.cumsum(sizes[kept]) - sizes[kept]
                starts[new] = np.cumsum(sizes[new]) - sizes[new]
                flat, new = np.concatenate([flat, *old]), np.arange(len(distinct))
                if len(flat) > len(self.ids):
                    self.ids = np.zeros(len(flat), dtype=self.kind)
            else:
                starts[new] = self.used + np.cumsum(sizes[new]) - sizes[new]
            self.ids[self.used : self.used + len(flat)] = flat
            self.used += len(flat)
            self.keys[slots[new]], self.starts[slots[new]], self.sizes[slots[new]] = distinct[new], starts[new], sizes[new]
        counts = sizes[word].astype(np.int64)
        past = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(starts[word] - past[:-1], counts) + np.arange(past[-1])]
        for a, b in zip(past[offsets[:-1]].tolist(), past[offsets[1:]].tolist()):
            yield ids[a:b]


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096) -> DataFrame:
    """Tokenize every text, add ``end_id`` and cut it into pieces of at most ``capacity`` ids.

    ``tokenizer`` is the path of a tokenizers file, readable by every executor, whose
    tokens never span white space and ignore it: each word is then encoded once per
    task.  Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before
    it) and ``ids`` (little-endian unsigned 32-bit integers).  A NULL or empty text gives
    one piece with ``end_id`` alone.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Made anew for each task: Python workers live on, and would keep it while other jobs need the memory.
        known = WordIds(tokenizer)
        for batch in batches:
            doc_ids, pieces, starts, ids = [], [], [], []
            for doc_id, encoded in zip(batch.column("doc_id").to_pylist(), known.encode(batch.column("text").to_pylist())):
                data = encoded.astype("<u4").tobytes() + end
                for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                    doc_ids.append(doc_id)
                    pieces.append(piece)
                    starts.append(at // 4)
                    ids.append(data[at : at + 4 * capacity])
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())],
                names=["doc_id", "piece", "start", "ids"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, piece int, start long, ids binary")


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Pack runs given by length and count: (number of sequences, [(length, runs in each)])."""
    left = {n: c for n, c in counts.items() if c}
    plan = []
    lengths = sorted(left)
    # Dominance: lengths are fixed from the longest on, as long as the rule decides.
    rest = []
    while lengths:
        longest = lengths.pop()
        count, gap = left.pop(longest), capacity - longest
        while count:
            fits = [n for n in lengths if n <= gap] if lengths and lengths[0] <= gap else []
            own = longest <= gap
            if not fits and not own:
                plan.append((count, [(longest, 1)]))
                count = 0
                break
            best = longest if own else fits[-1]
            pair = (fits[0] + (fits[0] if left[fits[0]] > 1 else fits[1] if len(fits) > 1 else capacity)) if fits else 2 * longest
            if best != gap and (own or pair <= gap):
                break
            if own:
                if count > 1:
                    plan.append((count // 2, [(longest, 2)]))
                    count %= 2
                    continue
                break
            times = min(count, left[best])
            plan.append((times, [(longest, 1), (best, 1)]))
            count -= times
            left[best] -= times
            if not left[best]:
                del left[best]
                lengths.remove(best)
        if count:
            rest.append((longest, count))
    return plan + _best_fit(rest, capacity)


def _best_fit(runs: list[tuple[int, int]], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Best-fit of (length, count) in the given order, many equal sequences at a time."""
    room: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}
    for length, count in runs:
        while count:
            gap = min((g for g in room if g >= length), default=capacity)
            each = gap // length
            if gap in room:
                times, pattern = room[gap].pop()
                if not room[gap]:
                    del room[gap]
            else:
                times, pattern = -(-count // each), []
            full = min(times, count // each)
            if full:
                room.setdefault(gap - full // full * each * length, []).append((full, [*pattern, (length, each)]))
                count -= full * each
            if full < times:
                if count:
                    room.setdefault(gap - count * length, []).append((1, [*pattern, (length, count)]))
                    times, count = times - 1, 0
                if full < times and pattern:
                    room.setdefault(gap, []).append((times - full, pattern))
    return [group for groups in room.values() for group in groups]


def pack_runs(runs: DataFrame, key: list[str], capacity: int = 4096, slice_rows: int = 100_000) -> DataFrame:
    """Give every run a place: adds ``sequence_id`` and ``offset`` to the rows.

    ``runs`` needs ``length`` (1 to ``capacity``), and ``key`` names columns that tell its
    rows apart.  The runs of a sequence follow each other from offset 0 without gaps.
    """
    spark = runs.sparkSession
    runs = written(runs, "runs")
    counts = {r["length"]: r["count"] for r in runs.groupBy("length").count().collect()}
    spans, sequence = [], 0
    used = dict.fromkeys(counts, 0)
    for times, pattern in plan_sequences(counts, capacity):
        offset = 0
        for length, each in pattern:
            spans.append((length, used[length], used[length] + times * each, each, sequence, offset))
            used[length] += times * each
            offset += length * each
        sequence += times
    places = spark.createDataFrame(spans, "length long, first long, past long, each long, sequence long, place long")

    most = max(counts.values(), default=1)
    sliced = runs.withColumn("_slice", F.pmod(F.xxhash64(*key), F.lit(-(-most // slice_rows))))
    before = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy("length", "_slice").count().withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    numbered = sliced.withColumn("_number", F.row_number().over(Window.partitionBy("length", "_slice").orderBy(*key)) - 1)
    # Numbers must stay as they are when a lost task runs again.
    numbered = written(numbered.join(slices.drop("count"), ["length", "_slice"]).withColumn(
        "_number", F.col("_number") + F.col("_before")).drop("_slice", "_before"), "numbered-runs")
    inside = F.col("_number") - F.col("first")
    placed = numbered.join(places, (numbered["length"] == places["length"]) & (F.col("_number") >= F.col("first"))
                           & (F.col("_number") < F.col("past")))
    return placed.select(
        *(numbered[c] for c in runs.columns),
        (F.col("sequence") + F.floor(inside / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("place") + inside % F.col("each") * numbered["length"]).cast("long").alias("offset"))
