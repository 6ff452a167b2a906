"""Language identification by prediction by partial matching (PPM) over bytes.

Each language has a tree of byte contexts, built from a bounded sample of texts.  The
code length of a byte is that of its count in the longest known context.  A byte
that was never seen there costs an escape and is then coded in the next shorter
context, down to equal chances for all bytes.  The counts do not change while
texts are scored, so a code length depends on a byte and the few before it only,
and is looked up in a table.  The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bedflow.llm.wordhash import groups

ORDER = 3
UNKNOWN = "und"
_SLOT_BITS = 21
_LEAD = b" " * ORDER


def grams(data: np.ndarray) -> np.ndarray:
    """Each byte with the ORDER bytes before it, as one integer; the first ORDER bytes only lead in."""
    g = data[ORDER:].astype(np.uint32)
    for back in range(1, ORDER + 1):
        g |= data[ORDER - back : len(data) - back].astype(np.uint32) << np.uint32(8 * back)
    return g


class _Context:
    """Code lengths at one order for all languages: of the bytes seen, and of escapes."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.keys, self.contexts = keys, np.unique(keys >> np.uint32(8))
        row = np.searchsorted(self.contexts, keys >> np.uint32(8))
        total, distinct = np.zeros((2, len(self.contexts), counts.shape[1]))
        np.add.at(total, row, counts)
        np.add.at(distinct, row, counts > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            self.seen = np.where(counts > 0, np.log2((total + distinct)[row] / counts), np.inf)
            self.escape = np.where(total > 0, np.log2((total + distinct) / distinct), 0.0)


class CodeLengths:
    """Code lengths in bits of every gram under each language's frozen statistics."""

    def __init__(self, languages: list[str], keys: np.ndarray, counts: np.ndarray):
        """``counts[i, j]``: how often gram ``keys[i]`` occurs in the sample of language j."""
        self.languages, self.sample = languages, (keys, counts)
        self.orders = []
        for order in range(ORDER + 1):
            short, row = np.unique(keys & np.uint32((1 << 8 * (order + 1)) - 1), return_inverse=True)
            total = np.zeros((len(short), len(languages)))
            np.add.at(total, row, counts)
            self.orders.append(_Context(short, total))
        # Known grams by hash; where two meet, one is worked out anew each time.
        self.slot_keys = np.zeros(1 << _SLOT_BITS, dtype=np.uint32)
        self.slot_bits = np.zeros((1 << _SLOT_BITS, len(languages)), dtype=np.float32)
        slots = self._slots(keys)
        self.slot_keys[slots] = keys
        self.slot_bits[slots] = self.exact(self.slot_keys[slots])
        self.slot_bits[0] = self.exact(self.slot_keys[:1])

    def __reduce__(self):
        # Tasks get the counts, which are far smaller than the tables made from them.
        return CodeLengths, (self.languages, *self.sample)

    @staticmethod
    def _slots(g: np.ndarray) -> np.ndarray:
        return (g * np.uint32(0x9E3779B1)) >> np.uint32(32 - _SLOT_BITS)

    def exact(self, g: np.ndarray) -> np.ndarray:
        """Code lengths by walking the contexts from the longest on."""
        bits = np.zeros((len(g), len(self.languages)))
        waiting = np.ones(bits.shape, dtype=bool)
        for order in range(ORDER, -1, -1):
            level, short = self.orders[order], g & np.uint32((1 << 8 * (order + 1)) - 1)
            at = np.minimum(np.searchsorted(level.keys, short), len(level.keys) - 1)
            seen = np.where((level.keys[at] == short)[:, None], level.seen[at], np.inf)
            ctx = np.minimum(np.searchsorted(level.contexts, short >> np.uint32(8)), len(level.contexts) - 1)
            escape = np.where((level.contexts[ctx] == short >> np.uint32(8))[:, None], level.escape[ctx], 0.0)
            found = waiting & np.isfinite(seen)
            bits += np.where(found, seen, np.where(waiting, escape, 0.0))
            waiting &= ~found
        return bits + waiting * 8.0

    def of_texts(self, texts: list[str | None]) -> np.ndarray:
        """Code length of each whole text in each language."""
        total = np.zeros((len(texts), len(self.languages)))
        for start, end in groups(texts):
            encoded = [_LEAD + t.encode("utf-8", "surrogatepass") if t else _LEAD for t in texts[start:end]]
            sizes = np.array([len(e) for e in encoded])
            first = np.cumsum(sizes) - sizes
            g = grams(np.frombuffer(b"".join([*encoded, _LEAD]), dtype=np.uint8))
            slots = self._slots(g)
            bits = self.slot_bits[slots]
            missing = np.flatnonzero(self.slot_keys[slots] != g)
            distinct, row = np.unique(g[missing], return_inverse=True)
            bits[missing] = self.exact(distinct)[row]
            # The last grams of a text reach into the next one.
            bits[np.subtract.outer(first + sizes, np.arange(1, ORDER + 1)).ravel()] = 0
            total[start:end] = np.add.reduceat(bits, first, axis=0, dtype=np.float64)
        return total


def learn_languages(documents: DataFrame, most: int = 500) -> CodeLengths | None:
    """Statistics of every language in ``lang``, from at most ``most`` texts of each.

    ``documents`` needs ``text`` and ``lang``; rows where one is NULL or empty are ignored.
    The texts are those with the smallest hashes.  None if no text is left.
    """
    rows = documents.filter("text != '' and lang != ''").select("lang", "text", F.xxhash64("text").alias("place"))
    # The cut is found on hashes alone, so texts beyond it are never moved.
    # Slices are ranked first, so that one task gets a bounded number of hashes for a language.
    ranked = rows.select("lang", "place", F.pmod("place", F.lit(256)).alias("slice")).distinct()
    for keys in (["lang", "slice"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy("place"))).filter(F.col("rank") <= most)
    last = {r["lang"]: r["place"] for r in ranked.groupBy("lang").agg(F.max("place").alias("place")).collect()}
    if not last:
        return None
    languages = sorted(last)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                keys, counts = np.unique(grams(np.frombuffer(_LEAD + text.encode("utf-8", "surrogatepass"), dtype=np.uint8)), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([languages.index(lang)] * len(keys), pa.int32()), pa.array(keys.astype(np.int64)), pa.array(counts)],
                    names=["language", "gram", "count"])

    cut = F.lit(False)
    for lang, place in last.items():
        cut = cut | ((F.col("lang") == lang) & (F.col("place") <= place))
    sample = rows.filter(cut).dropDuplicates(["lang", "place"]).select("lang", "text")
    found = sample.mapInArrow(run, "language int, gram long, count long").groupBy("language", "gram").agg(
        F.sum("count").alias("count")).toArrow()
    keys, row = np.unique(found["gram"].to_numpy().astype(np.uint32), return_inverse=True)
    counts = np.zeros((len(keys), len(languages)))
    counts[row, found["language"].to_numpy()] = found["count"].to_numpy()
    return CodeLengths(languages, keys, counts)


def identify_languages(documents: DataFrame, model: CodeLengths | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row; columns of these names are replaced.

    The score is the chance of the language if all were equally likely before the text
    was read.  Texts that are NULL or have no letter are ``und`` with score 0, as are all
    texts if there is no model.
    """
    documents = documents.drop("lang_pred", "score")
    names = documents.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            known = np.array([model is not None and bool(t) and any(map(str.isalpha, t)) for t in texts], dtype=bool)
            best, score = np.zeros(len(texts), dtype=int), np.zeros(len(texts))
            if known.any():
                bits = model.of_texts([t if k else None for t, k in zip(texts, known.tolist())])
                best = bits.argmin(axis=1)
                score = known / np.exp2(np.clip(bits.min(axis=1, keepdims=True) - bits, -1000, 0)).sum(axis=1)
            languages = [model.languages[b] if k else UNKNOWN for b, k in zip(best.tolist(), known.tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages, pa.string()), pa.array(score)],
                                             names=[*names, "lang_pred", "score"])

    return documents.mapInArrow(run, StructType(list(documents.schema)).add("lang_pred", "string").add("score", "double"))
