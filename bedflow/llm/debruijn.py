"""Removal of long word sequences that an earlier document already holds.

Every window of consecutive words is an edge of a de Bruijn graph: it leads from
its first words to its last ones.  A window belongs to the smallest hash among
its shorter word runs, its anchor, so equal windows have equal anchors.
Neighbouring windows with one anchor form a path.

1. Paths whose anchor occurs in one document only cannot repeat and are dropped.
2. An anchor with the same path wherever it occurs does not branch.  The path is
   then one compact row: all of it repeats, and the first document keeps it.
3. Where the paths of an anchor differ, the graph branches.  Only these paths are
   opened into single windows, re-made at their place in the source text and
   joined with the first document that holds each window.
4. Neighbouring windows from one place are joined to spans.  The words at both places, the
   source and the repeat, are compared, and what is equal is cut from the later text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bedflow.llm.wordhash import groups, hash_runs, hash_spans, hash_words
from bedflow.session import written

_WORD = re.compile("[^\\x20\\x09-\\x0D]+")
_SOURCES = pa.schema([("source", pa.struct([("doc_id", pa.int64()), ("version", pa.int64()), ("start", pa.int32())])),
                      ("windows", pa.int32()), ("words", pa.binary())])


def anchors(runs: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    low, reach = runs, 1
    while 2 * reach <= width:
        low, reach = np.minimum(low[:-reach], low[reach:]), 2 * reach
    return np.minimum(low[: len(runs) - width + 1], low[width - reach : len(runs) - reach + 1])


def _paths(window: int, anchor: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions, texts = batch.column("doc_id").to_numpy(), batch.column("version").to_numpy(), batch.column("text").to_pylist()
            for start, end in groups(texts):
                words, offsets = hash_words(texts[start:end])
                if len(words) < window:
                    continue
                low = anchors(hash_runs(words, anchor), window - anchor + 1)
                row = np.searchsorted(offsets, np.arange(len(low)), side="right") - 1
                inside = np.arange(len(low)) + window <= offsets[row + 1]
                begins = np.ones(len(low), dtype=bool)
                begins[1:] = (low[1:] != low[:-1]) | (row[1:] != row[:-1]) | ~inside[:-1]
                first = np.flatnonzero(begins & inside)
                ends = np.flatnonzero(inside & np.append(begins[1:] | ~inside[1:], True))
                count = ends - first + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[start:end][row[first]]), pa.array(versions[start:end][row[first]]), pa.array(low[first].view(np.int64)),
                     pa.array(hash_spans(words, first, count + window - 1).view(np.int64)),
                     pa.array((first - offsets[row[first]]).astype(np.int32)), pa.array(count.astype(np.int32))],
                    names=["doc_id", "version", "anchor", "path", "start", "windows"])

    return run


def _windows(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids, versions = batch.column("text").to_pylist(), batch.column("doc_id").to_numpy(), batch.column("version").to_numpy()
            paths = batch.column("paths")
            for start, end in groups(texts):
                words, offsets = hash_words(texts[start:end])
                runs = hash_runs(words, window)
                lists = paths.slice(start, end - start)
                flat = lists.flatten()
                sizes = np.diff(lists.offsets.to_numpy())
                first, count, anchor = (flat.field(k).to_numpy() for k in ("start", "windows", "anchor"))
                row = np.repeat(np.arange(end - start), sizes)
                at = np.repeat(first - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
                row, anchor = np.repeat(row, count), np.repeat(anchor, count)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[start:end][row]), pa.array(versions[start:end][row]), pa.array(anchor),
                     pa.array(runs[offsets[row] + at].view(np.int64)), pa.array(at.astype(np.int32))],
                    names=["doc_id", "version", "anchor", "window", "start"])

    return run


def _digest(words: list[str]) -> bytes:
    return hashlib.blake2b(" ".join(words).encode("utf-8", "surrogatepass"), digest_size=16).digest()


def _sources(window: int):
    """Digests of the words at the places that repeats refer to."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, version, text, places in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "version", "text", "places"))):
                words = _WORD.findall(text)
                yield pa.RecordBatch.from_pylist(
                    [{"source": {"doc_id": doc_id, "version": version, "start": p["start"]}, "windows": p["windows"],
                      "words": _digest(words[p["start"] : p["start"] + p["windows"] + window - 1])} for p in places], schema=_SOURCES)

    return run


def _cut(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                words = _WORD.findall(text or "")
                total.append(len(words))
                change = np.zeros(len(words) + 1, dtype=np.int64)
                for span in spans or []:
                    start, end = span["start"], span["start"] + span["windows"] + window - 1
                    if _digest(words[start:end]) == span["words"]:
                        change[start] += 1
                        change[end] -= 1
                if spans:
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                removed.append(total[-1] - len(words))
                kept.append(" ".join(words) if removed[-1] else text)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in batch.schema.names if c != "spans"),
                 pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=[*(c for c in batch.schema.names if c != "spans"), "n_words", "n_removed", "kept_text"])

    return run


def repeated_spans(documents: DataFrame, window_words: int = 50, anchor_words: int = 20) -> DataFrame:
    """Runs of windows that also start in a document with a smaller doc_id.

    Returns ``doc_id``, ``version`` (a hash of the text, which tells rows with one doc_id apart)
    and ``spans``: a list of (``start``, ``windows``, ``words``), the first word of a run, how many
    windows start from there on, one word apart, and a digest of the words at their source.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"), "text").filter(
        "doc_id is not null and text is not null")
    paths = documents.mapInArrow(
        _paths(window_words, anchor_words), "doc_id long, version long, anchor long, path long, start int, windows int")
    place = F.struct("doc_id", "version", "start")
    # Stored sums leave both sides of the join below to be dealt anew, so that Spark can
    # split the rows of a passage that very many documents hold.
    shared = written(paths.groupBy("anchor").agg(
        F.min(place).alias("source"), F.max("doc_id").alias("last_id"),
        (F.min("path") != F.max("path")).alias("branches")).filter("source.doc_id < last_id").drop("last_id"), "shared-anchors")
    found = written(paths.drop("path").join(shared, "anchor"), "shared-paths")

    branching = found.filter("branches").groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("paths"))
    windows = written(documents.join(branching, ["doc_id", "version"]).mapInArrow(
        _windows(window_words), "doc_id long, version long, anchor long, window long, start int"), "open-windows")
    first = written(windows.groupBy("anchor", "window").agg(F.min(place).alias("source"), F.max("doc_id").alias("last_id")).filter(
        "source.doc_id < last_id").drop("last_id"), "shared-windows")
    # Windows that follow each other at both places make one span.
    line = F.struct("source.doc_id", "source.version", (F.col("start") - F.col("source.start")).alias("ahead"))
    opened = windows.join(first, ["anchor", "window"]).filter("doc_id > source.doc_id").withColumn("_line", line).withColumn(
        "_run", F.col("start") - F.row_number().over(Window.partitionBy("doc_id", "version", "_line").orderBy("start")))
    opened = opened.groupBy("doc_id", "version", "_line", "_run").agg(
        F.min("start").alias("start"), F.count("*").cast("int").alias("windows"), F.min("source").alias("source"))
    columns = ["doc_id", "version", "start", "windows", "source"]
    compact = found.filter("not branches and doc_id > source.doc_id")
    repeats = written(compact.select(columns).unionByName(opened.select(columns)), "repeats")

    places = repeats.select("source", "windows").distinct().groupBy("source.doc_id", "source.version").agg(
        F.collect_list(F.struct("source.start", "windows")).alias("places"))
    sources = written(documents.dropDuplicates(["doc_id", "version"]).join(places, ["doc_id", "version"]).mapInArrow(
        _sources(window_words), "source struct<doc_id: long, version: long, start: int>, windows int, words binary"), "sources")
    return repeats.join(sources, ["source", "windows"]).groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("start", "windows", "words")).alias("spans"))


def cut_repeats(documents: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove every word covered by a window that also starts in a document with a smaller doc_id.

    Words are runs of characters other than ASCII white space, compared unchanged.
    Windows are judged on the given texts, not on what is left of them.

    ``documents`` needs ``doc_id`` (integer) and ``text``.  All its columns are
    returned, and ``n_words``, ``n_removed`` and ``kept_text``, which replace
    columns of these names.  ``kept_text`` is the text itself where nothing was
    removed, else the kept words joined by one space.  NULL and empty texts have
    no words.  Rows with one doc_id count as one document, whatever their texts, and
    rows without a doc_id neither lose words nor make others lose them.
    """
    documents = documents.drop("n_words", "n_removed", "kept_text", "spans")
    spans = repeated_spans(documents, window_words).withColumnsRenamed({"doc_id": "_span_id", "version": "_span_version"})
    joined = documents.join(spans, (documents["doc_id"] == spans["_span_id"]) & (F.xxhash64(documents["text"]) == spans["_span_version"]),
                            "left").drop("_span_id", "_span_version")
    schema = StructType(list(documents.schema)).add("n_words", "long").add("n_removed", "long").add("kept_text", "string")
    return joined.mapInArrow(_cut(window_words), schema)
