"""The corpus queries and the pipeline on small folders of made-up tables, with results worked out beside them."""

import base64
import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from bedflow.llm import queries

SMALLEST = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def documents(spark):
    return {r.doc_id: r for r in spark.read.parquet(f"{SMALLEST}/documents.parquet").collect()}


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_packed_pieces_have_the_checksums_of_their_ids(spark, documents):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    found = queries.packed_documents(spark, SMALLEST).collect()
    assert {r.doc_id for r in found} == set(documents)
    places = defaultdict(list)
    for r in found:
        ids = tokenizer.encode(documents[r.doc_id].text or "", add_special_tokens=False).ids + [1]
        part = np.array(ids[4096 * r.piece : 4096 * (r.piece + 1)], dtype="<u4")
        assert (r.start, r.length, r.ids_crc32) == (4096 * r.piece, len(part), zlib.crc32(part.tobytes()))
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 4096


def test_kept_words_without_repeated_passages(spark, documents):
    first, expected = {}, {}
    for i in sorted(documents):
        words, gone = _words(documents[i].text), set()
        for at in range(len(words) - 49):
            if first.setdefault(tuple(words[at : at + 50]), i) < i:
                gone.update(range(at, at + 50))
        kept = " ".join(w for at, w in enumerate(words) if at not in gone)
        expected[i] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    found = queries.repeated_passage_removal(spark, SMALLEST).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == expected


def test_held_out_rows_follow_from_the_id(spark, documents):
    quality, languages = queries.document_quality(spark, SMALLEST).collect(), queries.document_languages(spark, SMALLEST).collect()
    assert {r.doc_id for r in quality} == {r.doc_id for r in languages} == set(documents)
    for r in quality:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == int(r.score >= 0.3)
    held_out = [r for r in languages if zlib.crc32(str(r.doc_id).encode()) % 3 == 1]
    assert held_out == [r for r in languages if r.held_out]
    assert np.mean([r.lang_pred == documents[r.doc_id].lang for r in held_out]) > 0.9


def test_archived_pages_refer_to_the_first_copy(spark):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{SMALLEST}/pages.parquet").collect()}
    first = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    for r in queries.archived_pages(spark, SMALLEST).collect():
        source = first[pages[r.page_id]]
        assert r.payload_digest == base64.b32encode(hashlib.sha1(pages[r.page_id]).digest()).decode() and r.payload_bytes == len(pages[r.page_id])
        assert (r.record_type, r.refers_to) == (("response", None) if source == r.page_id else ("revisit", source))


def test_pipeline_with_columns_that_its_steps_use(spark, tmp_path):
    """Made-up texts with a repeated id, copies, a shared passage and texts without words."""
    passage = " ".join(f"shared{i}" for i in range(60))
    more = " ".join(f"own{i}" for i in range(60))
    texts = [(1, f"one {passage}"), (2, f"two {passage} {more}"), (3, "a few other words"), (3, "quite another text"), (4, "a few other words"),
             (5, None), (6, "12 34"), (7, passage)]
    names = ["lang_pred", "score", "spans", "n_words", "n_removed", "kept_text", "domain", "epoch", "version"]
    table = spark.createDataFrame([(i, t, "en", "web", len(t or ""), *["x"] * len(names)) for i, t in texts],
                                  f"doc_id long, text string, lang string, source string, n_chars long, {', '.join(f'{n} string' for n in names)}")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    docs = table
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == table.columns and {r.domain for r in docs.collect()} == {"x"}, name
    kept = sorted((r.doc_id, r.text) for r in docs.collect())
    assert kept == [(1, f"one {passage}"), (2, f"two {more}"), (3, "a few other words"), (3, "quite another text")]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in packed) == [1, 2, 3, 3] and len({r.sequence_id for r in packed}) == 1
