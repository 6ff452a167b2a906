"""Fingerprints under edits, and every text with its neighbour."""

import hashlib
import random

import pytest

from bedflow.llm import fuzzyhash
from bedflow.llm.fuzzyhash import edit_resistance, fingerprint, likeness


def invented_text(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(n))


@pytest.mark.parametrize("words", [40, 300, 5000])
def test_likeness_falls_with_the_share_of_edited_text(words):
    rng = random.Random(words)
    text, other = invented_text(rng, words), invented_text(rng, words)
    scores = [likeness(fingerprint(text), fingerprint(text[: int(len(text) * share)] + other[int(len(text) * share) : len(text)]))
              for share in (1, 0.9, 0.5, 0)]
    assert scores[0] == 1 and scores[3] == 0
    assert scores[0] > scores[1] > scores[2] > 0.25


def test_steps_of_a_long_text_do_not_change_its_fingerprint(monkeypatch):
    text = invented_text(random.Random(1), 3000)
    whole = fingerprint(text)
    fingerprint.cache_clear()
    monkeypatch.setattr(fuzzyhash, "_STEP", 1000)
    assert fingerprint(text) == whole
    fingerprint.cache_clear()


def test_odd_texts_have_fingerprints():
    for text in ("", "a", "é", "a" * 100_000, "ab" * 50_000, "\x00\n"):
        assert likeness(fingerprint(text), fingerprint(text)) == 1
        assert len(fingerprint(text)) < 200


def test_rows_meet_the_next_smaller_id(spark):
    rng = random.Random(2)
    texts = {i * 3: invented_text(rng, rng.randrange(1, 90)) for i in range(60)} | {9: None, 12: "", 15: "x"}
    table = spark.createDataFrame([(i, t, "n") for i, t in texts.items()], "doc_id int, text string, n_chars string").repartition(5)
    found = {r.doc_id: r for r in edit_resistance(table).collect()}
    order = sorted(texts, reverse=True)
    assert sorted(found) == sorted(texts)
    for doc_id, after in zip(order, order[1:] + order[:1]):
        text, following = texts[doc_id] or "", texts[after] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        row = found[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.fingerprint == fingerprint(text) and row.edited_fingerprint == fingerprint(edited)
        assert row.near_next == likeness(fingerprint(text), fingerprint(following))


def test_tables_of_no_or_one_row(spark):
    schema = "doc_id long, text string"
    assert edit_resistance(spark.createDataFrame([], schema)).collect() == []
    (row,) = edit_resistance(spark.createDataFrame([(None, "abcd")], schema)).collect()
    assert row.edited_sha256 == hashlib.sha256(b"abab").hexdigest()


@pytest.mark.parametrize("line", ["The ", "over and over again. ", "a", "one line of a menu\nand another line of it\n"])
def test_texts_that_repeat_themselves_have_many_chunks(line):
    text = (line * 9000)[:30_000]
    assert all(len(part) >= 5 for part in fingerprint(text).split(":")[1:])
    edited = text[:15_000] + invented_text(random.Random(3), 4000)[:15_000]
    assert 0.15 < likeness(fingerprint(text), fingerprint(edited)) < 1
