"""Code lengths against a plain PPM coder, and held-out accuracy."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from bedflow.llm.language import ORDER, CodeLengths, grams, identify_languages, learn_languages


def plain_length(sample: bytes, text: bytes) -> float:
    """Bits of ``text`` by the definition: longest context first, an escape for each unseen byte."""
    sample, text = b" " * ORDER + sample, b" " * ORDER + text
    counts = [Counter(sample[i - k : i + 1] for i in range(ORDER, len(sample))) for k in range(ORDER + 1)]
    bits = 0.0
    for i in range(ORDER, len(text)):
        for k in range(ORDER, -1, -1):
            context = text[i - k : i]
            below = [n for g, n in counts[k].items() if g[:-1] == context]
            if n := counts[k][text[i - k : i + 1]]:
                bits += math.log2((sum(below) + len(below)) / n)
                break
            if below:
                bits += math.log2((sum(below) + len(below)) / len(below))
        else:
            bits += 8
    return bits


def test_code_lengths_equal_a_plain_coder():
    samples = ["the cat sat on the mat and the dog too".encode(), "le chat est là où était le chien".encode()]
    found = [np.unique(grams(np.frombuffer(b" " * ORDER + s, dtype=np.uint8)), return_counts=True) for s in samples]
    keys = np.unique(np.concatenate([k for k, _ in found]))
    counts = np.zeros((len(keys), 2))
    for j, (k, n) in enumerate(found):
        counts[np.searchsorted(keys, k), j] = n
    texts = ["the chat", "là-bas, the end", "", None, "zzz", "\x00\x00"]
    got = CodeLengths(["en", "fr"], keys, counts).of_texts(texts)
    want = [[plain_length(s, (t or "").encode()) for s in samples] for t in texts]
    assert got == pytest.approx(np.array(want), rel=1e-5)


def test_held_out_accuracy_and_odd_texts(spark):
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    model = learn_languages(documents.filter("doc_id % 2 = 0"))
    found = identify_languages(documents.filter("doc_id % 2 = 1"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95
    assert all(0 <= r.score <= 1 for r in found)
    odd = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "12 $%_ 3", 5), (4, "é", 5), (5, "½ ² Ⅷ", 5)], "doc_id long, text string, score int")
    assert {r.doc_id: r.lang_pred == "und" for r in identify_languages(odd, model).collect()} == {1: True, 2: True, 3: True, 4: False, 5: True}
    nothing = learn_languages(documents.limit(0))
    assert {r.lang_pred for r in identify_languages(odd, nothing).collect()} == {"und"}


def test_sample_is_bounded_and_ignores_repeated_rows(spark):
    rng = random.Random(1)
    rows = [("x", "".join(rng.choices("abc ", k=30))) for _ in range(40)]
    table = spark.createDataFrame(rows * 3 + [("x", None), (None, "abc")], "lang string, text string")
    model = learn_languages(table, most=10)
    assert model.sample[1].sum() == 300
