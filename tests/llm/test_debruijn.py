"""Repeated passages against a direct search of all windows."""

import random
import re

import pyarrow as pa

from bedflow.llm.debruijn import _cut, _digest, cut_repeats


def expected(rows, size=50):
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in rows}
    first = {}
    for d in sorted(words):
        for i in range(len(words[d]) - size + 1):
            first.setdefault(tuple(words[d][i : i + size]), d)
    result = {}
    for d, w in words.items():
        gone = set()
        for i in range(len(w) - size + 1):
            if first[tuple(w[i : i + size])] < d:
                gone.update(range(i, i + size))
        result[d] = (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    return result


def invented_rows():
    """Made-up texts that share passages of many lengths, repeat their own words, or are copies."""
    rng = random.Random(7)

    def word():
        return f"w{rng.randrange(5000)}"

    passages = [[word() for _ in range(n)] for n in (30, 49, 50, 51, 70, 120, 300)]
    line = "the same short line again and again".split()
    rows = []
    for _ in range(70):
        text = [word() for _ in range(rng.randrange(80))]
        for _ in range(rng.randrange(4)):
            p = rng.choice(passages)
            cut = rng.randrange(len(p) // 2)
            text += p[cut:] if rng.random() < 0.5 else p
            text += [word() for _ in range(rng.randrange(40))]
        if rng.random() < 0.2:
            text += line * rng.randrange(5, 30)
        rows.append(rng.choice([" ", "\n", " \t"]).join(text))
    rows += [rows[3], rows[3], None, "", "few words", " " + rows[5] + "\n", rows[6].upper()]
    rng.shuffle(rows)
    return list(enumerate(rows))


def found(spark, rows):
    table = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, spans int")
    return {r.doc_id: (r.n_words, r.n_removed, " ".join(re.findall(r"[^\x20\x09-\x0D]+", r.kept_text or "")))
            for r in cut_repeats(table).collect()}


def test_removed_words_equal_a_direct_search(spark):
    rows = invented_rows()
    assert found(spark, rows) == expected(rows)


def test_empty_table_and_repeated_or_missing_ids(spark):
    assert found(spark, []) == {}
    text = " ".join(f"x{i}" for i in range(60))
    table = spark.createDataFrame([(None, text), (2, text), (2, text), (3, text)], "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.n_removed) for r in cut_repeats(table).collect()))
    assert got == [(0, 0), (2, 0), (2, 0), (3, 60)]


def test_rows_with_one_id_and_different_texts(spark):
    """Made-up texts: each row loses what an earlier document holds, and none what only its own id holds."""
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(1, a), (2, b), (2, f"few {a} words"), (2, "short"), (3, f"{c} {b}"), (3, c), (4, f"{a} {c}")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.text): r.n_removed for r in cut_repeats(table).collect()}
    assert [got[r] for r in rows] == [0, 0, 60, 0, 60, 0, 120]


def test_words_that_differ_from_their_source_stay():
    batch = pa.RecordBatch.from_pylist([{"text": "a b c d", "spans": [{"start": 0, "windows": 1, "words": _digest(["a", "b"])},
                                                                     {"start": 2, "windows": 1, "words": _digest(["x", "y"])}]}])
    assert [r["kept_text"] for b in _cut(2)([batch]) for r in b.to_pylist()] == ["c d"]
