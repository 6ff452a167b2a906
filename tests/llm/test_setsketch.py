"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import pytest

from bedflow.llm import setsketch
from bedflow.llm.batches import in_block_pairs

SCHEMA = "doc_id long, text string, component_id string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = [shingles(text) for _, text in rows]
    label = [doc_id for doc_id, _ in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    for _ in rows:
        for i, j in links:
            label[i] = label[j] = min(label[i], label[j])
    return {doc_id: (len(s), low, low == doc_id) for (doc_id, _), s, low in zip(rows, sets, label)}


def found(spark, rows):
    table = spark.createDataFrame([(d, t, "other") for d, t in rows], SCHEMA)
    result = setsketch.near_duplicates(table, percent=85)
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in result.collect()}


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies with few to many changed words, and odd ones."""
    rng = random.Random(11)
    texts = []
    for _ in range(12):
        base = [rng.choice("abcdefgh") * rng.randrange(1, 9) + str(rng.randrange(60)) for _ in range(rng.choice([60, 200, 700]))]
        for changes in (0, 0, 1, 1, 2, 3, 5, 8, 13, 40):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            texts.append(" ".join(copy))
    texts += [None, "", " \n ", "One two", "one\ttwo ", "two one", "é x", "É x", "a b c d e", texts[3].upper()]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_equal_those_of_all_pairs(spark, rows):
    assert found(spark, rows) == expected(rows)


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_bands_miss_few_pairs_at_the_threshold(percent):
    width = setsketch.band_width(percent / 100)
    assert (1 - (percent / 100) ** width) ** (setsketch.REGISTERS // width) < 1e-4
    assert setsketch.band_width(0.8) == 6 and setsketch.band_width(0.85) == 8


def test_families_of_many_blocks_lose_no_link(spark, rows, monkeypatch):
    monkeypatch.setattr(setsketch, "BLOCK_SETS", 3)
    assert found(spark, rows[:60]) == expected(rows[:60])


def test_a_large_family_of_copies_with_strangers_in_its_bands(spark, monkeypatch):
    monkeypatch.setattr(setsketch, "BLOCK_SETS", 4)
    # Made-up texts: 40 near copies, and 12 texts at about the threshold to them and to each other.
    base = [f"w{i}" for i in range(300)]
    copies = [" ".join([*base[:i * 7], "changed", *base[i * 7 + 1:]]) for i in range(40)]
    others = [" ".join([*base[:i * 2], *(f"n{i}-{j}" for j in range(15 + 2 * i)), *base[15 + 4 * i:]]) for i in range(12)]
    rows = list(enumerate(others[:6] + copies + others[6:]))
    assert found(spark, rows) == expected(rows)


def test_documents_are_read_once_for_sketches_and_once_for_texts(spark, rows, monkeypatch):
    monkeypatch.setattr(setsketch, "BLOCK_SETS", 3)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    documents = spark.createDataFrame(rows[:60], "doc_id long, text string").mapInArrow(counted, "doc_id long, text string")
    assert setsketch.near_duplicates(documents, percent=85).count() == 60
    assert read.value == 2 * 60


def test_hubs_meet_all_rows_and_the_others_only_hubs(spark):
    rows = spark.range(40).selectExpr("id", "id % 8 as block", "2 as hubs", "8 as parts")
    tasks = {}
    for r in in_block_pairs(rows).collect():
        tasks.setdefault((r.block_a, r.block_b), set()).add(r.id)
    met = {(a, b) for ids in tasks.values() for a in ids for b in ids}
    assert {(a, b) for a in range(40) for b in range(40) if a % 8 < 2 or b % 8 < 2} <= met
    assert sum(map(len, tasks.values())) == 10 * 8 + 30 * 2


def test_empty_table_and_null_ids(spark):
    assert found(spark, []) == {}
    table = spark.createDataFrame([(None, "a b c", ""), (4, "a b c", ""), (4, "a b c", "")], SCHEMA)
    got = sorted(map(tuple, setsketch.near_duplicates(table).collect()), key=str)
    assert got == [(4, 1, 4, True), (4, 1, 4, True), (None, 1, None, True)]
