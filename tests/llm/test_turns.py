"""Prefix tries against a trie built in one dictionary."""

import hashlib
import random
from collections import defaultdict

import pytest

from bedflow.llm import turns
from bedflow.llm.turns import conversation_trie, numbered

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def expected(conversations):
    members = defaultdict(list)
    for conv, line in conversations.items():
        for d in range(len(line) + 1):
            members[line[:d]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        leaves, saved = 0, (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return max(leaves, 1), saved

    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        yield (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), *below(node),
               hashlib.sha256(ends.encode()).hexdigest())


# Chat turns made up for the test: few different ones, so that conversations share beginnings.
def invented_conversations():
    rng = random.Random(3)
    says = [("user", "Hi"), ("user", "Hello, é"), ("assistant", ""), ("", "Hi"), ("assistant", "Yes"), ("user", "No \U0001f642")]
    found = {}
    for c in rng.sample(range(-20, 5000), 400):
        length = rng.choice([0, 1, 2, 3, 5, 12])
        found[c] = tuple(rng.choices(says, weights=[20, 1, 1, 1, 2, 1], k=length))
    for c in range(6000, 6150):
        found[c] = (says[0],) * 4
    found[7000] = (says[1],) * 9
    return found


@pytest.mark.parametrize(("held", "joined"), [(4096, 1000), (3, 7)])
def test_nodes_equal_those_of_one_dictionary(spark, monkeypatch, held, joined):
    monkeypatch.setattr(turns, "HELD_TURNS", held)
    monkeypatch.setattr(turns, "_JOINED", joined)
    conversations = invented_conversations()
    rows = [(c, i if i else None, role or None, text or None, 0) for c, line in conversations.items() for i, (role, text) in enumerate(line)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "x", 0)], SCHEMA)
    found = conversation_trie(table, spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected(conversations), key=str)


def test_repeated_rows_and_empty_tables(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
    table = spark.createDataFrame([(1, 0, "user", "a", 0), (1, 0, "user", "a", 0), (2, None, "user", "a", 0)], SCHEMA)
    found = sorted((r.conv_id, r.depth, r.n_convs, r.saved_tokens) for r in conversation_trie(table).collect())
    assert found == [(1, 0, 2, 1), (1, 1, 2, 1), (1, 2, 1, 0)]


def test_numbers_of_a_group_that_spans_ranges(spark):
    rows = [(1, i % 700) for i in range(2000)] + [(2, None), (2, 5)]
    found = numbered(spark.createDataFrame(rows, "id int, x int"), "id", ["x"], "place").collect()
    assert sorted(r.place for r in found if r.id == 1) == list(range(1, 2001))
    by_place = sorted((r.place, r.x) for r in found if r.id == 1)
    assert [x for _, x in by_place] == sorted(x for i, x in rows[:2000])
    assert sorted((r.place, r.x) for r in found if r.id == 2) == [(1, None), (2, 5)]
