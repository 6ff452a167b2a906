"""Shares of groups after mixing, on invented sizes."""

from collections import Counter

import pytest

from bedflow.llm.mixing import leaf_budgets, mix_to_weights

LEVELS = ["domain", "lang", "source"]


def budgets(spark, leaves, weights, share):
    table = spark.createDataFrame([(*(f"={x}" for x in path), t, t * 2) for path, t in leaves],
                                  "domain string, lang string, source string, tokens long, room long")
    return {tuple(x[1:] for x in r[:3]): r.budget for r in leaf_budgets(table, LEVELS, weights, share).collect()}


def test_shortages_go_to_siblings_before_other_branches(spark):
    leaves = [(("web", "en", "a"), 1000), (("web", "en", "b"), 10), (("web", "de", "a"), 50), (("books", "en", "c"), 1000)]
    got = budgets(spark, leaves, [{}, {"en": 3}, {}], 0.5)
    # 1030 tokens: 515 for each domain.  de can take 100 at most, b 20; their siblings take the rest.
    assert got[("books", "en", "c")] == pytest.approx(515)
    assert got[("web", "de", "a")] == pytest.approx(100)
    assert got[("web", "en", "b")] == pytest.approx(20)
    assert got[("web", "en", "a")] == pytest.approx(395)
    got = budgets(spark, leaves, [{"web": 1, "books": 9}, {}, {}], 1.5)
    assert got[("books", "en", "c")] == pytest.approx(2000)
    assert sum(got.values()) == pytest.approx(3090)


def documents(spark):
    rows = [(i, "word " * (1 + i % 7), "en" if i % 3 else None, "hot" if i % 2 else f"s{i % 10}", "x", 5) for i in range(3000)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, domain string, epoch int")


def test_selected_tokens_meet_the_weights(spark):
    table = documents(spark)
    got = mix_to_weights(table, LEVELS, [{}, {"en": 4}, {"hot": 5}], share=0.4).collect()
    tokens = Counter()
    for r in got:
        tokens[r.lang, r.source] += len(r.text.split())
    total = sum(len(r.text.split()) for r in table.collect()) * 0.4
    assert sum(tokens.values()) == pytest.approx(total, abs=7 * len(tokens))
    assert tokens["en", "hot"] == pytest.approx(total * 0.8 * 0.5, abs=7)
    assert tokens[None, "s2"] == pytest.approx(total * 0.2 * 0.1, abs=7)
    repeats = Counter((r.lang, r.source, r.doc_id) for r in got)
    by_leaf = {}
    for (lang, source, _), n in repeats.items():
        by_leaf.setdefault((lang, source), set()).add(n)
    assert all(max(n) - min(n) <= 1 for n in by_leaf.values())
    assert {r.epoch for r in got} == set(range(1, max(repeats.values()) + 1))
    again = mix_to_weights(table.repartition(7), LEVELS, [{}, {"en": 4}, {"hot": 5}], share=0.4)
    assert sorted((r.doc_id, r.epoch) for r in again.collect()) == sorted((r.doc_id, r.epoch) for r in got)


def test_zero_weights_empty_tables_and_repeated_rows(spark):
    table = documents(spark)
    assert mix_to_weights(table.limit(0), LEVELS, [{}, {}, {}]).collect() == []
    assert {r.lang for r in mix_to_weights(table, LEVELS, [{}, {"en": 0}, {}]).collect()} == {None}
    odd = spark.createDataFrame([(None, None, None)] * 3, "doc_id long, text string, source string")
    assert mix_to_weights(odd, ["source"], [{}], share=1.0).count() == 3
