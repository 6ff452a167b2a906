"""Held-out ranking of invented good and bad texts."""

import random

from bedflow.llm.quality import score_quality, train


def invented_rows():
    rng = random.Random(6)
    rows = []
    for i in range(1200):
        words = [f"{rng.choice('abcdefgh')}{rng.randrange(40)}" for _ in range(rng.randrange(5, 60))]
        label = int(rng.random() < 0.7)
        if not label:
            words = [w + "!!" if rng.random() < 0.3 else w for w in words]
        rows.append((i, " ".join(words), label, "x"))
    return rows


def test_held_out_texts_are_ranked_by_label(spark):
    rows = invented_rows()
    table = spark.createDataFrame(rows, "doc_id long, text string, label int, score string")
    weights = train(table, table.filter("doc_id < 900").select("doc_id", "label"), most=800)
    found = {r.doc_id: r.score for r in score_quality(table.drop("label"), weights).collect()}
    assert len(found) == len(rows) and all(0 <= s <= 1 for s in found.values())
    good = [found[i] for i, _, label, _ in rows if i >= 900 and label]
    bad = [found[i] for i, _, label, _ in rows if i >= 900 and not label]
    assert sum(g > b for g in good for b in bad) / len(good) / len(bad) > 0.95


def test_odd_texts_and_no_labels(spark):
    table = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 30_000), (None, "x")], "doc_id long, text string")
    weights = train(table, table.selectExpr("doc_id", "cast(null as int) as label"))
    assert [r.score for r in score_quality(table, weights).collect()] == [0.5] * 4
    assert score_quality(table.limit(0), weights).collect() == []
