"""Spans of months, revision times, table differences, misspelt names and excess mortality on small rows."""

import collections
import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from bedflow.plans.changes import apply_changes, table_changes
from bedflow.plans.periods import distinct_hospitals_by_period, facility_returns
from bedflow.plans.places import closest_municipalities
from bedflow.plans.rates import municipality_excess_mortality


def test_every_span_counts_each_facility_once(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["SP", None]), rng.randrange(12), dt.date(2022, rng.choice([1, 2, 3, 5, 8]), rng.randrange(1, 28))) for _ in range(80)]
    found = distinct_hospitals_by_period(facility_returns(spark.createDataFrame([*rows, ("SP", 1, None)], "estado string, id_hospital long, data_notificacao date")))
    expected = set()
    for state in ("SP", None):
        months = sorted({r[2].replace(day=1) for r in rows if r[0] == state})
        for a, b in itertools.combinations_with_replacement(months, 2):
            expected.add((state, a, b, len({h for s, h, d in rows if s == state and a <= d.replace(day=1) <= b})))
    assert set(map(tuple, found.collect())) == expected and found.count() == len(expected)


def test_changes_lead_from_one_table_to_the_other(spark):
    rng = random.Random(2)
    old, new = ([(rng.choice([1, 2, None]), rng.choice(["a", "A", None])) for _ in range(n)] for n in (30, 40))
    tables = [spark.createDataFrame(rows, "x long, y string") for rows in (old, new)]
    changes = table_changes(*tables)
    difference = collections.Counter(new)
    difference.subtract(old)
    assert {(r.x, r.y): r.change for r in changes.collect()} == {k: n for k, n in difference.items() if n}
    assert {(r.x, r.y): -r.change for r in table_changes(*reversed(tables)).collect()} == {k: n for k, n in difference.items() if n}
    assert collections.Counter(map(tuple, apply_changes(tables[0], changes).collect())) == collections.Counter(new)
    assert table_changes(tables[0], tables[0]).collect() == []


def _edits(a, b):
    line = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        line, before = [i], line
        for j, y in enumerate(b, 1):
            line.append(min(before[j] + 1, line[-1] + 1, before[j - 1] + (x != y)))
    return line[-1]


def test_misspelt_names_find_what_a_comparison_with_all_names_finds(spark):
    rng = random.Random(3)
    names = ["".join(rng.choices("abçd", k=rng.randrange(1, 8))) for _ in range(60)]
    # The same place with capitals and a decomposed accent.
    registered = [(i, rng.choice(["sp", "rj"]), n) for i, n in enumerate(names)] + [(900, " SP", "São  João"), (901, "sp", "são joão"), (902, "sp", None)]
    asked = [(s, "".join(rng.choices("abçd", k=rng.randrange(1, 8)))) for s in ("sp", "rj", "xx") for _ in range(40)] + [("sp", "sãojoã"), ("sp", "são joã")]
    found = closest_municipalities(spark.createDataFrame(asked, "estado string, misspelt string"),
                                   spark.createDataFrame(registered, "id_municipio long, estado string, municipio string"))
    known = collections.defaultdict(dict)
    for i, s, n in registered[:-3] + [(900, "sp", "são joão")]:
        known[s][n] = min(i, known[s].get(n, i))
    expected = set()
    for state, name in asked:
        least = min((_edits(name, n) for n in known[state]), default=9)
        near = [n for n in known[state] if _edits(name, n) == least] if least <= 2 else []
        only = near[0] if len(near) == 1 else None
        expected.add((state, name, least if near else None, len(near), only, known[state].get(only)))
    assert set(map(tuple, found.collect())) == expected


def test_excess_is_measured_against_month_and_case_type(spark):
    columns = ["saida_suspeita_obitos", "saida_suspeita_altas", "saida_confirmada_obitos", "saida_confirmada_altas"]
    rows = [("A", "SP", "2022-01-05", 0, 0, 10, 10), ("B", "SP", "2022-01-09", 0, 0, 10, 70), ("B", "SP", "2022-02-01", 1, 3, 0, 0),
            ("C", "SP", "2022-02-01", 0, 0, 5, 0), ("A", "SP", "2021-12-31", 9, 9, 9, 9)]
    table = spark.createDataFrame(rows, f"municipio string, estado string, day string, {', '.join(f'{c} long' for c in columns)}")
    found = {r.municipio: r for r in municipality_excess_mortality(table.withColumn("data_notificacao", F.to_date("day"))).collect()}
    # January: 20 of 100 confirmed exits were deaths; February: 1 of 4 suspected ones.
    a, b = found["A"], found["B"]
    assert (a.total_obitos, a.total_altas, a.obitos_esperados, a.razao, a.z_score, a.acima_do_esperado) == (
        10, 10, pytest.approx(4), pytest.approx(2.5), 3.35, True)
    assert (b.total_obitos, b.obitos_esperados, b.z_score, b.acima_do_esperado) == (11, pytest.approx(17), -1.63, False)
    assert set(found) == {"A", "B"}
