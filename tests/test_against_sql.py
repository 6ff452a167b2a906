"""Every query with a DuckDB statement returns the same rows as that statement.

Runs on the smallest scale and on the small table copy with NULLs, repeated
rows and repeated keys.
"""

import collections
import importlib
import os

import pytest

from bedflow import jobs
from tests.conftest import TEST_DATA_DIR, duck_connection

MODULES = ["analyses", "outcomes", "series", "quality", "versions"]
ORDERED = {"icu_trend", "state_monthly_outcomes", "icu_anomalies", "weekly_outcomes", "state_icu_trend",
           "state_weekly_outcomes"}


def _statements():
    found = []
    for mod in MODULES:
        m = importlib.import_module(f"bedflow.plans.{mod}")
        for attr in sorted(dir(m)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                found.append((attr[:-4].lower(), getattr(m, attr)))
    return found


def _norm(row):
    return tuple(round(v, 9) if isinstance(v, float) else v for v in row)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_queries_match_their_sql(spark, folder):
    base = os.path.join(TEST_DATA_DIR, folder)
    con = duck_connection(base)
    failures = []
    for name, sql in _statements():
        df = getattr(jobs, name)(spark, base)
        got = [_norm(r) for r in df.collect()]
        rel = con.execute(sql)
        want = [_norm(r) for r in rel.fetchall()]
        if collections.Counter(got) != collections.Counter(want):
            failures.append(name)
        elif [c[0] for c in rel.description] != df.columns:
            failures.append(name + " (columns)")
        elif name in ORDERED and got != want:
            failures.append(name + " (order)")
    assert not failures
