"""Pseudonyms: one per account, fixed by the secret, and no account left."""

import pytest

from bedflow.plans.sharing import shareable_submissions
from tests.builders import status_df


# Accounts made up for the test.
ACCOUNTS = ["ana@example.org", " ANA@example.org\n", "bo@example.org", "", None, "  ", "12345", "ana@example.org"]


def test_equal_accounts_have_one_pseudonym(spark):
    status = status_df(spark, [(i, i % 2 == 0, "API ", a) for i, a in enumerate(ACCOUNTS)])
    rows = {r.id_status: r for r in shareable_submissions(status, b"one").collect()}
    names = [rows[i].conta for i in range(len(ACCOUNTS))]
    assert names[0] == names[1] == names[7] and names[3] is names[4] is names[5] is None
    assert len({names[0], names[2], names[6]}) == 3
    assert (rows[0].excluido, rows[1].excluido, rows[0].origem) == (True, False, "API ")
    assert not any("example" in str(v) for r in rows.values() for v in (r.conta, r.origem))
    later = shareable_submissions(status_df(spark, [(50, None, None, "Bo@example.org")]), b"one").first()
    assert later.conta == names[2]
    assert {r.conta for r in shareable_submissions(status, b"two").collect()} & set(names) == {None}


def test_secret_is_needed_and_stays_out_of_the_plan(spark):
    status = status_df(spark, [(1, None, None, "a")])
    with pytest.raises(ValueError):
        shareable_submissions(status, b"")
    assert "top-secret-word" not in shareable_submissions(status, b"top-secret-word")._jdf.queryExecution().toString()
