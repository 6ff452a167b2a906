"""The submission table with pseudonyms instead of accounts, so that it can be shared."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf

from bedflow.functions.classify import classify_user, submitter_account


def _pseudonym(secret: bytes) -> Callable[[Column], Column]:
    """A keyed hash.  It runs in Python because an SQL expression would show the secret in query plans and logs."""
    def name(accounts: pd.Series) -> pd.Series:
        return accounts.map(lambda a: hmac.new(secret, a.encode("utf-8", "surrogatepass"), hashlib.sha256).hexdigest(), na_action="ignore")

    return pandas_udf(name, "string")


def shareable_submissions(status: DataFrame, secret: bytes) -> DataFrame:
    """All submissions with the class of their account and a pseudonym, ``conta``, instead of the account.

    One secret always gives the same pseudonyms, so later rows can be added and distinct accounts
    be counted.  Without it nobody can test whether a known account belongs to a pseudonym.  The
    caller keeps it; an empty one is refused.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    return status.select("id_status", "excluido", "origem", classify_user("usuario_sistema").alias("tipo_usuario"),
                         _pseudonym(secret)(submitter_account("usuario_sistema")).alias("conta"))
