"""Connected components of facilities linked by shared e-mail submitter accounts.

Each facility is linked with the smallest facility of each of its accounts.  That
joins the same facilities as linking all that share an account, with one row per
facility and account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedflow.functions.classify import USER_EMAIL, classify_user, submitter_account
from bedflow.operators.components import connected_components
from bedflow.session import written


def email_edges(reports: DataFrame, status: DataFrame) -> DataFrame:
    """Distinct (facility, account) pairs for submitter ids classified as e-mail."""
    accounts = status.filter(classify_user("usuario_sistema") == F.lit(USER_EMAIL)).select(
        "id_status", submitter_account("usuario_sistema").alias("account")
    )
    return reports.select("id_status", "id_hospital").join(accounts, "id_status").select(
        "id_hospital", "account"
    ).distinct()


def shared_submitter_components(reports: DataFrame, status: DataFrame) -> DataFrame:
    """Facilities grouped into components linked by shared e-mail accounts."""
    edges = written(email_edges(reports, status), "submitter-accounts")
    smallest = edges.groupBy("account").agg(F.min("id_hospital").alias("smallest"))
    linked = connected_components(edges.join(smallest, "account"), "id_hospital", "smallest")
    accounts = edges.groupBy("id_hospital").agg(F.count(F.lit(1)).alias("accounts"))
    labels = accounts.join(linked, accounts["id_hospital"] == linked["node"], "left").select(
        "id_hospital", F.coalesce("component", "id_hospital").alias("component_id"), "accounts")
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("id_hospital", "component_id", "component_size", "accounts")
