"""Small hand-built input tables for unit tests."""

from __future__ import annotations

import datetime as dt

from bedflow.sources.schemas import HOSPITAL_SCHEMA, LOCATION_SCHEMA, MEASURES, REPORT_SCHEMA, STATUS_SCHEMA


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


def report(_id, id_hospital=1, id_local=1, id_status=None, notified="2022-03-01 10:00", created=None,
           updated="2022-03-01 12:00", **measures):
    row = {
        "_id": _id,
        "id_hospital": id_hospital,
        "id_local": id_local,
        "id_status": _id if id_status is None else id_status,
        "data_notificacao": ts(notified),
        "criado_em": ts(created or notified or "2022-03-01 00:00"),
        "atualizado_em": ts(updated),
    }
    for m in MEASURES:
        row[m] = measures.get(m, 0)
    return row


def reports_df(spark, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in REPORT_SCHEMA.fields) for r in rows], REPORT_SCHEMA)


def status_df(spark, rows):
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def live_status_for(spark, ids, origem="API", user="user@example.org"):
    return status_df(spark, [(i, False, origem, user) for i in ids])


def locations_df(spark, rows):
    return spark.createDataFrame(rows, LOCATION_SCHEMA)


def hospitals_df(spark, rows):
    return spark.createDataFrame(rows, HOSPITAL_SCHEMA)


def one_location(spark, id_local=1, estado="SP", municipio="X"):
    return locations_df(spark, [(id_local, estado, municipio, estado, municipio)])
