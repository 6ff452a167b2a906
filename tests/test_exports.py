"""Typed tables from text exports, value for value."""

import datetime as dt

import pytest
from pyspark.sql.types import StructType

from bedflow.sources.exports import column_profile, read_export
from bedflow.sources.schemas import STATUS_SCHEMA

TEXT = '''id,excluido,name,at
1,true,"a ""quoted"", name
over two lines ",2022-03-01 10:00:00.123456
2,,"",2022-03-01 10:00:00
3,false,,2022-03-01 10:00:00.5
3,false,,2022-03-01 10:00:00.5
4,true
x,true,a,
5,true, 007 é,
'''


def test_values_stay_as_they_are_and_broken_records_are_kept(spark, tmp_path):
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "part-1.csv").write_text(TEXT, encoding="utf-8")
    schema = StructType.fromDDL("id long, name string, excluido boolean, at timestamp_ntz")
    rows, broken = read_export(spark, f"{tmp_path}/export", schema)
    noon = dt.datetime(2022, 3, 1, 10)
    third = (3, None, False, noon.replace(microsecond=500000))
    assert sorted(map(tuple, rows.collect()), key=str) == sorted([
        (1, 'a "quoted", name\nover two lines ', True, noon.replace(microsecond=123456)), (2, "", None, noon), third, third, (5, " 007 é", True, None)], key=str)
    assert sorted(r.record.strip() for r in broken.collect()) == ["4,true", "x,true,a,"]
    profile = {r.column_name: (r.rows, r.filled, r.distinct_values, r.characters) for r in column_profile(rows).collect()}
    assert profile == {"id": (5, 5, 4, None), "name": (5, 3, 3, 38), "excluido": (5, 4, 2, None), "at": (5, 4, 3, None)}


def test_a_missing_column_stops_the_load(spark, tmp_path):
    (tmp_path / "status.csv").write_text("id_status,origem\n1,API\n")
    with pytest.raises(ValueError, match="excluido, usuario_sistema"):
        read_export(spark, f"{tmp_path}/status.csv", STATUS_SCHEMA)
