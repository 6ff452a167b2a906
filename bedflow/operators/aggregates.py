"""Grouped sums and counts used by the analyses.

All of them are plain ``groupBy().agg()`` calls, so Spark aggregates partially
on the map side and shuffles at most one row per group and task: a facility
holding a large share of all rows costs no more than any other key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedflow.functions.periods import as_col

ICU_TREND_MEASURES = ["ocupacao_suspeito_uti", "ocupacao_confirmado_uti", "ocupacao_covid_uti"]
WARD_MEASURES = ["ocupacao_suspeito_cli", "ocupacao_confirmado_cli", "ocupacao_covid_cli"]
DEATHS = ["saida_confirmada_obitos", "saida_suspeita_obitos"]
DISCHARGES = ["saida_confirmada_altas", "saida_suspeita_altas"]


def added(columns: Sequence[str]) -> Column:
    """Row-wise sum of several columns (NULL if any is NULL)."""
    cols = [F.col(c) for c in columns]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def grouped_sums(df: DataFrame, keys: Sequence, sums: Mapping[str, Sequence[str]],
                 extra: Sequence[Column] = ()) -> DataFrame:
    """``sum(a + b + ...)`` per output name, grouped by ``keys``."""
    aggs = [F.sum(added(cols)).alias(name) for name, cols in sums.items()]
    return df.groupBy(*[as_col(k) for k in keys]).agg(*aggs, *extra)


def daily_icu_total(clean: DataFrame) -> DataFrame:
    """Suspected + confirmed + COVID ICU beds per notification day."""
    return grouped_sums(clean, ["data_notificacao"], {"total_leitos_uti_dia": ICU_TREND_MEASURES})


def daily_confirmed_icu(clean: DataFrame) -> DataFrame:
    """Confirmed ICU beds per notification day."""
    return grouped_sums(clean, [F.col("data_notificacao").alias("dia")], {"ocupacao_uti": ["ocupacao_confirmado_uti"]})


def exits_sums(prefix: str = "total_") -> dict[str, list[str]]:
    return {f"{prefix}altas": DISCHARGES, f"{prefix}obitos": DEATHS}


def group_count(df: DataFrame, keys: Sequence, name: str = "rows") -> DataFrame:
    """Row count per combination of keys."""
    return df.groupBy(*[as_col(k) for k in keys]).agg(F.count(F.lit(1)).alias(name))


def distinct_counts(columns: Mapping[str, str]) -> list[Column]:
    """Exact distinct counts of non-NULL values, one per output name."""
    return [F.count_distinct(F.col(c)).alias(name) for name, c in columns.items()]


def null_safe_total(columns: Sequence[str]) -> Column:
    """Sum of several columns with NULL counted as 0 (sum of the zero-filled sums)."""
    total = None
    for c in columns:
        part = F.sum(F.coalesce(F.col(c), F.lit(0)))
        total = part if total is None else total + part
    return total


def null_as_zero_row_total(columns: Sequence[str]) -> Column:
    """Per-row total with NULL counted as 0."""
    total = None
    for c in columns:
        part = F.coalesce(F.col(c), F.lit(0))
        total = part if total is None else total + part
    return total
