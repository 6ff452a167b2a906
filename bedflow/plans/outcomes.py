"""Outcome and occupancy tables per facility, place and period.

All of them read the clean table.  They aggregate first (partial aggregation
on the map side), and only then apply windows or self-joins, which therefore
see one row per group and period rather than report-level rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedflow.functions.metrics import mortality_rate, percent, rate_change, to_double
from bedflow.functions.periods import month_start, year_month_label
from bedflow.functions.sqltext import CLEAN_CTE, duck_percent, duck_ratio, duck_round_double
from bedflow.operators.aggregates import (
    DEATHS,
    DISCHARGES,
    ICU_TREND_MEASURES,
    WARD_MEASURES,
    grouped_sums,
)
from bedflow.plans.analyses import icu_benchmark, municipality_mortality, state_month_icu_totals, weekly_rates, weekly_totals
from bedflow.sources.schemas import MEASURES

EXITS = {"total_altas": DISCHARGES, "total_obitos": DEATHS}


def _rate(deaths: str = "total_obitos", discharges: str = "total_altas"):
    return to_double(mortality_rate(F.col(deaths), F.col(discharges)))


def _dated(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("data_notificacao").isNotNull())


def hospital_daily_occupancy(clean: DataFrame) -> DataFrame:
    """Per facility and notification day: ICU and ward load, hospital-wide beds and exits."""
    return grouped_sums(
        clean,
        ["id_hospital", "data_notificacao"],
        {
            "icu_load": ICU_TREND_MEASURES,
            "ward_load": WARD_MEASURES,
            "hospital_icu": ["ocupacao_hospitalar_uti"],
            "hospital_ward": ["ocupacao_hospitalar_cli"],
            "deaths": DEATHS,
            "discharges": DISCHARGES,
        },
        extra=[F.count(F.lit(1)).alias("rows")],
    ).select("id_hospital", "data_notificacao", "rows", "icu_load", "ward_load", "hospital_icu", "hospital_ward",
             "deaths", "discharges")


def national_daily_totals(clean: DataFrame) -> DataFrame:
    """All twelve measures summed per notification day, with facility counts."""
    return clean.groupBy("data_notificacao").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id_hospital").alias("hospitals"),
        *[F.sum(m).alias(m) for m in MEASURES],
    )


def hospital_monthly_outcomes(clean: DataFrame) -> DataFrame:
    """Occupancy, exits and mortality per facility and month."""
    totals = grouped_sums(
        clean,
        ["id_hospital", month_start("data_notificacao").alias("month")],
        {"total_ocupacao": ["ocupacao_hospitalar_cli", "ocupacao_hospitalar_uti"], **EXITS},
        extra=[F.count(F.lit(1)).alias("rows")],
    )
    return totals.select("id_hospital", "month", "rows", "total_ocupacao", "total_altas", "total_obitos",
                         _rate().alias("taxa_mortalidade"))


def municipality_monthly_outcomes(clean: DataFrame) -> DataFrame:
    """Occupancy, exits and mortality per municipality and month."""
    totals = grouped_sums(
        clean,
        ["estado", "municipio", month_start("data_notificacao").alias("month")],
        {"total_ocupacao": ["ocupacao_hospitalar_cli", "ocupacao_hospitalar_uti"], **EXITS},
    )
    return totals.select("estado", "municipio", "month", "total_ocupacao", "total_altas", "total_obitos",
                         _rate().alias("taxa_mortalidade"))


def icu_covid_share_by_state_month(clean: DataFrame) -> DataFrame:
    """Share of occupied ICU beds that are COVID beds, per state and month (may exceed 100)."""
    totals = grouped_sums(
        clean,
        ["estado", month_start("data_notificacao").alias("month")],
        {"covid_icu": ["ocupacao_covid_uti"], "hospital_icu": ["ocupacao_hospitalar_uti"]},
    )
    return totals.select("estado", "month", "covid_icu", "hospital_icu",
                         to_double(percent(F.col("covid_icu"), F.col("hospital_icu"))).alias("covid_share_pct"))


def state_icu_share_of_national(clean: DataFrame) -> DataFrame:
    """Each state's share of the month's confirmed + suspected ICU load."""
    totals = grouped_sums(
        clean,
        ["estado", month_start("data_notificacao").alias("month")],
        {"icu_load": ["ocupacao_confirmado_uti", "ocupacao_suspeito_uti"]},
    )
    month_total = F.sum("icu_load").over(Window.partitionBy("month"))
    return totals.withColumn("month_icu_load", month_total).select(
        "estado", "month", "icu_load", "month_icu_load",
        to_double(percent(F.col("icu_load"), F.col("month_icu_load"))).alias("share_pct"),
    )


def state_month_measures_long(clean: DataFrame) -> DataFrame:
    """The twelve measure sums per state and month, one row per measure."""
    wide = clean.groupBy("estado", month_start("data_notificacao").alias("month")).agg(
        *[F.sum(m).alias(m) for m in MEASURES]
    )
    return wide.unpivot(["estado", "month"], MEASURES, "measure", "value")


def state_month_rollup(clean: DataFrame) -> DataFrame:
    """Exits and mortality per state and month, with month and grand totals.

    The state-month sums are computed first; the rollup then runs on that small
    table, so report rows are aggregated once.
    """
    base = grouped_sums(clean, ["estado", month_start("data_notificacao").alias("month")], EXITS)
    rolled = base.rollup("month", "estado").agg(
        F.sum("total_altas").alias("total_altas"),
        F.sum("total_obitos").alias("total_obitos"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "state").when(F.col("_gid") == 1, "month").otherwise("total")
    return rolled.select(
        level.alias("level"),
        F.when(F.col("_gid") == 0, F.col("estado")).alias("estado"),
        F.when(F.col("_gid") <= 1, F.col("month")).alias("month"),
        F.col("total_altas").cast("bigint").alias("total_altas"),
        F.col("total_obitos").cast("bigint").alias("total_obitos"),
        _rate().alias("taxa_mortalidade"),
    )


def _state_month_exits(clean: DataFrame) -> DataFrame:
    return grouped_sums(_dated(clean), ["estado", month_start("data_notificacao").alias("month")], EXITS)


def state_month_over_month_mortality(clean: DataFrame) -> DataFrame:
    """Each state's monthly mortality and its change since the state's previous month row."""
    totals = _state_month_exits(clean)
    w = Window.partitionBy("estado").orderBy("month")
    exits = F.col("total_obitos") + F.col("total_altas")
    return totals.select(
        "estado",
        "month",
        _rate().alias("taxa_mortalidade"),
        F.lag("month").over(w).alias("previous_month"),
        to_double(
            rate_change(F.col("total_obitos"), exits, F.lag("total_obitos").over(w), F.lag(exits).over(w))
        ).alias("variacao"),
    )


def state_year_over_year_outcomes(clean: DataFrame) -> DataFrame:
    """Each state's monthly deaths and discharges against the same month a year earlier."""
    cur = _state_month_exits(clean).select(
        "estado", "month", F.col("total_obitos").alias("deaths"), F.col("total_altas").alias("discharges")
    )
    prev = cur.select(
        F.col("estado").alias("_pe"),
        F.add_months("month", 12).alias("_pm"),
        F.col("deaths").alias("deaths_prev_year"),
        F.col("discharges").alias("discharges_prev_year"),
    )
    joined = cur.join(prev, cur["estado"].eqNullSafe(prev["_pe"]) & (cur["month"] == prev["_pm"]), "left")
    change = percent(F.col("deaths") - F.col("deaths_prev_year"), F.col("deaths_prev_year"))
    return joined.select("estado", "month", "deaths", "discharges", "deaths_prev_year", "discharges_prev_year",
                         to_double(change).alias("deaths_change_pct"))


def state_weekly_outcomes(clean: DataFrame) -> DataFrame:
    """Weekly outcomes and rates per state, with the change since the state's previous week row."""
    return weekly_rates(weekly_totals(clean, ("estado",)), ["estado"])


def weekly_state_icu_benchmark(clean: DataFrame) -> DataFrame:
    """Each state's weekly ICU mortality against the unweighted mean over states that week."""
    bench = icu_benchmark(state_month_icu_totals(clean, "semana"), "semana", "razao_vs_media_semanal")
    return bench.orderBy(F.col("semana").asc_nulls_last(), F.col("mortalidade_uti").desc_nulls_first())


def municipality_mortality_rank_in_state(clean: DataFrame, start: str = "2022-01-01",
                                         end: str = "2023-03-31") -> DataFrame:
    """Dense rank of each municipality's mortality within its state over the period."""
    rows = municipality_mortality(clean, start, end)
    by_state = Window.partitionBy("estado")
    return rows.select(
        "municipio",
        "estado",
        "taxa_mortalidade",
        F.dense_rank().over(by_state.orderBy(F.col("taxa_mortalidade").desc_nulls_last())).alias("rank_in_state"),
        F.count(F.lit(1)).over(by_state).alias("municipalities_in_state"),
    )


def state_month_mortality_matrix(clean: DataFrame) -> DataFrame:
    """Mortality rates as a wide table: one row per state, one ``yyyy-MM`` column per month.

    Reports without a notification date are left out (they have no month
    column).  The month columns are the months present in the data, in
    calendar order; a state without exits in a month has NULL there.
    """
    totals = _state_month_exits(clean).select("estado", year_month_label("month").alias("ano_mes"),
                                              _rate().alias("taxa_mortalidade"))
    return totals.groupBy("estado").pivot("ano_mes").agg(F.first("taxa_mortalidade")).orderBy(
        F.col("estado").asc_nulls_last()
    )


def cumulative_outcomes_by_state(clean: DataFrame) -> DataFrame:
    """Running totals of deaths and discharges per state through each notification day."""
    daily = grouped_sums(_dated(clean), ["estado", "data_notificacao"], {"deaths": DEATHS, "discharges": DISCHARGES})
    w = Window.partitionBy("estado").orderBy("data_notificacao").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "estado", "data_notificacao", "deaths", "discharges",
        F.sum("deaths").over(w).alias("cumulative_deaths"),
        F.sum("discharges").over(w).alias("cumulative_discharges"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same results over the four raw tables, used by the
# test-suite as an independent check.
# ---------------------------------------------------------------------------


_MONTH = "CAST(date_trunc('month', data_notificacao) AS DATE)"
_WEEK = "CAST(date_trunc('week', data_notificacao) AS DATE)"
_ALTAS = "saida_confirmada_altas + saida_suspeita_altas"
_OBITOS = "saida_confirmada_obitos + saida_suspeita_obitos"

HOSPITAL_DAILY_OCCUPANCY_SQL = f"""
WITH {CLEAN_CTE}
SELECT id_hospital, data_notificacao, CAST(COUNT(*) AS BIGINT) AS rows,
    CAST(SUM(ocupacao_suspeito_uti + ocupacao_confirmado_uti + ocupacao_covid_uti) AS BIGINT) AS icu_load,
    CAST(SUM(ocupacao_suspeito_cli + ocupacao_confirmado_cli + ocupacao_covid_cli) AS BIGINT) AS ward_load,
    CAST(SUM(ocupacao_hospitalar_uti) AS BIGINT) AS hospital_icu,
    CAST(SUM(ocupacao_hospitalar_cli) AS BIGINT) AS hospital_ward,
    CAST(SUM({_OBITOS}) AS BIGINT) AS deaths,
    CAST(SUM({_ALTAS}) AS BIGINT) AS discharges
FROM clean GROUP BY id_hospital, data_notificacao
"""

NATIONAL_DAILY_TOTALS_SQL = f"""
WITH {CLEAN_CTE}
SELECT data_notificacao, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT id_hospital) AS BIGINT) AS hospitals,
    {", ".join(f"CAST(SUM({m}) AS BIGINT) AS {m}" for m in MEASURES)}
FROM clean GROUP BY data_notificacao
"""

HOSPITAL_MONTHLY_OUTCOMES_SQL = f"""
WITH {CLEAN_CTE},
g AS (
    SELECT id_hospital, {_MONTH} AS month, CAST(COUNT(*) AS BIGINT) AS rows,
        CAST(SUM(ocupacao_hospitalar_cli + ocupacao_hospitalar_uti) AS BIGINT) AS total_ocupacao,
        CAST(SUM({_ALTAS}) AS BIGINT) AS total_altas, CAST(SUM({_OBITOS}) AS BIGINT) AS total_obitos
    FROM clean GROUP BY 1, 2
)
SELECT *, {duck_percent('total_obitos', 'total_obitos + total_altas')} AS taxa_mortalidade FROM g
"""

MUNICIPALITY_MONTHLY_OUTCOMES_SQL = f"""
WITH {CLEAN_CTE},
g AS (
    SELECT estado, municipio, {_MONTH} AS month,
        CAST(SUM(ocupacao_hospitalar_cli + ocupacao_hospitalar_uti) AS BIGINT) AS total_ocupacao,
        CAST(SUM({_ALTAS}) AS BIGINT) AS total_altas, CAST(SUM({_OBITOS}) AS BIGINT) AS total_obitos
    FROM clean GROUP BY 1, 2, 3
)
SELECT *, {duck_percent('total_obitos', 'total_obitos + total_altas')} AS taxa_mortalidade FROM g
"""

ICU_COVID_SHARE_BY_STATE_MONTH_SQL = f"""
WITH {CLEAN_CTE},
g AS (
    SELECT estado, {_MONTH} AS month, CAST(SUM(ocupacao_covid_uti) AS BIGINT) AS covid_icu,
        CAST(SUM(ocupacao_hospitalar_uti) AS BIGINT) AS hospital_icu
    FROM clean GROUP BY 1, 2
)
SELECT *, {duck_percent('covid_icu', 'hospital_icu')} AS covid_share_pct FROM g
"""

STATE_ICU_SHARE_OF_NATIONAL_SQL = f"""
WITH {CLEAN_CTE},
g AS (
    SELECT estado, {_MONTH} AS month, CAST(SUM(ocupacao_confirmado_uti + ocupacao_suspeito_uti) AS BIGINT) AS icu_load
    FROM clean GROUP BY 1, 2
),
t AS (SELECT *, CAST(SUM(icu_load) OVER (PARTITION BY month) AS BIGINT) AS month_icu_load FROM g)
SELECT *, {duck_percent('icu_load', 'month_icu_load')} AS share_pct FROM t
"""

STATE_MONTH_MEASURES_LONG_SQL = f"""
WITH {CLEAN_CTE},
g AS (
    SELECT estado, {_MONTH} AS month, {", ".join(f"CAST(SUM({m}) AS BIGINT) AS {m}" for m in MEASURES)}
    FROM clean GROUP BY 1, 2
)
SELECT estado, month, measure, value FROM g
UNPIVOT INCLUDE NULLS (value FOR measure IN ({", ".join(MEASURES)}))
"""

STATE_MONTH_ROLLUP_SQL = f"""
WITH {CLEAN_CTE},
g AS (
    SELECT estado, {_MONTH} AS month, SUM({_ALTAS}) AS a, SUM({_OBITOS}) AS o FROM clean GROUP BY 1, 2
),
levels AS (
    SELECT 'state' AS level, estado, month, a, o FROM g
    UNION ALL SELECT 'month', NULL, month, SUM(a), SUM(o) FROM g GROUP BY month
    UNION ALL SELECT 'total', NULL, NULL, SUM(a), SUM(o) FROM g
)
SELECT level, estado, month, CAST(a AS BIGINT) AS total_altas, CAST(o AS BIGINT) AS total_obitos,
    {duck_percent('o', 'o + a')} AS taxa_mortalidade
FROM levels
"""

_DATED_MONTHLY_EXITS = f"""
m AS (
    SELECT estado, {_MONTH} AS month, CAST(SUM({_ALTAS}) AS BIGINT) AS a, CAST(SUM({_OBITOS}) AS BIGINT) AS o
    FROM clean WHERE data_notificacao IS NOT NULL GROUP BY 1, 2
)"""

STATE_MONTH_OVER_MONTH_MORTALITY_SQL = f"""
WITH {CLEAN_CTE}, {_DATED_MONTHLY_EXITS},
l AS (
    SELECT *, LAG(month) OVER w AS previous_month, LAG(o) OVER w AS po, LAG(o + a) OVER w AS pe
    FROM m WINDOW w AS (PARTITION BY estado ORDER BY month)
)
SELECT estado, month, {duck_percent('o', 'o + a')} AS taxa_mortalidade, previous_month,
    CASE WHEN pe = 0 OR o + a = 0 THEN NULL ELSE
        {duck_ratio('100 * (CAST(o AS HUGEINT) * pe - CAST(po AS HUGEINT) * (o + a))', 'CAST(o + a AS HUGEINT) * pe')}
    END AS variacao
FROM l
"""

STATE_YEAR_OVER_YEAR_OUTCOMES_SQL = f"""
WITH {CLEAN_CTE}, {_DATED_MONTHLY_EXITS}
SELECT c.estado, c.month, c.o AS deaths, c.a AS discharges, p.o AS deaths_prev_year, p.a AS discharges_prev_year,
    {duck_percent('c.o - p.o', 'p.o')} AS deaths_change_pct
FROM m c LEFT JOIN m p
    ON c.estado IS NOT DISTINCT FROM p.estado AND p.month = CAST(c.month - INTERVAL 12 MONTH AS DATE)
"""

STATE_WEEKLY_OUTCOMES_SQL = f"""
WITH {CLEAN_CTE},
g AS (
    SELECT estado, {_WEEK} AS semana,
        CAST(SUM({_ALTAS}) AS BIGINT) AS total_altas, CAST(SUM({_OBITOS}) AS BIGINT) AS total_obitos,
        CAST(SUM(ocupacao_confirmado_cli + ocupacao_confirmado_uti) AS BIGINT) AS ocupacao_confirmados,
        CAST(SUM(ocupacao_suspeito_cli + ocupacao_suspeito_uti) AS BIGINT) AS ocupacao_suspeitos
    FROM clean GROUP BY 1, 2
),
l AS (
    SELECT *, LAG(total_obitos) OVER w AS po, LAG(total_obitos + total_altas) OVER w AS pe
    FROM g WINDOW w AS (PARTITION BY estado ORDER BY semana ASC NULLS LAST)
)
SELECT estado, semana, total_altas, total_obitos, ocupacao_confirmados, ocupacao_suspeitos,
    {duck_percent('total_obitos', 'total_obitos + total_altas')} AS taxa_mortalidade,
    {duck_percent('total_altas', 'ocupacao_confirmados + ocupacao_suspeitos')} AS taxa_alta_ocupacao,
    CASE WHEN pe = 0 OR total_obitos + total_altas = 0 THEN NULL ELSE
        {duck_ratio('100 * (CAST(total_obitos AS HUGEINT) * pe - CAST(po AS HUGEINT) * (total_obitos + total_altas))',
                    'CAST(total_obitos + total_altas AS HUGEINT) * pe')} END AS variacao_taxa_mortalidade
FROM l
ORDER BY estado ASC NULLS LAST, semana ASC NULLS LAST
"""

WEEKLY_STATE_ICU_BENCHMARK_SQL = f"""
WITH {CLEAN_CTE},
g AS (
    SELECT estado, {_WEEK} AS semana,
        CAST(SUM(ocupacao_confirmado_uti) AS BIGINT) AS uti_confirmados,
        CAST(SUM(ocupacao_suspeito_uti) AS BIGINT) AS uti_suspeitos,
        CAST(SUM(saida_confirmada_obitos) AS BIGINT) AS obitos_confirmados,
        CAST(SUM(saida_suspeita_obitos) AS BIGINT) AS obitos_suspeitos
    FROM clean GROUP BY 1, 2
),
r AS (
    SELECT *, CASE WHEN uti_confirmados + uti_suspeitos = 0 THEN NULL ELSE
        CAST(obitos_confirmados + obitos_suspeitos AS DOUBLE) / CAST(uti_confirmados + uti_suspeitos AS DOUBLE) END AS rr
    FROM g
),
p AS (SELECT *, AVG(rr) OVER (PARTITION BY semana) AS peer FROM r)
SELECT estado, semana, uti_confirmados, uti_suspeitos, obitos_confirmados, obitos_suspeitos,
    {duck_percent('obitos_confirmados + obitos_suspeitos', 'uti_confirmados + uti_suspeitos')} AS mortalidade_uti,
    CASE WHEN peer = 0 THEN NULL ELSE {duck_round_double('rr / peer')} END AS razao_vs_media_semanal
FROM p
ORDER BY semana ASC NULLS LAST, mortalidade_uti DESC NULLS FIRST
"""

MUNICIPALITY_MORTALITY_RANK_IN_STATE_SQL = f"""
WITH {CLEAN_CTE},
g AS (
    SELECT municipio, estado, SUM({_OBITOS}) AS o, SUM({_ALTAS}) AS a
    FROM clean WHERE data_notificacao BETWEEN DATE '2022-01-01' AND DATE '2023-03-31'
    GROUP BY municipio, estado HAVING SUM({_ALTAS}) > 0
),
r AS (SELECT municipio, estado, {duck_percent('o', 'o + a')} AS taxa_mortalidade FROM g)
SELECT municipio, estado, taxa_mortalidade,
    CAST(DENSE_RANK() OVER (PARTITION BY estado ORDER BY taxa_mortalidade DESC NULLS LAST) AS INTEGER) AS rank_in_state,
    CAST(COUNT(*) OVER (PARTITION BY estado) AS BIGINT) AS municipalities_in_state
FROM r
"""

CUMULATIVE_OUTCOMES_BY_STATE_SQL = f"""
WITH {CLEAN_CTE},
d AS (
    SELECT estado, data_notificacao, CAST(SUM({_OBITOS}) AS BIGINT) AS deaths, CAST(SUM({_ALTAS}) AS BIGINT) AS discharges
    FROM clean WHERE data_notificacao IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST(SUM(deaths) OVER w AS BIGINT) AS cumulative_deaths,
    CAST(SUM(discharges) OVER w AS BIGINT) AS cumulative_discharges
FROM d WINDOW w AS (PARTITION BY estado ORDER BY data_notificacao ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
