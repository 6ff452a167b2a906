"""Rates against registered beds and inhabitants, growth, and how figures fill up over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedflow.functions.metrics import percent, ratio, to_double
from bedflow.functions.periods import cast_date, date_range_filter, month_start
from bedflow.operators.aggregates import DEATHS, DISCHARGES, added, grouped_sums
from bedflow.operators.cleaning import latest_per_key, stored_winners
from bedflow.plans.outcomes import municipality_monthly_outcomes
from bedflow.plans.series import state_daily_icu_snapshot


def hospital_bed_occupancy_rate(reports: DataFrame, status: DataFrame, locations: DataFrame, capacity: DataFrame) -> DataFrame:
    """Occupied share of each facility's registered beds per notification day.

    The beds are those registered on that day, so a later entry never changes earlier
    days.  Counts that were not reported stay NULL, and rates above 100 stay as they are.
    """
    located = stored_winners(reports, status).join(locations.select("id_local"), "id_local", "left_semi")
    days = latest_per_key(located.withColumn("dia", cast_date("data_notificacao")).filter("dia is not null"),
                          ["id_hospital", "dia"], [F.col("atualizado_em").desc_nulls_last()])
    entries = capacity.dropDuplicates(["id_hospital", "vigente_desde"]).select(
        F.col("id_hospital").alias("_facility"), cast_date("vigente_desde").alias("_from"), "leitos_uti", "leitos_cli")
    entries = entries.withColumn("_to", F.lead("_from").over(Window.partitionBy("_facility").orderBy("_from")))
    valid = (F.col("id_hospital") == F.col("_facility")) & (F.col("dia") >= F.col("_from")) & (
        F.col("_to").isNull() | (F.col("dia") < F.col("_to")))

    def rate(occupied: str, beds: str):
        return to_double(F.when(F.col(beds) > 0, percent(F.col(occupied), F.col(beds))))

    return days.join(entries, valid, "left").select(
        "id_hospital", "dia",
        F.col("ocupacao_hospitalar_uti").alias("ocupados_uti"), "leitos_uti", rate("ocupacao_hospitalar_uti", "leitos_uti").alias("taxa_uti"),
        F.col("ocupacao_hospitalar_cli").alias("ocupados_cli"), "leitos_cli", rate("ocupacao_hospitalar_cli", "leitos_cli").alias("taxa_cli"))


def municipality_outcome_per_capita(clean: DataFrame, population: DataFrame) -> DataFrame:
    """Deaths and discharges per 100,000 inhabitants per municipality and month."""
    people = population.groupBy("estado", "municipio").agg(F.max("populacao").alias("populacao"))
    outcomes = municipality_monthly_outcomes(clean).select("estado", "municipio", "month", "total_obitos", "total_altas")

    def per_100k(total: str):
        return to_double(F.when(F.col("populacao") > 0, ratio(F.col(total).cast("decimal(38,0)") * 100000, F.col("populacao"))))

    return outcomes.join(people, ["estado", "municipio"], "left").select(
        *outcomes.columns, "populacao", per_100k("total_obitos").alias("obitos_por_100k"), per_100k("total_altas").alias("altas_por_100k"))


def outcome_reporting_triangle(clean: DataFrame) -> DataFrame:
    """Deaths and discharges of each state and month as they were known at the end of later months."""
    known = F.coalesce("atualizado_em", "criado_em")
    added = grouped_sums(clean.filter("data_notificacao is not null"),
                         ["estado", month_start("data_notificacao").alias("month"), month_start(known).alias("known_month")],
                         {"deaths": DEATHS, "discharges": DISCHARGES})
    group = Window.partitionBy("estado", "month")
    so_far = group.orderBy("known_month").rowsBetween(Window.unboundedPreceding, 0)
    return added.select(
        "estado", "month", "known_month", F.months_between("known_month", "month").cast("int").alias("months_after"),
        F.sum("deaths").over(so_far).alias("deaths"), F.sum("discharges").over(so_far).alias("discharges"),
        F.sum("deaths").over(group).alias("_all")).withColumn(
        "deaths_share", F.when(F.col("_all") != 0, F.col("deaths") / F.col("_all"))).drop("_all")


def state_icu_growth_rate(clean: DataFrame) -> DataFrame:
    """Daily growth of each state's confirmed ICU occupancy, from means over seven calendar days.

    ``acelerando`` says whether growth is positive and higher than a week before.
    """
    calendar = Window.partitionBy("estado").orderBy(F.unix_date("dia"))
    week, day_before, week_before = calendar.rangeBetween(-6, 0), calendar.rangeBetween(-1, -1), calendar.rangeBetween(-7, -7)
    means = state_daily_icu_snapshot(clean).select(
        "estado", "dia", "icu_snapshot", F.sum("icu_snapshot").over(week).alias("_sum"), F.count("icu_snapshot").over(week).alias("_days"))
    means = means.withColumns({"_last_sum": F.max("_sum").over(day_before), "_last_days": F.max("_days").over(day_before)})
    now, before = F.col("_sum") * F.col("_last_days"), F.col("_last_sum") * F.col("_days")
    growth = means.withColumn("crescimento_pct", to_double(F.when(F.col("_last_sum") > 0, percent(now - before, before))))
    earlier = F.max("crescimento_pct").over(week_before)
    return growth.select(
        "estado", "dia", "icu_snapshot", to_double(ratio(F.col("_sum"), F.col("_days"))).alias("media_movel_7d"), "crescimento_pct",
        F.when(F.col("crescimento_pct").isNotNull() & earlier.isNotNull(),
               (F.col("crescimento_pct") > 0) & (F.col("crescimento_pct") > earlier)).alias("acelerando"))


def municipality_excess_mortality(clean: DataFrame, start: str = "2022-01-01", end: str = "2023-03-31") -> DataFrame:
    """Deaths of each municipality against those expected from its exits at national rates.

    Rates are taken per month and case type (suspected, confirmed), so neither a bad month nor
    many confirmed cases alone stand out.  ``z_score`` sets the excess against chance, which the
    plain rate does not: few patients give high rates easily.
    """
    kinds = {"suspeita": ("saida_suspeita_obitos", "saida_suspeita_altas"), "confirmada": ("saida_confirmada_obitos", "saida_confirmada_altas")}
    sums = [F.sum(c).alias(c) for pair in kinds.values() for c in pair]
    months = date_range_filter(clean, "data_notificacao", start, end).groupBy(
        "municipio", "estado", month_start("data_notificacao").alias("month")).agg(*sums)
    nation = months.groupBy("month").agg(*sums).select("month", *(
        F.when(F.col(deaths) + F.col(discharges) != 0, F.col(deaths) / (F.col(deaths) + F.col(discharges))).otherwise(0.0).alias(f"_rate_{kind}")
        for kind, (deaths, discharges) in kinds.items()))
    expected, variance = F.lit(0.0), F.lit(0.0)
    for kind, (deaths, discharges) in kinds.items():
        exits, rate = F.col(deaths) + F.col(discharges), F.col(f"_rate_{kind}")
        expected, variance = expected + exits * rate, variance + exits * rate * (1 - rate)
    totals = months.join(nation, "month").groupBy("municipio", "estado").agg(
        F.sum(added(DEATHS)).alias("total_obitos"), F.sum(added(DISCHARGES)).alias("total_altas"),
        F.sum(expected).alias("obitos_esperados"), F.sum(variance).alias("_variance")).filter("total_altas > 0")
    excess = F.when(F.col("_variance") > 0, (F.col("total_obitos") - F.col("obitos_esperados")) / F.sqrt("_variance"))
    return totals.select(
        "municipio", "estado", "total_obitos", "total_altas", "obitos_esperados",
        F.when(F.col("obitos_esperados") > 0, F.col("total_obitos") / F.col("obitos_esperados")).alias("razao"),
        F.round(excess, 2).alias("z_score"), (excess > 3).alias("acima_do_esperado"))
