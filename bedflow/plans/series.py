"""Per-state and per-facility daily series: trends, outliers, gaps and percentiles.

Every series is first aggregated to one row per group and day, so windows
partitioned by state or facility hold at most one row per calendar day of
that group, however many reports a busy facility submits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedflow.functions.metrics import mean_of, percent, percent_deviation, to_double
from bedflow.functions.periods import month_start
from bedflow.functions.sqltext import CLEAN_CTE, duck_percent, duck_ratio, duck_units
from bedflow.operators.aggregates import ICU_TREND_MEASURES, grouped_sums
from bedflow.plans.analyses import _local_outliers
from bedflow.operators.windows import trailing_mean_units

MAX_CARRY_DAYS = 7


def _dated(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("data_notificacao").isNotNull())


def state_icu_trend(clean: DataFrame, rows: int = 7) -> DataFrame:
    """Daily ICU load per state with its trailing mean and percent deviation."""
    daily = grouped_sums(clean, ["estado", "data_notificacao"], {"total_leitos_uti_dia": ICU_TREND_MEASURES})
    mean_units = trailing_mean_units("total_leitos_uti_dia", "data_notificacao", rows, ["estado"])
    return daily.withColumn("_m", mean_units).select(
        "estado",
        "data_notificacao",
        "total_leitos_uti_dia",
        to_double(F.col("_m") / F.lit(100)).alias("media_movel_7d_uti"),
        to_double(percent_deviation(F.col("total_leitos_uti_dia"), F.col("_m"))).alias("variacao_pct_vs_media_movel"),
    ).orderBy(F.col("estado").asc_nulls_last(), F.col("data_notificacao").asc_nulls_last())


def _daily_confirmed(clean: DataFrame, key: str) -> DataFrame:
    return grouped_sums(clean, [key, F.col("data_notificacao").alias("dia")], {"ocupacao_uti": ["ocupacao_confirmado_uti"]})


def state_icu_anomalies(clean: DataFrame, radius: int = 7, threshold: float = 3.0) -> DataFrame:
    """Days on which a state's confirmed ICU load is a local z-score outlier in its own series."""
    return _local_outliers(_daily_confirmed(clean, "estado"), "dia", "ocupacao_uti", ["estado"], radius, threshold)


def hospital_icu_anomalies(clean: DataFrame, radius: int = 7, threshold: float = 3.0) -> DataFrame:
    """Days on which a facility's confirmed ICU load is a local z-score outlier in its own series."""
    return _local_outliers(_daily_confirmed(clean, "id_hospital"), "dia", "ocupacao_uti", ["id_hospital"], radius,
                           threshold)


def peak_icu_day_per_state(clean: DataFrame) -> DataFrame:
    """Day of highest confirmed ICU load per state (earliest on ties), with the mean daily load."""
    daily = _daily_confirmed(_dated(clean), "estado")
    return daily.groupBy("estado").agg(
        F.min_by("dia", F.struct(-F.col("ocupacao_uti"), F.col("dia"))).alias("peak_day"),
        F.max("ocupacao_uti").alias("peak_icu"),
        F.count(F.lit(1)).alias("days"),
        to_double(mean_of(F.sum("ocupacao_uti"), F.count(F.lit(1)))).alias("mean_daily_icu"),
    )


def top_hospitals_icu_per_state_month(clean: DataFrame, top: int = 5) -> DataFrame:
    """Facilities ranked by confirmed ICU load in each state and month; ties share a rank."""
    loads = grouped_sums(
        clean,
        ["estado", month_start("data_notificacao").alias("month"), "id_hospital"],
        {"icu_confirmed": ["ocupacao_confirmado_uti"]},
    )
    w = Window.partitionBy("estado", "month").orderBy(F.col("icu_confirmed").desc())
    return loads.withColumn("icu_rank", F.rank().over(w)).filter(F.col("icu_rank") <= top).select(
        "estado", "month", "id_hospital", "icu_confirmed", "icu_rank"
    )


def nearest_rank_percentiles(values: DataFrame, keys: Sequence[str], value: str, percents: dict[str, int],
                             width: int = 1000) -> DataFrame:
    """Exact nearest-rank percentiles of whole numbers per group.

    For each name and whole percent ``p`` the result is the smallest value
    ``v`` of the group such that at least ``p`` percent of the group's values
    are ``<= v``.  Values are cut into ranges of ``width``: one window orders the
    totals of a group's ranges, another the distinct values within one range, so no
    task orders more than ``width`` values at once.
    Also returns ``n`` (the number of values) and ``max_value``.
    """
    part = F.floor(F.col(value) / width).alias("_part")
    counted = values.groupBy(*keys, part, value).agg(F.count(F.lit(1)).alias("_c"))
    group = Window.partitionBy(*keys)
    parts = values.groupBy(*keys, part).agg(F.count(F.lit(1)).alias("_in")).withColumns({
        "_before": F.sum("_in").over(group.orderBy("_part")) - F.col("_in"), "_n": F.sum("_in").over(group)})
    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"p.{k}")) for k in [*keys, "_part"]]
    within = Window.partitionBy(*keys, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.withColumn("_sum", F.sum("_c").over(within)).alias("c").join(parts.alias("p"), same).select(
        "c.*", "_n", (F.col("_before") + F.col("_sum")).alias("_cum"))
    found = [F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * p, F.col(value))).alias(name) for name, p in percents.items()]
    return ranked.groupBy(*keys).agg(F.max("_n").alias("n"), F.max(value).alias("max_value"), *found)


def hospital_day_icu_values(clean: DataFrame) -> DataFrame:
    """One ICU load value per state, facility and day (suspected + confirmed + COVID)."""
    return grouped_sums(_dated(clean), ["estado", "id_hospital", "data_notificacao"], {"v": ICU_TREND_MEASURES}).select(
        "estado", month_start("data_notificacao").alias("month"), "v"
    )


def icu_load_percentiles_by_state_month(clean: DataFrame) -> DataFrame:
    """Exact median, 90th percentile and maximum of facility-day ICU load per state and month."""
    pct = nearest_rank_percentiles(hospital_day_icu_values(clean), ["estado", "month"], "v", {"p50": 50, "p90": 90})
    return pct.select("estado", "month", F.col("n").alias("hospital_days"), "p50", "p90",
                      F.col("max_value").alias("max_icu"))


def approx_icu_percentiles_by_state_month(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of facility-day ICU load per state and month.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    ``1 / accuracy`` of the group size), so it needs no sort of the values.
    """
    values = hospital_day_icu_values(clean)
    return values.groupBy("estado", "month").agg(
        F.count(F.lit(1)).alias("hospital_days"),
        F.percentile_approx("v", [0.5, 0.9], accuracy).alias("_p"),
    ).select("estado", "month", "hospital_days", F.col("_p")[0].alias("p50_est"), F.col("_p")[1].alias("p90_est"))


def approx_distinct_hospitals_by_state_month(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Clean rows and an approximate count of reporting facilities per state and month."""
    return clean.groupBy("estado", month_start("data_notificacao").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id_hospital", rsd).cast("double").alias("hospitals_est"),
    )


def hospital_reporting_completeness(clean: DataFrame) -> DataFrame:
    """Share of days between a facility's first and last report that have a clean report."""
    days = _dated(clean).select("id_hospital", "data_notificacao").distinct()
    per = days.groupBy("id_hospital").agg(
        F.min("data_notificacao").alias("first_day"),
        F.max("data_notificacao").alias("last_day"),
        F.count(F.lit(1)).alias("reported_days"),
    )
    span = (F.datediff("last_day", "first_day") + 1).cast("int")
    return per.select(
        "id_hospital", "first_day", "last_day", span.alias("span_days"), "reported_days",
        to_double(percent(F.col("reported_days"), span)).alias("completeness_pct"),
    )


def hospital_reporting_gaps(clean: DataFrame) -> DataFrame:
    """Runs of unreported days between reported days, per facility, with the longest one."""
    days = _dated(clean).select("id_hospital", F.col("data_notificacao").alias("d")).distinct()
    w = Window.partitionBy("id_hospital").orderBy("d")
    gaps = days.withColumn("_prev", F.lag("d").over(w)).withColumn("_len", F.datediff("d", "_prev") - 1)
    is_gap = F.col("_len") > 0
    agg = gaps.groupBy("id_hospital").agg(
        F.count(F.when(is_gap, 1)).alias("gaps"),
        F.max_by(
            F.struct(F.col("_len"), F.date_add("_prev", 1).alias("s"), F.date_sub("d", 1).alias("e")),
            F.when(is_gap, F.struct(F.col("_len"), -F.datediff("_prev", F.lit("1970-01-01").cast("date")))),
        ).alias("_longest"),
        F.sum(F.when(is_gap, F.col("_len")).otherwise(0)).alias("missing_days"),
    )
    has_gap = F.col("gaps") > 0
    return agg.select(
        "id_hospital",
        "gaps",
        F.when(has_gap, F.col("_longest._len")).otherwise(0).cast("int").alias("longest_gap_days"),
        F.when(has_gap, F.col("_longest.s")).alias("gap_start"),
        F.when(has_gap, F.col("_longest.e")).alias("gap_end"),
        F.col("missing_days").cast("bigint").alias("missing_days"),
    )


def hospital_location_changes(clean: DataFrame) -> DataFrame:
    """Facilities whose clean reports place them in more than one (state, municipality)."""
    per = clean.groupBy("id_hospital").agg(
        F.count_distinct(F.struct("estado", "municipio")).alias("places"),
        F.count(F.lit(1)).alias("rows"),
        F.min("data_notificacao").alias("first_day"),
        F.max("data_notificacao").alias("last_day"),
    )
    return per.filter(F.col("places") >= 2)


def carried_forward_series(clean: DataFrame, keys: Sequence[str], max_days: int = MAX_CARRY_DAYS) -> DataFrame:
    """Gap-free daily confirmed-ICU series per key, carrying a value up to ``max_days`` days.

    Each reported day emits itself and the missing days up to the next
    reported day (one window ``lead`` and one ``explode``), so no calendar
    table and no join is needed.  Columns: ``keys``, ``dia``,
    ``ocupacao_confirmado_uti`` (NULL past the carry limit) and ``carried``.
    """
    daily = grouped_sums(_dated(clean), [*keys, F.col("data_notificacao").alias("dia")],
                         {"ocupacao_confirmado_uti": ["ocupacao_confirmado_uti"]})
    w = Window.partitionBy(*keys).orderBy("dia")
    nxt = F.lead("dia").over(w)
    last_covered = F.coalesce(F.date_sub(nxt, 1), F.col("dia"))
    spread = daily.withColumn("_to", last_covered).select(
        *keys, "dia", "ocupacao_confirmado_uti",
        F.explode(F.sequence(F.lit(0), F.datediff("_to", "dia"))).alias("_offset"),
    )
    offset = F.col("_offset")
    return spread.select(
        *keys,
        F.date_add("dia", offset).alias("dia"),
        F.when(offset <= max_days, F.col("ocupacao_confirmado_uti")).alias("ocupacao_confirmado_uti"),
        ((offset > 0) & (offset <= max_days)).alias("carried"),
    )


def hospital_icu_carried_forward(clean: DataFrame, max_days: int = MAX_CARRY_DAYS) -> DataFrame:
    """Daily confirmed-ICU series per facility from first to last report, values carried up to a week."""
    return carried_forward_series(clean, ["id_hospital"], max_days)


def state_daily_icu_snapshot(clean: DataFrame, max_days: int = MAX_CARRY_DAYS) -> DataFrame:
    """Daily confirmed ICU occupancy per state: each facility's latest value, carried up to a week, summed."""
    series = carried_forward_series(clean, ["estado", "id_hospital"], max_days)
    has_value = F.col("ocupacao_confirmado_uti").isNotNull()
    return series.filter(has_value).groupBy("estado", "dia").agg(
        F.sum("ocupacao_confirmado_uti").alias("icu_snapshot"),
        F.count(F.when(~F.col("carried"), 1)).alias("hospitals_reporting"),
        F.count(F.when(F.col("carried"), 1)).alias("hospitals_carried"),
    )


def state_icu_linear_trend(clean: DataFrame, end_day: str = "2023-06-30", days: int = 28) -> DataFrame:
    """Least-squares daily trend of each state's confirmed + suspected ICU load over the last ``days`` days."""
    end = F.lit(end_day).cast("date")
    start = F.date_sub(end, days - 1)
    points = grouped_sums(
        clean.filter(F.col("data_notificacao").between(start, end)),
        ["estado", "data_notificacao"],
        {"y": ["ocupacao_confirmado_uti", "ocupacao_suspeito_uti"]},
    ).select("estado", F.datediff("data_notificacao", start).cast("double").alias("x"), F.col("y").cast("double"))
    return points.groupBy("estado").agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.avg("y").alias("mean_load"),
    )


def per_state_report_sample(clean: DataFrame, per_state: int = 1000, seed: int = 42) -> DataFrame:
    """A uniform sample of up to ``per_state`` clean rows per state, reproducible by seed.

    Each row gets a seeded hash of its contents and of its number among equal rows,
    and the smallest hashes per state are kept.  They are found in two steps, first in
    slices of each state, so that no task takes rows from all others.
    """
    cols = ["estado", "municipio", "id_hospital", "data_notificacao", "atualizado_em",
            "ocupacao_confirmado_uti", "saida_confirmada_obitos", "saida_confirmada_altas"]
    # Equal rows are counted before they are numbered, so a row repeated very often is one row here.
    counted = clean.groupBy(*clean.columns).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "_copies")))
    keyed = numbered.select(*cols, F.xxhash64(F.lit(seed), "_copy", *clean.columns).alias("_k"))
    for keys in (["estado", F.pmod("_k", F.lit(64))], ["estado"]):
        smallest = Window.partitionBy(*keys).orderBy("_k")
        keyed = keyed.withColumn("_rn", F.row_number().over(smallest)).filter(F.col("_rn") <= per_state).drop("_rn")
    return keyed.select(*cols)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, used by the test-suite.
# ---------------------------------------------------------------------------

_MONTH = "CAST(date_trunc('month', data_notificacao) AS DATE)"


def _outliers_sql(key: str) -> str:
    return f"""
WITH {CLEAN_CTE},
daily AS (
    SELECT {key}, data_notificacao AS dia, CAST(SUM(ocupacao_confirmado_uti) AS BIGINT) AS ocupacao_uti
    FROM clean GROUP BY 1, 2
),
framed AS (
    SELECT *, SUM(ocupacao_uti) OVER w AS s, COUNT(ocupacao_uti) OVER w AS n, stddev_samp(ocupacao_uti) OVER w AS sd
    FROM daily
    WINDOW w AS (PARTITION BY {key} ORDER BY dia ASC NULLS LAST ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING)
),
m AS (
    SELECT *, {duck_units('s', 'n')} AS mu, CAST(round(CAST(sd AS DECIMAL(38,9)), 2) * 100 AS HUGEINT) AS su
    FROM framed
),
d AS (SELECT *, 100 * CAST(ocupacao_uti AS HUGEINT) - mu AS diff FROM m)
SELECT {key}, dia, ocupacao_uti, CAST(mu AS DOUBLE) / 100 AS media_movel, CAST(su AS DOUBLE) / 100 AS desvio_padrao,
    {duck_ratio('diff', '100')} AS diferenca_media, {duck_ratio('diff', 'su')} AS z_score
FROM d WHERE su > 0 AND abs(diff) > 3 * su
"""


STATE_ICU_ANOMALIES_SQL = _outliers_sql("estado")
HOSPITAL_ICU_ANOMALIES_SQL = _outliers_sql("id_hospital")

STATE_ICU_TREND_SQL = f"""
WITH {CLEAN_CTE},
daily AS (
    SELECT estado, data_notificacao,
        CAST(SUM(ocupacao_suspeito_uti + ocupacao_confirmado_uti + ocupacao_covid_uti) AS BIGINT) AS total_leitos_uti_dia
    FROM clean GROUP BY 1, 2
),
framed AS (
    SELECT *, SUM(total_leitos_uti_dia) OVER w AS s, COUNT(total_leitos_uti_dia) OVER w AS n FROM daily
    WINDOW w AS (PARTITION BY estado ORDER BY data_notificacao ASC NULLS LAST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
),
m AS (SELECT *, {duck_units('s', 'n')} AS mu FROM framed)
SELECT estado, data_notificacao, total_leitos_uti_dia, CAST(mu AS DOUBLE) / 100 AS media_movel_7d_uti,
    {duck_ratio('100 * (100 * CAST(total_leitos_uti_dia AS HUGEINT) - mu)', 'mu')} AS variacao_pct_vs_media_movel
FROM m ORDER BY estado ASC NULLS LAST, data_notificacao ASC NULLS LAST
"""

PEAK_ICU_DAY_PER_STATE_SQL = f"""
WITH {CLEAN_CTE},
daily AS (
    SELECT estado, data_notificacao AS dia, SUM(ocupacao_confirmado_uti) AS v
    FROM clean WHERE data_notificacao IS NOT NULL GROUP BY 1, 2
),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY estado ORDER BY v DESC, dia ASC) AS rn FROM daily),
a AS (SELECT estado, COUNT(*) AS days, SUM(v) AS total FROM daily GROUP BY estado)
SELECT r.estado, r.dia AS peak_day, CAST(r.v AS BIGINT) AS peak_icu, CAST(a.days AS BIGINT) AS days,
    {duck_ratio('a.total', 'a.days')} AS mean_daily_icu
FROM r JOIN a ON r.estado IS NOT DISTINCT FROM a.estado WHERE r.rn = 1
"""

TOP_HOSPITALS_ICU_PER_STATE_MONTH_SQL = f"""
WITH {CLEAN_CTE},
g AS (
    SELECT estado, {_MONTH} AS month, id_hospital, CAST(SUM(ocupacao_confirmado_uti) AS BIGINT) AS icu_confirmed
    FROM clean GROUP BY 1, 2, 3
),
r AS (SELECT *, CAST(RANK() OVER (PARTITION BY estado, month ORDER BY icu_confirmed DESC) AS INTEGER) AS icu_rank FROM g)
SELECT * FROM r WHERE icu_rank <= 5
"""

ICU_LOAD_PERCENTILES_BY_STATE_MONTH_SQL = f"""
WITH {CLEAN_CTE},
v AS (
    SELECT estado, {_MONTH} AS month,
        SUM(ocupacao_suspeito_uti + ocupacao_confirmado_uti + ocupacao_covid_uti) AS v
    FROM clean WHERE data_notificacao IS NOT NULL GROUP BY estado, id_hospital, data_notificacao
),
r AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY estado, month ORDER BY v) AS pos, COUNT(*) OVER (PARTITION BY estado, month) AS n
    FROM v
)
SELECT estado, month, CAST(MAX(n) AS BIGINT) AS hospital_days,
    CAST(MIN(CASE WHEN pos * 100 >= n * 50 THEN v END) AS BIGINT) AS p50,
    CAST(MIN(CASE WHEN pos * 100 >= n * 90 THEN v END) AS BIGINT) AS p90,
    CAST(MAX(v) AS BIGINT) AS max_icu
FROM r GROUP BY estado, month
"""

HOSPITAL_REPORTING_COMPLETENESS_SQL = f"""
WITH {CLEAN_CTE},
g AS (
    SELECT id_hospital, MIN(data_notificacao) AS first_day, MAX(data_notificacao) AS last_day,
        COUNT(DISTINCT data_notificacao) AS reported_days
    FROM clean WHERE data_notificacao IS NOT NULL GROUP BY id_hospital
)
SELECT id_hospital, first_day, last_day, CAST(last_day - first_day + 1 AS INTEGER) AS span_days,
    CAST(reported_days AS BIGINT) AS reported_days,
    {duck_percent('reported_days', 'last_day - first_day + 1')} AS completeness_pct
FROM g
"""

HOSPITAL_REPORTING_GAPS_SQL = f"""
WITH {CLEAN_CTE},
d AS (SELECT DISTINCT id_hospital, data_notificacao AS d FROM clean WHERE data_notificacao IS NOT NULL),
l AS (SELECT *, LAG(d) OVER (PARTITION BY id_hospital ORDER BY d) AS p FROM d),
g AS (SELECT id_hospital, p, d, CAST(d - p - 1 AS INTEGER) AS len FROM l WHERE d - p - 1 > 0),
best AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY id_hospital ORDER BY len DESC, p ASC) AS rn FROM g
),
agg AS (SELECT id_hospital, COUNT(*) AS gaps, SUM(len) AS missing FROM g GROUP BY id_hospital)
SELECT h.id_hospital, CAST(COALESCE(agg.gaps, 0) AS BIGINT) AS gaps, CAST(COALESCE(best.len, 0) AS INTEGER) AS longest_gap_days,
    CAST(best.p + 1 AS DATE) AS gap_start, CAST(best.d - 1 AS DATE) AS gap_end,
    CAST(COALESCE(agg.missing, 0) AS BIGINT) AS missing_days
FROM (SELECT DISTINCT id_hospital FROM d) h
LEFT JOIN agg ON agg.id_hospital = h.id_hospital
LEFT JOIN best ON best.id_hospital = h.id_hospital AND best.rn = 1
"""

HOSPITAL_LOCATION_CHANGES_SQL = f"""
WITH {CLEAN_CTE},
p AS (SELECT id_hospital, COUNT(*) AS places FROM (SELECT DISTINCT id_hospital, estado, municipio FROM clean) GROUP BY 1),
g AS (SELECT id_hospital, COUNT(*) AS rows, MIN(data_notificacao) AS first_day, MAX(data_notificacao) AS last_day
      FROM clean GROUP BY 1)
SELECT g.id_hospital, CAST(p.places AS BIGINT) AS places, CAST(g.rows AS BIGINT) AS rows, g.first_day, g.last_day
FROM g JOIN p ON g.id_hospital = p.id_hospital WHERE p.places >= 2
"""


def _carried_sql(keys: str) -> str:
    join = " AND ".join(f"s.{k} IS NOT DISTINCT FROM r.{k}" for k in keys.split(", "))
    return f"""
daily AS (
    SELECT {keys}, data_notificacao AS dia, CAST(SUM(ocupacao_confirmado_uti) AS BIGINT) AS v
    FROM clean WHERE data_notificacao IS NOT NULL GROUP BY {keys}, data_notificacao
),
span AS (SELECT {keys}, MIN(dia) AS a, MAX(dia) AS b FROM daily GROUP BY {keys}),
cal AS (SELECT {keys}, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS dia FROM span),
joined AS (
    SELECT c.*, r.v, r.dia AS rd FROM cal c LEFT JOIN daily r ON {join.replace('s.', 'c.')} AND c.dia = r.dia
),
filled AS (
    SELECT *, LAST_VALUE(rd IGNORE NULLS) OVER w AS last_day, LAST_VALUE(v IGNORE NULLS) OVER w AS last_v
    FROM joined WINDOW w AS (PARTITION BY {keys} ORDER BY dia ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
series AS (
    SELECT {keys}, dia,
        CASE WHEN rd IS NOT NULL THEN v WHEN dia - last_day <= 7 THEN last_v END AS ocupacao_confirmado_uti,
        (rd IS NULL AND dia - last_day <= 7) AS carried
    FROM filled
)"""


HOSPITAL_ICU_CARRIED_FORWARD_SQL = f"""
WITH {CLEAN_CTE}, {_carried_sql("id_hospital")}
SELECT id_hospital, dia, ocupacao_confirmado_uti, carried FROM series
"""

STATE_DAILY_ICU_SNAPSHOT_SQL = f"""
WITH {CLEAN_CTE}, {_carried_sql("estado, id_hospital")}
SELECT estado, dia, CAST(SUM(ocupacao_confirmado_uti) AS BIGINT) AS icu_snapshot,
    CAST(COUNT(*) FILTER (WHERE NOT carried) AS BIGINT) AS hospitals_reporting,
    CAST(COUNT(*) FILTER (WHERE carried) AS BIGINT) AS hospitals_carried
FROM series WHERE ocupacao_confirmado_uti IS NOT NULL GROUP BY estado, dia
"""

STATE_ICU_LINEAR_TREND_SQL = f"""
WITH {CLEAN_CTE},
p AS (
    SELECT estado, CAST(data_notificacao - (DATE '2023-06-30' - 27) AS DOUBLE) AS x,
        CAST(SUM(ocupacao_confirmado_uti + ocupacao_suspeito_uti) AS DOUBLE) AS y
    FROM clean WHERE data_notificacao BETWEEN DATE '2023-06-30' - 27 AND DATE '2023-06-30'
    GROUP BY estado, data_notificacao
)
SELECT estado, CAST(COUNT(*) AS BIGINT) AS points,
    CASE WHEN COUNT(*) >= 2 THEN regr_slope(y, x) END AS slope,
    CASE WHEN COUNT(*) >= 2 THEN regr_intercept(y, x) END AS intercept,
    AVG(y) AS mean_load
FROM p GROUP BY estado
"""
