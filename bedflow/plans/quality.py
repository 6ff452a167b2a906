"""Data-quality profiles of the raw submissions and the lookup tables.

These read the raw tables (copies, revisions and deletions included) to show
where the cleaning step has work to do.  Every profile is a grouped
aggregation; joins with the large status table are equi-joins on the nearly
unique ``id_status``, and the small lookups are joined before any join on a
facility key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedflow.functions.classify import (
    FACILITY_CODE_PATTERN,
    classify_facility_code,
    classify_user,
    compare_locations,
    submitter_account,
    trim_blanks,
)
from bedflow.functions.periods import cast_date, month_start
from bedflow.functions.sqltext import MEASURE_NAMES
from bedflow.functions.text import normalize_place
from bedflow.operators.aggregates import DEATHS, null_as_zero_row_total
from bedflow.operators.cleaning import UPDATE_DAY, drop_deleted, latest_per_key, stored_winners
from bedflow.sources.schemas import MEASURES


def _flagged_ids(status: DataFrame, condition, name: str) -> DataFrame:
    return status.filter(condition).select("id_status").distinct().withColumn(name, F.lit(True))


def live_candidates(reports: DataFrame, status: DataFrame) -> DataFrame:
    """Pairs of a report row and a live status row of its ``id_status`` (multiplicity kept)."""
    return reports.join(drop_deleted(status).select("id_status"), "id_status", "inner").withColumn(
        UPDATE_DAY, cast_date("atualizado_em")
    )


def clean_reports_audit(reports: DataFrame, status: DataFrame, locations: DataFrame) -> DataFrame:
    """Fate of every raw report row under the cleaning rules, counted per fate.

    ``no_live_status``: no status row of its id says not deleted;
    ``superseded``: live, but another row (or an identical copy) wins its
    facility and update day; ``no_location``: wins but has no location row;
    ``kept``: wins and is located.
    """
    live_ids = drop_deleted(status).filter("id_status is not null").select("id_status", F.lit(0).alias("n"), F.lit(True).alias("_live"))
    # Every live row counts as superseded until its group's one winner is taken off again,
    # so only winners need a ranking.  Sums per status id need no sorted join of the two tables.
    every = reports.select("id_status", F.lit(1).alias("n"), F.lit(False).alias("_live")).unionByName(live_ids).groupBy("id_status").agg(
        F.sum("n").alias("n"), F.max("_live").alias("_live")).select(
        F.when(F.col("_live"), "superseded").otherwise("no_live_status").alias("fate"), "n")
    located_ids = locations.select("id_local").distinct().withColumn("_loc", F.lit(True))
    won = stored_winners(reports, status).select("id_local").join(located_ids, "id_local", "left").select(
        F.explode(F.array(F.struct(F.when(F.col("_loc"), "kept").otherwise("no_location").alias("fate"), F.lit(1).alias("n")),
                          F.struct(F.lit("superseded").alias("fate"), F.lit(-1).alias("n")))).alias("_f")).select("_f.*")
    return every.unionByName(won).groupBy("fate").agg(F.sum("n").alias("report_rows")).filter("report_rows > 0")


def hospital_day_resubmissions(reports: DataFrame, status: DataFrame) -> DataFrame:
    """Live submissions competing per facility and update day, and how the winner was chosen."""
    cand = live_candidates(reports, status)
    keys = ["id_hospital", UPDATE_DAY]
    per_group = cand.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_distinct("_id").alias("reports"),
        F.max_by("_id", F.struct(F.col("atualizado_em"), F.col("_id"))).alias("_winner"),
        F.max("atualizado_em").alias("_top"),
        F.count_distinct(cast_date("data_notificacao")).alias("notification_days"),
    )
    per_stamp = cand.groupBy(*keys, "atualizado_em").agg(F.count_distinct("_id").alias("_ids"))
    at_top = per_stamp.groupBy(*keys).agg(
        F.max_by("_ids", F.col("atualizado_em")).alias("_ids_at_top"),
        F.max(F.when(F.col("atualizado_em").isNull(), F.col("_ids"))).alias("_ids_unstamped"),
    )
    joined = per_group.join(
        at_top,
        (per_group["id_hospital"] == at_top["id_hospital"]) & per_group[UPDATE_DAY].eqNullSafe(at_top[UPDATE_DAY]),
    ).select(per_group["*"], at_top["_ids_at_top"], at_top["_ids_unstamped"])
    ids_at_top = F.when(F.col("_top").isNull(), F.col("_ids_unstamped")).otherwise(F.col("_ids_at_top"))
    return joined.select(
        "id_hospital",
        F.col(UPDATE_DAY).alias("update_day"),
        "candidates",
        "reports",
        F.col("_winner").alias("winner_id"),
        (ids_at_top > 1).alias("tie_broken_by_id"),
        "notification_days",
    )


def conflicting_same_day_versions(reports: DataFrame, status: DataFrame) -> DataFrame:
    """Live submissions of one facility, update day and notification day that disagree on confirmed ICU beds."""
    cand = live_candidates(reports, status)
    value = F.coalesce(F.col("ocupacao_confirmado_uti"), F.lit(0))
    per = cand.groupBy("id_hospital", F.col(UPDATE_DAY).alias("update_day"),
                       cast_date("data_notificacao").alias("notification_day")).agg(
        F.count_distinct(value).alias("distinct_values"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.count(F.lit(1)).alias("candidates"),
    )
    return per.filter(F.col("distinct_values") >= 2)


def referential_integrity_report(reports: DataFrame, status: DataFrame, locations: DataFrame,
                                 hospitals: DataFrame) -> DataFrame:
    """Report rows whose status, location or facility reference is NULL or points nowhere."""
    parts = []
    for name, key, target in (("status", "id_status", status), ("location", "id_local", locations),
                              ("hospital", "id_hospital", hospitals)):
        known = target.select(key).distinct().withColumn("_hit", F.lit(True))
        checked = reports.select(key).join(known, key, "left")
        unmatched = F.col(key).isNotNull() & F.col("_hit").isNull()
        parts.append(checked.agg(
            F.lit(name).alias("reference"),
            F.count(F.lit(1)).alias("total_rows"),
            F.count(F.when(F.col(key).isNull(), 1)).alias("null_key_rows"),
            F.count(F.when(unmatched, 1)).alias("unmatched_rows"),
            F.count_distinct(F.when(unmatched, F.col(key))).alias("unmatched_keys"),
        ))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def dimension_key_conflicts(status: DataFrame, locations: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Lookup keys stored in more than one row, and whether those rows disagree."""
    parts = []
    for name, key, table in (("status_envio", "id_status", status), ("localidade", "id_local", locations),
                             ("hospital", "id_hospital", hospitals)):
        parts.append(
            table.groupBy(key).agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(F.struct(*table.columns)).alias("distinct_rows"),
            ).filter(F.col("rows") >= 2).select(
                F.lit(name).alias("table_name"), F.col(key).cast("bigint").alias("key_value"), "rows",
                "distinct_rows", (F.col("distinct_rows") > 1).alias("conflicting"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def measure_null_profile(reports: DataFrame) -> DataFrame:
    """Monthly completeness of each measure (by creation month), one row per month and measure."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for m in MEASURES:
        aggs += [
            F.count(F.when(F.col(m).isNull(), 1)).alias(f"{m}__null"),
            F.count(F.when(F.col(m) < 0, 1)).alias(f"{m}__neg"),
            F.count(F.when(F.col(m) == 0, 1)).alias(f"{m}__zero"),
        ]
    wide = reports.groupBy(month_start(cast_date("criado_em")).alias("month")).agg(*aggs)
    stacked = wide.select(
        "month",
        "rows",
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("measure"), F.col(f"{m}__null").alias("null_rows"),
                     F.col(f"{m}__neg").alias("negative_rows"), F.col(f"{m}__zero").alias("zero_rows"))
            for m in MEASURES
        ])).alias("_m"),
    )
    return stacked.select(
        "month", "_m.measure", "rows", "_m.null_rows", "_m.negative_rows", "_m.zero_rows",
        (F.col("_m.null_rows") / F.col("rows")).alias("null_share"),
    )


def hospital_quality_scorecard(reports: DataFrame, status: DataFrame) -> DataFrame:
    """Per facility: raw rows, copies, revisions, empty reports, negative counts, late arrivals, deletions."""
    deleted_ids = _flagged_ids(status, F.col("excluido") == F.lit(True), "_deleted")
    rows = reports.join(deleted_ids, "id_status", "left")
    all_null = F.lit(True)
    for m in MEASURES:
        all_null = all_null & F.col(m).isNull()
    negatives = sum(F.when(F.col(m) < 0, 1).otherwise(0) for m in MEASURES)
    late = F.col("criado_em") >= F.col("data_notificacao") + F.expr("INTERVAL 72 HOURS")
    per = rows.groupBy("id_hospital").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct("_id").alias("distinct_reports"),
        F.count(F.when(all_null, 1)).alias("empty_rows"),
        F.sum(negatives).cast("bigint").alias("negative_cells"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.count(F.when(F.col("_deleted"), 1)).alias("deleted_rows"),
    )
    # Distinct full rows per facility: group on every column first, which
    # spreads a busy facility over many shuffle partitions.
    distinct_rows = reports.groupBy(*reports.columns).count().groupBy("id_hospital").agg(
        F.count(F.lit(1)).alias("_distinct_rows")
    )
    return per.join(distinct_rows, "id_hospital").select(
        "id_hospital", "raw_rows", "distinct_reports",
        (F.col("raw_rows") - F.col("_distinct_rows")).alias("copy_rows"),
        "empty_rows", "negative_cells", "late_rows", "deleted_rows",
    )


def facility_code_quality(hospitals: DataFrame) -> DataFrame:
    """Facility-code classes, and how many codes become valid once surrounding blanks are removed."""
    trimmed_valid = F.coalesce(trim_blanks("cnes").rlike(FACILITY_CODE_PATTERN), F.lit(False))
    return hospitals.groupBy(
        classify_facility_code("cnes").alias("tipo_cnes"), trimmed_valid.alias("trimmed_valid")
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id_hospital").alias("hospitals"))


def shared_facility_codes(hospitals: DataFrame) -> DataFrame:
    """Trimmed facility codes registered to two or more facility ids."""
    code = trim_blanks("cnes")
    return hospitals.filter(code != "").groupBy(code.alias("cnes_code")).agg(
        F.count_distinct("id_hospital").alias("hospitals"),
        F.min("id_hospital").alias("min_id_hospital"),
        F.max("id_hospital").alias("max_id_hospital"),
    ).filter(F.col("hospitals") >= 2)


def _place_class(prefix: str = ""):
    return compare_locations(f"{prefix}estado", f"{prefix}municipio", f"{prefix}estado_notificacao",
                             f"{prefix}municipio_notificacao")


def location_agreement_profile(locations: DataFrame) -> DataFrame:
    """How often the notifying place agrees with the place of care, over location rows."""
    return locations.groupBy(_place_class().alias("local_vs_notificacao")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id_local").alias("ids")
    )


def normalized_location_agreement(locations: DataFrame) -> DataFrame:
    """Location agreement before and after spelling normalization (case, blanks, accent encoding)."""
    fields = ["estado", "municipio", "estado_notificacao", "municipio_notificacao"]
    normalized = locations.select(
        _place_class().alias("raw_class"), *[normalize_place(c).alias(f"n_{c}") for c in fields]
    )
    return normalized.groupBy("raw_class", _place_class("n_").alias("normalized_class")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def municipality_namesakes(locations: DataFrame) -> DataFrame:
    """Municipality names used in two or more states."""
    known = locations.filter(F.col("estado").isNotNull() & F.col("municipio").isNotNull())
    return known.groupBy("municipio").agg(
        F.count_distinct("estado").alias("states"), F.count_distinct("id_local").alias("ids")
    ).filter(F.col("states") >= 2)


def place_id_aliases(locations: DataFrame) -> DataFrame:
    """Places of care (state, municipality) described by two or more location ids."""
    known = locations.filter(F.col("estado").isNotNull() & F.col("municipio").isNotNull())
    return known.groupBy("estado", "municipio").agg(
        F.count_distinct("id_local").alias("ids"),
        F.min("id_local").alias("min_id_local"),
        F.max("id_local").alias("max_id_local"),
    ).filter(F.col("ids") >= 2)


def user_type_profile(status: DataFrame) -> DataFrame:
    """Submitter-id classes per channel and how often each ends in deletion."""
    return status.groupBy("origem", classify_user("usuario_sistema").alias("tipo_usuario")).agg(
        F.count(F.lit(1)).alias("status_rows"),
        F.count(F.when(F.col("excluido"), 1)).alias("deleted_rows"),
        F.count(F.when(F.col("excluido").isNull(), 1)).alias("null_flag_rows"),
        F.count_distinct("usuario_sistema").alias("distinct_accounts"),
    )


def origin_monthly_volume(reports: DataFrame, status: DataFrame) -> DataFrame:
    """Monthly submission pairs and deletion share per channel (by creation month)."""
    pairs = reports.select("id_status", "id_hospital", "criado_em").join(
        status.select("id_status", "origem", "excluido"), "id_status"
    )
    per = pairs.groupBy("origem", month_start(cast_date("criado_em")).alias("month")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count(F.when(F.col("excluido"), 1)).alias("deleted_pairs"),
        F.count_distinct("id_hospital").alias("hospitals"),
    )
    return per.select("origem", "month", "pairs", "deleted_pairs",
                      (F.col("deleted_pairs") / F.col("pairs")).alias("deleted_share"), "hospitals")


def notification_flows(reports: DataFrame, locations: DataFrame) -> DataFrame:
    """Report flows between the state of care and the notifying state."""
    pairs = reports.select("id_local", "id_hospital", *DEATHS).join(
        locations.select("id_local", "estado", "estado_notificacao"), "id_local"
    )
    per = pairs.groupBy("estado", "estado_notificacao").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.count_distinct("id_hospital").alias("hospitals"),
        F.sum(null_as_zero_row_total(DEATHS)).alias("deaths"),
    )
    same = F.coalesce(F.col("estado") == F.col("estado_notificacao"), F.lit(False))
    return per.select("estado", "estado_notificacao", "report_rows", "hospitals", "deaths", same.alias("same_state"))


def account_hospital_reach(reports: DataFrame, status: DataFrame) -> DataFrame:
    """Per submitter account: facilities, report rows and the creation period covered."""
    accounts = status.select("id_status", submitter_account("usuario_sistema").alias("account")).filter(
        F.col("account").isNotNull()
    )
    pairs = reports.select("id_status", "id_hospital", "criado_em").join(accounts, "id_status")
    return pairs.groupBy("account").agg(
        F.count_distinct("id_hospital").alias("hospitals"),
        F.count(F.lit(1)).alias("report_rows"),
        F.min("criado_em").alias("first_created"),
        F.max("criado_em").alias("last_created"),
    )


def approx_distinct_accounts_by_origin(status: DataFrame, lg_nominal_entries: int = 14) -> DataFrame:
    """Status rows and an approximate distinct-account count per channel.

    A mergeable theta sketch per group: exact while a group holds fewer than
    ``2**lg_nominal_entries`` accounts, a fixed-size sample of hashes beyond
    that (relative error about ``1 / sqrt(2**lg_nominal_entries)``), so the
    cost per group stays bounded however many accounts exist.  Sketches skip
    empty strings, hence the leading sign; NULL accounts are not counted.
    """
    per = status.groupBy("origem").agg(
        F.count(F.lit(1)).alias("status_rows"),
        F.theta_sketch_agg(F.concat(F.lit("="), "usuario_sistema"), lg_nominal_entries).alias("_sketch"),
    )
    estimate = F.theta_sketch_estimate("_sketch").cast("double")
    return per.select("origem", "status_rows", estimate.alias("distinct_accounts_est"))


def frequent_reporting_hospitals(reports: DataFrame, min_share_pct: float = 1.0) -> DataFrame:
    """Facilities producing at least ``min_share_pct`` percent of all raw report rows.

    Counting per facility is a partially aggregated group-by, so even a
    facility with a third of all rows sends one partial count per task.
    """
    counts = reports.groupBy("id_hospital").agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy())
    share = F.col("_n") * 100.0 / total
    return counts.select("id_hospital", share.alias("share_pct")).filter(F.col("share_pct") >= min_share_pct)


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, used by the test-suite.
# ---------------------------------------------------------------------------


_TRIM = "regexp_replace(regexp_replace({0}, '^[ \\t\\n\\r\\f\\v]+', ''), '[ \\t\\n\\r\\f\\v]+$', '')"

_LIVE_PAIRS = """
cand AS (
    SELECT r.*, CAST(r.atualizado_em AS DATE) AS update_day
    FROM registro_ocupacao r JOIN status_envio s ON r.id_status = s.id_status
    WHERE s.excluido = FALSE
)"""

CLEAN_REPORTS_AUDIT_SQL = """
WITH live AS (SELECT DISTINCT id_status FROM status_envio WHERE excluido = FALSE),
r AS (
    SELECT r.*, (l.id_status IS NOT NULL) AS is_live FROM registro_ocupacao r LEFT JOIN live l ON r.id_status = l.id_status
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY id_hospital, CAST(atualizado_em AS DATE)
                                 ORDER BY atualizado_em DESC NULLS FIRST, _id DESC) AS rn
    FROM r WHERE is_live
),
locs AS (SELECT DISTINCT id_local FROM localidade),
fates AS (
    SELECT 'no_live_status' AS fate FROM r WHERE NOT is_live
    UNION ALL SELECT 'superseded' FROM ranked WHERE rn > 1
    UNION ALL SELECT CASE WHEN l.id_local IS NULL THEN 'no_location' ELSE 'kept' END
        FROM ranked k LEFT JOIN locs l ON k.id_local = l.id_local WHERE k.rn = 1
)
SELECT fate, CAST(COUNT(*) AS BIGINT) AS report_rows FROM fates GROUP BY fate
"""

HOSPITAL_DAY_RESUBMISSIONS_SQL = f"""
WITH {_LIVE_PAIRS},
w AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY id_hospital, update_day ORDER BY atualizado_em DESC NULLS FIRST, _id DESC) AS rn
    FROM cand
),
win AS (SELECT id_hospital, update_day, _id AS winner_id, atualizado_em AS wts FROM w WHERE rn = 1),
g AS (
    SELECT id_hospital, update_day, COUNT(*) AS candidates, COUNT(DISTINCT _id) AS reports,
        COUNT(DISTINCT CAST(data_notificacao AS DATE)) AS notification_days
    FROM cand GROUP BY 1, 2
),
ties AS (
    SELECT c.id_hospital, c.update_day, bool_or(c._id <> win.winner_id) AS tie
    FROM cand c JOIN win ON c.id_hospital = win.id_hospital AND c.update_day IS NOT DISTINCT FROM win.update_day
        AND c.atualizado_em IS NOT DISTINCT FROM win.wts
    GROUP BY 1, 2
)
SELECT g.id_hospital, g.update_day, CAST(g.candidates AS BIGINT) AS candidates, CAST(g.reports AS BIGINT) AS reports,
    win.winner_id, ties.tie AS tie_broken_by_id, CAST(g.notification_days AS BIGINT) AS notification_days
FROM g JOIN win ON g.id_hospital = win.id_hospital AND g.update_day IS NOT DISTINCT FROM win.update_day
JOIN ties ON g.id_hospital = ties.id_hospital AND g.update_day IS NOT DISTINCT FROM ties.update_day
"""

CONFLICTING_SAME_DAY_VERSIONS_SQL = f"""
WITH {_LIVE_PAIRS}
SELECT id_hospital, update_day, CAST(data_notificacao AS DATE) AS notification_day,
    CAST(COUNT(DISTINCT COALESCE(ocupacao_confirmado_uti, 0)) AS BIGINT) AS distinct_values,
    CAST(MIN(COALESCE(ocupacao_confirmado_uti, 0)) AS BIGINT) AS min_value,
    CAST(MAX(COALESCE(ocupacao_confirmado_uti, 0)) AS BIGINT) AS max_value,
    CAST(COUNT(*) AS BIGINT) AS candidates
FROM cand GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT COALESCE(ocupacao_confirmado_uti, 0)) >= 2
"""


def _integrity_part(name: str, key: str, table: str) -> str:
    return f"""
    SELECT '{name}' AS reference, CAST(COUNT(*) AS BIGINT) AS total_rows,
        CAST(COUNT(*) FILTER (WHERE r.{key} IS NULL) AS BIGINT) AS null_key_rows,
        CAST(COUNT(*) FILTER (WHERE r.{key} IS NOT NULL AND k.{key} IS NULL) AS BIGINT) AS unmatched_rows,
        CAST(COUNT(DISTINCT r.{key}) FILTER (WHERE r.{key} IS NOT NULL AND k.{key} IS NULL) AS BIGINT) AS unmatched_keys
    FROM registro_ocupacao r LEFT JOIN (SELECT DISTINCT {key} FROM {table}) k ON r.{key} = k.{key}"""


REFERENTIAL_INTEGRITY_REPORT_SQL = (
    _integrity_part("status", "id_status", "status_envio") + "\nUNION ALL"
    + _integrity_part("location", "id_local", "localidade") + "\nUNION ALL"
    + _integrity_part("hospital", "id_hospital", "hospital") + "\n"
)


def _conflict_part(name: str, key: str, table: str) -> str:
    return f"""
    SELECT '{name}' AS table_name, CAST({key} AS BIGINT) AS key_value, CAST(COUNT(*) AS BIGINT) AS rows,
        CAST(COUNT(DISTINCT t) AS BIGINT) AS distinct_rows, COUNT(DISTINCT t) > 1 AS conflicting
    FROM {table} t GROUP BY {key} HAVING COUNT(*) >= 2"""


DIMENSION_KEY_CONFLICTS_SQL = (
    _conflict_part("status_envio", "id_status", "status_envio") + "\nUNION ALL"
    + _conflict_part("localidade", "id_local", "localidade") + "\nUNION ALL"
    + _conflict_part("hospital", "id_hospital", "hospital") + "\n"
)

MEASURE_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT CAST(date_trunc('month', criado_em) AS DATE) AS month, '{m}' AS measure, CAST(COUNT(*) AS BIGINT) AS rows,
    CAST(COUNT(*) FILTER (WHERE {m} IS NULL) AS BIGINT) AS null_rows,
    CAST(COUNT(*) FILTER (WHERE {m} < 0) AS BIGINT) AS negative_rows,
    CAST(COUNT(*) FILTER (WHERE {m} = 0) AS BIGINT) AS zero_rows,
    COUNT(*) FILTER (WHERE {m} IS NULL) / COUNT(*) AS null_share
FROM registro_ocupacao GROUP BY 1"""
    for m in MEASURE_NAMES
)

_ALL_NULL = " AND ".join(f"{m} IS NULL" for m in MEASURE_NAMES)
_NEGATIVES = " + ".join(f"CASE WHEN {m} < 0 THEN 1 ELSE 0 END" for m in MEASURE_NAMES)

HOSPITAL_QUALITY_SCORECARD_SQL = f"""
WITH del AS (SELECT DISTINCT id_status FROM status_envio WHERE excluido = TRUE),
r AS (SELECT r.*, d.id_status IS NOT NULL AS is_deleted FROM registro_ocupacao r LEFT JOIN del d ON r.id_status = d.id_status),
dr AS (SELECT id_hospital, COUNT(*) AS n FROM (SELECT DISTINCT * FROM registro_ocupacao) GROUP BY 1)
SELECT r.id_hospital, CAST(COUNT(*) AS BIGINT) AS raw_rows, CAST(COUNT(DISTINCT _id) AS BIGINT) AS distinct_reports,
    CAST(COUNT(*) - ANY_VALUE(dr.n) AS BIGINT) AS copy_rows,
    CAST(COUNT(*) FILTER (WHERE {_ALL_NULL}) AS BIGINT) AS empty_rows,
    CAST(SUM({_NEGATIVES}) AS BIGINT) AS negative_cells,
    CAST(COUNT(*) FILTER (WHERE criado_em >= data_notificacao + INTERVAL 72 HOUR) AS BIGINT) AS late_rows,
    CAST(COUNT(*) FILTER (WHERE is_deleted) AS BIGINT) AS deleted_rows
FROM r JOIN dr ON r.id_hospital = dr.id_hospital
GROUP BY r.id_hospital
"""


SHARED_FACILITY_CODES_SQL = f"""
SELECT {_TRIM.format('cnes')} AS cnes_code, CAST(COUNT(DISTINCT id_hospital) AS BIGINT) AS hospitals,
    MIN(id_hospital) AS min_id_hospital, MAX(id_hospital) AS max_id_hospital
FROM hospital WHERE {_TRIM.format('cnes')} <> ''
GROUP BY 1 HAVING COUNT(DISTINCT id_hospital) >= 2
"""


MUNICIPALITY_NAMESAKES_SQL = """
SELECT municipio, CAST(COUNT(DISTINCT estado) AS BIGINT) AS states, CAST(COUNT(DISTINCT id_local) AS BIGINT) AS ids
FROM localidade WHERE estado IS NOT NULL AND municipio IS NOT NULL
GROUP BY municipio HAVING COUNT(DISTINCT estado) >= 2
"""

PLACE_ID_ALIASES_SQL = """
SELECT estado, municipio, CAST(COUNT(DISTINCT id_local) AS BIGINT) AS ids, MIN(id_local) AS min_id_local,
    MAX(id_local) AS max_id_local
FROM localidade WHERE estado IS NOT NULL AND municipio IS NOT NULL
GROUP BY estado, municipio HAVING COUNT(DISTINCT id_local) >= 2
"""


ORIGIN_MONTHLY_VOLUME_SQL = """
SELECT s.origem, CAST(date_trunc('month', r.criado_em) AS DATE) AS month, CAST(COUNT(*) AS BIGINT) AS pairs,
    CAST(COUNT(*) FILTER (WHERE s.excluido) AS BIGINT) AS deleted_pairs,
    COUNT(*) FILTER (WHERE s.excluido) / COUNT(*) AS deleted_share,
    CAST(COUNT(DISTINCT r.id_hospital) AS BIGINT) AS hospitals
FROM registro_ocupacao r JOIN status_envio s ON r.id_status = s.id_status
GROUP BY 1, 2
"""

NOTIFICATION_FLOWS_SQL = """
SELECT l.estado, l.estado_notificacao, CAST(COUNT(*) AS BIGINT) AS report_rows,
    CAST(COUNT(DISTINCT r.id_hospital) AS BIGINT) AS hospitals,
    CAST(SUM(COALESCE(r.saida_confirmada_obitos, 0) + COALESCE(r.saida_suspeita_obitos, 0)) AS BIGINT) AS deaths,
    COALESCE(l.estado = l.estado_notificacao, FALSE) AS same_state
FROM registro_ocupacao r JOIN localidade l ON r.id_local = l.id_local
GROUP BY l.estado, l.estado_notificacao
"""

ACCOUNT_HOSPITAL_REACH_SQL = f"""
WITH a AS (
    SELECT id_status, translate({_TRIM.format('usuario_sistema')}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz') AS account FROM status_envio
)
SELECT a.account, CAST(COUNT(DISTINCT r.id_hospital) AS BIGINT) AS hospitals, CAST(COUNT(*) AS BIGINT) AS report_rows,
    MIN(r.criado_em) AS first_created, MAX(r.criado_em) AS last_created
FROM registro_ocupacao r JOIN a ON r.id_status = a.id_status
WHERE a.account IS NOT NULL AND a.account <> ''
GROUP BY a.account
"""
