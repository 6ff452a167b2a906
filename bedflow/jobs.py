"""Runnable jobs: each takes a session and the folder holding the input tables.

These are the entry points a scheduler calls.  Analyses of clean reports read the
stored clean table, which is built again only when its input tables have changed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from bedflow.plans import analyses, batch, delays, graph, hierarchy, levels, models, outcomes, periods, quality, rates, series, sharing, stored, versions
from bedflow.session import new_subdir, work_dir
from bedflow.sources.schemas import CAPACITY_SCHEMA, POPULATION_SCHEMA
from bedflow.sources.sinks import publish, read_current
from bedflow.sources.tables import Inputs, load_inputs, read_table, table_path
from bedflow.streaming import jobs as streams
from bedflow.streaming.matching import run_streaming_report_status
from bedflow.streaming.silences import run_streaming_silent_facility_alerts


def _inputs(spark: SparkSession, base_dir: str) -> Inputs:
    return load_inputs(spark, base_dir)


def _output_root(spark: SparkSession, name: str) -> str:
    return f"{work_dir(spark)}/bedflow/{name}"


def _clean(spark: SparkSession, base_dir: str, rebuild: bool = False) -> DataFrame:
    place = hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:16]
    return stored.stored_clean_table(spark, base_dir, _output_root(spark, f"clean_reports-{place}"), rebuild)


def clean_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean table: latest live report per facility and update day, located; cleaned and stored anew by each call."""
    return _clean(spark, base_dir, rebuild=True)


def icu_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.icu_trend(_clean(spark, base_dir))


def state_monthly_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.state_monthly_outcomes(_clean(spark, base_dir))


def municipality_mortality(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.municipality_mortality(_clean(spark, base_dir))


def icu_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.icu_anomalies(_clean(spark, base_dir))


def submission_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return analyses.submission_profile(i.reports, i.status, i.locations, i.hospitals)


def weekly_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.weekly_outcomes(_clean(spark, base_dir))


def state_icu_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    return analyses.state_icu_benchmark(_clean(spark, base_dir))


def hospital_daily_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcomes.hospital_daily_occupancy(_clean(spark, base_dir))

def national_daily_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcomes.national_daily_totals(_clean(spark, base_dir))

def hospital_monthly_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcomes.hospital_monthly_outcomes(_clean(spark, base_dir))

def municipality_monthly_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcomes.municipality_monthly_outcomes(_clean(spark, base_dir))

def icu_covid_share_by_state_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcomes.icu_covid_share_by_state_month(_clean(spark, base_dir))

def state_icu_share_of_national(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcomes.state_icu_share_of_national(_clean(spark, base_dir))

def state_month_measures_long(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcomes.state_month_measures_long(_clean(spark, base_dir))

def state_month_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcomes.state_month_rollup(_clean(spark, base_dir))

def state_month_over_month_mortality(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcomes.state_month_over_month_mortality(_clean(spark, base_dir))

def state_year_over_year_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcomes.state_year_over_year_outcomes(_clean(spark, base_dir))

def state_weekly_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcomes.state_weekly_outcomes(_clean(spark, base_dir))

def weekly_state_icu_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcomes.weekly_state_icu_benchmark(_clean(spark, base_dir))

def municipality_mortality_rank_in_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcomes.municipality_mortality_rank_in_state(_clean(spark, base_dir))

def state_month_mortality_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcomes.state_month_mortality_matrix(_clean(spark, base_dir))

def cumulative_outcomes_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return outcomes.cumulative_outcomes_by_state(_clean(spark, base_dir))

def state_icu_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.state_icu_trend(_clean(spark, base_dir))

def state_icu_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.state_icu_anomalies(_clean(spark, base_dir))

def hospital_icu_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.hospital_icu_anomalies(_clean(spark, base_dir))

def peak_icu_day_per_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.peak_icu_day_per_state(_clean(spark, base_dir))

def top_hospitals_icu_per_state_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.top_hospitals_icu_per_state_month(_clean(spark, base_dir))

def icu_load_percentiles_by_state_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.icu_load_percentiles_by_state_month(_clean(spark, base_dir))

def approx_icu_percentiles_by_state_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.approx_icu_percentiles_by_state_month(_clean(spark, base_dir))

def approx_distinct_hospitals_by_state_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.approx_distinct_hospitals_by_state_month(_clean(spark, base_dir))

def hospital_reporting_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.hospital_reporting_completeness(_clean(spark, base_dir))

def hospital_reporting_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.hospital_reporting_gaps(_clean(spark, base_dir))

def hospital_location_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.hospital_location_changes(_clean(spark, base_dir))

def hospital_icu_carried_forward(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.hospital_icu_carried_forward(_clean(spark, base_dir))

def state_daily_icu_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.state_daily_icu_snapshot(_clean(spark, base_dir))

def state_icu_linear_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.state_icu_linear_trend(_clean(spark, base_dir))

def per_state_report_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.per_state_report_sample(_clean(spark, base_dir))

def clean_reports_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return quality.clean_reports_audit(i.reports, i.status, i.locations)

def hospital_day_resubmissions(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return quality.hospital_day_resubmissions(i.reports, i.status)

def conflicting_same_day_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return quality.conflicting_same_day_versions(i.reports, i.status)

def referential_integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return quality.referential_integrity_report(i.reports, i.status, i.locations, i.hospitals)

def dimension_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return quality.dimension_key_conflicts(i.status, i.locations, i.hospitals)

def measure_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return quality.measure_null_profile(i.reports)

def hospital_quality_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return quality.hospital_quality_scorecard(i.reports, i.status)

def facility_code_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return quality.facility_code_quality(i.hospitals)

def shared_facility_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return quality.shared_facility_codes(i.hospitals)

def location_agreement_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return quality.location_agreement_profile(i.locations)

def normalized_location_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return quality.normalized_location_agreement(i.locations)

def municipality_namesakes(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return quality.municipality_namesakes(i.locations)

def place_id_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return quality.place_id_aliases(i.locations)

def user_type_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return quality.user_type_profile(i.status)

def origin_monthly_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return quality.origin_monthly_volume(i.reports, i.status)

def notification_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return quality.notification_flows(i.reports, i.locations)

def account_hospital_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return quality.account_hospital_reach(i.reports, i.status)

def approx_distinct_accounts_by_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return quality.approx_distinct_accounts_by_origin(i.status)

def frequent_reporting_hospitals(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return quality.frequent_reporting_hospitals(i.reports)

def latest_report_version(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return versions.latest_report_version(i.reports)

def report_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publishes the version history under the working folder and returns the published table."""
    i = _inputs(spark, base_dir)
    return batch.publish_version_history(versions.report_version_history(i.reports), _output_root(spark, "history"))

def late_report_share_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return versions.late_report_share_by_day(i.reports)

def report_delay_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return versions.report_delay_distribution(i.reports)

def submission_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return versions.submission_sessions(i.reports)


def shared_submitter_components(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return graph.shared_submitter_components(i.reports, i.status)


def hospital_occupancy_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.hospital_occupancy_clusters(_clean(spark, base_dir))


def submission_deletion_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out deletion scores; the model and its held-out AUC are saved in the working folder."""
    i = _inputs(spark, base_dir)
    scores, _auc = models.submission_deletion_model(i.reports, i.status, models.deletion_model_dir(spark))
    return scores


def icu_load_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.icu_load_forecast(_clean(spark, base_dir))


def icu_forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Past forecasts beside what happened; their errors per days ahead are written next to them."""
    out = _output_root(spark, "icu_forecast_backtest")
    publish(models.icu_forecast_backtest(_clean(spark, base_dir)), f"{out}/forecasts")
    forecasts = read_current(spark, f"{out}/forecasts")
    publish(models.forecast_errors(forecasts), f"{out}/errors", single_file=True)
    return forecasts


def coherent_icu_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Past forecasts for facilities, states and the nation; their errors per level are written next to them."""
    out = _output_root(spark, "coherent_icu_forecast")
    publish(hierarchy.coherent_icu_forecast(_clean(spark, base_dir)), f"{out}/forecasts")
    forecasts = read_current(spark, f"{out}/forecasts")
    publish(hierarchy.errors_by_level(forecasts), f"{out}/errors", single_file=True)
    return forecasts


def repaired_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.repaired_reports(_clean(spark, base_dir))


def published_clean_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores the clean table as ``vw_analises`` and describes it month by month."""
    _clean(spark, base_dir)
    return stored.clean_table_months(spark)


def hospital_bed_occupancy_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    capacity = read_table(spark, table_path(base_dir, "capacidade_leitos"), CAPACITY_SCHEMA, "capacidade_leitos")
    return rates.hospital_bed_occupancy_rate(i.reports, i.status, i.locations, capacity)


def municipality_outcome_per_capita(spark: SparkSession, base_dir: str) -> DataFrame:
    population = read_table(spark, table_path(base_dir, "populacao_municipio"), POPULATION_SCHEMA, "populacao_municipio")
    return rates.municipality_outcome_per_capita(_clean(spark, base_dir), population)


def municipality_excess_mortality(spark: SparkSession, base_dir: str) -> DataFrame:
    return rates.municipality_excess_mortality(_clean(spark, base_dir))


def distinct_hospitals_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores what every span needs once, and answers all of them from it."""
    store = _output_root(spark, "facility_returns")
    publish(periods.facility_returns(_clean(spark, base_dir)), store)
    return periods.distinct_hospitals_by_period(read_current(spark, store))


def report_revision_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return versions.report_revision_survival(i.reports, i.status)


def outcome_reporting_triangle(spark: SparkSession, base_dir: str) -> DataFrame:
    return rates.outcome_reporting_triangle(_clean(spark, base_dir))


def delay_adjusted_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Also publishes, per age in weeks, how near the raw counts and the estimates came to the final ones."""
    root = _output_root(spark, "delay_adjusted_outcomes")
    publish(delays.delay_adjusted_outcomes(_clean(spark, base_dir)), f"{root}/estimates")
    adjusted = read_current(spark, f"{root}/estimates")
    publish(delays.estimates_by_age(adjusted), f"{root}/by_age", single_file=True)
    return adjusted


def icu_level_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    return levels.icu_level_shifts(_clean(spark, base_dir))


def state_icu_growth_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return rates.state_icu_growth_rate(_clean(spark, base_dir))


def facility_revision_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return versions.facility_revision_churn(i.reports, i.status)


def report_anomaly_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.report_anomaly_scores(_inputs(spark, base_dir).reports)


def analysis_batch_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the clean table and the seven analyses, publishing each under the working folder."""
    return batch.analysis_batch_run(_inputs(spark, base_dir), _output_root(spark, "analysis_runs"))


def shareable_submissions(spark: SparkSession, base_dir: str, secret: bytes) -> DataFrame:
    """Publishes the submission table with pseudonyms instead of accounts; ``secret`` stays with the caller."""
    root = _output_root(spark, "shareable_submissions")
    publish(sharing.shareable_submissions(_inputs(spark, base_dir).status, secret), root)
    return read_current(spark, root)


def raw_report_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publishes quarantine and validated tables under the working folder; returns the quarantine."""
    return batch.raw_report_validation(_inputs(spark, base_dir), _output_root(spark, "validation"))


def _stream_source(spark: SparkSession, base_dir: str, table: str) -> str:
    """Stream source for a table: its folder, or a glob matching the single file."""
    path = table_path(base_dir, table)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return f"{path}*" if fs.isFile(p) else path


def _report_source(spark: SparkSession, base_dir: str) -> str:
    return _stream_source(spark, base_dir, "registro_ocupacao")


def streaming_clean_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return streams.run_streaming_clean_reports(spark, _report_source(spark, base_dir), i.status, i.locations,
                                               new_subdir(spark, "streaming-clean"))


def streaming_state_daily_exits(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return streams.run_streaming_state_daily_exits(spark, _report_source(spark, base_dir), i.status, i.locations,
                                                   new_subdir(spark, "streaming-exits"))


def streaming_icu_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return streams.run_streaming_icu_trend(spark, _report_source(spark, base_dir), i.status, i.locations,
                                           new_subdir(spark, "streaming-trend"))


def streaming_hourly_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return streams.run_streaming_hourly_submissions(spark, _report_source(spark, base_dir), i.status,
                                                    new_subdir(spark, "streaming-hourly"))


def streaming_sliding_submissions(spark: SparkSession, base_dir: str) -> DataFrame:
    return streams.run_streaming_sliding_submissions(spark, _report_source(spark, base_dir),
                                                     new_subdir(spark, "streaming-sliding"))


def streaming_late_report_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return streams.run_streaming_late_report_alerts(spark, _report_source(spark, base_dir),
                                                    new_subdir(spark, "streaming-late"))


def streaming_deletion_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    i = _inputs(spark, base_dir)
    return streams.run_streaming_deletion_alerts(spark, _report_source(spark, base_dir), i.status,
                                                 new_subdir(spark, "streaming-deleted"))


def streaming_silent_facility_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_streaming_silent_facility_alerts(spark, _report_source(spark, base_dir), new_subdir(spark, "streaming-silent"))


def streaming_report_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_streaming_report_status(spark, _report_source(spark, base_dir), _stream_source(spark, base_dir, "status_envio"),
                                       new_subdir(spark, "streaming-status"))
