"""What a single task holds or a join carries stays small when tables grow."""

from bedflow.plans.batch import validate_reports
from bedflow.plans.quality import clean_reports_audit
from bedflow.sources.exports import column_profile
from tests.builders import live_status_for, one_location, report, reports_df, status_df


def test_audit_sums_per_status_id_without_joining_all_reports(spark):
    reports = reports_df(spark, [report(1), report(1), report(2, updated="2022-03-02 12:00", id_local=9), report(3), report(4)])
    status = status_df(spark, [(1, False, "API", "a"), (1, False, "API", "a"), (2, False, "API", "a"), (3, True, "API", "a"), (None, False, "API", "a")])
    audit = clean_reports_audit(reports, status, one_location(spark))
    assert {r.fate: r.report_rows for r in audit.collect()} == {"kept": 1, "superseded": 1, "no_location": 1, "no_live_status": 2}
    # Winners are matched with live statuses and with places; the other rows need no join.
    assert audit._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 2


def test_quarantine_joins_carry_no_measures(spark):
    reports = reports_df(spark, [report(1), report(2, ocupacao_confirmado_uti=-1, id_local=None), report(3, id_status=9), report(3, id_status=9)])
    quarantine, validated = validate_reports(reports, live_status_for(spark, [1, 1, 2]), one_location(spark))
    assert sorted((r._id, r.reason) for r in quarantine.collect()) == [
        (2, "negative_measure"), (2, "unknown_location"), (3, "unknown_status"), (3, "unknown_status")]
    assert [tuple(r) for r in validated.collect()] == [tuple(report(1)[c] for c in reports.columns)]
    node = quarantine._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Join":
        node = node.children().apply(0)
    assert "ocupacao" not in node.left().output().mkString(",")


def test_profile_counts_each_column_by_itself(spark):
    table = spark.createDataFrame([(1, "a", True), (2, "a", None), (2, None, None)], "id long, name string, flag boolean")
    profile = column_profile(table)
    assert sorted(map(tuple, profile.collect())) == [("flag", 3, 1, 1, None), ("id", 3, 3, 2, None), ("name", 3, 2, 1, 2)]
    # One count of values and one sum per column; rows are not turned into cells of all columns.
    plan = profile._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 2 * len(table.columns) and "Generate" not in plan
