"""Jobs that keep results between runs: definitions, rules, ratings, explanations, late data."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from kpiforge.operators import kpis
from kpiforge.operators.rules import rule_registry
from kpiforge.plans import diagnose, governance, jobs, measure, metric_store, prepare
from kpiforge.plans.mart import OpsMart
from kpiforge.sources.raw import CSV_OPTIONS, DIMENSION_TABLES, FACT_TABLES, RAW_SCHEMAS
from kpiforge.sources.store import TableStore
from tests.builders import comm, frames, incident, job
from tests.test_jobs import write_feeds

DAY = dt.date(2026, 3, 2)
NOON = dt.datetime(2026, 3, 2, 12)


def test_newest_definition_change_wins_and_exec_sees_new_names(spark, tmp_path):
    changes = [  # made-up requests
        (1, "sla_breach_rate_pct", "low", 1.0, 2.0, "ops", "daily", None, NOON),
        (3, "sla_breach_rate_pct", "low", None, 9.0, None, " ", None, NOON),
        (2, "sla_breach_rate_pct", "low", 3.0, 4.0, "ops", "daily", None, NOON),
        (4, "SLA_breach_rate_pct", "high", 3.0, 4.0, "ops", "daily", None, NOON)]
    spark.createDataFrame(changes, RAW_SCHEMAS["kpi_definition_changes"]).write.parquet(
        f"{tmp_path}/kpi_definition_changes.parquet")
    got = {r.kpi_name: r for r in metric_store.kpi_definitions(spark, str(tmp_path)).collect()}
    assert len(got) == 13
    assert tuple(got["sla_breach_rate_pct"])[1:] == ("low", None, 9.0, None, " ")
    assert TableStore.for_input(spark, str(tmp_path)).read("metric_store").count() == 13
    assert metric_store.kpi_definitions(spark, str(tmp_path), "ops").count() == 8
    assert metric_store.kpi_definitions(spark, str(tmp_path), "guest").count() == 0
    roles = {r.role: r.kpi_names for r in metric_store.metrics_by_role(spark, str(tmp_path)).collect()}
    assert [len(roles[r]) for r in ("exec", "ops", "finance")] == [13, 8, 8]
    assert roles["exec"][0] == "SLA_breach_rate_pct"


def test_definition_changes_alter_only_the_statuses_they_touch(spark):
    current = kpis.kpi_definitions(spark)
    daily = spark.createDataFrame(
        [("sla_breach_rate_pct", DAY, 6.0, "watch"), ("on_time_delivery_pct", DAY, 94.99, "good"),
         ("framework_adoption_proxy_pct", DAY, 100.0, "good")],
        "kpi_name string, date date, value double, status string")
    assert kpis.definition_impact(daily, current, current).count() == 0
    change = spark.createDataFrame([(1, "sla_breach_rate_pct", "low", 7.0, 9.0, None, "daily", None, NOON)],
                                   RAW_SCHEMAS["kpi_definition_changes"])
    changed = kpis.apply_definition_changes(current, change)
    got = {r.kpi_name: tuple(r)[2:] for r in kpis.definition_impact(daily, current, changed).collect()}
    # 11 of 12 definitions are complete: 91.67 percent
    assert got == {"sla_breach_rate_pct": (6.0, "watch", "good"),
                   "framework_adoption_proxy_pct": (91.67, "good", "watch")}


def test_rules_registered_in_batches_equal_one_batch(spark, sf001):
    whole = {r.id: (r.accepted, r.reason) for r in rule_registry(OpsMart(spark, sf001).raw("automations")).collect()}
    review = jobs.alert_rule_review(spark, sf001).collect()
    assert {r.id for r in review} == {i for i, (accepted, _) in whole.items() if accepted}
    assert [r.created_at for r in review] == sorted((r.created_at for r in review), reverse=True)
    counts = {r.rule_id: r["count"] for r in diagnose.rule_matches(spark, sf001).groupBy("rule_id").count().collect()}
    assert {r.id: r.matches for r in review if r.matches} == counts
    again = {r.id: (r.accepted, r.reason) for r in jobs.rule_registry(spark, sf001).collect()}
    assert again == whole
    assert TableStore.for_input(spark, sf001).read("rule_registrations").count() == len(whole)


def test_a_later_batch_cannot_take_a_stored_name(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    made_up = lambda i: (i, "late jobs", "sla_breach_rate_pct", "{}", "https://hooks.example.test/a", 1, NOON)
    jobs.register_rules(store, spark.createDataFrame([made_up(1)], RAW_SCHEMAS["automations"]))
    got = jobs.register_rules(store, spark.createDataFrame([made_up(2), made_up(1)], RAW_SCHEMAS["automations"]))
    assert {(r.id, r.reason) for r in got.collect()} == {(1, None), (2, "duplicate_name")}


def test_ratings_are_tied_to_stored_explanations(spark, tmp_path):
    audit = [(1, NOON, "a", DAY, "exec", "r1"), (2, NOON, "a", DAY, "exec", "r2"), (3, NOON, "b", DAY, "ops", "r3")]
    ratings = [(1, 1, 5, " ok ", NOON), (2, 1, 2, None, NOON), (3, 9, 5, None, NOON), (4, 2, 6, None, NOON),
               (5, None, 5, None, NOON)]  # made-up ratings
    spark.createDataFrame(audit, RAW_SCHEMAS["explain_audit"]).write.parquet(f"{tmp_path}/explain_audit.parquet")
    spark.createDataFrame(ratings, RAW_SCHEMAS["feedback"]).write.parquet(f"{tmp_path}/feedback.parquet")
    got = {tuple(r) for r in governance.explanation_review(spark, str(tmp_path)).collect()}
    assert got == {("a", 2, 1, 2, 3.5), ("b", 1, 0, 0, None)}
    store = TableStore.for_input(spark, str(tmp_path))
    assert {(r.id, r.reason) for r in store.read("rejected_ratings").collect()} == {
        (3, "unknown_audit"), (4, "bad_rating"), (5, "missing_audit")}
    entries = {r.audit_id: [(e.rating, e.notes) for e in r.entries] for r in store.read("rated_explanations").collect()}
    assert entries == {1: [(5, " ok "), (2, None)], 2: [], 3: []}
    for _ in range(2):  # a repeated delivery adds nothing
        governance.feedback_ingest(spark, str(tmp_path))
    assert spark.read.parquet(store.log_path("feedback")).count() == 3
    assert spark.read.parquet(store.log_path("feedback_quarantine")).count() == 2


def test_targets_are_refused_one_by_one(spark, sf0001):
    got = jobs.explain_targets(spark, sf0001).toPandas()
    con = duckdb.connect()
    asked = con.execute(f"""SELECT count(*) FROM (SELECT DISTINCT kpi_name, date, coalesce(role, 'anonymous')
                            FROM '{sf0001}/questions.parquet' WHERE kpi_name <> '' AND date IS NOT NULL)""").fetchone()[0]
    assert len(got) == asked and not got.duplicated(["kpi_name", "date", "role"]).any()
    assert set(got.outcome) <= {"explained", "denied", "not_found"}
    explained = got[got.outcome == "explained"]
    assert explained.value.notna().all() and got[got.outcome != "explained"].drivers.isna().all()
    log = TableStore.for_input(spark, sf0001).read_log("explain_audit_log", jobs.AUDIT_SCHEMA).toPandas()
    assert (log.groupby("run_id").size() == len(explained)).any() and log.audit_id.is_unique


@pytest.mark.parametrize("cutoff", [dt.date(2026, 6, 15), dt.date(2026, 4, 1)])
def test_a_mart_brought_up_to_date_equals_one_built_at_once(spark, sf0001, cutoff):
    moved = jobs.mart_catch_up(spark, sf0001, cutoff).toPandas()
    updated = {tuple(r) for r in TableStore.for_input(spark, sf0001).read("fact_kpi_daily").collect()}
    assert updated == {tuple(r) for r in measure.kpi_daily(spark, sf0001).collect()}
    assert (moved[moved.change == "added"].date > cutoff).all()
    assert (moved[moved.change == "restated"].date <= cutoff).all()


def test_csv_feeds_arrive_unaltered(spark, tmp_path):
    odd = ' a,"b"\\ \r\nc\rd\n é'  # made-up text with every character that CSV treats specially
    feeds = frames(spark, dim_site=[(1, odd), (2, ""), (3, None), (3, None), (4, '"'), (5, "\\")])
    for name in DIMENSION_TABLES + FACT_TABLES:
        feeds[name].write.options(**CSV_OPTIONS, quoteAll="true").csv(f"{tmp_path}/{name}.csv")
    report = {(r.table_name, r.column_name): tuple(r)[2:] for r in prepare.csv_ingest(spark, str(tmp_path)).collect()}
    assert report["dim_site", "site_name"] == (6, 3, len(odd) + 2)
    assert report["dim_site", "site_id"] == (6, 6, None)
    assert report["fact_jobs", "job_id"] == (0, 0, 0)
    sites = OpsMart(spark, str(tmp_path), raw_format="csv").raw("dim_site").where("site_id = 1").collect()
    assert sites[0].site_name == odd
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        prepare.csv_ingest(spark, f"{tmp_path}/absent")


def test_cost_to_serve_counts_each_row_once(spark):
    feeds = frames(
        spark,
        fact_jobs=[job("J1", DAY, value="1,000"), job("J1", DAY, value="500"), job("J2", DAY, customer=None),
                   job("J3-DUP", DAY, dup=1)],
        fact_comms=[comm("C1", DAY, "J1", minutes=30), comm("C2", DAY, "J1", minutes=30), comm("C3", DAY, customer=None)],
        fact_incidents=[incident("I1", DAY, "J1", lost=60), incident("I2", DAY, "J3-DUP"), incident("I3", DAY)])
    got = {r.customer_id: r for r in measure.customer_cost_to_serve(spark, write_feeds(spark, feeds)).collect()}
    assert (got[1].jobs, got[1].comm_minutes, got[1].incident_minutes, got[1].cost_gbp) == (2, 60, 60, 84.0)
    assert got[1].cost_pct == pytest.approx(100 * 84 / got[1].value_gbp)
    assert tuple(got[2])[3:] == (0, 0.0, 0, 0, 0.0, None)


def test_detection_replaces_only_the_listed_kpis(spark, sf001):
    diagnose.detect_anomalies(spark, sf001)
    store = TableStore.for_input(spark, sf001)
    before = store.read("anomalies").toPandas()
    name = before.kpi_name.iloc[0]
    diagnose.detect_anomalies(spark, sf001, threshold=1e12, kpi_names=[name])
    after = store.read("anomalies").toPandas()
    assert name not in set(after.kpi_name) and len(after) == (before.kpi_name != name).sum()
