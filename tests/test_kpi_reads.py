"""Views of the KPI table, the contract checks and the scorecard, worked out by hand on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kpiforge.operators import access, anomaly, contracts, explain, kpis, measures
from kpiforge.plans import governance, measure
from kpiforge.plans.stored import current_mart
from tests.builders import comm, frames, job

DAY = dt.date(2026, 3, 2)
SLA, ON_TIME, COST = "sla_breach_rate_pct", "on_time_delivery_pct", "cost_leakage_estimate_gbp"


def day(n):
    return DAY + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def table(spark):
    """Breaches (lower is better) on four days with a gap, on-time percent on two, costs on one."""
    rows = [(SLA, 0, 10.0, "bad"), (SLA, 7, 4.0, "good"), (SLA, 8, 0.0, "good"), (SLA, 40, 6.0, "watch"),
            (ON_TIME, 0, 95.0, "good"), (ON_TIME, 7, 80.0, "bad"), (COST, 7, 50.0, "good")]
    targets = {SLA: (5.0, 8.0), ON_TIME: (92.0, 85.0), COST: (100.0, 200.0)}
    return spark.createDataFrame(
        [(day(n), int(f"{day(n):%Y%m%d}"), k, v, *targets[k], "ops", s) for k, n, v, s in rows],
        "date date, date_key int, kpi_name string, value double, target_good double, target_bad double, "
        "owner_role string, status string")


def by_key(df):
    return {(r["kpi_name"], (r["date"] - DAY).days): r for r in df.collect()}


def test_latest_row_of_each_kpi(table):
    found = {r["kpi_name"]: (r["date"], r["value"], r["target_good"], r["status"]) for r in kpis.kpi_latest(table).collect()}
    assert found == {SLA: (day(40), 6.0, 5.0, "watch"), ON_TIME: (day(7), 80.0, 92.0, "bad"), COST: (day(7), 50.0, 100.0, "good")}


def test_wide_table_fills_absent_values_with_zero(table):
    found = {(r["date"] - DAY).days: r for r in kpis.kpi_wide_by_day(table).collect()}
    assert sorted(found) == [0, 7, 8, 40] and len(found[0]) == 13
    assert (found[7][SLA], found[7][ON_TIME], found[7][COST], found[8][ON_TIME]) == (4.0, 80.0, 50.0, 0.0)


def test_week_on_week_compares_calendar_days(table):
    found = by_key(measures.kpi_wow_delta(table))
    assert found[SLA, 7][3:] == (10.0, -60.0)
    assert found[SLA, 8][3:] == (None, None) and found[SLA, 40]["prior_value"] is None


def test_traffic_light_ignores_the_direction_of_a_kpi(table):
    found = by_key(measures.threshold_flag(table))
    assert [found[k]["flag"] for k in ((ON_TIME, 0), (ON_TIME, 7), (SLA, 0), (SLA, 7))] == ["Good", "Bad", "Good", "Bad"]
    assert found[ON_TIME, 0]["agrees"] and not found[SLA, 0]["agrees"]


def test_change_against_the_fourteen_days_before(table):
    found = by_key(explain.what_changed(table))
    assert found[SLA, 8][2:] == (0.0, 7.0, -7.0, -100.0)
    assert found[SLA, 40][2:] == (6.0, 0.0, 6.0, None)


def test_trend_holds_thirty_days_ending_with_the_day(table):
    found = by_key(explain.kpi_trend(table))
    assert [p["value"] for p in found[SLA, 8]["points"]] == [10.0, 4.0, 0.0]
    assert [tuple(p) for p in found[SLA, 40]["points"]] == [(day(40), 6.0)]


def test_roles_see_their_kpis_only(table):
    seen = {role: {r["kpi_name"] for r in access.role_kpi_view(table, role).collect()}
            for role in ("exec", "ops", "finance", "anonymous", "Exec")}
    assert seen == {"exec": {SLA, ON_TIME, COST}, "ops": {SLA, ON_TIME}, "finance": {COST}, "anonymous": set(), "Exec": set()}


def test_anomalies_are_listed_strongest_first(spark):
    rows = [(SLA, DAY, 4.0, "open"), (SLA, day(1), 9.0, "open"), (ON_TIME, day(1), 9.0, "open"), (COST, DAY, 9.5, "open"),
            (SLA, day(2), 99.0, "closed"), (SLA, day(3), 9.0, "open")]
    found = anomaly.list_anomalies(spark.createDataFrame(rows, "kpi_name string, date date, score double, status string"),
                                   [SLA, ON_TIME])
    assert [(r["kpi_name"], r["date"]) for r in found.collect()] == [
        (SLA, day(3)), (ON_TIME, day(1)), (SLA, day(1)), (SLA, DAY)]


def test_summary_and_series_cover_an_inclusive_range(spark, sf0001):
    first, last = dt.date(2026, 5, 4), dt.date(2026, 5, 17)
    rows = current_mart(spark, sf0001).kpi_daily.where(F.col("date").between(F.lit(first), F.lit(last))).toPandas()
    summary = {r["kpi_name"]: r for r in measure.kpi_summary(spark, sf0001, first, last, "ops").collect()}
    assert len(summary) == 8 and COST not in summary
    for name, found in summary.items():
        values = rows[rows.kpi_name == name].sort_values("date")
        assert found["avg_value"] == pytest.approx(values.value.mean(), abs=1e-4)
        assert (found["min_value"], found["max_value"]) == (values.value.min(), values.value.max())
        assert (found["latest_date"], found["latest_value"]) == (values.date.iloc[-1], values.value.iloc[-1])
    series = measure.kpi_timeseries(spark, sf0001, SLA, first, last, "ops").collect()
    assert [(r["date"], r["value"]) for r in series] == list(
        rows[rows.kpi_name == SLA].sort_values("date")[["date", "value"]].itertuples(index=False, name=None))
    for refused, error in (((COST, first, last, "ops"), PermissionError), ((SLA, last, first, "ops"), ValueError)):
        with pytest.raises(error):
            measure.kpi_timeseries(spark, sf0001, *refused)


def test_scorecard_gathers_checks_usage_and_ratings(spark, sf0001):
    mart = current_mart(spark, sf0001)
    card = governance.governance_scorecard(spark, sf0001).collect()
    assert len(card) == 1
    card = card[0]
    assert {c["check_name"]: c["score"] for c in card["checks"]} == {r["check_name"]: r["score"] for r in mart.dq_checks.collect()}
    assert card["framework_adoption_pct"] == 100
    assert card["total_requests"] == sum(e["request_count"] for e in card["by_endpoint"]) == mart.usage_log.count()
    counts = [e["request_count"] for e in card["by_endpoint"]]
    assert counts == sorted(counts, reverse=True)
    ratings = [r["rating"] for r in mart.feedback_judged.where("accepted").collect()]
    assert card["feedback_count"] == len(ratings) and card["average_rating"] == pytest.approx(sum(ratings) / len(ratings))
    with pytest.raises(PermissionError):
        governance.governance_scorecard(spark, sf0001, role="anonymous")


def test_contract_names_missing_columns_and_tables(spark):
    feeds = frames(spark)
    feeds["dim_site"] = feeds["dim_site"].withColumnRenamed("site_name", "Site_Name").withColumn("more", F.lit(1))
    del feeds["dim_carrier"]
    found = {r["table_name"]: (r["present"], r["missing"]) for r in contracts.required_columns(spark, feeds).collect()}
    assert len(found) == 9
    assert found["dim_site"] == (True, ["site_name"]) and found["dim_category"] == (True, [])
    assert found["dim_carrier"] == (False, ["carrier_id", "carrier_name"])


def test_type_check_counts_text_that_is_no_number(spark):
    feeds = frames(spark, fact_jobs=[job("1", DAY, value=v) for v in ("1,000", "n/a", "", " 12.5 ", None, "n/a")],
                   fact_comms=[comm("1", DAY, response=v) for v in ("37.5", "-3", "soon")])
    found = {(r["table_name"], r["column_name"]): (r["expected"], r["bad_count"]) for r in contracts.type_check(
        {name: feeds[name] for name in ("fact_jobs", "fact_comms")}).collect()}
    assert found["fact_jobs", "value_gbp"] == ("float", 4)
    assert found["fact_comms", "response_minutes"] == ("int", 1)
    assert found["fact_jobs", "site_id"] == ("int", 0) and ("fact_jobs", "status") not in found
