"""Backlog, recovered job links, forecasts and follow-up of anomalies on small feeds made up for the tests."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kpiforge.operators import clean, governance, operations
from kpiforge.plans import operations as plans
from kpiforge.plans.stored import current_mart
from kpiforge.sources.store import TableStore
from tests.builders import comm, frames, job

DAY = dt.date(2026, 3, 2)


def days(n):
    return DAY + dt.timedelta(days=n)


def backlog(spark, *jobs):
    feeds = frames(spark, fact_jobs=list(jobs))
    rows = operations.delivery_backlog_daily(clean.clean_jobs(feeds["fact_jobs"]), feeds["dim_site"])
    return {(r["site_id"], (r["date"] - DAY).days): r for r in rows.collect()}


def test_backlog_follows_a_job_from_booking_to_delivery(spark):
    found = backlog(
        spark, job("late", DAY, promised=days(1), delivered=days(4), value="10.50"),
        job("open", days(1), promised=days(2), status=" In Progress ", value="n/a"),
        job("lost", DAY, promised=days(1)),  # said to be delivered, but nobody knows when
        job("copy", DAY, promised=days(1), delivered=days(5), dup=1),
        job("same day", DAY, delivered=DAY), job("last", days(5), delivered=days(6)))
    assert [found[1, n]["open_jobs"] for n in range(6)] == [1, 2, 2, 2, 1, 2]
    assert [found[1, n]["overdue_jobs"] for n in range(6)] == [0, 0, 1, 2, 1, 1]
    assert [found[1, n]["overdue_value_gbp"] for n in range(6)] == [0, 0, 10.5, 10.5, 0, 0]
    assert [found[1, n]["oldest_promise"] for n in (1, 3, 4)] == [None, days(1), days(2)]
    assert len(found) == 12 and all(found[2, n]["open_jobs"] == 0 for n in range(6))


def test_backlog_of_no_jobs_is_empty(spark):
    assert backlog(spark) == {}


def test_comms_find_the_latest_fitting_job(spark):
    feeds = frames(
        spark,
        fact_jobs=[job("J1", DAY), job("J2", days(2), carrier=2), job("J3", days(4), carrier=None), job("J4", days(4)),
                   job("J5", days(1), customer=2), job("J6", days(3), customer=2, dup=1), job("J7", days(9))],
        fact_comms=[comm("known", days(5), "J1"), comm("first", days(1)), comm("other carrier", days(3)),
                    comm("any carrier", days(3), carrier=None), comm("two jobs", days(5)),
                    comm("one of two", days(5), carrier=2), comm("unknown job", days(8), "J99", customer=2),
                    comm("too early", DAY, customer=2), comm("no customer", days(5), customer=None),
                    comm("twice", days(1)), comm("twice", days(1), minutes=99)])
    jobs, comms = clean.clean_jobs(feeds["fact_jobs"]), clean.clean_comms(feeds["fact_comms"])
    found = defaultdict(list)
    for row in operations.link_comms(comms, jobs).collect():
        found[row["comm_id"]].append((row["outcome"], row["linked_job_id"]))
    assert found == {
        "known": [(None, None)], "first": [("linked", "J1")], "other carrier": [("linked", "J1")],
        "any carrier": [("linked", "J2")], "two jobs": [("ambiguous", None)], "one of two": [("linked", "J3")],
        "unknown job": [("linked", "J5")], "too early": [("none", None)], "no customer": [("none", None)],
        "twice": [("linked", "J1")] * 2}


def test_jobs_and_lost_comms_are_dealt_once_to_be_matched(spark):
    feeds = frames(spark, fact_jobs=[job("J1", DAY)], fact_comms=[comm("C1", DAY)])
    linked = operations.link_comms(clean.clean_comms(feeds["fact_comms"]), clean.clean_jobs(feeds["fact_jobs"]))
    plan = linked._jdf.queryExecution().executedPlan().toString()
    # No job is copied for each way to name its carrier and product before it is sent.
    assert not re.search(r"Exchange hashpartitioning\([^)]*_carrier_id", plan)


def test_linked_comms_are_stored_whole(spark, sf0001):
    orphans = plans.comm_job_linking(spark, sf0001)
    mart = current_mart(spark, sf0001)
    stored = TableStore.for_input(spark, sf0001).read("comms_with_jobs")
    assert stored.count() == mart.comms.count()
    linked = orphans.where("outcome = 'linked'").count()
    assert linked > 0
    assert stored.where("job_id is null").count() == mart.comms.where("job_id is null").count() - orphans.where(
        "outcome = 'linked' and given_job_id is null").count()


@pytest.mark.parametrize("cutoff", [dt.date(2026, 5, 10), dt.date(2026, 6, 1), dt.date(2026, 6, 15)])
def test_forecast_beats_repeating_the_last_week(spark, sf001, cutoff):
    mart = current_mart(spark, sf001)
    rows = operations.workload_forecast(mart.comms, mart.dim("dim_site"), cutoff).collect()
    assert len(rows) == 24 * 14 and all(r["forecast_hours"] >= 0 for r in rows)
    hours = {(r["site_id"], r["date_key"]): r["h"] / 60 for r in mart.comms.groupBy("site_id", "date_key").agg(
        F.sum("minutes_spent").alias("h")).collect()}
    error = naive = 0.0
    for row in rows:
        same_weekday = row["date"] - dt.timedelta(days=7 * -(-(row["date"] - cutoff).days // 7))
        error += abs(row["forecast_hours"] - row["actual_hours"])
        naive += abs(hours.get((row["site_id"], int(f"{same_weekday:%Y%m%d}")), 0.0) - row["actual_hours"])
    assert error < naive


def test_forecast_rests_on_the_past_only(spark):
    cutoff = days(20)
    past = [comm(f"C{n}", days(n), minutes=60 * (n % 7)) for n in range(21)]
    sites = frames(spark)["dim_site"]

    def forecast(*later):
        rows = clean.clean_comms(frames(spark, fact_comms=past + list(later))["fact_comms"])
        return {(r["site_id"], r["date"]): r for r in operations.workload_forecast(rows, sites, cutoff, 7).collect()}

    alone, later = forecast(), forecast(comm("X", days(22), minutes=600))
    assert {k: r["forecast_hours"] for k, r in alone.items()} == {k: r["forecast_hours"] for k, r in later.items()}
    assert [alone[1, days(21 + n)]["forecast_hours"] for n in range(7)] == [0, 1, 2, 3, 4, 5, 6]
    assert alone[1, days(21)]["actual_hours"] is None and alone[2, days(21)]["forecast_hours"] == 0
    assert [later[1, days(n)]["actual_hours"] for n in (21, 22, 23)] == [0, 10, None]


def at(day, hour=12):
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=dt.timezone.utc)


def test_follow_up_counts_do_not_multiply_each_other(spark):
    anomalies = spark.createDataFrame([("k", DAY, 5.0), ("k", days(1), 4.0)], "kpi_name string, date date, score double")
    matches = spark.createDataFrame([(1, "k", DAY), (2, "k", DAY)], "rule_id bigint, kpi_name string, date date")
    audit = spark.createDataFrame(
        [(1, at(days(2)), "k", DAY), (2, at(days(1)), "k", DAY), (3, at(DAY), "k", DAY), (4, at(DAY), "k", days(1)),
         (5, at(DAY), "K", DAY)], "audit_id bigint, explained_at timestamp, kpi_name string, date date")
    feedback = spark.createDataFrame(
        [(1, 1, 5, None, at(days(3))), (2, 1, 5, None, at(days(3))), (3, 2, 1, None, at(days(3))), (4, 3, 4, None, at(days(3))),
         (5, 3, 9, None, at(days(3))), (6, 4, 1, None, at(days(3)))],
        "id bigint, audit_id bigint, rating int, notes string, created_at timestamp")
    judged = governance.feedback_ingest(feedback, audit)
    first, second = governance.anomaly_follow_up(anomalies, matches, audit, judged).orderBy("date").collect()
    assert first[2:5] == (5.0, 2, 3) and first[6:] == (0, 4, 15 / 4)
    assert second[2:] == (4.0, 0, 0, None, None, 0, None)


def test_monthly_review_adds_up(spark, sf0001):
    mart = current_mart(spark, sf0001)
    review = {r["month"]: r for r in plans.monthly_governance_review(spark, sf0001).collect()}
    assert sorted(review) == [dt.date(2026, m, 1) for m in (3, 4, 5, 6)]
    assert sum(r["anomalies"] for r in review.values()) == mart.anomalies.count()
    assert sum(r["requests"] for r in review.values()) <= mart.usage_log.count()
    june = mart.comms.where("date_key >= 20260601").agg(F.sum("minutes_spent")).first()[0] + mart.incidents.where(
        "date_key >= 20260601").agg(F.sum("minutes_lost")).first()[0]
    assert review[dt.date(2026, 6, 1)]["leakage_gbp"] == pytest.approx(june / 60 * 42)
    good = mart.kpi_daily.where("date >= '2026-06-01'").select(F.avg((F.col("status") == "good").cast("double"))).first()[0]
    assert review[dt.date(2026, 6, 1)]["good_pct"] == pytest.approx(100 * good)
