"""The balanced left join of facts, and alert delivery that breaks off."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from kpiforge.operators import star
from kpiforge.plans import diagnose, jobs
from kpiforge.plans.mart import OpsMart
from kpiforge.sources.store import TableStore
from tests.builders import comm, frames, incident, job


def test_hot_and_missing_keys_join_like_any_other(spark, monkeypatch):
    monkeypatch.setattr(star, "HOT_ROWS", 10)
    left = spark.createDataFrame([(i, ["a", "b", "c", None][i % 4]) for i in range(40)], "i int, k string")
    right = spark.createDataFrame([("a", j) for j in range(95)] + [("b", 1), ("b", 2), (None, 3), ("d", 4)], "k string, j int")
    hot = star.hot_keys(right.where("k is not null"), "k")
    assert hot == {"a": 10}
    want = sorted(map(str, left.join(right, "k", "left").select("i", "k", "j").collect()))
    for keys in (hot, {"a": 400}, {}, None):
        got = star.left_join_on_key(left, right, "k", keys).select("i", "k", "j").collect()
        assert sorted(map(str, got)) == want


def test_segments_count_each_id_once_without_copies_of_the_rows_per_dimension(spark):
    columns = [column for _, column in star.DIMENSIONS]
    rows = spark.createDataFrame(
        [("J1", "I1", 1, "North", "Gold", "Delay", "Damage", "Fastline", "Glazing"),
         ("J1", "I2", 1, "North", "Gold", "Delay", "Loss", "Fastline", "Glazing"),
         ("J1", "I2", 1, "South", "Gold", "Delay", "Loss", "Fastline", "Glazing"),
         ("J2", None, 1, "North", "Gold", "Delay", "No incident", "Fastline", None)],
        f"job_id string, incident_id string, date int, {', '.join(f'{column} string' for column in columns)}")
    found = star.exception_segment_stats(rows)
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.dimension, r.segment): (r.numerator, r.denominator) for r in found.collect()} == {
        ("site", "North"): (2, 2), ("site", "South"): (1, 1), ("customer_tier", "Gold"): (2, 2), ("category", "Delay"): (2, 2),
        ("incident_type", "Damage"): (1, 1), ("incident_type", "Loss"): (1, 1), ("incident_type", "No incident"): (0, 1),
        ("carrier", "Fastline"): (2, 2), ("product_family", "Glazing"): (2, 1), ("product_family", None): (0, 1)}


def small_mart(spark):
    day = dt.date(2026, 3, 2)
    return OpsMart(spark, "", overrides=frames(
        spark, fact_jobs=[job("J1", day), job("J1", day, status="Open"), job("J2", day, site=2)],
        fact_comms=[comm("C1", day, "J1", breached=1), comm("C2", day)],
        fact_incidents=[incident("I1", day, "J1"), incident("I2", day, "J1", itype="Loss")]))


def counts(stats):
    return {(r.dimension, r.segment): (r.numerator, r.denominator) for r in stats.collect()}


def test_segments_are_gathered_one_id_at_a_time(spark):
    found = small_mart(spark).exception_segment_stats
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "collect_set" in plan and "ObjectHashAggregate" not in plan
    assert counts(found).items() >= {("site", "North Depot"): (2, 1), ("site", "South Depot"): (0, 1), ("category", "Delay"): (2, 1),
                                     ("incident_type", "Loss"): (1, 1), ("incident_type", "No incident"): (0, 1)}.items()


def test_jobs_are_not_sent_again_to_count_their_segments(spark, sf0001):
    mart = OpsMart(spark, sf0001)
    rows = star.jobs_star(mart.raw("fact_jobs"), mart.dim_date, *(mart.dim(f"dim_{name}") for name in (
        "site", "customer", "carrier", "product", "category")), mart.raw("fact_comms"), mart.raw("fact_incidents"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = star.exception_segment_stats(rows)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert re.search(r"Exchange hashpartitioning\(job_id#\d+, date#", plan)
    assert not re.search(r"Exchange hashpartitioning\(date#\d+, job_id#", plan)


def test_communications_are_sent_without_their_labels(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        formatted = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        found = small_mart(spark).sla_segment_stats
        plan = found._jdf.queryExecution().explainString(formatted)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    sent = re.findall(r"Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\(job_id", plan)
    assert any("breached_bool" in columns for columns in sent)
    assert not any("site_name" in columns or "customer_tier" in columns for columns in sent)
    assert counts(found).items() >= {("site", "North Depot"): (2, 3), ("customer_tier", "Gold"): (2, 3), ("incident_type", "Loss"): (1, 1),
                                     ("incident_type", "No incident"): (0, 1)}.items()


def test_alerts_of_a_broken_run_are_not_sent_again(spark, sf0001, tmp_path):
    folder = str(tmp_path)
    claims = lambda: spark.read.parquet(f"{store.root}/logs/alert_outbox").count()
    store = TableStore.for_input(spark, sf0001)
    before = claims() if os.path.exists(f"{store.root}/logs/alert_outbox") else 0

    def refuse(url, payload, headers):
        return 500, "made-up failure"

    def die(url, payload, headers):
        with open(f"{folder}/{headers['Idempotency-Key']}-{os.getpid()}", "w"):
            os._exit(1)

    refused = jobs.webhook_dispatch(spark, sf0001, refuse)
    if refused.isEmpty():
        pytest.skip("another test has sent all alerts of this sample")
    assert refused.where("status != 'failed'").isEmpty()
    with pytest.raises(Exception):
        jobs.webhook_dispatch(spark, sf0001, die)
    posted = os.listdir(folder)
    assert posted and claims() > before
    assert jobs.webhook_dispatch(spark, sf0001, lambda *_: (200, "")).isEmpty()


def test_one_requested_snapshot_must_exist(spark, sf0001):
    row = diagnose.kpi_snapshot(spark, sf0001).first()
    assert diagnose.kpi_snapshot(spark, sf0001, (row.kpi_name, row.date)).collect() == [row]
    with pytest.raises(LookupError):
        diagnose.kpi_snapshot(spark, sf0001, ("no such KPI", row.date))


def test_the_baseline_length_is_a_choice(spark, sf0001):
    columns = ["kpi_name", "date", "dimension", "segment"]
    long, short = (diagnose.segment_vs_baseline(spark, sf0001, days) for days in (14, 1))
    assert short.count() < long.count()
    assert short.join(long, columns, "left_anti").isEmpty()
