"""Worked cases of the mart's formulas, on small feeds built here (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from kpiforge.operators import anomaly, drivers, explain, kpis, rules, star
from kpiforge.plans.mart import OpsMart
from tests.builders import comm, frames, incident, job


def series(spark, values, start=dt.date(2026, 3, 1), kpi="sla_breach_rate_pct", step=1):
    rows = [(kpi, start + dt.timedelta(days=i * step), float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "kpi_name string, date date, value double")


def last_score(spark, values):
    scored = anomaly.rolling_median_mad(series(spark, values)).orderBy(F.col("date").desc()).first()
    return scored


def test_mad_scale(spark):
    row = last_score(spark, list(range(1, 15)) + [30])
    assert row.baseline == 7.5 and row.mad == 3.5 and row.scale_kind == "mad"
    assert math.isclose(row.score, 22.5 / (1.4826 * 3.5), rel_tol=1e-12)
    assert round(row.score, 3) == 4.336


def test_flat_history_uses_epsilon(spark):
    row = last_score(spark, [100] * 14 + [84.33])
    assert row.scale_kind == "epsilon"
    assert math.isclose(row.score, 15.67 / 1e-9, rel_tol=1e-6)


def test_std_scale_and_not_flagged(spark):
    row = last_score(spark, [100] * 13 + [84.33, 88.45])
    assert row.scale_kind == "std"
    assert round(row.score, 3) == 2.862
    flagged = anomaly.detect_anomalies(anomaly.rolling_median_mad(series(spark, [100] * 13 + [84.33, 88.45])))
    assert flagged.where(F.col("date") == dt.date(2026, 3, 15)).count() == 0


def test_history_counts_rows_not_days(spark):
    # every other calendar day: 14 previous rows span 28 days and still count as full history
    df = series(spark, list(range(1, 15)) + [30], step=2)
    out = anomaly.rolling_median_mad(df).collect()
    assert len(out) == 1 and out[0].baseline == 7.5


def test_min_history_above_window_is_rejected(spark):
    with pytest.raises(ValueError):
        anomaly.rolling_median_mad(series(spark, [1, 2, 3]), window_days=7, min_history=8)


def test_registry_tag_greatest_wins(spark):
    scored = anomaly.rolling_median_mad(series(spark, list(range(1, 15)) + [30]))
    registry = spark.createDataFrame(
        [("A", dt.date(2026, 3, 15), "sla_breach_rate_pct"), ("B", dt.date(2026, 3, 15), "sla_breach_rate_pct")],
        "scenario_tag string, scenario_date date, kpi_name string")
    tag = anomaly.detect_anomalies(scored, registry=registry).first().scenario_tag
    assert tag == "B"


@pytest.mark.parametrize("value,status", [(5.0, "good"), (12.0, "watch"), (12.01, "bad")])
def test_status_bands_lower_is_better(spark, value, status):
    df = spark.createDataFrame([(value,)], "v double")
    got = df.select(kpis.kpi_status(F.col("v"), F.lit("low"), F.lit(5.0), F.lit(12.0))).first()[0]
    assert got == status


def test_star_repeats_comm_per_incident(spark):
    day = dt.date(2026, 3, 2)
    f = frames(spark,
               fact_jobs=[job("J1", day)],
               fact_comms=[comm("C1", day, job_id="J1", sensitive=1, breached=1)],
               fact_incidents=[incident("I1", day, job_id="J1"), incident("I2", day, job_id="J1")])
    m = OpsMart(spark, "unused", overrides=f)
    stats = {(r.dimension, r.segment): (r.numerator, r.denominator) for r in m.sla_segment_stats.collect()}
    assert stats[("site", "North Depot")] == (2, 2)
    assert stats[("incident_type", "Damage")] == (2, 2)
    assert m.comms_star.count() == 2


def test_baseline_mean_over_days_present(spark):
    t = dt.date(2026, 3, 20)
    rows = [("k", t - dt.timedelta(days=3), "site", "North", 2, 4),
            ("k", t - dt.timedelta(days=9), "site", "North", 4, 8),
            ("k", t, "site", "South", 1, 1)]
    stats = spark.createDataFrame(rows, "kpi_name string, date date, dimension string, segment string, "
                                        "numerator long, denominator long")
    spine = spark.createDataFrame([(t,)], "date date")
    out = {r.segment: r for r in drivers.segment_vs_baseline(stats, spine).collect()}
    assert out["North"].baseline_numerator == 3.0 and out["North"].target_numerator == 0.0
    assert out["South"].target_numerator == 1.0 and out["South"].baseline_numerator == 0.0


def test_rescaled_shares(spark):
    d = dt.date(2026, 3, 20)
    rows = [(d, i + 1, "site", s, 0.1, None, share) for i, (s, share) in enumerate(
        [("a", 1.5), ("b", 0.6), ("c", 0.4)])]
    ranked = spark.createDataFrame(rows, "date date, rank int, dimension string, segment string, "
                                         "delta_abs double, delta_pct double, contribution_share double")
    empty = ranked.limit(0)
    out = drivers.top_drivers(ranked, empty, empty.drop("dimension")).orderBy("rank").collect()
    assert [r.contribution_share for r in out] == [0.5, 0.3, 0.2]
    assert [r.segment_delta_share_unadjusted for r in out] == [1.5, 0.6, 0.4]


def test_expected_impact(spark):
    df = spark.createDataFrame([("k", dt.date(2026, 3, 2), 1, "site", "a", 0.5, 0.5)],
                               "kpi_name string, date date, rank int, dimension string, segment string, "
                               "delta_abs double, contribution_share double")
    r = explain.expected_impact(df).first()
    assert (r.improvement_pct, r.hours, r.gbp) == (23.0, 5.75, 241.5)


@pytest.mark.parametrize("question,intent", [
    ("why is the trend worst", "why_anomaly"), ("Top DRIVERS please", "top_drivers"),
    ("worst sites", "worst_segments"), ("show trend", "trend"), ("what changed?", "what_changed"),
    ("hello", "top_drivers"), (None, "top_drivers")])
def test_intent_routing(spark, question, intent):
    df = spark.createDataFrame([(question,)], "q string")
    assert df.select(explain.route_intent(F.col("q"))).first()[0] == intent


def _rules(spark, conditions):
    # made-up rule registrations for the test
    rows = [(i + 1, f"rule-{i}", "sla_breach_rate_pct", c, "https://example.test/hook", 1,
             dt.datetime(2026, 1, 1, 0, 0, i)) for i, c in enumerate(conditions)]
    from kpiforge.sources.raw import RAW_SCHEMAS
    return rules.rule_registry(spark.createDataFrame(rows, RAW_SCHEMAS["automations"]))


def test_threshold_comparisons(spark):
    reg = _rules(spark, ['{"threshold": 12}', '{"threshold": {"operator": ">=", "value": 12}}',
                         '{"threshold": {"operator": "~", "value": 11}}', '{}',
                         '{"threshold": {"operator": "=="}}',
                         '{"segment_filters": {"Carrier": "FASTLINE"}}',
                         '{"segment_filters": {"customer": "gold", "site": "North"}}',
                         '{"segment_filters": ["carrier"]}',
                         '{"segment_filters": {"carrier": {"name": "Fastline"}}}'])
    anomalies = spark.createDataFrame([("sla_breach_rate_pct", dt.date(2026, 3, 2), 12.0, 5.0, 4.0, "open", None)],
                                      "kpi_name string, date date, value double, baseline double, "
                                      "score double, status string, scenario_tag string")
    drv = spark.createDataFrame([("sla_breach_rate_pct", dt.date(2026, 3, 2), "carrier", "Fastline"),
                                 ("sla_breach_rate_pct", dt.date(2026, 3, 2), "customer_tier", "Gold")],
                                "kpi_name string, date date, dimension string, segment string")
    matched = {r.rule_id for r in rules.rule_matches(reg, anomalies, drv).collect()}
    assert matched == {2, 3, 4, 6}


def test_registry_rejections(spark):
    from kpiforge.sources.raw import RAW_SCHEMAS
    t0 = dt.datetime(2026, 1, 1)
    rows = [(1, "ok-rule", "sla_breach_rate_pct", "{}", "HTTPS://x.test", 1, t0),
            (2, "other", "revenue", "{}", "https://x.test", 1, t0),
            (3, " x ", "sla_breach_rate_pct", "{}", "https://x.test", 1, t0),
            (4, "ftp-rule", "sla_breach_rate_pct", "{}", "ftp://x.test", 1, t0),
            (5, "bad-json", "sla_breach_rate_pct", '{"threshold": ', "https://x.test", 1, t0),
            (6, "ok-rule", "sla_breach_rate_pct", "{}", "https://x.test", 0, t0 + dt.timedelta(seconds=1)),
            (7, "array", "sla_breach_rate_pct", "[1, 2]", "https://x.test", 1, t0)]
    reg = rules.rule_registry(spark.createDataFrame(rows, RAW_SCHEMAS["automations"]))
    got = {r.id: r.reason for r in reg.collect()}
    assert got == {1: None, 2: "unknown_kpi", 3: "bad_name", 4: "bad_url", 5: "bad_condition",
                   6: "duplicate_name", 7: "bad_condition"}


def test_null_job_ids_skip_the_shuffle(spark):
    left = spark.createDataFrame([("a", 1), (None, 2)], "job_id string, v int")
    right = spark.createDataFrame([("a", "x")], "job_id string, w string")
    out = sorted(star.left_join_on_key(left, right, "job_id").collect(), key=lambda r: r.v)
    assert [(r.v, r.w) for r in out] == [(1, "x"), (2, None)]


def test_definition_upsert_and_role_lists(spark):
    from kpiforge.operators import access
    defs = kpis.kpi_definitions(spark)
    change = spark.createDataFrame([("sla_breach_rate_pct", "low", 4.0, 10.0, "ops", "daily", 1, "tighter"),
                                    ("new_kpi", "high", None, None, " ", "daily", 0, "no owner")],
                                   kpis.DEFINITION_SCHEMA)
    merged = kpis.upsert_definitions(defs, change)
    assert merged.count() == 13
    assert merged.where("kpi_name = 'sla_breach_rate_pct'").first().threshold_good == 4.0
    assert kpis.framework_adoption_pct(merged).first().value == round(100 * 12 / 13, 2)
    by_role = {r.role: r.kpi_names for r in access.metrics_by_role(defs).collect()}
    assert len(by_role["exec"]) == 12 and "cost_leakage_estimate_gbp" not in by_role["ops"]
    assert [r.kpi_name for r in access.definitions_for_role(defs, "anonymous").collect()] == []


def test_csv_feeds_read_like_parquet(spark, sf0001, tmp_path):
    from kpiforge.sources.raw import read_raw
    raw = read_raw(spark, sf0001, "fact_comms")
    (raw.write.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(str(tmp_path / "fact_comms.csv")))
    back = read_raw(spark, str(tmp_path), "fact_comms", fmt="csv")
    assert back.schema == raw.schema
    # CSV has one spelling for empty text and null, so compare with empty text as null
    raw = raw.withColumn("response_minutes", F.when(F.col("response_minutes") != "", F.col("response_minutes")))
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0


def test_skew_safe_left_join_equals_left_join(spark):
    import random
    rnd = random.Random(3)
    # made-up keys: one hot key on both sides, rare keys, unmatched keys and nulls
    left_rows = [(rnd.choice(["hot"] * 5 + ["a", "b", "zz", None]), i) for i in range(400)]
    right_rows = [(rnd.choice(["hot"] * 6 + ["a", "c", None]), f"r{i}") for i in range(120)]
    left = spark.createDataFrame(left_rows, "job_id string, v int")
    right = spark.createDataFrame(right_rows, "job_id string, w string")
    got = star.left_join_on_key(left, right, "job_id")
    plain = left.join(right, "job_id", "left")
    assert got.exceptAll(plain).count() == 0 and plain.exceptAll(got).count() == 0


def test_exception_ranking_pins_rising_product_families(spark):
    d = dt.date(2026, 3, 20)
    rows = [  # kpi, date, dimension, segment, target_rate, baseline_rate, delta_abs, delta_pct, nd, share, score
        ("exception_rate_per_100_jobs", d, "site", "North", 0.5, 0.1, 0.4, 400.0, 4.0, 0.8, 1.6),
        ("exception_rate_per_100_jobs", d, "product_family", "Glazing", 0.12, 0.1, 0.02, 20.0, 1.0, 0.1, 0.02),
        ("exception_rate_per_100_jobs", d, "product_family", "Roofing", 0.0, 0.1, -0.1, -100.0, -1.0, -0.1, 0.1),
        ("exception_rate_per_100_jobs", d, "category", "Delay", 0.3, 0.1, 0.2, 200.0, 2.0, 0.5, 0.4),
    ]
    contrib = spark.createDataFrame(rows, "kpi_name string, date date, dimension string, segment string, "
                                          "target_rate double, baseline_rate double, delta_abs double, "
                                          "delta_pct double, numerator_delta double, contribution_share double, "
                                          "driver_score double")
    ranked = drivers.rate_top_drivers(contrib, drivers.EXCEPTION_KPI, drivers.EXCEPTION_WEIGHTS, 3,
                                      pinned_dimension="product_family").orderBy("rank").collect()
    assert [(r.dimension, r.segment) for r in ranked] == [
        ("product_family", "Glazing"), ("site", "North"), ("category", "Delay")]
    unpinned = drivers.rate_top_drivers(contrib, drivers.SLA_KPI, drivers.SLA_WEIGHTS, 3)
    assert unpinned.count() == 0


def test_quality_drivers_rank_sites_by_penalty_rise(spark):
    t = dt.date(2026, 3, 20)
    rows = [("North", t, 5, 10, 0.2), ("South", t, 0, 10, 0.0),
            ("North", t - dt.timedelta(days=1), 0, 10, 0.0), ("South", t - dt.timedelta(days=2), 1, 10, 0.0),
            ("East", t - dt.timedelta(days=3), 2, 4, 0.5)]
    site_days = spark.createDataFrame(rows, "site_name string, date date, missing long, delivered long, "
                                            "dup_rate double")
    spine = spark.createDataFrame([(t,)], "date date")
    out = {r.segment: r for r in drivers.dq_top_drivers(site_days, spine, top_n=3).collect()}
    # North: 70 * 0.5 + 30 * 0.2 = 41 against 0; South: 0 against 7; East: 0 against 50
    assert out["North"].rank == 1 and out["North"].delta_abs == 41.0 and out["North"].contribution_share == 1.0
    assert out["South"].delta_abs == -7.0 and out["South"].contribution_share == 0.0
    assert out["East"].delta_abs == -50.0 and out["East"].delta_pct == -100.0
    assert [out[s].rank for s in ("North", "South", "East")] == [1, 2, 3]


def test_questions_route_default_and_check_access(spark, sf0001):
    from kpiforge.plans.diagnose import QUESTION_SCHEMA, answer_questions
    m = OpsMart(spark, sf0001)
    latest = m.kpi_daily.agg(F.max("date")).first()[0]
    questions = spark.createDataFrame([
        ("q1", "Why did it move?", None, None, "ops"),
        ("q2", "worst sites", "data_quality_score", None, "finance"),
        ("q3", "worst sites", "data_quality_score", None, "ops"),
        ("q4", "show the trend", "cost_leakage_estimate_gbp", None, "ops"),
        ("q5", "what changed", "cost_leakage_estimate_gbp", latest, "finance"),
    ], QUESTION_SCHEMA)
    out = {r.question_id: r for r in answer_questions(m, questions).collect()}
    assert out["q1"].intent == "why_anomaly" and out["q1"].kpi_name == "sla_breach_rate_pct"
    assert out["q1"].date == latest and out["q1"].allowed and out["q1"].answer.startswith("[")
    assert out["q2"].intent == "worst_segments" and not out["q2"].allowed and out["q2"].answer is None
    assert out["q3"].allowed and '"site_name"' in out["q3"].answer
    assert not out["q4"].allowed
    assert out["q5"].allowed and '"current_value"' in out["q5"].answer
