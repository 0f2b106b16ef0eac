"""Queries of the diagnosis stage: anomalies, drivers, explanations and alert rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.operators import access, anomaly, explain, rules
from kpiforge.operators.drivers import EXCEPTION_KPI, SLA_KPI
from kpiforge.plans import jobs
from kpiforge.plans.mart import OpsMart
from kpiforge.plans.stored import current_mart
from kpiforge.sources.store import TableStore, materialize, new_run_id


# anomalies -----------------------------------------------------------------------------------

def rolling_median_mad(spark: SparkSession, raw_dir: str, window_days: int = 14,
                       min_history: int = 14) -> DataFrame:
    return current_mart(spark, raw_dir).scored(window_days, min_history)


def detect_anomalies(spark: SparkSession, raw_dir: str, threshold: float = 3.0, window_days: int = 14,
                     min_history: int = 14, kpi_names: list[str] | None = None) -> DataFrame:
    """Flag abnormal KPI values and replace the stored anomalies of the listed KPIs (default all)."""
    found = materialize(current_mart(spark, raw_dir).detect(threshold, window_days, min_history, kpi_names), "detected")
    jobs.replace_anomalies(TableStore.for_input(spark, raw_dir), found, kpi_names, new_run_id())
    return found


def list_anomalies(spark: SparkSession, raw_dir: str, status: str = "open", role: str = "exec") -> DataFrame:
    return anomaly.list_anomalies(current_mart(spark, raw_dir).anomalies, access.ROLE_GRANTS.get(role, []), status)


def kpi_snapshot(spark: SparkSession, raw_dir: str, target: tuple[str, dt.date] | None = None) -> DataFrame:
    """Value, trailing statistics and anomaly of every KPI and date, or of the one ``target``, which must exist."""
    rows = current_mart(spark, raw_dir).snapshot
    if target is None:
        return rows
    rows = rows.where((F.col("kpi_name") == target[0]) & (F.col("date") == F.lit(target[1])))
    if rows.isEmpty():
        raise LookupError(f"no value of {target[0]} on {target[1]}")
    return rows


def what_changed(spark: SparkSession, raw_dir: str) -> DataFrame:
    return explain.what_changed(current_mart(spark, raw_dir).kpi_daily)


def kpi_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    return explain.kpi_trend(current_mart(spark, raw_dir).kpi_daily)


# star joins and drivers ------------------------------------------------------------------------

def comms_star(spark: SparkSession, raw_dir: str) -> DataFrame:
    return current_mart(spark, raw_dir).comms_star


def jobs_star(spark: SparkSession, raw_dir: str) -> DataFrame:
    return current_mart(spark, raw_dir).jobs_star


def _segment_counts(spark: SparkSession, raw_dir: str, kpi_name: str) -> DataFrame:
    return current_mart(spark, raw_dir).segment_stats.where(F.col("kpi_name") == kpi_name).drop("kpi_name")


def sla_segment_stats(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _segment_counts(spark, raw_dir, SLA_KPI)


def exception_segment_stats(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _segment_counts(spark, raw_dir, EXCEPTION_KPI)


def segment_vs_baseline(spark: SparkSession, raw_dir: str, baseline_days: int = 14) -> DataFrame:
    return current_mart(spark, raw_dir).segment_changes(baseline_days)


def driver_contributions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return current_mart(spark, raw_dir).driver_contributions


def driver_evidence(spark: SparkSession, raw_dir: str) -> DataFrame:
    return current_mart(spark, raw_dir).driver_evidence


def sla_top_drivers(spark: SparkSession, raw_dir: str, top_n: int = 3) -> DataFrame:
    return current_mart(spark, raw_dir).sla_top_drivers(top_n)


def exception_top_drivers(spark: SparkSession, raw_dir: str, top_n: int = 3) -> DataFrame:
    return current_mart(spark, raw_dir).exception_top_drivers(top_n)


def dq_top_drivers(spark: SparkSession, raw_dir: str, top_n: int = 3) -> DataFrame:
    return current_mart(spark, raw_dir).dq_top_drivers(top_n)


def top_drivers(spark: SparkSession, raw_dir: str, top_n: int = 3) -> DataFrame:
    return current_mart(spark, raw_dir).top_drivers(top_n)


# explanations --------------------------------------------------------------------------------

def expected_impact(spark: SparkSession, raw_dir: str) -> DataFrame:
    return current_mart(spark, raw_dir).expected_impact


def recommended_actions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return current_mart(spark, raw_dir).recommended_actions


def worst_sla_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return current_mart(spark, raw_dir).worst_sla_segments()


def worst_exception_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return current_mart(spark, raw_dir).worst_exception_segments()


def explain_kpi(spark: SparkSession, raw_dir: str, run_id: str | None = None) -> DataFrame:
    """Explanation of every default anomaly, with a request id per explanation."""
    m = current_mart(spark, raw_dir)
    run_id = run_id or new_run_id()
    targets = m.anomalies.select("kpi_name", "date")
    targets = targets.withColumn("request_id", explain.request_ids(targets, run_id))
    return m.explain_targets(targets)


# alert rules ---------------------------------------------------------------------------------

def rule_matches(spark: SparkSession, raw_dir: str) -> DataFrame:
    return current_mart(spark, raw_dir).rule_matches


def alert_payloads(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = current_mart(spark, raw_dir)
    return rules.alert_payloads(m.rule_matches, m.anomalies, m.rule_registry).select(
        "rule_id", "kpi_name", "date", "idempotency_key", "payload")


# questions -----------------------------------------------------------------------------------

QUESTION_SCHEMA = "question_id string, question string, kpi_name string, date date, role string"


def answer_questions(mart: OpsMart, questions: DataFrame) -> DataFrame:
    """Route each question to an intent, KPI and date and answer it from the matching query.

    The KPI defaults to the SLA breach rate and the date to the KPI's newest
    day.  Access is checked on the KPI asked about and, for 'worst segments',
    also on the KPI whose data the answer reads.  Each intent's answer rows
    are computed once for all questions of that intent and serialized to JSON.
    """
    latest = mart.kpi_daily.groupBy("kpi_name").agg(F.max("date").alias("_latest"))
    q = (questions
         .withColumn("intent", explain.route_intent(F.col("question")))
         .withColumn("kpi_name", F.coalesce(F.col("kpi_name"), F.lit(SLA_KPI)))
         .join(latest, "kpi_name", "left")
         .withColumn("date", F.coalesce(F.col("date"), F.col("_latest")))
         .withColumn("_read_kpi", F.when(F.col("intent") == "worst_segments",
                                         explain.worst_segments_kpi(F.col("kpi_name")))))
    grants = access.role_grants(mart.spark)
    ok_kpi = grants.select("role", "kpi_name", F.lit(True).alias("_ok1"))
    ok_read = grants.select("role", F.col("kpi_name").alias("_read_kpi"), F.lit(True).alias("_ok2"))
    q = q.join(ok_kpi, ["role", "kpi_name"], "left").join(ok_read, ["role", "_read_kpi"], "left")
    allowed = F.coalesce("_ok1", F.lit(False)) & (F.col("_read_kpi").isNull() | F.coalesce("_ok2", F.lit(False)))
    q = q.withColumn("allowed", allowed)

    keys = ["kpi_name", "date"]
    targets = q.where("allowed").select("intent", *keys).distinct()

    def for_intent(name):
        return targets.where(F.col("intent") == name).select(*keys)

    def as_json(rows: DataFrame, group: list[str], label: str) -> DataFrame:
        cols = [c for c in rows.columns if c not in group]
        return rows.groupBy(*group).agg(
            F.to_json(F.array_sort(F.collect_list(F.struct(*cols))), {"ignoreNullFields": "false"})
            .alias(label))

    why_t = for_intent("why_anomaly").withColumn("request_id", explain.request_ids(for_intent("why_anomaly"),
                                                                                  "question"))
    why = as_json(mart.explain_targets(why_t).drop("request_id"), keys, "a_why")
    top = as_json(mart.top_drivers(5).join(for_intent("top_drivers"), keys, "left_semi")
                  .drop("segment_delta_share_unadjusted"), keys, "a_top")
    trend = as_json(explain.kpi_trend(mart.kpi_daily).join(for_intent("trend"), keys, "left_semi"),
                    keys, "a_trend")
    changed = as_json(explain.what_changed(mart.kpi_daily).join(for_intent("what_changed"), keys, "left_semi"),
                      keys, "a_changed")
    worst_t = for_intent("worst_segments")
    worst_sla = (mart.worst_sla_segments().join(worst_t.where(F.col("kpi_name") == SLA_KPI).select("date"),
                                                "date", "left_semi")
                 .withColumn("kpi_name", F.lit(SLA_KPI)))
    worst_exc = (mart.worst_exception_segments()
                 .join(worst_t.where(F.col("kpi_name") != SLA_KPI), "date"))
    worst = as_json(worst_sla, keys, "a_w1").join(as_json(worst_exc, keys, "a_w2"), keys, "full_outer")

    answered = (q.join(why, keys, "left").join(top, keys, "left").join(trend, keys, "left")
                .join(changed, keys, "left").join(worst, keys, "left"))
    answer = (F.when(F.col("intent") == "why_anomaly", F.coalesce("a_why", F.lit("[]")))
              .when(F.col("intent") == "top_drivers", F.coalesce("a_top", F.lit("[]")))
              .when(F.col("intent") == "trend", F.coalesce("a_trend", F.lit("[]")))
              .when(F.col("intent") == "what_changed", F.coalesce("a_changed", F.lit("[]")))
              .otherwise(F.coalesce("a_w1", "a_w2", F.lit("[]"))))
    return answered.select("question_id", "intent", "kpi_name", "date", "allowed",
                           F.when(F.col("allowed"), answer).alias("answer"))
