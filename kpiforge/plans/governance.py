"""Queries of usage, feedback and governance reporting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.operators import access, governance
from kpiforge.operators.kpis import framework_adoption_pct
from kpiforge.operators.quality import DEFAULT_AS_OF
from kpiforge.plans.mart import OpsMart
from kpiforge.plans.stored import current_mart
from kpiforge.sources.raw import read_raw
from kpiforge.sources.store import TableStore


def api_usage_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    return governance.api_usage_daily(OpsMart(spark, raw_dir).usage_log)


def usage_by_endpoint(spark: SparkSession, raw_dir: str) -> DataFrame:
    return governance.usage_by_endpoint(OpsMart(spark, raw_dir).usage_log)


def feedback_ingest(spark: SparkSession, raw_dir: str, audit_ids: DataFrame | None = None) -> DataFrame:
    """Judge ratings, log the accepted ones and quarantine the rest; a repeated delivery adds nothing."""
    store = TableStore.for_input(spark, raw_dir)
    judged = OpsMart(spark, raw_dir, audit_ids=audit_ids).feedback_judged
    for log, rows in (("feedback", judged.where("accepted")), ("feedback_quarantine", judged.where("not accepted"))):
        known = store.read_log(log, judged.schema).select("id")
        store.append(log, rows.join(known, "id", "left_anti").select(*judged.columns))
    return judged.drop("notes")


def explanation_review(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How well each KPI's explanations are received.

    Stores every audit entry with its ratings, and the ratings that belong to none or are invalid.
    """
    store = TableStore.for_input(spark, raw_dir)
    audit = read_raw(spark, raw_dir, "explain_audit")
    judged = OpsMart(spark, raw_dir, audit_ids=audit).feedback_judged
    store.replace("rejected_ratings", judged.where("not accepted"))
    store.replace("rated_explanations", governance.audit_entries_with_feedback(audit, judged))
    return governance.explanation_review(audit, judged)


def audit_with_feedback(spark: SparkSession, raw_dir: str) -> DataFrame:
    return governance.audit_with_feedback(OpsMart(spark, raw_dir).feedback_judged)


def governance_scorecard(spark: SparkSession, raw_dir: str, role: str = "exec",
                         as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row: quality checks, adoption, newest quality KPI, API usage and feedback summary."""
    if role not in access.KNOWN_ROLES:
        raise PermissionError(f"role {role!r} may not read the scorecard")
    m = current_mart(spark, raw_dir, as_of)
    checks = m.dq_checks.agg(F.array_sort(F.collect_list(F.struct(
        "check_name", "table_name", "status", "score"))).alias("checks"))
    adoption = framework_adoption_pct(m.definitions).select(F.col("value").alias("framework_adoption_pct"))
    latest_dq = (m.kpi_daily.where(F.col("kpi_name") == "data_quality_score")
                 .agg(F.max_by("value", "date").alias("latest_dq_score")))
    by_endpoint = governance.usage_by_endpoint(m.usage_log)
    usage = by_endpoint.agg(
        F.max(F.when(F.col("endpoint").isNull(), F.col("request_count"))).alias("total_requests"),
        F.sort_array(F.collect_list(F.when(F.col("endpoint").isNotNull(), F.struct(
            (-F.col("request_count")).alias("_order"), F.col("endpoint"), F.col("request_count")))))
        .alias("_eps"))
    usage = usage.select(F.coalesce("total_requests", F.lit(0)).cast("bigint").alias("total_requests"),
                         F.transform("_eps", lambda e: F.struct(e["endpoint"].alias("endpoint"),
                                                                e["request_count"].alias("request_count")))
                         .alias("by_endpoint"))
    fb = m.feedback_judged.where("accepted").agg(
        F.coalesce(F.avg("rating"), F.lit(0.0)).alias("average_rating"),
        F.count(F.lit(1)).cast("bigint").alias("feedback_count"))
    return (checks.crossJoin(adoption).crossJoin(latest_dq).crossJoin(usage).crossJoin(fb)
            .select("checks", F.col("framework_adoption_pct").cast("double").alias("framework_adoption_pct"),
                    "latest_dq_score", "total_requests", "by_endpoint", "average_rating", "feedback_count"))
