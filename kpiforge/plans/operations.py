"""Queries for running the depots and for following up what the mart reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.operators import governance, operations
from kpiforge.plans.stored import current_mart
from kpiforge.sources.store import materialize


def delivery_backlog_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    mart = current_mart(spark, raw_dir)
    return operations.delivery_backlog_daily(mart.jobs, mart.dim("dim_site"))


def comm_job_linking(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store all communications with recovered job ids filled in; return those that had no valid one."""
    mart = current_mart(spark, raw_dir)
    linked = operations.link_comms(mart.comms, mart.jobs, lambda rows: materialize(rows, "judged_comms"))
    linked = linked.withColumnRenamed("job_id", "given_job_id")
    store = mart.facts.store
    store.replace("comms_with_jobs", linked.withColumn("job_id", F.coalesce("linked_job_id", "given_job_id")))
    return (store.read("comms_with_jobs").where(F.col("outcome").isNotNull())
            .select("comm_id", "given_job_id", "outcome", "linked_job_id"))


def workload_forecast(spark: SparkSession, raw_dir: str, cutoff: dt.date = dt.date(2026, 6, 15),
                      horizon: int = 14) -> DataFrame:
    mart = current_mart(spark, raw_dir)
    return operations.workload_forecast(mart.comms, mart.dim("dim_site"), cutoff, horizon)


def anomaly_follow_up(spark: SparkSession, raw_dir: str) -> DataFrame:
    mart = current_mart(spark, raw_dir)
    audit = mart.raw("explain_audit")
    judged = governance.feedback_ingest(mart.raw("feedback"), audit)
    return governance.anomaly_follow_up(mart.anomalies, mart.rule_matches, audit, judged)


def monthly_governance_review(spark: SparkSession, raw_dir: str) -> DataFrame:
    mart = current_mart(spark, raw_dir)
    audit = mart.raw("explain_audit")
    judged = governance.feedback_ingest(mart.raw("feedback"), audit)
    return governance.monthly_review(mart.kpi_daily, mart.anomalies, mart.fact_days, mart.usage_log, audit, judged)
