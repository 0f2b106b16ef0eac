"""Queries of the measurement stage: quality scores, daily KPIs and dashboard measures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.scalars import round_half_away
from kpiforge.operators import access, daily, kpis, measures
from kpiforge.operators.quality import DEFAULT_AS_OF, dq_issue_days as issue_days
from kpiforge.plans.mart import OpsMart
from kpiforge.plans.stored import current_mart
from kpiforge.sources.store import TableStore

DEFAULT_TO_DATE = dt.date(2026, 6, 29)
RANGE_DAYS = 30


def _r4(df: DataFrame, *cols: str) -> DataFrame:
    for c in cols:
        df = df.withColumn(c, round_half_away(c, 4))
    return df


# quality -------------------------------------------------------------------------------------

def dq_completeness(spark: SparkSession, raw_dir: str) -> DataFrame:
    return current_mart(spark, raw_dir).dq_parts.select("date", "delivered_jobs", "missing_delivered",
                                                   "completeness")


def dq_duplicates(spark: SparkSession, raw_dir: str) -> DataFrame:
    return current_mart(spark, raw_dir).dq_parts.select("date", "duplicate_rate_pct", "duplicate_score")


def dq_null_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return current_mart(spark, raw_dir).dq_parts.select("date", "key_cells", "null_cells", "null_score")


def dq_out_of_range(spark: SparkSession, raw_dir: str) -> DataFrame:
    return current_mart(spark, raw_dir).dq_parts.select("date", "violations", "row_base", "range_score")


def dq_daily_score(spark: SparkSession, raw_dir: str) -> DataFrame:
    return current_mart(spark, raw_dir).dq_daily_score


def dq_freshness(spark: SparkSession, raw_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return current_mart(spark, raw_dir, as_of=as_of).dq_freshness


def dq_schema_drift(spark: SparkSession, raw_dir: str) -> DataFrame:
    return current_mart(spark, raw_dir).dq_schema_drift


def dq_checks(spark: SparkSession, raw_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return current_mart(spark, raw_dir, as_of=as_of).dq_checks


def dq_overall_score(spark: SparkSession, raw_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return current_mart(spark, raw_dir, as_of=as_of).dq_overall


def dq_issue_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    return issue_days(current_mart(spark, raw_dir).dq_daily_score)


def data_quality_score_daily(spark: SparkSession, raw_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    m = current_mart(spark, raw_dir, as_of=as_of)
    return kpis.data_quality_kpi(m.spine, m.dq_daily_score, m.dq_overall)


# single KPIs ---------------------------------------------------------------------------------

def on_time_delivery_pct(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = current_mart(spark, raw_dir)
    return _r4(kpis.on_time_delivery(daily.spine_daily(m.spine, m.jobs_by_day)), "value")


def sla_breach_rate_pct(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = current_mart(spark, raw_dir)
    return _r4(kpis.sla_breach_rate(daily.spine_daily(m.spine, m.comms_by_day)), "value")


def exception_rate_per_100_jobs(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = current_mart(spark, raw_dir)
    return _r4(kpis.exception_rate(daily.spine_daily(m.spine, m.jobs_by_day, m.incidents_by_day)), "value")


def manual_workload_hours_weekly(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = current_mart(spark, raw_dir)
    return _r4(kpis.manual_workload(m.comms_by_day, m.spine), "value")


def _savings(m: OpsMart) -> DataFrame:
    return kpis.automation_savings(m.events_by_day, m.spine)


def cost_leakage_estimate_gbp(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = current_mart(spark, raw_dir)
    return _r4(kpis.cost_leakage(daily.spine_daily(m.spine, m.comms_by_day, m.incidents_by_day)), "value")


def automation_savings_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _r4(_savings(current_mart(spark, raw_dir)), "hours_weekly", "gbp_weekly", "gbp_cumulative")


def bi_utilisation_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = current_mart(spark, raw_dir)
    return kpis.requests_per_day(m.usage_log, m.spine)


def satisfaction_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = current_mart(spark, raw_dir)
    return _r4(kpis.mean_rating_per_day(m.feedback_judged.where("accepted"), m.spine), "value")


# the KPI table and its views -----------------------------------------------------------------

def kpi_daily(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute the daily KPI table and replace the stored one with it."""
    store = TableStore.for_input(spark, raw_dir)
    store.replace("fact_kpi_daily", current_mart(spark, raw_dir).kpi_daily)
    return store.read("fact_kpi_daily")


def customer_cost_to_serve(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = current_mart(spark, raw_dir)
    return measures.customer_cost_to_serve(m.dim("dim_customer"), m.jobs, m.comms, m.incidents)


def kpi_latest(spark: SparkSession, raw_dir: str) -> DataFrame:
    return kpis.kpi_latest(current_mart(spark, raw_dir).kpi_daily)


def kpi_wide_by_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    return kpis.kpi_wide_by_day(current_mart(spark, raw_dir).kpi_daily)


def role_kpi_view(spark: SparkSession, raw_dir: str, role: str = "exec") -> DataFrame:
    return access.role_kpi_view(current_mart(spark, raw_dir).kpi_daily, role)


def _range(from_date: dt.date | None, to_date: dt.date | None) -> tuple[dt.date, dt.date]:
    to_date = to_date or DEFAULT_TO_DATE
    from_date = from_date or (to_date - dt.timedelta(days=RANGE_DAYS - 1))
    if from_date > to_date:
        raise ValueError("from_date is after to_date")
    return from_date, to_date


def kpi_summary(spark: SparkSession, raw_dir: str, from_date: dt.date | None = None,
                to_date: dt.date | None = None, role: str = "exec") -> DataFrame:
    """Per KPI over an inclusive range: mean, min, max and latest value, scoped to ``role``."""
    lo, hi = _range(from_date, to_date)
    rows = access.scope_to_role(current_mart(spark, raw_dir).kpi_daily, role).where(
        F.col("date").between(F.lit(lo), F.lit(hi)))
    agg = rows.groupBy("kpi_name").agg(
        F.avg("value").alias("avg_value"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.max_by(F.struct("value", "date"), "date").alias("_latest"),
        F.first("target_good").alias("target_good"), F.first("target_bad").alias("target_bad"),
        F.first("owner_role").alias("owner_role"))
    out = agg.select("kpi_name", "avg_value", "min_value", "max_value",
                     F.col("_latest.value").alias("latest_value"), F.col("_latest.date").alias("latest_date"),
                     "target_good", "target_bad", "owner_role")
    return _r4(out, "avg_value", "min_value", "max_value", "latest_value").orderBy("kpi_name")


def kpi_timeseries(spark: SparkSession, raw_dir: str, kpi_name: str = "sla_breach_rate_pct",
                   from_date: dt.date | None = None, to_date: dt.date | None = None,
                   role: str = "exec") -> DataFrame:
    """One KPI's daily rows over an inclusive range; a role not allowed the KPI is refused."""
    lo, hi = _range(from_date, to_date)
    if not access.kpi_allowed(role, kpi_name):
        raise PermissionError(f"role {role!r} may not read {kpi_name}")
    rows = current_mart(spark, raw_dir).kpi_daily.where(
        (F.col("kpi_name") == kpi_name) & F.col("date").between(F.lit(lo), F.lit(hi)))
    return rows.select("date", "value", "status", "target_good", "target_bad").orderBy("date")


# dashboard measures --------------------------------------------------------------------------

def measures_by_slice(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = current_mart(spark, raw_dir)
    return measures.measures_by_slice(m.jobs, m.comms, m.incidents, m.dim("dim_site"))


def workload_7d_avg(spark: SparkSession, raw_dir: str) -> DataFrame:
    return measures.workload_7d_avg(current_mart(spark, raw_dir).comms)


def savings_by_slice(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = current_mart(spark, raw_dir)
    return measures.savings_by_slice(m.events, m.dim("dim_site"))


def kpi_wow_delta(spark: SparkSession, raw_dir: str) -> DataFrame:
    return measures.kpi_wow_delta(current_mart(spark, raw_dir).kpi_daily)


def threshold_flag(spark: SparkSession, raw_dir: str) -> DataFrame:
    return measures.threshold_flag(current_mart(spark, raw_dir).kpi_daily)


def sla_drillthrough(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = current_mart(spark, raw_dir)
    return measures.sla_drillthrough(m.comms, m.dim("dim_site"), m.dim("dim_carrier"), m.dim("dim_category"))


def exception_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = current_mart(spark, raw_dir)
    return measures.exception_matrix(m.incidents, m.dim("dim_product"))


def kpi_status_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return measures.kpi_status_changes(current_mart(spark, raw_dir).kpi_daily)


def carrier_weekly_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = current_mart(spark, raw_dir)
    return measures.carrier_weekly_scorecard(m.jobs, m.comms, m.incidents, m.dim("dim_carrier"))
