"""Row-level scoping of KPI data by caller role."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.operators.kpis import KPI_NAMES

# KPIs each role may see: exec sees all; ops and finance see their own and a
# shared governance set; any other role sees nothing.
SHARED_KPIS = ["data_quality_score", "framework_adoption_proxy_pct",
               "bi_utilisation_proxy_requests", "stakeholder_satisfaction_proxy_rating"]
ROLE_GRANTS = {
    "exec": list(KPI_NAMES),
    "ops": ["on_time_delivery_pct", "sla_breach_rate_pct", "exception_rate_per_100_jobs",
            "manual_workload_hours_weekly"] + SHARED_KPIS,
    "finance": ["cost_leakage_estimate_gbp", "automation_impact_hours_weekly",
                "automation_impact_gbp_weekly", "automation_impact_gbp_cumulative"] + SHARED_KPIS,
}
KNOWN_ROLES = tuple(ROLE_GRANTS)


def role_grants(spark: SparkSession) -> DataFrame:
    """(role, kpi_name) pairs that are allowed."""
    rows = [(role, kpi) for role, kpis in ROLE_GRANTS.items() for kpi in kpis]
    return spark.createDataFrame(rows, "role string, kpi_name string")


def kpi_allowed(role: str | None, kpi_name: str | None) -> bool:
    return role in ROLE_GRANTS and kpi_name in ROLE_GRANTS[role]


def may_see(role: str, kpi: Column) -> Column:
    """Whether ``role`` (exact, case-sensitive) may see a KPI; exec may see any, also new ones."""
    return F.lit(True) if role == "exec" else F.coalesce(kpi.isin(ROLE_GRANTS.get(role, [])), F.lit(False))


def any_role_may_see(role: Column, kpi: Column) -> Column:
    """The same rule for roles that stand in a column; unknown and null roles see nothing."""
    allowed = F.lit(False)
    for name in KNOWN_ROLES:
        allowed = F.when(role == name, may_see(name, kpi)).otherwise(allowed)
    return allowed


def scope_to_role(df: DataFrame, role: str, kpi_col: str = "kpi_name") -> DataFrame:
    """Keep the rows whose KPI ``role`` may see."""
    return df.where(may_see(role, F.col(kpi_col)))


def role_kpi_view(kpi_daily: DataFrame, role: str) -> DataFrame:
    return scope_to_role(kpi_daily, role).select(
        "date", "kpi_name", "value", "target_good", "target_bad", "owner_role", "status")


def definitions_for_role(definitions: DataFrame, role: str) -> DataFrame:
    """The KPI definitions a role may read, by name."""
    return scope_to_role(definitions, role).orderBy("kpi_name")


def metrics_by_role(definitions: DataFrame) -> DataFrame:
    """One row per known role: the sorted names of the defined KPIs it may see."""
    name = F.col("kpi_name")
    lists = definitions.agg(*[F.array_sort(F.collect_set(F.when(may_see(role, name), name))).alias(role)
                              for role in KNOWN_ROLES])
    return lists.select(F.inline(F.array(*[
        F.struct(F.lit(role).alias("role"), F.col(role).alias("kpi_names")) for role in KNOWN_ROLES])))
