"""The twelve governed daily KPIs, their definitions and status bands.

KPI values are computed per job date (the spine) from the shared per-day
counters; trailing and cumulative windows run over calendar days, including
days without jobs, and the spine is applied last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.scalars import ratio_or, round_half_away, utc_date
from kpiforge.operators.daily import running_sums, trailing_sums

# Blended staff cost per hour used by the cost-leakage estimate, in GBP.
HOURLY_RATE_GBP = 42.0

# KPI definitions: name, better direction, good threshold, bad threshold,
# owner role, refresh cadence, leading indicator, description.
KPI_DEFINITIONS = [
    ("on_time_delivery_pct", "high", 95.0, 88.0, "ops", "daily", 0,
     "Percent of delivered jobs that arrived on or before their promised date"),
    ("sla_breach_rate_pct", "low", 5.0, 12.0, "customer_service", "daily", 1,
     "Percent of SLA-sensitive communications that breached the response target"),
    ("exception_rate_per_100_jobs", "low", 6.0, 12.0, "ops", "daily", 1,
     "Incidents per hundred jobs, each incident on its own date"),
    ("manual_workload_hours_weekly", "low", 120.0, 180.0, "ops", "daily", 1,
     "Staff hours spent on communications over the trailing seven days"),
    ("cost_leakage_estimate_gbp", "low", 1800.0, 3500.0, "finance", "daily", 0,
     "Avoidable cost of communication effort and incident time at a blended rate"),
    ("data_quality_score", "high", 92.0, 80.0, "bi_lead", "daily", 1,
     "Weighted daily data-quality score, else the run's overall score"),
    ("automation_impact_hours_weekly", "high", 18.0, 8.0, "ops", "weekly", 0,
     "Hours saved by automation over the trailing seven days"),
    ("automation_impact_gbp_weekly", "high", 2200.0, 900.0, "finance", "weekly", 0,
     "Money saved by automation over the trailing seven days"),
    ("automation_impact_gbp_cumulative", "high", 18000.0, 6000.0, "finance", "daily", 0,
     "Money saved by automation up to and including the day"),
    ("framework_adoption_proxy_pct", "high", 95.0, 80.0, "bi_lead", "daily", 1,
     "Percent of KPI definitions with owner, cadence and both thresholds"),
    ("bi_utilisation_proxy_requests", "high", 40.0, 10.0, "bi_lead", "daily", 1,
     "Logged analytics API requests that day"),
    ("stakeholder_satisfaction_proxy_rating", "high", 4.2, 3.4, "bi_lead", "daily", 0,
     "Mean rating of accepted explanation feedback that day"),
]
KPI_NAMES = [d[0] for d in KPI_DEFINITIONS]

DEFINITION_SCHEMA = ("kpi_name string, direction string, threshold_good double, "
                     "threshold_bad double, owner_role string, refresh_cadence string, "
                     "leading_indicator_bool int, description string")


def kpi_definitions(spark: SparkSession, definitions=None) -> DataFrame:
    """The metric store as a DataFrame (defaults to the governed preset)."""
    return spark.createDataFrame(definitions or KPI_DEFINITIONS, DEFINITION_SCHEMA)


def upsert_definitions(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Definitions with ``updates`` replacing rows of the same KPI name and adding new ones."""
    return current.join(updates.select("kpi_name"), "kpi_name", "left_anti").unionByName(updates)


DEFINITION_CHANGE = ["direction", "threshold_good", "threshold_bad", "owner_role", "refresh_cadence"]


def apply_definition_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Definitions after a batch of change requests, each of which states a KPI's definition whole.

    The newest request of a KPI wins (by requested_at, then change_id), nulls included.  Names
    compare exactly, so a name in another case adds a definition.
    """
    newest = changes.groupBy("kpi_name").agg(
        F.max_by(F.struct(*DEFINITION_CHANGE), F.struct("requested_at", "change_id")).alias("_c"))
    described = current.select("kpi_name", "leading_indicator_bool", "description")
    updates = newest.select("kpi_name", "_c.*").join(described, "kpi_name", "left")
    return upsert_definitions(current, updates.select(*current.columns))


def definition_impact(kpi_daily: DataFrame, current: DataFrame, changed: DataFrame) -> DataFrame:
    """Daily KPI statuses that differ under ``changed`` definitions.

    A KPI whose direction and thresholds stay the same keeps its status, except framework adoption:
    its value is a figure about the definitions themselves and is worked out anew.
    """
    rule = ["direction", "threshold_good", "threshold_bad"]
    before = current.select("kpi_name", F.struct(*rule).alias("_old"))
    after = changed.select("kpi_name", F.struct(*rule).alias("_new"))
    adoption = framework_adoption_pct(changed).select(F.col("value").cast("double").alias("_adoption"))
    is_adoption = F.col("kpi_name") == "framework_adoption_proxy_pct"
    rows = (kpi_daily.select("kpi_name", "date", "value", F.col("status").alias("status_before"))
            .join(before, "kpi_name").join(after, "kpi_name").crossJoin(adoption)
            .where(is_adoption | ~F.col("_old").eqNullSafe(F.col("_new")))
            .withColumn("value", F.when(is_adoption, F.col("_adoption")).otherwise(F.col("value"))))
    status = kpi_status(F.col("value"), F.col("_new.direction"), F.col("_new.threshold_good"),
                        F.col("_new.threshold_bad"))
    return (rows.withColumn("status_after", status)
            .where(~F.col("status_before").eqNullSafe(F.col("status_after")))
            .select("kpi_name", "date", "value", "status_before", "status_after"))


def framework_adoption_pct(definitions: DataFrame) -> DataFrame:
    """One row: percent of definitions with a non-blank owner and cadence and both thresholds."""
    complete = (F.length(F.trim(F.coalesce("owner_role", F.lit("")))) > 0) \
        & (F.length(F.trim(F.coalesce("refresh_cadence", F.lit("")))) > 0) \
        & F.col("threshold_good").isNotNull() & F.col("threshold_bad").isNotNull()
    return definitions.agg(round_half_away(
        ratio_or(F.count_if(complete) * 100.0, F.count(F.lit(1)), 0.0), 2).alias("value"))


def kpi_status(value, direction, good, bad):
    """good / watch / bad against the thresholds in the KPI's better direction."""
    high = (F.when(value >= good, "good").when(value >= bad, "watch").otherwise("bad"))
    low = (F.when(value <= good, "good").when(value <= bad, "watch").otherwise("bad"))
    return (F.when(good.isNull() | bad.isNull(), "no_threshold")
            .when(direction == "low", low).otherwise(high))


# --- single-KPI series ---------------------------------------------------------------------

def on_time_delivery(sd: DataFrame) -> DataFrame:
    value = F.when(F.col("delivered_jobs") == 0, F.lit(100.0)) \
        .otherwise(100.0 * F.col("on_time_jobs") / F.col("delivered_jobs"))
    return sd.select("date", "delivered_jobs", "on_time_jobs", value.alias("value"))


def sla_breach_rate(sd: DataFrame) -> DataFrame:
    value = ratio_or(100.0 * F.col("breach_sum"), F.col("sensitive_comms"), 0.0)
    return sd.select("date", "sensitive_comms", "breach_sum", value.alias("value"))


def exception_rate(sd: DataFrame) -> DataFrame:
    value = 100.0 * F.col("incidents") / F.greatest(F.lit(1), F.col("jobs"))
    return sd.select("date", "incidents", "jobs", value.alias("value"))


def manual_workload(comms_by_day: DataFrame, spine: DataFrame) -> DataFrame:
    sums = trailing_sums(comms_by_day.select("date_key", "comm_minutes"), ["comm_minutes"], 7, spine)
    return sums.select("date", (F.col("comm_minutes") / 60.0).alias("value"))


def cost_leakage(sd: DataFrame) -> DataFrame:
    value = (F.col("comm_minutes") + F.col("minutes_lost")) / 60.0 * HOURLY_RATE_GBP
    return sd.select("date", value.alias("value"))


def automation_savings(events_by_day: DataFrame, spine: DataFrame) -> DataFrame:
    weekly = trailing_sums(events_by_day, ["hours_saved", "gbp_saved"], 7, spine)
    cumulative = running_sums(events_by_day.select("date_key", "gbp_saved"), ["gbp_saved"], spine)
    return (weekly.select("date", F.col("hours_saved").alias("hours_weekly"),
                          F.col("gbp_saved").alias("gbp_weekly"))
            .join(cumulative.select("date", F.col("gbp_saved").alias("gbp_cumulative")), "date"))


def data_quality_kpi(spine: DataFrame, daily_scores: DataFrame, overall: DataFrame) -> DataFrame:
    """The day's rounded quality score, else the run's overall score."""
    return (spine.join(daily_scores.select("date", "overall"), "date", "left")
            .crossJoin(overall.select("overall_score"))
            .select("date", F.coalesce("overall", "overall_score").alias("value")))


def requests_per_day(usage_log: DataFrame, spine: DataFrame) -> DataFrame:
    per_day = usage_log.groupBy(utc_date(F.col("requested_at")).alias("date")).agg(
        F.count(F.lit(1)).alias("n"))
    return (spine.join(per_day, "date", "left")
            .select("date", F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("value")))


def mean_rating_per_day(accepted_feedback: DataFrame, spine: DataFrame) -> DataFrame:
    per_day = accepted_feedback.groupBy(utc_date(F.col("created_at")).alias("date")).agg(
        F.avg("rating").alias("r"))
    return (spine.join(per_day, "date", "left")
            .select("date", F.coalesce(F.col("r"), F.lit(0.0)).alias("value")))


def kpi_wide(sd: DataFrame, comm_minutes_7d: DataFrame, savings: DataFrame,
             daily_scores: DataFrame, overall: DataFrame, adoption: DataFrame,
             requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """All twelve unrounded KPI values per job date in one row.

    Inputs are per-day frames keyed by ``date``; one chain of joins on that
    key replaces twelve separate branches.
    """
    wide = (sd.join(comm_minutes_7d.select("date", F.col("comm_minutes").alias("comm_minutes_7d")),
                    "date", "left")
            .join(savings, "date", "left")
            .join(daily_scores.select("date", F.col("overall").alias("dq_day")), "date", "left")
            .crossJoin(overall.select("overall_score"))
            .crossJoin(adoption.select(F.col("value").alias("adoption")))
            .join(requests.select("date", F.col("value").alias("requests")), "date", "left")
            .join(ratings.select("date", F.col("value").alias("rating")), "date", "left"))
    values = {
        "on_time_delivery_pct": F.when(F.col("delivered_jobs") == 0, F.lit(100.0))
        .otherwise(100.0 * F.col("on_time_jobs") / F.col("delivered_jobs")),
        "sla_breach_rate_pct": ratio_or(100.0 * F.col("breach_sum"), F.col("sensitive_comms"), 0.0),
        "exception_rate_per_100_jobs": 100.0 * F.col("incidents") / F.greatest(F.lit(1), F.col("jobs")),
        "manual_workload_hours_weekly": F.coalesce(F.col("comm_minutes_7d"), F.lit(0)) / 60.0,
        "cost_leakage_estimate_gbp": (F.col("comm_minutes") + F.col("minutes_lost")) / 60.0 * HOURLY_RATE_GBP,
        "data_quality_score": F.coalesce("dq_day", "overall_score"),
        "automation_impact_hours_weekly": F.coalesce(F.col("hours_weekly"), F.lit(0.0)),
        "automation_impact_gbp_weekly": F.coalesce(F.col("gbp_weekly"), F.lit(0.0)),
        "automation_impact_gbp_cumulative": F.coalesce(F.col("gbp_cumulative"), F.lit(0.0)),
        "framework_adoption_proxy_pct": F.col("adoption"),
        "bi_utilisation_proxy_requests": F.coalesce(F.col("requests"), F.lit(0.0)),
        "stakeholder_satisfaction_proxy_rating": F.coalesce(F.col("rating"), F.lit(0.0)),
    }
    return wide.select("date", "date_key", *[v.cast("double").alias(k) for k, v in values.items()])


# --- the long table ------------------------------------------------------------------------

def kpi_long(wide: DataFrame, definitions: DataFrame) -> DataFrame:
    """Long (date, KPI) table with four-place values, targets, owner and status.

    ``wide`` holds one unrounded column per KPI; the status is judged on the
    unrounded value.  KPIs without a definition drop out.
    """
    names = [c for c in wide.columns if c not in ("date", "date_key")]
    long = wide.unpivot(["date", "date_key"], names, "kpi_name", "raw_value")
    joined = long.join(definitions, "kpi_name")
    return joined.select(
        "date", "date_key", "kpi_name",
        round_half_away("raw_value", 4).alias("value"),
        F.col("threshold_good").alias("target_good"),
        F.col("threshold_bad").alias("target_bad"),
        "owner_role",
        kpi_status(F.col("raw_value"), F.col("direction"), F.col("threshold_good"),
                   F.col("threshold_bad")).alias("status"),
    )


def kpi_latest(kpi_daily: DataFrame) -> DataFrame:
    """Each KPI's row with the greatest date (``max_by`` keeps it one aggregate)."""
    cols = ["date", "value", "target_good", "target_bad", "owner_role", "status"]
    return (kpi_daily.groupBy("kpi_name")
            .agg(F.max_by(F.struct(*cols), "date").alias("r"))
            .select("kpi_name", *[F.col(f"r.{c}").alias(c) for c in cols]))


def kpi_wide_by_day(kpi_daily: DataFrame) -> DataFrame:
    """One row per date, one column per KPI; absent values are 0."""
    return (kpi_daily.groupBy("date").pivot("kpi_name", KPI_NAMES).agg(F.first("value"))
            .fillna(0.0, subset=KPI_NAMES).select("date", *KPI_NAMES))
