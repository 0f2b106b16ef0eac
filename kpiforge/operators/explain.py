"""Explanations of KPI movements: snapshots, comparisons, impact, actions, answers.

Every operator takes a table of targets (KPI and date) rather than a single
target, so a whole batch of anomalies or questions is explained in one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kpiforge.functions.scalars import round_half_away
from kpiforge.operators.drivers import SLA_KPI, EXCEPTION_KPI
from kpiforge.operators.star import left_join_on_key

BASELINE_DAYS = 14
TREND_DAYS = 30
# Expected-impact model: points of improvement per unit of rate change and
# of driver share, the band it is clipped to, and hours per point.
IMPACT_PER_DELTA, IMPACT_PER_SHARE = 18.0, 28.0
IMPACT_MIN_PCT, IMPACT_MAX_PCT = 5.0, 45.0
PCT_PER_HOUR, MIN_HOURS = 4.0, 2.0
HOURLY_RATE_GBP = 42.0


def _day_window(lo: int, hi: int):
    return (Window.partitionBy("kpi_name").orderBy(F.unix_date("date")).rangeBetween(lo, hi))


def kpi_snapshot(kpi_daily: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Value, trailing 14-calendar-day statistics and any anomaly record, per KPI and date."""
    w = _day_window(-BASELINE_DAYS, -1)
    stats = kpi_daily.select(
        "kpi_name", "date", "value",
        F.coalesce(F.avg("value").over(w), F.lit(0.0)).alias("baseline_mean"),
        F.coalesce(F.min("value").over(w), F.lit(0.0)).alias("baseline_min"),
        F.coalesce(F.max("value").over(w), F.lit(0.0)).alias("baseline_max"),
        F.count("value").over(w).cast("bigint").alias("observations"))
    anom = anomalies.select("kpi_name", "date", F.col("score").alias("anomaly_score"),
                            F.col("baseline").alias("anomaly_baseline"),
                            F.col("status").alias("anomaly_status"), "scenario_tag")
    return stats.join(anom, ["kpi_name", "date"], "left").select(
        "kpi_name", "date", "value", "baseline_mean", "baseline_min", "baseline_max", "observations",
        "anomaly_score", "anomaly_baseline", "anomaly_status", "scenario_tag",
        round_half_away(F.col("value") - F.col("baseline_mean"), 4).alias("delta_vs_baseline"))


def what_changed(kpi_daily: DataFrame) -> DataFrame:
    """Value against the mean of the previous fourteen calendar days."""
    w = _day_window(-BASELINE_DAYS, -1)
    base = kpi_daily.select("kpi_name", "date", F.col("value").alias("current_value"),
                            F.coalesce(F.avg("value").over(w), F.lit(0.0)).alias("baseline"))
    delta = F.col("current_value") - F.col("baseline")
    return base.select(
        "kpi_name", "date", "current_value", "baseline",
        round_half_away(delta, 4).alias("delta"),
        round_half_away(F.when(F.col("baseline") != 0, 100.0 * delta / F.col("baseline")), 4)
        .alias("delta_pct"))


def kpi_trend(kpi_daily: DataFrame) -> DataFrame:
    """The KPI's (date, value) points over the thirty calendar days ending each date."""
    w = _day_window(-(TREND_DAYS - 1), 0)
    points = F.array_sort(F.collect_list(F.struct(F.col("date"), F.col("value"))).over(w))
    return kpi_daily.select("kpi_name", "date", points.alias("points"))


def expected_impact(drivers: DataFrame) -> DataFrame:
    """Improvement, hours and money available from acting on each driver row."""
    pct = (IMPACT_PER_DELTA * F.abs(F.col("delta_abs"))
           + IMPACT_PER_SHARE * F.abs(F.col("contribution_share")))
    pct = F.least(F.lit(IMPACT_MAX_PCT), F.greatest(F.lit(IMPACT_MIN_PCT), pct))
    hours = round_half_away(F.greatest(F.lit(MIN_HOURS), pct / PCT_PER_HOUR), 2)
    return drivers.select(
        "kpi_name", "date", "rank", "dimension", "segment",
        round_half_away(pct, 2).alias("improvement_pct"),
        hours.alias("hours"),
        round_half_away(HOURLY_RATE_GBP * hours, 2).alias("gbp"))


# Recommended action per driver dimension: the action type and a sentence
# template in which {segment} is replaced by the segment label.
ACTION_TEMPLATES = {
    "carrier": ("carrier_escalation",
                "Escalate service performance with carrier {segment} and agree a recovery plan."),
    "product_family": ("product_planning",
                       "Review planning and materials for the {segment} product family."),
    "incident_type": ("incident_playbook",
                      "Run the incident playbook for {segment} incidents and remove the root cause."),
    "category": ("category_routing",
                 "Re-route and staff {segment} communications to cut response times."),
    "customer_tier": ("tier_outreach",
                      "Contact {segment} tier customers proactively about open jobs."),
    "site": ("site_correction",
             "Ask the {segment} site to correct its process and data entry today."),
}
GENERIC_ACTION = ("generic", "Investigate the {segment} segment with its owner.")


def recommended_actions(impact: DataFrame) -> DataFrame:
    """One action per driver, chosen by its dimension, naming the segment as given."""
    action_type, template = F.lit(GENERIC_ACTION[0]), F.lit(GENERIC_ACTION[1])
    for dim, (kind, text) in ACTION_TEMPLATES.items():
        action_type = F.when(F.col("dimension") == dim, F.lit(kind)).otherwise(action_type)
        template = F.when(F.col("dimension") == dim, F.lit(text)).otherwise(template)
    action = F.replace(template, F.lit("{segment}"), F.coalesce(F.col("segment"), F.lit("")))
    return impact.select("kpi_name", "date", "rank", "dimension", "segment",
                         action_type.alias("action_type"), action.alias("action"),
                         "improvement_pct", "hours", "gbp")


def worst_sla_segments(comms: DataFrame, sites: DataFrame, customers: DataFrame,
                       spine: DataFrame, top_n: int = 10) -> DataFrame:
    """Per job date, the site and tier groups (over five comms) with the highest breach percent."""
    sensitive = F.col("sla_sensitive_bool") == 1
    groups = (comms.join(spine, "date_key").join(sites, "site_id").join(customers, "customer_id")
              .groupBy("date", "site_name", F.col("tier").alias("customer_tier"))
              .agg(F.count(F.lit(1)).alias("comm_count"),
                   F.count_if(F.coalesce(sensitive & (F.col("breached_bool") == 1), F.lit(False))).alias("_b"),
                   F.count_if(F.coalesce(sensitive, F.lit(False))).alias("_s"))
              .where(F.col("comm_count") > 5))
    rate = F.when(F.col("_s") > 0, 100.0 * F.col("_b") / F.col("_s"))
    scored = groups.withColumn("breach_rate_pct", rate)
    w = Window.partitionBy("date").orderBy(F.col("breach_rate_pct").desc_nulls_last(),
                                           F.col("site_name").asc(), F.col("customer_tier").asc())
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
            .select("date", F.col("rank").cast("int").alias("rank"), "site_name", "customer_tier",
                    "breach_rate_pct", F.col("comm_count").cast("bigint").alias("comm_count")))


def worst_exception_segments(jobs: DataFrame, sites: DataFrame, products: DataFrame,
                             incidents: DataFrame, spine: DataFrame, top_n: int = 10) -> DataFrame:
    """Per job date, the site and product-family groups with the highest exception rate."""
    inc = incidents.where(F.col("job_id").isNotNull()).select("job_id", "incident_id")
    base = (jobs.select("job_id", "date_key", "site_id", "product_id")
            .join(spine, "date_key").join(sites, "site_id").join(products, "product_id"))
    rows = left_join_on_key(base, inc, "job_id")
    groups = rows.groupBy("date", "site_name", "product_family").agg(
        F.count_distinct("job_id").alias("jobs"),
        F.count_distinct("incident_id").alias("_i"))
    scored = groups.withColumn("exception_rate_pct", 100.0 * F.col("_i") / F.col("jobs"))
    w = Window.partitionBy("date").orderBy(F.col("exception_rate_pct").desc(),
                                           F.col("site_name").asc(), F.col("product_family").asc())
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
            .select("date", F.col("rank").cast("int").alias("rank"), "site_name", "product_family",
                    "exception_rate_pct", F.col("jobs").cast("bigint").alias("jobs")))


DRIVER_STRUCT = ["rank", "dimension", "segment", "delta_abs", "contribution_share"]
ACTION_STRUCT = ["rank", "action_type", "improvement_pct", "hours", "gbp"]


def _nested(df: DataFrame, fields: list[str], name: str) -> DataFrame:
    """(kpi_name, date, array of structs ordered by rank) from ranked rows."""
    return (df.groupBy("kpi_name", "date")
            .agg(F.array_sort(F.collect_list(F.struct(*fields))).alias(name)))


def explain(targets: DataFrame, snapshot: DataFrame, drivers: DataFrame, actions: DataFrame,
            evidence: DataFrame) -> DataFrame:
    """Summary, ranked drivers, actions and evidence count for each (kpi_name, date, request_id).

    Driver and action lists hold at most ``top_n`` rows per target.
    """
    drv = _nested(drivers, DRIVER_STRUCT, "drivers")
    act = _nested(actions, ACTION_STRUCT, "actions")
    ev = evidence.groupBy("kpi_name", "date").agg(F.count(F.lit(1)).alias("evidence_rows"))
    empty_drivers = F.array().cast(drv.schema["drivers"].dataType)
    empty_actions = F.array().cast(act.schema["actions"].dataType)
    return (targets.join(snapshot, ["kpi_name", "date"], "left")
            .join(drv, ["kpi_name", "date"], "left")
            .join(act, ["kpi_name", "date"], "left")
            .join(ev, ["kpi_name", "date"], "left")
            .select("kpi_name", "date", "request_id", "value", "baseline_mean", "anomaly_score",
                    "scenario_tag", "delta_vs_baseline",
                    F.coalesce("drivers", empty_drivers).alias("drivers"),
                    F.coalesce("actions", empty_actions).alias("actions"),
                    F.coalesce("evidence_rows", F.lit(0)).cast("bigint").alias("evidence_rows")))


def request_ids(targets: DataFrame, run_id: str) -> Column:
    """Deterministic request id per target and run: unique across runs, stable on retries."""
    return F.sha2(F.concat_ws("|", F.lit(run_id), F.col("kpi_name"), F.col("date").cast("string")), 256)


# Intents of plain-language questions: keyword checked in this order -> intent.
INTENT_KEYWORDS = [("why", "why_anomaly"), ("driver", "top_drivers"), ("worst", "worst_segments"),
                   ("trend", "trend"), ("changed", "what_changed")]
DEFAULT_INTENT = "top_drivers"


def route_intent(question: Column) -> Column:
    q = F.lower(F.coalesce(question, F.lit("")))
    expr = F.lit(DEFAULT_INTENT)
    for keyword, intent in reversed(INTENT_KEYWORDS):
        expr = F.when(q.contains(keyword), F.lit(intent)).otherwise(expr)
    return expr


def worst_segments_kpi(kpi_name: Column) -> Column:
    """The KPI whose data a 'worst segments' answer reads."""
    return F.when(kpi_name == SLA_KPI, F.lit(SLA_KPI)).otherwise(F.lit(EXCEPTION_KPI))
