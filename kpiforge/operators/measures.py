"""Dashboard measures: slices, trailing averages, period comparison, flags, drill-through.

These are the report-page measures of a BI model, computed as Spark
aggregates.  Unlike the governed KPIs, rates here are null on an empty
denominator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kpiforge.functions.scalars import key_to_date
from kpiforge.operators.kpis import HOURLY_RATE_GBP
from kpiforge.operators.star import UNKNOWN_CARRIER

_MEASURE_COUNTS = ["jobs", "delivered", "on_time", "sensitive", "breach_sum", "comm_minutes",
                   "incidents", "minutes_lost"]


def _zeroed(df: DataFrame, present: list[str]) -> DataFrame:
    for c in _MEASURE_COUNTS:
        if c not in present:
            df = df.withColumn(c, F.lit(0).cast("bigint"))
    return df


def measures_by_slice(jobs: DataFrame, comms: DataFrame, incidents: DataFrame,
                      sites: DataFrame) -> DataFrame:
    """Per date and site, and per date for all sites: the operational measures.

    Each fact is reduced to additive counts per (date_key, site) before the
    facts are combined, so the all-sites row is a sum of site rows.
    """
    j = (jobs.join(sites, "site_id").groupBy("date_key", "site_name").agg(
        F.count(F.lit(1)).alias("jobs"), F.count("delivered_date_key").alias("delivered"),
        F.count_if(F.coalesce(F.col("delivered_date_key") <= F.col("promised_date_key"), F.lit(False)))
        .alias("on_time")))
    sensitive = F.col("sla_sensitive_bool") == 1
    c = (comms.join(sites, "site_id").groupBy("date_key", "site_name").agg(
        F.count_if(F.coalesce(sensitive, F.lit(False))).alias("sensitive"),
        F.sum(F.when(sensitive, F.coalesce("breached_bool", F.lit(0))).otherwise(0)).alias("breach_sum"),
        F.coalesce(F.sum("minutes_spent"), F.lit(0)).alias("comm_minutes")))
    i = (incidents.join(sites, "site_id").groupBy("date_key", "site_name").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.coalesce(F.sum("minutes_lost"), F.lit(0)).alias("minutes_lost")))
    parts = (_zeroed(j, ["jobs", "delivered", "on_time"])
             .unionByName(_zeroed(c, ["sensitive", "breach_sum", "comm_minutes"]))
             .unionByName(_zeroed(i, ["incidents", "minutes_lost"])))
    per_site = (parts.groupBy("date_key", "site_name").agg(*[F.sum(x).alias(x) for x in _MEASURE_COUNTS])
                .withColumn("all_sites", F.lit(False)))
    all_sites = (per_site.groupBy("date_key").agg(*[F.sum(x).alias(x) for x in _MEASURE_COUNTS])
                 .withColumn("site_name", F.lit(None).cast("string")).withColumn("all_sites", F.lit(True)))
    rows = per_site.unionByName(all_sites)

    def pct(num, den):
        return F.when(F.col(den) > 0, 100.0 * F.col(num) / F.col(den))
    return rows.select(
        key_to_date(F.col("date_key")).alias("date"), "site_name", "all_sites",
        pct("on_time", "delivered").alias("on_time_pct"),
        pct("breach_sum", "sensitive").alias("breach_pct"),
        pct("incidents", "jobs").alias("exceptions_per_100"),
        (F.col("comm_minutes") / 60.0).alias("workload_hours"),
        ((F.col("comm_minutes") + F.col("minutes_lost")) / 60.0 * HOURLY_RATE_GBP).alias("cost_leakage_gbp"))


def workload_7d_avg(comms: DataFrame) -> DataFrame:
    """Mean daily workload hours over d-6..d, counting only days that have comms."""
    days = (comms.groupBy("date_key").agg(F.coalesce(F.sum("minutes_spent"), F.lit(0)).alias("m"))
            .select(key_to_date(F.col("date_key")).alias("day"), (F.col("m") / 60.0).alias("hours")))
    spread = (days.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(6))))
              .withColumn("date", F.date_add("day", F.col("_k")))
              .groupBy("date").agg(F.avg("hours").alias("value")))
    return spread.join(days.select(F.col("day").alias("date")), "date", "left_semi")


def savings_by_slice(events: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site and event day: trailing seven-day and cumulative savings of that site."""
    days = (events.join(sites, "site_id").groupBy("site_name", "date_key")
            .agg(F.coalesce(F.sum("hours_saved"), F.lit(0.0)).alias("h"),
                 F.coalesce(F.sum("gbp_saved"), F.lit(0.0)).alias("g"))
            .withColumn("day", key_to_date(F.col("date_key"))))
    weekly = (days.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(6))))
              .withColumn("date", F.date_add("day", F.col("_k")))
              .groupBy("site_name", "date").agg(F.sum("h").alias("hours_weekly"),
                                                F.sum("g").alias("gbp_weekly")))
    w = Window.partitionBy("site_name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cum = days.select("site_name", F.col("day").alias("date"), F.sum("g").over(w).alias("gbp_cumulative"))
    return cum.join(weekly, ["site_name", "date"]).select(
        "site_name", "date", "hours_weekly", "gbp_weekly", "gbp_cumulative")


def kpi_wow_delta(kpi_daily: DataFrame) -> DataFrame:
    """Each value against the same KPI exactly seven calendar days earlier."""
    prior = kpi_daily.select("kpi_name", F.date_add("date", 7).alias("date"),
                             F.col("value").alias("prior_value"))
    joined = kpi_daily.select("kpi_name", "date", "value").join(prior, ["kpi_name", "date"], "left")
    return joined.select(
        "kpi_name", "date", "value", "prior_value",
        F.when(F.col("prior_value") != 0,
               100.0 * (F.col("value") - F.col("prior_value")) / F.col("prior_value")).alias("wow_pct"))


def threshold_flag(kpi_daily: DataFrame) -> DataFrame:
    """Higher-is-better traffic light beside the direction-aware governed status."""
    flag = (F.when(F.col("value") >= F.col("target_good"), "Good")
            .when(F.col("value") >= F.col("target_bad"), "Watch").otherwise("Bad"))
    return kpi_daily.select("kpi_name", "date", "value", flag.alias("flag"), "status").withColumn(
        "agrees", F.lower("flag") == F.col("status"))


def sla_drillthrough(comms: DataFrame, sites: DataFrame, carriers: DataFrame,
                     categories: DataFrame) -> DataFrame:
    """Breach rate by site, carrier and category with rollup subtotals."""
    sensitive = F.col("sla_sensitive_bool") == 1
    rows = (comms.join(sites, "site_id").join(categories, "category_id")
            .join(carriers, "carrier_id", "left")
            .withColumn("carrier_name", F.coalesce("carrier_name", F.lit(UNKNOWN_CARRIER))))
    rolled = rows.rollup("site_name", "carrier_name", "category_name").agg(
        F.count_if(F.coalesce(sensitive, F.lit(False))).cast("bigint").alias("sensitive_comms"),
        F.sum(F.when(sensitive, F.coalesce("breached_bool", F.lit(0))).otherwise(0))
        .cast("bigint").alias("breach_sum"),
        (3 - F.grouping("site_name") - F.grouping("carrier_name") - F.grouping("category_name"))
        .cast("int").alias("level"))
    return rolled.select(
        "level", "site_name", "carrier_name", "category_name", "sensitive_comms", "breach_sum",
        F.when(F.col("sensitive_comms") > 0, 100.0 * F.col("breach_sum") / F.col("sensitive_comms"))
        .alias("breach_pct"))


def exception_matrix(incidents: DataFrame, products: DataFrame) -> DataFrame:
    """Incident counts by product family and incident type."""
    return (incidents.join(products, "product_id").groupBy("product_family", "incident_type")
            .agg(F.count(F.lit(1)).cast("bigint").alias("incidents")))


def kpi_status_changes(kpi_daily: DataFrame) -> DataFrame:
    """Days on which a KPI's governed status differs from its previous reported day.

    The previous day is the KPI's previous row (job dates only), so a gap
    in jobs does not hide a change.
    """
    w = Window.partitionBy("kpi_name").orderBy("date")
    prev = kpi_daily.select("kpi_name", "date", "value", "status",
                            F.lag("date").over(w).alias("previous_date"),
                            F.lag("value").over(w).alias("previous_value"),
                            F.lag("status").over(w).alias("previous_status"))
    return prev.where(F.col("previous_status").isNotNull() & (F.col("status") != F.col("previous_status")))


def carrier_weekly_scorecard(jobs: DataFrame, comms: DataFrame, incidents: DataFrame,
                             carriers: DataFrame) -> DataFrame:
    """Per carrier and ISO week (Monday start): on-time, SLA breach and exception rates.

    Jobs and comms carry the carrier; incidents count towards their job's
    carrier and week (incidents without a known job have no carrier).  Each
    side is reduced to (carrier, week) counts before the sides are combined.
    """
    def week(date_key):
        return F.date_trunc("week", key_to_date(date_key)).cast("date")

    j = (jobs.join(carriers, "carrier_id")
         .groupBy("carrier_name", week(F.col("date_key")).alias("week_start"))
         .agg(F.count(F.lit(1)).alias("jobs"), F.count("delivered_date_key").alias("delivered"),
              F.count_if(F.coalesce(F.col("delivered_date_key") <= F.col("promised_date_key"),
                                    F.lit(False))).alias("on_time")))
    sensitive = F.col("sla_sensitive_bool") == 1
    c = (comms.join(carriers, "carrier_id")
         .groupBy("carrier_name", week(F.col("date_key")).alias("week_start"))
         .agg(F.count_if(F.coalesce(sensitive, F.lit(False))).alias("sensitive"),
              F.sum(F.when(sensitive, F.coalesce("breached_bool", F.lit(0))).otherwise(0)).alias("breaches")))
    job_week = jobs.select("job_id", "carrier_id", "date_key").dropDuplicates(["job_id", "carrier_id", "date_key"])
    i = (incidents.where(F.col("job_id").isNotNull()).select("job_id", "incident_id")
         .join(job_week, "job_id").join(carriers, "carrier_id")
         .groupBy("carrier_name", week(F.col("date_key")).alias("week_start"))
         .agg(F.count(F.lit(1)).alias("incidents")))
    keys = ["carrier_name", "week_start"]
    out = j.join(c, keys, "full_outer").join(i, keys, "full_outer").fillna(0)

    def pct(num, den):
        return F.when(F.col(den) > 0, 100.0 * F.col(num) / F.col(den))
    return out.select(*keys, F.col("jobs").cast("bigint").alias("jobs"),
                      pct("on_time", "delivered").alias("on_time_pct"),
                      pct("breaches", "sensitive").alias("breach_pct"),
                      pct("incidents", "jobs").alias("incidents_per_100_jobs"))


def customer_cost_to_serve(customers: DataFrame, jobs: DataFrame, comms: DataFrame,
                           incidents: DataFrame) -> DataFrame:
    """Per customer: value of their jobs against the staff time spent on comms and incidents.

    Jobs that the source flags as copies don't count.  Every input is summed per customer (incidents
    first per job) before it meets another one, so no row is counted twice and no hot key is joined.
    """
    own = jobs.where(F.col("customer_id").isNotNull() & ~F.col("duplicate_flag").eqNullSafe(F.lit(1)))
    by_jobs = own.groupBy("customer_id").agg(F.count(F.lit(1)).alias("jobs"), F.sum("value_gbp").alias("value_gbp"))
    by_comms = (comms.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                .agg(F.sum("minutes_spent").alias("comm_minutes")))
    lost = incidents.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(F.sum("minutes_lost").alias("_lost"))
    by_incidents = (own.select("customer_id", "job_id").distinct().join(lost, "job_id")
                    .groupBy("customer_id").agg(F.sum("_lost").alias("incident_minutes")))
    rows = customers.select("customer_id", "customer_name", "tier")
    for part in (by_jobs, by_comms, by_incidents):
        rows = rows.join(part, "customer_id", "left")
    rows = rows.fillna(0, ["jobs", "value_gbp", "comm_minutes", "incident_minutes"])
    cost = (F.col("comm_minutes") + F.col("incident_minutes")) / 60.0 * HOURLY_RATE_GBP
    return (rows.withColumn("cost_gbp", cost)
            .withColumn("cost_pct", F.when(F.col("value_gbp") > 0, 100.0 * F.col("cost_gbp") / F.col("value_gbp")))
            .select("customer_id", "customer_name", "tier", "jobs", "value_gbp", "comm_minutes",
                    "incident_minutes", "cost_gbp", "cost_pct"))
