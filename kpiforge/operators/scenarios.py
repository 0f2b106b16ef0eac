"""Label re-derivation, planted faults and detection back-tests.

``inject_scenarios`` plants known faults into a date and segment of a
user's own facts and emits registry rows naming the KPI and the driver that
should explain them; ``scenario_backtest`` then checks that detection flags
each fault and that the expected driver ranks first.  Rows to perturb are
chosen by a hash of their id, so a rerun plants the same faults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Business rules behind the source's labels: a sensitive comm breaches above
# 90 response minutes; incidents are High from 150 minutes lost, Medium from 70.
BREACH_AFTER_MINUTES = 90
HIGH_SEVERITY_FROM, MEDIUM_SEVERITY_FROM = 150, 70
DEFAULT_CLASSIFY_AS_OF = dt.date(2026, 6, 29)


def breach_label(sensitive: Column, response: Column) -> Column:
    return (F.when(sensitive != 1, "0").when(response.isNull(), None)
            .when(response > BREACH_AFTER_MINUTES, "1").otherwise("0"))


def severity_label(minutes_lost: Column) -> Column:
    return (F.when(minutes_lost >= HIGH_SEVERITY_FROM, "High")
            .when(minutes_lost >= MEDIUM_SEVERITY_FROM, "Medium")
            .when(minutes_lost.isNotNull(), "Low"))


def classify_events(jobs: DataFrame, comms: DataFrame, incidents: DataFrame,
                    as_of: dt.date = DEFAULT_CLASSIFY_AS_OF) -> DataFrame:
    """Re-derived breach, severity and delivery labels beside the labels the source sent."""
    as_of_key = int(as_of.strftime("%Y%m%d"))
    c = comms.select(F.lit("comm").alias("fact"), F.col("comm_id").alias("row_id"),
                     breach_label(F.col("sla_sensitive_bool"), F.col("response_minutes")).alias("derived"),
                     F.col("breached_bool").cast("string").alias("source"))
    i = incidents.select(F.lit("incident").alias("fact"), F.col("incident_id").alias("row_id"),
                         severity_label(F.col("minutes_lost")).alias("derived"),
                         F.col("severity").alias("source"))
    delivered = F.col("delivered_date_key").isNotNull() & (F.col("delivered_date_key") <= as_of_key)
    j = jobs.select(F.lit("job").alias("fact"), F.col("job_id").alias("row_id"),
                    F.when(delivered, "Delivered").otherwise("In Progress").alias("derived"),
                    F.col("status").alias("source"))
    return c.unionByName(i).unionByName(j).withColumn("agrees", F.col("derived") == F.col("source"))


SCENARIO_SPEC = ("scenario_tag string, scenario_date date, kind string, site_id bigint, "
                 "carrier_id bigint, product_id bigint, magnitude double, share double, "
                 "kpi_name string, expected_driver_dimension string, expected_driver_value string, "
                 "description string")
REGISTRY_COLUMNS = ["scenario_tag", "scenario_date", "description", "kpi_name",
                    "expected_driver_dimension", "expected_driver_value"]


def _pick(row_id: Column, tag: Column, share: Column) -> Column:
    """Deterministic choice of a ``share`` of rows by a hash of their id and the scenario."""
    bucket = F.pmod(F.xxhash64(row_id, tag), F.lit(10_000))
    return bucket < F.coalesce(share, F.lit(1.0)) * 10_000


def _key(day: Column) -> Column:
    return F.date_format(day, "yyyyMMdd").cast("long")


def inject_scenarios(raw_jobs: DataFrame, raw_comms: DataFrame, raw_incidents: DataFrame,
                     scenarios: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Plant faults; returns (jobs, comms, incidents, registry) in raw-feed shape.

    Kinds: ``slow_responses`` adds ``magnitude`` minutes to the response of
    comms of a carrier that day and marks sensitive ones breached;
    ``incident_burst`` adds ``magnitude`` incidents to each job of a product
    that day; ``missing_delivery`` drops the delivered date of a ``share`` of
    a site's delivered jobs that day and re-sends some as flagged copies.
    A scenario may span several rows (one per product or carrier it hits);
    its registry row appears once.
    """
    slow = scenarios.where(F.col("kind") == "slow_responses").select(
        F.col("scenario_tag").alias("_tag"), _key(F.col("scenario_date")).alias("date_key"),
        "carrier_id", F.col("magnitude").alias("_add"), F.col("share").alias("_share"))
    c = raw_comms.join(slow, ["date_key", "carrier_id"], "left")
    hit = F.col("_tag").isNotNull() & _pick(F.col("comm_id"), F.col("_tag"), F.col("_share"))
    resp = F.trim("response_minutes").try_cast("double")
    new_resp = F.coalesce(resp, F.lit(0.0)) + F.col("_add")
    comms = c.select(*[
        (F.when(hit, new_resp.cast("long").cast("string")).otherwise(F.col(n)) if n == "response_minutes"
         else F.when(hit & (F.col("sla_sensitive_bool") == 1)
                     & (new_resp > BREACH_AFTER_MINUTES), F.lit(1)).otherwise(F.col(n)).cast("bigint")
         if n == "breached_bool" else F.col(n)).alias(n) for n in raw_comms.columns])

    burst = scenarios.where(F.col("kind") == "incident_burst").select(
        F.col("scenario_tag").alias("_tag"), _key(F.col("scenario_date")).alias("date_key"),
        "product_id", F.col("magnitude").cast("int").alias("_n"), F.col("description").alias("_type"))
    burst_jobs = raw_jobs.join(burst, ["date_key", "product_id"])
    extra = (burst_jobs.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_n"))))
             .select(F.concat_ws("-", F.lit("INC"), F.col("_tag"), F.col("job_id"),
                                 F.col("_i").cast("string")).alias("incident_id"),
                     "date", "date_key", "site_id", "job_id",
                     F.col("_type").alias("incident_type"), F.lit("Medium").alias("severity"),
                     F.lit(90).cast("bigint").alias("minutes_lost"), "product_id"))
    incidents = raw_incidents.unionByName(extra.select(*raw_incidents.columns))

    miss = scenarios.where(F.col("kind") == "missing_delivery").select(
        F.col("scenario_tag").alias("_tag"), _key(F.col("scenario_date")).alias("date_key"),
        "site_id", F.col("share").alias("_share"))
    j = raw_jobs.join(miss, ["date_key", "site_id"], "left")
    hit_j = (F.col("_tag").isNotNull() & (F.trim("status") == "Delivered")
             & _pick(F.col("job_id"), F.col("_tag"), F.col("_share")))
    cleared = j.select(*[
        (F.when(hit_j, F.lit(None)).otherwise(F.col(n)) if n in ("delivered_date", "delivered_date_key")
         else F.col(n)).cast(raw_jobs.schema[n].dataType).alias(n) for n in raw_jobs.columns]
                       + [F.col("_tag"), F.col("_share")])
    copies = (cleared.where(F.col("_tag").isNotNull()
                            & _pick(F.concat(F.col("job_id"), F.lit("#copy")), F.col("_tag"),
                                    F.col("_share") / 3))
              .withColumn("job_id", F.concat(F.col("job_id"), F.lit("-DUP")))
              .withColumn("duplicate_flag", F.lit(1).cast("bigint")))
    jobs = cleared.select(*raw_jobs.columns).unionByName(copies.select(*raw_jobs.columns))

    registry = scenarios.select(*REGISTRY_COLUMNS).distinct()
    return jobs, comms, incidents, registry


def scenario_backtest(registry: DataFrame, anomalies: DataFrame, drivers: DataFrame) -> DataFrame:
    """Per planted scenario: was it flagged, and does its expected driver rank first?"""
    flagged = anomalies.select("kpi_name", F.col("date").alias("scenario_date"), "score",
                               F.lit(True).alias("_flagged"))
    top = drivers.where(F.col("rank") == 1).select(
        "kpi_name", F.col("date").alias("scenario_date"),
        F.col("dimension").alias("top_dimension"), F.col("segment").alias("top_segment"))
    joined = (registry.join(flagged, ["kpi_name", "scenario_date"], "left")
              .join(top, ["kpi_name", "scenario_date"], "left"))
    match = ((F.col("top_dimension") == F.col("expected_driver_dimension"))
             & (F.lower(F.trim("top_segment")) == F.lower(F.trim("expected_driver_value"))))
    return joined.select(
        "scenario_tag", "kpi_name", "scenario_date",
        F.coalesce("_flagged", F.lit(False)).alias("flagged"), "score", "top_dimension",
        "top_segment", F.coalesce(match, F.lit(False)).alias("driver_match"))
