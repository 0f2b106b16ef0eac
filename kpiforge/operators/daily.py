"""One aggregate per fact and day, shared by the KPI and quality operators.

Every fact is scanned and reduced to per-``date_key`` counters in one pass
(partial aggregation happens before the shuffle), so all later joins and
windows work on one row per day instead of the raw facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kpiforge.functions.scalars import key_to_date

JOB_KEY_FIELDS = ("job_id", "date_key", "site_id", "customer_id", "team_id", "carrier_id",
                  "product_id")
COMM_KEY_FIELDS = ("comm_id", "date_key", "site_id", "customer_id", "category_id")
INCIDENT_KEY_FIELDS = ("incident_id", "date_key", "site_id", "incident_type")


def _null_cells(fields: tuple[str, ...]) -> Column:
    total = F.lit(0)
    for name in fields:
        total = total + F.col(name).isNull().cast("int")
    return F.sum(total).cast("bigint")


def _flag_count(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def jobs_daily(jobs: DataFrame) -> DataFrame:
    delivered = F.col("status") == "Delivered"
    return jobs.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count("delivered_date_key").alias("delivered_jobs"),
        _flag_count(F.col("delivered_date_key") <= F.col("promised_date_key")).alias("on_time_jobs"),
        _flag_count(delivered).alias("status_delivered"),
        _flag_count(delivered & F.col("delivered_date_key").isNull()).alias("missing_delivered"),
        F.sum(F.coalesce(F.col("duplicate_flag"), F.lit(0))).cast("bigint").alias("duplicate_sum"),
        _null_cells(JOB_KEY_FIELDS).alias("job_null_cells"),
        _flag_count(F.col("value_gbp") <= 0).alias("job_violations"),
    )


def comms_daily(comms: DataFrame) -> DataFrame:
    sensitive = F.col("sla_sensitive_bool") == 1
    resp = F.col("response_minutes")
    violations = (_flag_count(resp < 0) + _flag_count(resp > 720)
                  + _flag_count(F.col("minutes_spent") < 0) + _flag_count(F.col("breached_bool") > 1))
    return comms.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("comms"),
        _flag_count(sensitive).alias("sensitive_comms"),
        F.sum(F.when(sensitive, F.coalesce(F.col("breached_bool"), F.lit(0))).otherwise(0))
        .cast("bigint").alias("breach_sum"),
        F.coalesce(F.sum("minutes_spent"), F.lit(0)).cast("bigint").alias("comm_minutes"),
        _null_cells(COMM_KEY_FIELDS).alias("comm_null_cells"),
        violations.alias("comm_violations"),
    )


def incidents_daily(incidents: DataFrame) -> DataFrame:
    lost = F.col("minutes_lost")
    return incidents.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.coalesce(F.sum("minutes_lost"), F.lit(0)).cast("bigint").alias("minutes_lost"),
        _null_cells(INCIDENT_KEY_FIELDS).alias("incident_null_cells"),
        (_flag_count(lost < 0) + _flag_count(lost > 720)).alias("incident_violations"),
    )


def events_daily(events: DataFrame) -> DataFrame:
    return events.groupBy("date_key").agg(
        F.coalesce(F.sum("hours_saved"), F.lit(0.0)).alias("hours_saved"),
        F.coalesce(F.sum("gbp_saved"), F.lit(0.0)).alias("gbp_saved"),
    )


def fact_days(jobs: DataFrame, comms: DataFrame, incidents: DataFrame, events: DataFrame) -> DataFrame:
    """Every fact's counters per ``date_key`` over all dates any fact has (one row per day).

    The four per-day aggregates are stacked and summed once, which costs a
    single small shuffle instead of three joins.
    """
    parts = [jobs_daily(jobs), comms_daily(comms), incidents_daily(incidents), events_daily(events)]
    defaults = {**DAILY_DEFAULTS, "hours_saved": 0.0, "gbp_saved": 0.0}
    typed = {f.name: f.dataType for p in parts for f in p.schema.fields}
    stacked = None
    for p in parts:
        filled = p.select("date_key", *[
            (F.col(c) if c in p.columns else F.lit(defaults[c])).cast(typed[c]).alias(c)
            for c in defaults])
        stacked = filled if stacked is None else stacked.unionByName(filled)
    return (stacked.where(F.col("date_key").isNotNull())
            .groupBy("date_key").agg(*[F.sum(c).cast(typed[c]).alias(c) for c in defaults]))


DAILY_DEFAULTS = {
    "jobs": 0, "delivered_jobs": 0, "on_time_jobs": 0, "status_delivered": 0,
    "missing_delivered": 0, "duplicate_sum": 0, "job_null_cells": 0, "job_violations": 0,
    "comms": 0, "sensitive_comms": 0, "breach_sum": 0, "comm_minutes": 0,
    "comm_null_cells": 0, "comm_violations": 0,
    "incidents": 0, "minutes_lost": 0, "incident_null_cells": 0, "incident_violations": 0,
}


def spine_daily(spine: DataFrame, *per_fact_days: DataFrame) -> DataFrame:
    """Per job date: the counters of the given per-fact daily frames for that ``date_key``.

    Absent days get zero counters.
    """
    out = spine
    for days in per_fact_days:
        out = out.join(days, "date_key", "left")
    present = {c: v for c, v in DAILY_DEFAULTS.items() if c in out.columns}
    return out.fillna(present)


def trailing_sums(daily: DataFrame, value_cols: list[str], days: int, spine: DataFrame) -> DataFrame:
    """Sums of ``value_cols`` over calendar days d-(days-1)..d for every spine date d.

    ``daily`` holds one row per ``date_key``.  Each day's totals are sent to
    the ``days`` target dates they count towards and re-aggregated, which
    keeps the work parallel for any history length (no single-partition
    window).  Empty windows give 0.
    """
    spread = (daily
              .withColumn("_day", key_to_date(F.col("date_key")))
              .withColumn("_offset", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
              .withColumn("date", F.date_add("_day", F.col("_offset")))
              .groupBy("date").agg(*[F.sum(c).alias(c) for c in value_cols]))
    out = spine.join(spread, "date", "left")
    return out.fillna({c: 0 for c in value_cols})


def running_sums(daily: DataFrame, value_cols: list[str], spine: DataFrame) -> DataFrame:
    """Sums of ``value_cols`` over all days up to and including each spine date.

    Runs a cumulative window over per-day totals merged with the spine: one
    row per calendar day, so its size is bounded by the history length and
    not by the data volume.
    """
    days = daily.select(key_to_date(F.col("date_key")).alias("date"), *value_cols)
    marks = spine.select("date", *[F.lit(0).cast(days.schema[c].dataType).alias(c) for c in value_cols])
    merged = days.unionByName(marks).groupBy("date").agg(*[F.sum(c).alias(c) for c in value_cols])
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = merged.select("date", *[F.sum(c).over(w).alias(c) for c in value_cols])
    return spine.join(cum, "date", "left").fillna({c: 0 for c in value_cols})
