"""Usage, feedback and governance reporting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.functions.scalars import key_to_date, utc_date
from kpiforge.operators.kpis import HOURLY_RATE_GBP

USAGE_COLUMNS = ["request_id", "requested_at", "endpoint", "method", "role", "status_code"]


def usage_rows(requests: DataFrame) -> DataFrame:
    """Request rows as the usage log keeps them: health checks dropped, role resolved."""
    return (requests
            .where(~F.col("endpoint").startswith("/health"))
            .withColumn("role", F.coalesce(F.col("role"), F.lit("anonymous")))
            .select(*USAGE_COLUMNS))


def usage_log(requests: DataFrame) -> DataFrame:
    """Batch usage log: one row per request id.

    Exact repeats collapse; should one id carry different rows, the smallest
    row (by time, then the other columns) wins, so the result is
    deterministic.  ``min`` of a struct is partially aggregated before the
    shuffle, so a heavily repeated id cannot pile up in one task.
    """
    rows = usage_rows(requests)
    rest = [c for c in USAGE_COLUMNS if c != "request_id"]
    return (rows.groupBy("request_id").agg(F.min(F.struct(*rest)).alias("r"))
            .select("request_id", *[F.col(f"r.{c}").alias(c) for c in rest]))


def api_usage_daily(log: DataFrame) -> DataFrame:
    """Request count and mean status code per UTC day, endpoint, method and role."""
    return (log.groupBy(utc_date(F.col("requested_at")).alias("date"), "endpoint", "method", "role")
            .agg(F.count(F.lit(1)).alias("request_count"),
                 F.avg("status_code").alias("avg_status_code")))


def usage_by_endpoint(log: DataFrame) -> DataFrame:
    """Requests per endpoint plus a grand-total row (endpoint null), busiest first."""
    return (log.rollup("endpoint").agg(F.count(F.lit(1)).alias("request_count"))
            .orderBy(F.col("request_count").desc(), F.col("endpoint").asc_nulls_first()))


FEEDBACK_COLUMNS = ["id", "audit_id", "rating", "accepted", "reason", "created_at"]


def feedback_ingest(feedback: DataFrame, audit_ids: DataFrame | None = None) -> DataFrame:
    """Judge each rating: accepted, or rejected with the first failing reason.

    ``audit_ids`` (one column ``audit_id``) lists existing explanation audit
    entries; without it every non-null audit id counts as existing.  The
    existence test is a left join on distinct ids, so the audit log never has
    to fit in memory.
    """
    judged = feedback
    if audit_ids is not None:
        known = audit_ids.select("audit_id").distinct().withColumn("_known", F.lit(True))
        judged = judged.join(known, "audit_id", "left")
    else:
        judged = judged.withColumn("_known", F.col("audit_id").isNotNull())
    reason = (F.when(F.col("audit_id").isNull(), "missing_audit")
              .when(~F.coalesce(F.col("_known"), F.lit(False)), "unknown_audit")
              .when(~F.coalesce(F.col("rating").between(1, 5), F.lit(False)), "bad_rating"))
    return judged.select("id", "audit_id", "rating", reason.isNull().alias("accepted"),
                         reason.alias("reason"), "created_at", "notes")


def audit_with_feedback(judged: DataFrame) -> DataFrame:
    """Accepted ratings and notes of each audit entry in arrival order."""
    entry = F.struct(F.col("created_at"), F.col("id"), F.col("rating"), F.col("notes"))
    grouped = (judged.where("accepted").groupBy("audit_id")
               .agg(F.array_sort(F.collect_list(entry)).alias("_e")))
    entries = F.transform("_e", lambda e: F.struct(e["rating"].alias("rating"),
                                                   e["notes"].alias("notes"),
                                                   e["created_at"].alias("created_at")))
    return grouped.select("audit_id", F.size("_e").cast("bigint").alias("entry_count"),
                          entries.alias("entries"))


def audit_entries_with_feedback(audit: DataFrame, judged: DataFrame) -> DataFrame:
    """Every explanation audit entry with its accepted ratings; unrated entries have an empty list."""
    rated = audit_with_feedback(judged)
    return (audit.join(rated, "audit_id", "left")
            .withColumn("entry_count", F.coalesce("entry_count", F.lit(0)).cast("bigint"))
            .withColumn("entries", F.coalesce("entries", F.array().cast(rated.schema["entries"].dataType))))


def explanation_review(audit: DataFrame, judged: DataFrame) -> DataFrame:
    """Per KPI: explanations given, how many were rated, and the mean of all accepted ratings."""
    per_entry = (judged.where("accepted").groupBy("audit_id")
                 .agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum")))
    ratings = F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint")
    return (audit.select("audit_id", "kpi_name").join(per_entry, "audit_id", "left").groupBy("kpi_name")
            .agg(F.count(F.lit(1)).alias("explanations"), F.count("_n").alias("rated"), ratings.alias("ratings"),
                 (F.sum("_sum") / F.sum("_n")).alias("average_rating")))


def anomaly_follow_up(anomalies: DataFrame, matches: DataFrame, audit: DataFrame, judged: DataFrame) -> DataFrame:
    """Per anomaly: alert rules that match it, explanations given since its day, and their accepted ratings.

    Each of the three is counted on its own before it meets the anomalies, so none multiplies another.
    """
    keys = ["kpi_name", "date"]
    matched = matches.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rules"))
    rated = (judged.where("accepted").groupBy("audit_id")
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum")))
    explained = (audit.where(utc_date(F.col("explained_at")) >= F.col("date")).join(rated, "audit_id", "left")
                 .groupBy(*keys).agg(F.count(F.lit(1)).alias("_explained"), F.min("explained_at").alias("first_explained_at"),
                                     F.sum("_n").alias("_ratings"), F.sum("_sum").alias("_rating_sum")))
    return (anomalies.join(matched, keys, "left").join(explained, keys, "left").select(
        *keys, "score", F.coalesce("_rules", F.lit(0)).cast("bigint").alias("matching_rules"),
        F.coalesce("_explained", F.lit(0)).cast("bigint").alias("explanations"), "first_explained_at",
        F.date_diff(utc_date(F.col("first_explained_at")), "date").alias("days_to_explain"),
        F.coalesce("_ratings", F.lit(0)).cast("bigint").alias("ratings"),
        (F.col("_rating_sum") / F.col("_ratings")).alias("average_rating")))


def monthly_review(kpi_daily: DataFrame, anomalies: DataFrame, fact_days: DataFrame, log: DataFrame,
                   audit: DataFrame, judged: DataFrame) -> DataFrame:
    """Per month with KPI values: how good they were, how much the analytics were used, what automation saved.

    Savings, effort and usage count every day of the month, also those without jobs.
    """
    def monthly(rows: DataFrame, day: Column, *sums: Column) -> DataFrame:
        return rows.groupBy(F.trunc(day, "month").alias("month")).agg(*sums)

    count = F.count(F.lit(1))
    good = F.avg(F.when(F.col("status") == "good", 100.0).otherwise(0.0))
    review = monthly(kpi_daily, F.col("date"), good.alias("good_pct"),
                     F.avg(F.when(F.col("kpi_name") == "data_quality_score", F.col("value"))).alias("quality_score"))
    for part in (
            monthly(anomalies, F.col("date"), count.alias("anomalies")),
            monthly(log, utc_date(F.col("requested_at")), count.alias("requests")),
            monthly(audit, utc_date(F.col("explained_at")), count.alias("explanations")),
            monthly(judged.where("accepted"), utc_date(F.col("created_at")), F.avg("rating").alias("average_rating")),
            monthly(fact_days, key_to_date(F.col("date_key")), F.sum("gbp_saved").alias("saved_gbp"),
                    (F.sum(F.col("comm_minutes") + F.col("minutes_lost")) / 60 * HOURLY_RATE_GBP).alias("leakage_gbp"))):
        review = review.join(part, "month", "left")
    return review.select("month", "good_pct", "quality_score",
                         *(F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
                           for name in ("anomalies", "requests", "explanations")),
                         "average_rating", "saved_gbp", "leakage_gbp")
