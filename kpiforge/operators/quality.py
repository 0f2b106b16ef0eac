"""Data-quality scoring of the cleaned jobs, comms and incidents.

Daily parts (completeness, flagged duplicates, null keys, impossible values)
are computed from the shared per-day counters; freshness and schema drift are
run-level.  Scores stay unrounded until the step that publishes them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.scalars import round_half_away

DEFAULT_AS_OF = dt.date(2026, 6, 30)

# Weights of the daily score and thresholds of the check status.
DAILY_WEIGHTS = {"completeness": 0.35, "duplicate_score": 0.25, "null_score": 0.2, "range_score": 0.2}
PASS_FROM, WARN_FROM = 70.0, 45.0
# Overall score: share of the mean daily score, and of the run-level parts.
OVERALL_DAILY_SHARE, OVERALL_RUN_SHARE = 0.82, 0.18

DRIFT_TABLES = ("fact_jobs", "fact_comms", "fact_incidents")


def dq_parts(spine_daily: DataFrame) -> DataFrame:
    """Per job date: every unrounded quality part with its counters."""
    jobs, comms, incidents = F.col("jobs"), F.col("comms"), F.col("incidents")
    key_cells = jobs * 7 + comms * 5 + incidents * 4
    null_cells = F.col("job_null_cells") + F.col("comm_null_cells") + F.col("incident_null_cells")
    violations = F.col("job_violations") + F.col("comm_violations") + F.col("incident_violations")
    row_base = F.greatest(F.lit(1), jobs + comms + incidents)
    dup_rate = F.when(jobs > 0, 100.0 * F.col("duplicate_sum") / jobs).otherwise(0.0)
    parts = spine_daily.select(
        "date", "date_key",
        F.col("status_delivered").alias("delivered_jobs"),
        "missing_delivered",
        F.when(F.col("status_delivered") == 0, F.lit(100.0))
        .otherwise(100.0 * (1 - F.col("missing_delivered") / F.col("status_delivered")))
        .alias("completeness"),
        dup_rate.alias("duplicate_rate_pct"),
        (100.0 - F.least(F.lit(60.0), 5.0 * dup_rate)).alias("duplicate_score"),
        key_cells.cast("bigint").alias("key_cells"),
        null_cells.cast("bigint").alias("null_cells"),
        F.when(key_cells == 0, F.lit(100.0))
        .otherwise(100.0 - F.least(F.lit(100.0), 1400.0 * null_cells / key_cells)).alias("null_score"),
        violations.cast("bigint").alias("violations"),
        row_base.cast("bigint").alias("row_base"),
        (100.0 - F.least(F.lit(100.0), 800.0 * violations / row_base)).alias("range_score"),
    )
    overall = sum(F.col(c) * w for c, w in DAILY_WEIGHTS.items())
    return parts.withColumn("overall", overall)


def dq_daily_score(parts: DataFrame) -> DataFrame:
    """The weighted daily score, every score rounded to two places after combining."""
    return parts.select(
        "date",
        *[round_half_away(c, 2).alias(c) for c in
          ("completeness", "duplicate_score", "null_score", "range_score", "overall")],
        "missing_delivered",
    )


def dq_freshness(dim_date: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Lag of the newest calendar date behind ``as_of`` and its score."""
    latest = dim_date.agg(F.max("date").alias("latest_date"))
    lag = F.datediff(F.lit(as_of), F.col("latest_date"))
    return latest.select(
        "latest_date",
        F.coalesce(lag, F.lit(999)).cast("int").alias("lag_days"),
        F.when(F.col("latest_date").isNull(), F.lit(0.0))
        .otherwise(F.greatest(F.lit(0.0), 100.0 - 10.0 * F.greatest(F.lit(0), lag - 1)))
        .alias("score"),
    )


def dq_schema_drift(spark: SparkSession, tables: dict[str, DataFrame | None],
                    expected: dict[str, list[str]]) -> DataFrame:
    """15 points per expected column missing from jobs, comms or incidents.

    Works on schemas only (no data is read); a table that is absent misses
    every expected column.
    """
    penalties, notes = 0, []
    for name in DRIFT_TABLES:
        df = tables.get(name)
        present = set(df.columns) if df is not None else set()
        missing = sorted(c for c in expected[name] if c not in present)
        penalties += min(100, 15 * len(missing))
        if missing:
            notes.append(f"{name}: missing {', '.join(missing)}")
    details = "; ".join(notes) if notes else "No schema drift detected"
    return spark.createDataFrame([(float(max(0, 100 - penalties)), details)],
                                 "score double, details string")


def _status(score):
    return (F.when(score >= PASS_FROM, "pass").when(score >= WARN_FROM, "warn").otherwise("fail"))


def dq_checks(parts: DataFrame, freshness: DataFrame, drift: DataFrame) -> DataFrame:
    """The six named checks with status judged before rounding."""
    means = parts.agg(
        F.coalesce(F.avg("completeness"), F.lit(0.0)).alias("completeness"),
        F.coalesce(F.avg("duplicate_score"), F.lit(0.0)).alias("duplicates"),
        F.coalesce(F.avg("null_score"), F.lit(0.0)).alias("null_key_fields"),
        F.coalesce(F.avg("range_score"), F.lit(0.0)).alias("out_of_range_values"),
    )
    row = (means.crossJoin(freshness.select(F.col("score").alias("freshness_lag")))
           .crossJoin(drift.select(F.col("score").alias("schema_drift"))))
    facts = "fact_jobs|fact_comms|fact_incidents"
    checks = [("completeness", "fact_jobs"), ("duplicates", "fact_jobs"),
              ("null_key_fields", facts), ("out_of_range_values", facts),
              ("freshness_lag", "dim_date"), ("schema_drift", "warehouse")]
    stacked = row.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.lit(table).alias("table_name"),
                 F.col(name).cast("double").alias("score"))
        for name, table in checks])).alias("c")).select("c.*")
    return stacked.select("check_name", "table_name",
                          round_half_away("score", 2).alias("score"), _status(F.col("score")).alias("status"))


def dq_overall_score(daily_scores: DataFrame, freshness: DataFrame, drift: DataFrame) -> DataFrame:
    """0.82 x mean rounded daily score + 0.18 x mean of freshness and drift."""
    mean_daily = daily_scores.agg(F.coalesce(F.avg("overall"), F.lit(0.0)).alias("mean_daily"))
    row = (mean_daily.crossJoin(freshness.select(F.col("score").alias("fresh"), "lag_days"))
           .crossJoin(drift.select(F.col("score").alias("drift"))))
    overall = (OVERALL_DAILY_SHARE * F.col("mean_daily")
               + OVERALL_RUN_SHARE * (0.5 * F.col("fresh") + 0.5 * F.col("drift")))
    return row.select(round_half_away(overall, 2).alias("overall_score"),
                      F.col("lag_days").alias("freshness_lag_days"))


def dq_issue_days(daily_scores: DataFrame) -> DataFrame:
    """Job dates with missing delivered dates or a rounded duplicate score under 95."""
    return (daily_scores
            .where((F.col("missing_delivered") > 0) | (F.col("duplicate_score") < 95))
            .orderBy("date"))
