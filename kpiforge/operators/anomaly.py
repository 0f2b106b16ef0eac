"""Robust anomaly scoring of daily KPI series.

Each value is scored against the median and median absolute deviation of
the preceding rows of its own series (rows, not calendar days).  The series
are small (one row per KPI and day), so the window runs per KPI partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kpiforge.functions.scalars import round_half_away

# Consistency constant that turns a MAD into a normal-equivalent deviation,
# and the floor used when the history is perfectly flat.
MAD_TO_SIGMA = 1.4826
FLAT_SCALE = 1e-9


def _median(sorted_arr: Column) -> Column:
    n = F.size(sorted_arr)
    half = F.floor(n / 2).cast("int")
    upper = F.element_at(sorted_arr, half + 1)
    lower = F.element_at(sorted_arr, F.greatest(half, F.lit(1)))
    return F.when(n % 2 == 1, upper).otherwise((lower + upper) / 2.0)


def rolling_median_mad(kpi_daily: DataFrame, window_days: int = 14, min_history: int = 14) -> DataFrame:
    """Score every KPI value against the median/MAD of its previous ``window_days`` rows."""
    if min_history > window_days:
        raise ValueError("min_history cannot exceed window_days")
    if window_days < 1 or min_history < 1:
        raise ValueError("window_days and min_history must be positive")
    w = Window.partitionBy("kpi_name").orderBy("date").rowsBetween(-window_days, -1)
    hist = kpi_daily.select(
        "kpi_name", "date", "value",
        F.array_sort(F.collect_list("value").over(w)).alias("_h"),
        F.stddev_pop("value").over(w).alias("_sd"),
    ).where(F.size("_h") >= min_history)
    with_base = hist.withColumn("baseline", _median(F.col("_h")))
    dev = F.array_sort(F.transform("_h", lambda x: F.abs(x - F.col("baseline"))))
    with_mad = with_base.withColumn("mad", _median(dev))
    kind = (F.when(F.col("mad") > 0, "mad").when(F.col("_sd") > 0, "std").otherwise("epsilon"))
    scale = (F.when(F.col("mad") > 0, F.col("mad") * MAD_TO_SIGMA)
             .when(F.col("_sd") > 0, F.col("_sd")).otherwise(F.lit(FLAT_SCALE)))
    return with_mad.select(
        "kpi_name", "date", "value", "baseline", "mad",
        kind.alias("scale_kind"), scale.alias("scale"),
        (F.abs(F.col("value") - F.col("baseline")) / scale).alias("score"),
    )


ANOMALY_COLUMNS = ["kpi_name", "date", "value", "baseline", "score", "status", "scenario_tag"]


def detect_anomalies(scored: DataFrame, threshold: float = 3.0, kpi_names: list[str] | None = None,
                     registry: DataFrame | None = None) -> DataFrame:
    """Values whose unrounded score exceeds ``threshold``, in either direction.

    ``registry`` (scenario_tag, scenario_date, kpi_name, ...) tags known
    events; several tags for one KPI and day resolve to the greatest.
    """
    flagged = scored.where(F.col("score") > threshold)
    if kpi_names is not None:
        flagged = flagged.where(F.col("kpi_name").isin(list(kpi_names)))
    out = flagged.select(
        "kpi_name", "date",
        round_half_away("value", 4).alias("value"),
        round_half_away("baseline", 4).alias("baseline"),
        round_half_away("score", 4).alias("score"),
        F.lit("open").alias("status"),
    )
    if registry is not None:
        tags = (registry.where(F.col("kpi_name").isNotNull())
                .groupBy("kpi_name", F.col("scenario_date").alias("date"))
                .agg(F.max("scenario_tag").alias("scenario_tag")))
        out = out.join(tags, ["kpi_name", "date"], "left")
    else:
        out = out.withColumn("scenario_tag", F.lit(None).cast("string"))
    return out.select(*ANOMALY_COLUMNS)


def list_anomalies(anomalies: DataFrame, allowed_kpis: list[str], status: str = "open") -> DataFrame:
    """Anomalies of one status on the given KPIs, strongest first."""
    return (anomalies.where((F.col("status") == status) & F.col("kpi_name").isin(allowed_kpis))
            .orderBy(F.col("score").desc(), F.col("date").desc(), F.col("kpi_name").asc()))


def replace_kpis(stored: DataFrame | None, fresh: DataFrame, kpi_names: list[str] | None) -> DataFrame:
    """New whole anomaly table: ``fresh`` rows replace stored rows of the recomputed KPIs only."""
    if stored is None or kpi_names is None:
        return fresh
    kept = stored.where(~F.col("kpi_name").isin(list(kpi_names)))
    return kept.unionByName(fresh.where(F.col("kpi_name").isin(list(kpi_names))))
