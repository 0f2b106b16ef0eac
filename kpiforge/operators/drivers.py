"""Root-cause drivers: which segments moved a KPI on a day, against a baseline.

All targets (every job date) are explained in one pass.  Each per-segment
daily stats row is sent to the target dates whose window it falls in (the
day itself and the ``baseline_days`` days after it) and re-aggregated, an
equi-join-free way to compare every segment with its own trailing baseline
that also keeps segments seen only in the baseline.  Stats rows are bounded
by days x segments, so this stays small at any data volume.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kpiforge.functions.scalars import ratio_or, round_half_away

SLA_KPI = "sla_breach_rate_pct"
EXCEPTION_KPI = "exception_rate_per_100_jobs"
QUALITY_KPI = "data_quality_score"

# Ranking weights per dimension for the two rate KPIs (others weigh 1).
SLA_WEIGHTS = {"carrier": 1.45, "site": 1.2, "category": 1.1, "incident_type": 0.9}
EXCEPTION_WEIGHTS = {"product_family": 1.55, "site": 1.25, "incident_type": 1.2, "category": 0.9}
# Quality penalty of a site-day: weight of the missing-delivered rate and of the duplicate rate.
MISSING_WEIGHT, DUPLICATE_WEIGHT = 70.0, 30.0


def segment_vs_baseline(stats: DataFrame, spine: DataFrame, baseline_days: int = 14) -> DataFrame:
    """Target-day counts against the mean over baseline days on which the segment appears.

    ``stats`` has kpi_name, date, dimension, segment, numerator, denominator.
    """
    spread = (stats
              .withColumn("segment", F.coalesce("segment", F.lit("Unknown")))
              .withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(baseline_days))))
              .withColumn("_t", F.date_add("date", F.col("_k"))))
    target = F.col("_k") == 0
    agg = spread.groupBy("kpi_name", "_t", "dimension", "segment").agg(
        F.sum(F.when(target, F.col("numerator"))).alias("target_numerator"),
        F.sum(F.when(target, F.col("denominator"))).alias("target_denominator"),
        F.avg(F.when(~target, F.col("numerator"))).alias("baseline_numerator"),
        F.avg(F.when(~target, F.col("denominator"))).alias("baseline_denominator"),
    )
    joined = agg.join(spine.select(F.col("date").alias("_t")), "_t", "left_semi")
    return joined.select(
        "kpi_name", F.col("_t").alias("date"), "dimension", "segment",
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in
          ("target_numerator", "target_denominator", "baseline_numerator", "baseline_denominator")])


def driver_contributions(svb: DataFrame, baseline_days: int = 14) -> DataFrame:
    """Rates, change, share of the dimension's change and a driver score per segment.

    Changes are counts less means over at most ``baseline_days`` days, so a sum of them that
    isn't 0 is at least 1 / lcm(1..baseline_days); anything smaller is rounding noise.
    """
    target_rate = ratio_or(F.col("target_numerator"), F.col("target_denominator"), 0.0)
    baseline_rate = ratio_or(F.col("baseline_numerator"), F.col("baseline_denominator"), 0.0)
    base = svb.select("kpi_name", "date", "dimension", "segment",
                      target_rate.alias("_tr"), baseline_rate.alias("_br"),
                      (F.col("target_numerator") - F.col("baseline_numerator")).alias("numerator_delta"))
    delta = F.col("_tr") - F.col("_br")
    total = F.sum("numerator_delta").over(Window.partitionBy("kpi_name", "date", "dimension"))
    share = F.when(F.abs(total) > 0.5 / math.lcm(*range(1, baseline_days + 1)), F.col("numerator_delta") / total).otherwise(F.lit(0.0))
    return base.select(
        "kpi_name", "date", "dimension", "segment",
        round_half_away("_tr", 6).alias("target_rate"),
        round_half_away("_br", 6).alias("baseline_rate"),
        round_half_away(delta, 6).alias("delta_abs"),
        round_half_away(F.when(F.col("_br") > 0, 100.0 * delta / F.col("_br")), 4).alias("delta_pct"),
        "numerator_delta",
        round_half_away(share, 6).alias("contribution_share"),
        (F.abs("numerator_delta") * F.greatest(F.lit(0.01), F.abs(delta))).alias("driver_score"),
    )


def driver_evidence(contrib: DataFrame, per_dimension: int = 5, baseline_days: int = 14) -> DataFrame:
    """The strongest segments per KPI, date and dimension, with the baseline span used."""
    w = Window.partitionBy("kpi_name", "date", "dimension").orderBy(
        F.col("driver_score").desc(), F.col("contribution_share").desc(), F.col("segment").asc())
    ranked = contrib.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= per_dimension)
    return ranked.select(
        "kpi_name", "date", "dimension", F.col("rank").cast("int").alias("rank"), "segment",
        "delta_abs", "delta_pct", "contribution_share", "driver_score",
        F.date_sub("date", baseline_days).alias("baseline_start"),
        F.date_sub("date", 1).alias("baseline_end"))


def _weight(weights: dict[str, float]) -> Column:
    expr = F.lit(1.0)
    for dim, w in weights.items():
        expr = F.when(F.col("dimension") == dim, F.lit(w)).otherwise(expr)
    return expr


RANKED_COLUMNS = ["date", "rank", "dimension", "segment", "delta_abs", "delta_pct",
                  "contribution_share", "rank_score"]


def rate_top_drivers(contrib: DataFrame, kpi_name: str, weights: dict[str, float], top_n: int = 3,
                     pinned_dimension: str | None = None) -> DataFrame:
    """Rank a rate KPI's segments per date by |share| x |delta| x dimension weight.

    Segments that rose in rate and share are the candidates (all segments
    when none rose).  With ``pinned_dimension``, rising segments of that
    dimension rank ahead of everything else and its other segments drop out.
    """
    rows = contrib.where(F.col("kpi_name") == kpi_name)
    rising = (F.col("delta_abs") > 0) & (F.col("contribution_share") > 0)
    by_date = Window.partitionBy("date")
    rows = rows.withColumn("_rising", rising).withColumn(
        "_any_rising", F.max(F.col("_rising").cast("int")).over(by_date))
    cand = rows.where(F.col("_rising") | (F.col("_any_rising") == 0))
    cand = cand.withColumn("rank_score", F.abs(F.col("contribution_share")) * F.abs(F.col("delta_abs"))
                           * _weight(weights))
    order = [F.col("rank_score").desc(), F.col("contribution_share").desc(), F.col("delta_abs").desc(),
             F.col("dimension").asc(), F.col("segment").asc()]
    if pinned_dimension is not None:
        pinned = (F.col("dimension") == pinned_dimension) & F.col("_rising")
        cand = cand.withColumn("_pinned", pinned.cast("int")).withColumn(
            "_any_pinned", F.max("_pinned").over(by_date))
        cand = cand.where((F.col("_any_pinned") == 0) | (F.col("dimension") != pinned_dimension)
                          | (F.col("_pinned") == 1))
        order = [F.col("_pinned").desc()] + order
    ranked = cand.withColumn("rank", F.row_number().over(by_date.orderBy(*order)))
    return ranked.where(F.col("rank") <= top_n).select(
        "date", F.col("rank").cast("int").alias("rank"), "dimension", "segment", "delta_abs",
        "delta_pct", "contribution_share", "rank_score")


def dq_site_days(jobs: DataFrame, dim_date: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site and day: missing-delivered and delivered job counts and the duplicate rate."""
    delivered = F.col("status") == "Delivered"
    return (jobs.join(dim_date.select("date_key", "date"), "date_key").join(sites, "site_id")
            .groupBy("site_name", "date")
            .agg(F.count_if(F.coalesce(delivered & F.col("delivered_date_key").isNull(), F.lit(False)))
                 .alias("missing"),
                 F.count_if(F.coalesce(delivered, F.lit(False))).alias("delivered"),
                 F.avg("duplicate_flag").alias("dup_rate")))


def dq_top_drivers(site_days: DataFrame, spine: DataFrame, top_n: int = 3,
                   baseline_days: int = 14) -> DataFrame:
    """Rank sites by their rise in quality penalty against their own baseline."""
    spread = (site_days.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(baseline_days))))
              .withColumn("_t", F.date_add("date", F.col("_k"))))
    target = F.col("_k") == 0
    agg = spread.groupBy("_t", "site_name").agg(
        F.sum(F.when(target, F.col("missing"))).alias("tm"),
        F.sum(F.when(target, F.col("delivered"))).alias("td"),
        F.max(F.when(target, F.col("dup_rate"))).alias("tdup"),
        F.avg(F.when(~target, F.col("missing"))).alias("bm"),
        F.avg(F.when(~target, F.col("delivered"))).alias("bd"),
        F.avg(F.when(~target, F.col("dup_rate"))).alias("bdup"),
    ).join(spine.select(F.col("date").alias("_t")), "_t", "left_semi")
    t_pen = MISSING_WEIGHT * ratio_or(F.coalesce("tm", F.lit(0)), F.coalesce("td", F.lit(0)), 0.0) \
        + DUPLICATE_WEIGHT * F.coalesce("tdup", F.lit(0.0))
    b_pen = MISSING_WEIGHT * ratio_or(F.coalesce("bm", F.lit(0)), F.coalesce("bd", F.lit(0)), 0.0) \
        + DUPLICATE_WEIGHT * F.coalesce("bdup", F.lit(0.0))
    scored = agg.select(F.col("_t").alias("date"), F.col("site_name").alias("segment"),
                        (t_pen - b_pen).alias("_delta"), b_pen.alias("_base"))
    by_date = Window.partitionBy("date")
    pos_sum = F.sum(F.greatest(F.col("_delta"), F.lit(0.0))).over(by_date)
    scored = scored.select(
        "date", "segment",
        round_half_away("_delta", 6).alias("delta_abs"),
        round_half_away(F.when(F.col("_base") > 0, 100.0 * F.col("_delta") / F.col("_base")), 4)
        .alias("delta_pct"),
        round_half_away(F.greatest(F.col("_delta"), F.lit(0.0))
                        / F.when(pos_sum > 0, pos_sum).otherwise(F.lit(1.0)), 6)
        .alias("contribution_share"))
    ranked = scored.withColumn("rank", F.row_number().over(by_date.orderBy(
        F.col("contribution_share").desc(), F.col("delta_abs").desc(), F.col("segment").asc())))
    return ranked.where(F.col("rank") <= top_n).select(
        "date", F.col("rank").cast("int").alias("rank"), "segment", "delta_abs", "delta_pct",
        "contribution_share")


TOP_DRIVER_COLUMNS = ["kpi_name", "date", "rank", "dimension", "segment", "delta_abs", "delta_pct",
                      "segment_delta_share_unadjusted", "contribution_share"]


def top_drivers(sla_top: DataFrame, exception_top: DataFrame, dq_top: DataFrame) -> DataFrame:
    """One ranked driver table for every KPI that has drivers, shares rescaled to sum to 1."""
    def tag(df, kpi):
        return df.select(F.lit(kpi).alias("kpi_name"), "date", "rank", "dimension", "segment",
                         "delta_abs", "delta_pct", "contribution_share")
    union = (tag(sla_top, SLA_KPI).unionByName(tag(exception_top, EXCEPTION_KPI))
             .unionByName(tag(dq_top.withColumn("dimension", F.lit("site")), QUALITY_KPI)))
    clipped = F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("contribution_share")))
    total = F.sum(clipped).over(Window.partitionBy("kpi_name", "date"))
    return union.select(
        "kpi_name", "date", "rank", "dimension", "segment", "delta_abs", "delta_pct",
        F.col("contribution_share").alias("segment_delta_share_unadjusted"),
        F.when(total > 0, round_half_away(clipped / total, 6)).otherwise(F.lit(0.0))
        .alias("contribution_share"))
