"""Spark results against straightforward pandas computations of the same definitions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from kpiforge.plans.mart import OpsMart


def test_rolling_median_mad_matches_pandas(spark, sf001):
    m = OpsMart(spark, sf001)
    daily = m.kpi_daily.select("kpi_name", "date", "value").toPandas()
    got = m.scored().toPandas().set_index(["kpi_name", "date"])
    checked = 0
    for kpi, grp in daily.sort_values("date").groupby("kpi_name"):
        values = grp["value"].to_numpy()
        for i in range(14, len(values)):
            hist = values[i - 14:i]
            base = np.median(hist)
            mad = np.median(np.abs(hist - base))
            scale = 1.4826 * mad if mad > 0 else (hist.std() if hist.std() > 0 else 1e-9)
            row = got.loc[(kpi, grp["date"].iloc[i])]
            assert np.isclose(row["baseline"], base) and np.isclose(row["mad"], mad)
            assert np.isclose(row["score"], abs(values[i] - base) / scale, rtol=1e-6)
            checked += 1
    assert checked == len(got)


def test_contributions_match_pandas(spark, sf001):
    m = OpsMart(spark, sf001)
    stats = m.segment_stats.toPandas()
    spine = set(m.spine.toPandas()["date"])
    got = m.driver_contributions.toPandas().set_index(["kpi_name", "date", "dimension", "segment"])
    sample = sorted(spine)[20::25]
    for t in sample:
        window = stats[(stats["date"] >= t - pd.Timedelta(days=14)) & (stats["date"] <= t)]
        for (kpi, dim), grp in window.groupby(["kpi_name", "dimension"]):
            rows = []
            for seg, g in grp.groupby("segment"):
                tgt = g[g["date"] == t]
                base = g[g["date"] < t]
                tn = float(tgt["numerator"].sum()) if len(tgt) else 0.0
                td = float(tgt["denominator"].sum()) if len(tgt) else 0.0
                bn = float(base["numerator"].mean()) if len(base) else 0.0
                bd = float(base["denominator"].mean()) if len(base) else 0.0
                rows.append((seg, tn, td, bn, bd))
            total = sum(tn - bn for _, tn, _, bn, _ in rows)
            for seg, tn, td, bn, bd in rows:
                tr = tn / td if td else 0.0
                br = bn / bd if bd else 0.0
                share = (tn - bn) / total if total != 0 else 0.0
                row = got.loc[(kpi, t, dim, seg)]
                assert np.isclose(row["delta_abs"], round(tr - br, 6), atol=2e-6)
                assert np.isclose(row["contribution_share"], share, atol=2e-6)


def test_rescaled_shares_sum_to_one_or_zero(spark, sf001):
    sums = (OpsMart(spark, sf001).top_drivers(3).groupBy("kpi_name", "date")
            .agg(F.sum("contribution_share").alias("s")).toPandas())
    assert ((np.isclose(sums["s"], 1.0, atol=1e-5)) | (sums["s"] == 0)).all()


def test_scores_stay_in_range(spark, sf001):
    parts = OpsMart(spark, sf001).dq_parts.toPandas()
    for c in ["completeness", "duplicate_score", "null_score", "range_score", "overall"]:
        assert parts[c].between(0, 100).all()


def test_kpis_do_not_depend_on_partitioning(spark, sf001):
    base = OpsMart(spark, sf001).kpi_daily.orderBy("kpi_name", "date").collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = OpsMart(spark, sf001).kpi_daily.orderBy("kpi_name", "date").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other


def test_status_changes_match_pandas(spark, sf001):
    m = OpsMart(spark, sf001)
    daily = m.kpi_daily.select("kpi_name", "date", "status").toPandas().sort_values(["kpi_name", "date"])
    daily["prev"] = daily.groupby("kpi_name")["status"].shift()
    want = {(r.kpi_name, r.date) for r in daily.itertuples() if isinstance(r.prev, str) and r.prev != r.status}
    from kpiforge.operators.measures import kpi_status_changes
    got = {(r.kpi_name, r.date) for r in kpi_status_changes(m.kpi_daily).collect()}
    assert got == want


def test_carrier_scorecard_matches_pandas(spark, sf001):
    from kpiforge.operators.measures import carrier_weekly_scorecard
    m = OpsMart(spark, sf001)
    carriers = m.dim("dim_carrier").toPandas()
    jobs = m.jobs.toPandas().merge(carriers, on="carrier_id")
    jobs["week"] = pd.to_datetime(jobs["date_key"].astype(str)).dt.to_period("W-SUN").dt.start_time.dt.date
    grp = jobs.groupby(["carrier_name", "week"])
    want = {}
    for (name, wk), g in grp:
        delivered = g["delivered_date_key"].notna().sum()
        on_time = (g["delivered_date_key"] <= g["promised_date_key"]).sum()
        want[(name, wk)] = (len(g), 100.0 * on_time / delivered if delivered else None)
    got = {(r.carrier_name, r.week_start): (r.jobs, r.on_time_pct)
           for r in carrier_weekly_scorecard(m.jobs, m.comms, m.incidents, m.dim("dim_carrier")).collect()
           if r.jobs > 0}
    assert got.keys() == want.keys()
    for k, (n, pct) in want.items():
        assert got[k][0] == n
        assert (pct is None and got[k][1] is None) or np.isclose(got[k][1], pct)
