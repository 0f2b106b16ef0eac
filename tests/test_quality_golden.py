"""The published quality scorecard, rebuilt from day counts inferred from its scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kpiforge.plans.mart import OpsMart
from tests.builders import frames, job

START = dt.date(2025, 10, 14)
AS_OF = dt.date(2026, 2, 11)


def scorecard_jobs():
    # made-up jobs: one clean job per day, two faulty days, one promise on 2026-02-19
    rows = []
    for i in range(120):
        day = START + dt.timedelta(days=i)
        if day == dt.date(2026, 1, 30):
            total, missing, dups = 105, 22, 7
        elif day == dt.date(2026, 1, 31):
            total, missing, dups = 84, 17, 3
        else:
            total, missing, dups = 1, 0, 0
        for n in range(total):
            delivered = None if n < missing else day + dt.timedelta(days=1)
            promised = dt.date(2026, 2, 19) if (i == 119 and n == 0) else day + dt.timedelta(days=2)
            rows.append(job(f"J{i}-{n}", day, promised=promised, delivered=delivered,
                            dup=1 if n >= total - dups else 0))
    return rows


def test_published_scorecard(spark):
    m = OpsMart(spark, "unused", as_of=AS_OF, overrides=frames(spark, fact_jobs=scorecard_jobs()))
    checks = {r.check_name: (r.score, r.status) for r in m.dq_checks.collect()}
    assert checks["completeness"] == (99.66, "pass")
    assert checks["duplicates"] == (99.57, "pass")
    assert checks["null_key_fields"] == (100.0, "pass")
    assert checks["out_of_range_values"] == (100.0, "pass")
    assert checks["freshness_lag"] == (100.0, "pass")
    assert checks["schema_drift"] == (100.0, "pass")
    overall = m.dq_overall.first()
    assert overall.overall_score == 99.81 and overall.freshness_lag_days == -8
    days = {r.date: r for r in m.dq_daily_score.where(F.col("overall") < 100).collect()}
    jan30, jan31 = days[dt.date(2026, 1, 30)], days[dt.date(2026, 1, 31)]
    assert (jan30.completeness, jan30.duplicate_score, jan30.overall) == (79.05, 66.67, 84.33)
    assert (jan31.completeness, jan31.duplicate_score, jan31.overall) == (79.76, 82.14, 88.45)
    issues = [r.date for r in m.dq_daily_score.where("missing_delivered > 0 or duplicate_score < 95").collect()]
    assert sorted(issues) == [dt.date(2026, 1, 30), dt.date(2026, 1, 31)]
