"""Jobs with side effects: gates, replaced tables, logs, alert delivery and exports."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest


from kpiforge.operators.rules import dry_run_transport
from kpiforge.plans import jobs
from kpiforge.plans.mart import OpsMart
from kpiforge.sources.store import TableStore
from tests.builders import comm, frames, incident, job


def write_feeds(spark, feeds) -> str:
    raw_dir = tempfile.mkdtemp(prefix="kpiforge-raw-")
    for name, df in feeds.items():
        df.coalesce(1).write.parquet(f"{raw_dir}/{name}.parquet")
    return raw_dir


def clean_feeds(spark):
    # made-up feeds that satisfy every contract
    rows_j, rows_c, rows_i = [], [], []
    for d in range(30):
        day = dt.date(2026, 3, 2) + dt.timedelta(days=d)
        for n in range(3):
            jid = f"J{d}-{n}"
            rows_j.append(job(jid, day, delivered=day + dt.timedelta(days=1 + n), customer=1 + n % 2,
                              carrier=1 + n % 2, product=1 + n % 2))
            rows_c.append(comm(f"C{d}-{n}", day, job_id=jid, breached=n % 2, response=str(30 + 50 * n)))
        rows_i.append(incident(f"I{d}", day, job_id=f"J{d}-0"))
    events = [(f"E{d}", (dt.date(2026, 3, 2) + dt.timedelta(days=d)).isoformat(),
               int((dt.date(2026, 3, 2) + dt.timedelta(days=d)).strftime("%Y%m%d")), 1, "auto", 1.5, 60.0, None)
              for d in range(0, 30, 3)]
    return frames(spark, fact_jobs=rows_j, fact_comms=rows_c, fact_incidents=rows_i,
                  fact_automation_events=events)


def test_gate_failure_stops_refresh(spark, odd_dir):
    store = TableStore.for_input(spark, odd_dir)
    before = store.current_path("fact_kpi_daily")
    rows = jobs.mart_refresh(spark, odd_dir).collect()
    assert any(r.status == "failed" for r in rows)
    assert store.current_path("fact_kpi_daily") == before
    log = store.read_log("contract_log", jobs.CONTRACT_LOG_SCHEMA)
    assert log.count() >= len(rows)


def test_refresh_writes_and_reruns_the_same(spark):
    raw_dir = write_feeds(spark, clean_feeds(spark))
    report = jobs.mart_refresh(spark, raw_dir).collect()
    assert all(r.status == "passed" for r in report), report
    store = TableStore.for_input(spark, raw_dir)
    first = store.read("fact_kpi_daily").orderBy("kpi_name", "date").collect()
    assert len(first) == 12 * 30
    jobs.mart_refresh(spark, raw_dir)
    second = store.read("fact_kpi_daily").orderBy("kpi_name", "date").collect()
    assert first == second
    checks = store.read("data_quality_results").count()
    assert checks == 6


def test_clean_layer_counts_round_trip(spark, sf0001):
    counts = {r.table_name: r.row_count for r in jobs.clean_layer_write(spark, sf0001).collect()}
    assert counts["dim_site"] == spark.read.parquet(f"{sf0001}/dim_site.parquet").count()
    assert counts["fact_jobs"] == OpsMart(spark, sf0001).jobs.count()


def test_csv_export_round_trip(spark, sf0001):
    out = {r.table_name: r.row_count for r in jobs.mart_csv_export(spark, sf0001).collect()}
    assert out["fact_kpi_daily"] == 12 * spark.read.parquet(f"{sf0001}/fact_jobs.parquet") \
        .select("date").distinct().count()
    assert len(out) == 11


def test_snapshot_replace_keeps_other_kpis(spark, sf0001):
    full = jobs.snapshot_replace(spark, sf0001)
    before = {(r.kpi_name, r.date) for r in full.collect()}
    part = jobs.snapshot_replace(spark, sf0001, kpi_names=["sla_breach_rate_pct"])
    after = {(r.kpi_name, r.date) for r in part.collect()}
    assert before == after


def test_explain_batch_audits_each_explanation(spark, sf0001):
    store = TableStore.for_input(spark, sf0001)
    mart = OpsMart(spark, sf0001)
    explained, audit = jobs.explain_and_audit(store, mart, "test-run")
    e = {(r.kpi_name, r.date): r for r in explained.collect()}
    a = {(r.kpi_name, r.date): r for r in audit.collect()}
    assert e.keys() == a.keys() and len(e) > 0
    for k, row in a.items():
        drivers = json.loads(row.slices_returned)
        assert [d["rank"] for d in drivers] == [d.rank for d in e[k].drivers]
        assert row.request_id == e[k].request_id


def test_alerts_are_sent_once(spark, sf0001):
    first = jobs.anomaly_run(spark, sf0001, transport=dry_run_transport).first()
    second = jobs.anomaly_run(spark, sf0001, transport=dry_run_transport).first()
    assert first.detected == second.detected
    assert second.triggered == 0
    ledger = TableStore.for_input(spark, sf0001).read_log("automation_runs", jobs.LEDGER_SCHEMA)
    sent = ledger.where("status = 'success'").groupBy("rule_id", "kpi_name", "date").count()
    assert sent.where("count > 1").count() == 0


def test_anomaly_run_rejects_bad_parameters(spark, sf0001):
    with pytest.raises(ValueError):
        jobs.anomaly_run(spark, sf0001, window_days=7, min_history=8, transport=dry_run_transport)
    with pytest.raises(ValueError):
        jobs.anomaly_run(spark, sf0001, threshold=0.05, transport=dry_run_transport)
