"""Jobs with side effects: loads, gates, reports, alert delivery and audit logs.

Every output goes to a ``TableStore`` (see ``kpiforge.sources.store``):
replaced tables become visible only once completely written, logs are
append-only, and a failed contract gate stops a refresh before anything is
written.  Jobs return a DataFrame describing what they did.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.scalars import utc_date
from kpiforge.operators import access, anomaly, contracts, explain, quality, rules
from kpiforge.operators.quality import DEFAULT_AS_OF
from kpiforge.plans.day_facts import DayFacts
from kpiforge.plans.mart import OpsMart
from kpiforge.plans.stored import OTHER_FEEDS, StoredMart, current_mart, fact_source, other_source
from kpiforge.sources.raw import CSV_OPTIONS, FACT_TABLES, feed_states
from kpiforge.sources.store import TableStore, new_run_id

REPORT_SCHEMA = "table_name string, status string, details string"
CONTRACT_LOG_SCHEMA = "run_id string, run_timestamp timestamp, table_name string, status string, details string"
AUDIT_SCHEMA = ("audit_id bigint, timestamp timestamp, kpi_name string, date date, sql_used string, "
                "slices_returned string, user_feedback string, request_id string, run_id string")
LEDGER_SCHEMA = ("run_id string, attempted_at timestamp, rule_id bigint, rule_name string, "
                 "kpi_name string, date date, idempotency_key string, payload string, status string, "
                 "response_code int, response_body string")
OUTBOX_SCHEMA = ("run_id string, rule_id bigint, rule_name string, kpi_name string, date date, "
                 "idempotency_key string, payload string, webhook_url string")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


# clean layer -----------------------------------------------------------------------------------

def write_clean_layer(store: TableStore, mart: OpsMart, run_id: str) -> DataFrame:
    """Replace the ten clean tables; returns their row counts as read back."""
    counts = []
    for name, df in mart.clean_tables().items():
        path = store.replace(name, df, run_id)
        counts.append((name, store.spark.read.parquet(path).count()))
    return store.spark.createDataFrame(counts, "table_name string, row_count bigint")


def clean_layer_write(spark: SparkSession, raw_dir: str) -> DataFrame:
    return write_clean_layer(TableStore.for_input(spark, raw_dir), OpsMart(spark, raw_dir), new_run_id())


# contract gate ---------------------------------------------------------------------------------

@dataclass
class GateOutcome:
    rows: DataFrame
    passed: bool
    run_id: str


def run_contract_gate(store: TableStore, mart: OpsMart, run_id: str) -> GateOutcome:
    """Check the clean tables, append every result to the contract log, report pass or fail.

    The per-table verdicts are a handful of rows, collected once so the
    logged rows and the returned rows are the same.
    """
    spark = store.spark
    verdicts = contracts.contract_report(spark, mart.delivered_tables()).collect()
    rows = spark.createDataFrame([tuple(r) for r in verdicts], REPORT_SCHEMA)
    stamp = _now()
    store.append("contract_log", spark.createDataFrame(
        [(run_id, stamp, r["table_name"], r["status"], r["details"]) for r in verdicts],
        CONTRACT_LOG_SCHEMA))
    return GateOutcome(rows, all(r["status"] == "passed" for r in verdicts), run_id)


def contract_gate(spark: SparkSession, raw_dir: str) -> DataFrame:
    return run_contract_gate(TableStore.for_input(spark, raw_dir), OpsMart(spark, raw_dir), new_run_id()).rows


def contract_log(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run the gate, then read back the newest hundred log rows."""
    store = TableStore.for_input(spark, raw_dir)
    run_contract_gate(store, OpsMart(spark, raw_dir), new_run_id())
    log = store.read_log("contract_log", CONTRACT_LOG_SCHEMA)
    return (log.orderBy(F.col("run_timestamp").desc(), F.col("table_name").asc()).limit(100)
            .select("run_timestamp", "table_name", "status", "details"))


# quality report --------------------------------------------------------------------------------

def quality_document(mart: OpsMart) -> DataFrame:
    """One-row nested quality report: overall, lag, daily scores, checks, issues, components."""
    daily = mart.dq_daily_score.agg(F.array_sort(F.collect_list(F.struct(
        "date", "completeness", "duplicate_score", "null_score", "range_score", "overall",
        "missing_delivered"))).alias("daily_scores"))
    issues = (quality.dq_issue_days(mart.dq_daily_score).limit(10)
              .agg(F.array_sort(F.collect_list(F.struct(
                  "date", "completeness", "duplicate_score", "null_score", "range_score", "overall",
                  "missing_delivered"))).alias("issue_days")))
    checks = mart.dq_checks.agg(
        F.collect_list(F.struct("check_name", "table_name", "score", "status")).alias("checks"),
        F.map_from_entries(F.collect_list(F.struct("check_name", "score"))).alias("components"))
    return (mart.dq_overall.crossJoin(daily).crossJoin(checks).crossJoin(issues)
            .select("overall_score", "freshness_lag_days", "daily_scores", "checks", "issue_days",
                    "components"))


def write_quality(store: TableStore, mart: OpsMart, run_id: str) -> DataFrame:
    checks = mart.dq_checks
    stamped = checks.select(F.lit(run_id).alias("run_id"), F.current_timestamp().alias("run_timestamp"),
                            "check_name", "table_name", "status", "score")
    store.replace("data_quality_results", stamped, run_id)
    doc_path = f"{store.root}/reports/quality/{run_id}"
    quality_document(mart).coalesce(1).write.option("ignoreNullFields", "false").json(doc_path)
    store.replace("quality_report_index", store.spark.createDataFrame([(run_id, doc_path)],
                                                                      "run_id string, path string"), run_id)
    return checks


def quality_report(spark: SparkSession, raw_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    store = TableStore.for_input(spark, raw_dir)
    write_quality(store, current_mart(spark, raw_dir, as_of), new_run_id())
    return store.read("data_quality_results").select("check_name", "table_name", "score", "status")


# mart refresh ----------------------------------------------------------------------------------

def mart_refresh(spark: SparkSession, raw_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Clean, gate, then (only if every table passes) load the mart, quality results and KPIs."""
    store = TableStore.for_input(spark, raw_dir)
    mart = OpsMart(spark, raw_dir, as_of=as_of)
    run_id = new_run_id()
    gate = run_contract_gate(store, mart, run_id)
    if not gate.passed:
        return gate.rows
    mart = current_mart(spark, raw_dir, as_of)
    write_clean_layer(store, mart, run_id)
    store.replace("kpi_definitions", mart.definitions, run_id)
    write_quality(store, mart, run_id)
    store.replace("fact_kpi_daily", mart.kpi_daily, run_id)
    return gate.rows


# anomalies -------------------------------------------------------------------------------------

def replace_anomalies(store: TableStore, fresh: DataFrame, kpi_names: list[str] | None,
                      run_id: str) -> DataFrame:
    """New whole anomaly table in which only the recomputed KPIs changed."""
    stamped = fresh.withColumn("created_at", F.current_timestamp())
    merged = anomaly.replace_kpis(store.read("anomalies"), stamped, kpi_names)
    path = store.replace("anomalies", merged, run_id)
    return store.spark.read.parquet(path)


def snapshot_replace(spark: SparkSession, raw_dir: str, kpi_names: list[str] | None = None) -> DataFrame:
    store = TableStore.for_input(spark, raw_dir)
    fresh = current_mart(spark, raw_dir).detect(kpi_names=kpi_names)
    return replace_anomalies(store, fresh, kpi_names, new_run_id())


# explanations ----------------------------------------------------------------------------------

def explain_and_audit(store: TableStore, mart: OpsMart, run_id: str, targets: DataFrame | None = None,
                      table: str = "explanations") -> tuple[DataFrame, DataFrame]:
    """Explain all ``targets`` together and append one audit row per explanation.

    Targets are (kpi_name, date, request_id) rows with a request id each; by default every anomaly.

    Explanations are written first and both outputs are read from that
    copy, so the returned rows and the audit rows agree even if tasks are
    retried.  Audit ids are hashes of the request id: unique across runs and
    the same on a retry.
    """
    if targets is None:
        targets = mart.anomalies.select("kpi_name", "date")
        targets = targets.withColumn("request_id", explain.request_ids(targets, run_id))
    explained_path = store.replace(table, mart.explain_targets(targets), run_id)
    explained = store.spark.read.parquet(explained_path)
    ev = (mart.driver_evidence.groupBy("kpi_name", "date")
          .agg(F.array_sort(F.collect_list(F.struct("dimension", "rank", "segment", "delta_abs",
                                                    "delta_pct", "contribution_share", "driver_score",
                                                    "baseline_start", "baseline_end"))).alias("_ev")))
    json_opts = {"ignoreNullFields": "false"}
    audit = explained.join(ev, ["kpi_name", "date"], "left").select(
        F.xxhash64("request_id")
        .bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).alias("audit_id"),
        F.current_timestamp().alias("timestamp"), "kpi_name", "date",
        F.to_json(F.coalesce("_ev", F.array().cast(ev.schema["_ev"].dataType)), json_opts).alias("sql_used"),
        F.to_json("drivers", json_opts).alias("slices_returned"),
        F.lit(None).cast("string").alias("user_feedback"), "request_id", F.lit(run_id).alias("run_id"))
    store.append("explain_audit_log", audit)
    logged = store.read_log("explain_audit_log", AUDIT_SCHEMA).where(F.col("run_id") == run_id)
    return explained, logged.drop("run_id")


def explain_batch(spark: SparkSession, raw_dir: str) -> DataFrame:
    return explain_and_audit(TableStore.for_input(spark, raw_dir), current_mart(spark, raw_dir), new_run_id())[0]


def explain_audit_log(spark: SparkSession, raw_dir: str) -> DataFrame:
    return explain_and_audit(TableStore.for_input(spark, raw_dir), current_mart(spark, raw_dir), new_run_id())[1]


def explain_targets(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Explain every KPI and date that users asked about; refuse forbidden and unknown ones singly."""
    store, mart, run_id = TableStore.for_input(spark, raw_dir), current_mart(spark, raw_dir), new_run_id()
    keys = ["kpi_name", "date"]
    asked = (mart.raw("questions").where((F.col("kpi_name") != "") & F.col("date").isNotNull())
             .select(*keys, F.coalesce("role", F.lit("anonymous")).alias("role")).distinct())
    known = mart.kpi_daily.select(*keys, F.lit(True).alias("_known"))
    outcome = (F.when(~access.any_role_may_see(F.col("role"), F.col("kpi_name")), "denied")
               .when(F.col("_known").isNull(), "not_found").otherwise("explained"))
    judged = asked.join(known, keys, "left").select(
        *keys, "role", outcome.alias("outcome"),
        F.sha2(F.to_json(F.struct(F.lit(run_id), *keys, "role")), 256).alias("request_id"))
    explained, _ = explain_and_audit(
        store, mart, run_id, judged.where("outcome = 'explained'").select(*keys, "request_id"), "asked_explanations")
    return judged.join(explained.drop(*keys), "request_id", "left").select(
        *keys, "role", "outcome", "value", "baseline_mean", "anomaly_score", "delta_vs_baseline", "drivers",
        "actions", "evidence_rows")


# catching up -----------------------------------------------------------------------------------

def _feed_rows_until(spark: SparkSession, raw_dir: str, cutoff: dt.date) -> dict[str, DataFrame]:
    """Requests and ratings that had arrived by the end of a day."""
    raw = OpsMart(spark, raw_dir).raw
    return {"api_requests": raw("api_requests").where(utc_date(F.col("requested_at")) <= F.lit(cutoff)),
            "feedback": raw("feedback").where(utc_date(F.col("created_at")) <= F.lit(cutoff))}


def moved_kpis(before: DataFrame, after: DataFrame) -> DataFrame:
    """KPI values that were added, restated or removed between two states of the KPI table."""
    keys = ["kpi_name", "date"]
    old = before.select(*keys, F.col("value").alias("value_before"), F.lit(True).alias("_old"))
    new = after.select(*keys, F.col("value").alias("value_after"), F.col("status").alias("status_after"),
                       F.lit(True).alias("_new"))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("restated")
    return (old.join(new, keys, "full_outer").withColumn("change", change)
            .where((F.col("change") != "restated") | ~F.col("value_after").eqNullSafe(F.col("value_before")))
            .select(*keys, "change", "value_before", "value_after", "status_after"))


def mart_catch_up(spark: SparkSession, raw_dir: str, cutoff: dt.date = dt.date(2026, 6, 15)) -> DataFrame:
    """Load the mart as of ``cutoff``, bring it up to date with all later rows, report what moved.

    Jobs of the week up to the cutoff that came with a third delivery count as late.  Only the days
    that new rows touch are read and written again.  Each step becomes visible as a whole,
    and the same rows delivered again change nothing.
    """
    raw = OpsMart(spark, raw_dir).raw
    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    late_job = (day > F.lit(cutoff - dt.timedelta(days=7))) & F.coalesce(
        F.col("source_batch").endswith("-3"), F.lit(False))
    in_time = {t: day <= F.lit(cutoff) for t in FACT_TABLES}
    in_time["fact_jobs"] = in_time["fact_jobs"] & ~late_job
    facts = DayFacts(TableStore.for_input(spark, raw_dir))
    facts.load({t: raw(t).where(kept) for t, kept in in_time.items()}, f"until {cutoff}")
    before = StoredMart(facts, raw_dir, f"until {cutoff}", overrides=_feed_rows_until(spark, raw_dir, cutoff)).kpi_daily

    states = feed_states(spark, raw_dir, FACT_TABLES + OTHER_FEEDS)
    facts.add({t: raw(t).where(~in_time[t]) for t in FACT_TABLES}, fact_source(states))
    after = StoredMart(facts, raw_dir, other_source(states)).kpi_daily
    facts.store.replace("fact_kpi_daily", after)
    return moved_kpis(before, after)


def batch_withdrawal(spark: SparkSession, raw_dir: str, from_date: dt.date = dt.date(2026, 6, 8),
                     to_date: dt.date = dt.date(2026, 6, 14), suffix: str = "-2") -> DataFrame:
    """Take faulty batches of jobs out of the stored mart and report the KPI values that this moves.

    Withdrawn are jobs dated from ``from_date`` to ``to_date`` whose source_batch ends with ``suffix``.
    Only their days are written again.  The next read of the mart that finds the feeds changed loads them anew.
    """
    mart = current_mart(spark, raw_dir)
    before = mart.kpi_daily
    days = [int(f"{from_date + dt.timedelta(days=i):%Y%m%d}") for i in range((to_date - from_date).days + 1)]
    mart.facts.withdraw("fact_jobs", F.col("source_batch").endswith(suffix), days, f"without {suffix} {days}")
    after = StoredMart(mart.facts, raw_dir, mart.context).kpi_daily
    mart.facts.store.replace("fact_kpi_daily", after)
    return moved_kpis(before, after)


# exports ---------------------------------------------------------------------------------------

def mart_csv_export(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Header CSV folder per clean table and the KPI table; counts are read back from the files."""
    store = TableStore.for_input(spark, raw_dir)
    mart = current_mart(spark, raw_dir)
    run_id = new_run_id()
    root = store.export_path(run_id)
    tables = {**mart.clean_tables(), "fact_kpi_daily": mart.kpi_daily}
    counts = []
    for name, df in tables.items():
        nested = {f.name for f in df.schema.fields
                  if f.dataType.typeName() in ("struct", "array", "map")}
        flat = df.select(*[F.to_json(c).alias(c) if c in nested else F.col(c) for c in df.columns])
        flat.write.options(**CSV_OPTIONS).csv(f"{root}/{name}")
        counts.append((name, spark.read.options(**CSV_OPTIONS).csv(f"{root}/{name}").count()))
    store.replace("csv_export_index", spark.createDataFrame([(run_id, root)], "run_id string, path string"),
                  run_id)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# alert rules -----------------------------------------------------------------------------------

def register_rules(store: TableStore, batch: DataFrame) -> DataFrame:
    """Judge a batch of registrations against the stored rules; returns all registrations so far.

    Accepted rules and rejected registrations (with their reason) are stored together.  A
    registration that is already stored keeps its verdict, so a repeated batch adds nothing.
    """
    stored = store.read("rule_registrations")
    if stored is None:
        outcome = rules.rule_registry(batch)
    else:
        fresh = batch.join(stored.select("id"), "id", "left_anti")
        outcome = stored.unionByName(rules.rule_registry(fresh, taken=stored.where("accepted")))
    store.replace("rule_registrations", outcome)
    return store.read("rule_registrations")


def rule_registry(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Register the batch of alert rules; its verdicts, accepted rules first and newest first."""
    batch = OpsMart(spark, raw_dir).raw("automations")
    verdicts = register_rules(TableStore.for_input(spark, raw_dir), batch)
    return (verdicts.join(batch.select("id"), "id", "left_semi")
            .select("id", "name", "trigger_kpi", "accepted", "reason", "enabled", "threshold_op",
                    "threshold_value", "created_at")
            .orderBy(F.col("accepted").desc(), F.col("created_at").desc(), F.col("id").desc()))


def alert_rule_review(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Register rules month by month, as they arrive, and list the stored ones with their matches."""
    store, mart = TableStore.for_input(spark, raw_dir), current_mart(spark, raw_dir)
    arrivals = mart.raw("automations").withColumn("_month", F.trunc(utc_date(F.col("created_at")), "month"))
    registry = register_rules(store, mart.raw("automations").limit(0))
    for (month,) in arrivals.select("_month").distinct().orderBy("_month").collect():
        registry = register_rules(store, arrivals.where(F.col("_month").eqNullSafe(F.lit(month))).drop("_month"))
    return rules.rule_activity(registry, mart.match_rules(registry))


# alert delivery --------------------------------------------------------------------------------

def claimed_alerts(store: TableStore) -> DataFrame:
    """Alerts that must not be sent again: those that a run wrote to the outbox before sending them.

    Only a recorded failure frees an alert for another attempt.  A claim without a record may have been
    sent by a run that broke off, so it counts as sent until someone records otherwise.
    """
    keys = ["rule_id", "kpi_name", "date"]
    claims = store.read_log("alert_outbox", OUTBOX_SCHEMA)
    failed = store.read_log("automation_runs", LEDGER_SCHEMA).where("status = 'failed'").select("run_id", *keys).distinct()
    return claims.join(failed, ["run_id", *keys], "left_anti").select(*keys).distinct()


def build_outbox(store: TableStore, matches: DataFrame, anomalies: DataFrame,
                 registry: DataFrame, run_id: str) -> DataFrame:
    """Claim this run's new alerts by writing them down before any is sent."""
    payloads = rules.alert_payloads(matches, anomalies, registry)
    fresh = payloads.join(claimed_alerts(store), ["rule_id", "kpi_name", "date"], "left_anti")
    # One file for each endpoint, so that a slow one holds up its own alerts only.
    store.append("alert_outbox", fresh.repartition("webhook_url").select(F.lit(run_id).alias("run_id"), "rule_id", "rule_name",
                                              "kpi_name", "date", "idempotency_key", "payload",
                                              "webhook_url"))
    return store.read_log("alert_outbox", OUTBOX_SCHEMA).where(F.col("run_id") == run_id)


def deliver(store: TableStore, outbox: DataFrame, run_id: str,
            transport: rules.Transport = rules.http_transport) -> DataFrame:
    """Send the outbox and append every attempt to the run ledger; returns this run's attempts."""
    outcomes = rules.dispatch(outbox, transport)
    store.append("automation_runs", outcomes.select(
        F.lit(run_id).alias("run_id"), F.current_timestamp().alias("attempted_at"), "rule_id",
        "rule_name", "kpi_name", "date", "idempotency_key", "payload", "status", "response_code",
        "response_body"))
    return store.read_log("automation_runs", LEDGER_SCHEMA).where(F.col("run_id") == run_id)


def webhook_dispatch(spark: SparkSession, raw_dir: str,
                     transport: rules.Transport = rules.http_transport) -> DataFrame:
    store, mart, run_id = TableStore.for_input(spark, raw_dir), current_mart(spark, raw_dir), new_run_id()
    registry = register_rules(store, mart.raw("automations"))
    outbox = build_outbox(store, mart.match_rules(registry), mart.anomalies, registry, run_id)
    return deliver(store, outbox, run_id, transport)


def automation_run_ledger(spark: SparkSession, raw_dir: str,
                          transport: rules.Transport = rules.http_transport) -> DataFrame:
    """Deliver new alerts, then list the newest two hundred attempts."""
    webhook_dispatch(spark, raw_dir, transport)
    ledger = TableStore.for_input(spark, raw_dir).read_log("automation_runs", LEDGER_SCHEMA)
    return ledger.orderBy(F.col("attempted_at").desc(), F.col("rule_id"), F.col("kpi_name"),
                          F.col("date")).limit(200)


def anomaly_run(spark: SparkSession, raw_dir: str, threshold: float = 3.0, window_days: int = 14,
                min_history: int | None = None, role: str = "exec", kpi_names: list[str] | None = None,
                transport: rules.Transport = rules.http_transport) -> DataFrame:
    """Detect, store (requested KPIs only), match rules, send new alerts once, report counts."""
    if threshold < 0.1:
        raise ValueError("threshold must be at least 0.1")
    if not 7 <= window_days <= 60:
        raise ValueError("window_days must be between 7 and 60")
    min_history = window_days if min_history is None else min_history
    if min_history > window_days:
        raise ValueError("min_history cannot exceed window_days")
    threshold = round(threshold, 4)
    store, mart, run_id = TableStore.for_input(spark, raw_dir), current_mart(spark, raw_dir), new_run_id()
    fresh = mart.detect(threshold, window_days, min_history, kpi_names)
    stored = replace_anomalies(store, fresh, kpi_names, run_id)
    detected = stored.where(F.col("kpi_name").isin(kpi_names)) if kpi_names is not None else stored
    detected = detected.drop("created_at")
    drivers = mart.top_drivers(rules.SEGMENT_DRIVER_DEPTH).join(
        detected.select("kpi_name", "date"), ["kpi_name", "date"], "left_semi")
    registry = register_rules(store, mart.raw("automations"))
    outbox = build_outbox(store, rules.rule_matches(registry, detected, drivers), detected, registry, run_id)
    attempts = deliver(store, outbox, run_id, transport)
    visible = detected.where(F.col("kpi_name").isin(access.ROLE_GRANTS.get(role, [])))
    return (detected.agg(F.count(F.lit(1)).alias("detected"))
            .crossJoin(visible.agg(F.count(F.lit(1)).alias("visible")))
            .crossJoin(attempts.agg(F.count(F.lit(1)).alias("triggered"))))
