"""Alert rules: registration, matching to anomalies, payloads and delivery.

Rule conditions are JSON text: an optional ``threshold`` (on the KPI value)
and ``anomaly_score`` (on the score), each a bare number (meaning ">") or an
object with ``operator`` and ``value``, and optional ``segment_filters``
mapping a driver dimension to a segment.  JSON is parsed with Spark's
variant type, so malformed text becomes null instead of failing the batch.
"""

from __future__ import annotations

import json
import sys
import urllib.error
import urllib.request
from typing import Callable, Iterator

import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kpiforge.operators.kpis import KPI_NAMES

OPERATORS = (">", ">=", "<", "<=", "==")
# Filter keys that name a driver dimension by a shorter alias.
FILTER_ALIASES = {"product": "product_family", "customer": "customer_tier"}
SEGMENT_DRIVER_DEPTH = 15


def _condition(col: str = "condition_json") -> Column:
    return F.try_parse_json(F.col(col))


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _comparison(v: Column, path: str) -> tuple[Column, Column, Column]:
    """(present, operator, value) of a threshold-like condition at ``path``."""
    node = F.try_variant_get(v, path, "variant")
    obj = _is_object(node)
    bare = F.try_variant_get(v, path, "double")
    present = node.isNotNull() & ~F.coalesce(F.is_variant_null(node), F.lit(False))
    op = F.when(obj, F.coalesce(F.try_variant_get(v, f"{path}.operator", "string"), F.lit(">"))) \
        .when(present, F.lit(">"))
    value = F.when(obj, F.coalesce(F.try_variant_get(v, f"{path}.value", "double"), F.lit(0.0))) \
        .when(present, bare)
    return present, op, value


def rule_registry(registrations: DataFrame, taken: DataFrame | None = None) -> DataFrame:
    """Judge each registration; accepted rules get their parsed threshold.

    Checks, first failure wins: known KPI, a name of two or more characters,
    an http(s) URL, a JSON-object condition, then a name not already taken by
    an earlier accepted registration (by created_at, then id).  ``taken`` lists
    the names (column ``name``) of rules accepted in earlier batches.
    """
    v = _condition()
    url = F.lower(F.coalesce(F.col("webhook_url"), F.lit("")))
    checks = (F.when(~F.coalesce(F.col("trigger_kpi").isin(KPI_NAMES), F.lit(False)), "unknown_kpi")
              .when(F.coalesce(F.length(F.trim("name")), F.lit(0)) < 2, "bad_name")
              .when(~(url.startswith("http://") | url.startswith("https://")), "bad_url")
              .when(~_is_object(v), "bad_condition"))
    judged = registrations.withColumn("_pre", checks)
    first = Window.partitionBy("name", F.col("_pre").isNull()).orderBy("created_at", "id")
    judged = judged.withColumn("_n", F.row_number().over(first))
    used = F.col("_n") > 1
    if taken is not None:
        judged = judged.join(taken.select("name").distinct().withColumn("_taken", F.lit(True)), "name", "left")
        used = used | F.coalesce("_taken", F.lit(False))
    reason = F.when(F.col("_pre").isNotNull(), F.col("_pre")).when(used, "duplicate_name")
    _, op, value = _comparison(v, "$.threshold")
    accepted = reason.isNull()
    return judged.select(
        "id", "name", "trigger_kpi", accepted.alias("accepted"), reason.alias("reason"),
        (F.col("enabled") == 1).alias("enabled"),
        F.when(accepted, op).alias("threshold_op"), F.when(accepted, value).alias("threshold_value"),
        "created_at", "condition_json", "webhook_url")


def _dimension_key(key: Column) -> Column:
    """Lower-cased filter key with its alias resolved to the dimension name."""
    aliases = F.create_map(*[F.lit(x) for pair in FILTER_ALIASES.items() for x in pair])
    return F.coalesce(F.element_at(aliases, F.lower(key)), F.lower(key))


def _compare(lhs: Column, op: Column, rhs: Column) -> Column:
    return (F.when(op == ">=", lhs >= rhs).when(op == "<", lhs < rhs).when(op == "<=", lhs <= rhs)
            .when(op == "==", lhs == rhs).otherwise(lhs > rhs))


def rule_matches(rules: DataFrame, anomalies: DataFrame, drivers: DataFrame) -> DataFrame:
    """Pairs of anomaly and enabled, accepted rule on its KPI whose conditions all hold.

    ``drivers`` are the anomalies' top drivers (segment filters must each
    name one of them, ignoring case).  Rules are a short list and anomalies
    are per KPI-day, so the pairing join is small; the driver keys of each
    anomaly are gathered once as a set.
    """
    live = rules.where(F.col("accepted") & F.col("enabled"))
    v = _condition()
    t_present, t_op, t_val = _comparison(v, "$.threshold")
    s_present, s_op, s_val = _comparison(v, "$.anomaly_score")
    filters = F.try_variant_get(v, "$.segment_filters", "map<string,string>")
    filter_node = F.try_variant_get(v, "$.segment_filters", "variant")
    # Filters that are present but not a map of text can never be met.
    unreadable = (filter_node.isNotNull() & ~F.coalesce(F.is_variant_null(filter_node), F.lit(False))
                  & filters.isNull())
    live = live.select(F.col("id").alias("rule_id"), F.col("name").alias("rule_name"),
                       F.col("trigger_kpi").alias("kpi_name"),
                       t_present.alias("_tp"), t_op.alias("_to"), t_val.alias("_tv"),
                       s_present.alias("_sp"), s_op.alias("_so"), s_val.alias("_sv"),
                       F.coalesce(filters, F.create_map().cast("map<string,string>")).alias("_f"),
                       unreadable.alias("_bad_f"))
    keys = (drivers.groupBy("kpi_name", "date")
            .agg(F.collect_set(F.concat_ws("\u0001", F.lower("dimension"), F.lower("segment")))
                 .alias("_keys")))
    anom = anomalies.join(keys, ["kpi_name", "date"], "left")
    pairs = anom.join(live, "kpi_name")
    seg_ok = F.forall(F.map_entries("_f"), lambda e: F.array_contains(
        F.coalesce(F.col("_keys"), F.array().cast("array<string>")),
        F.concat_ws("\u0001", _dimension_key(e["key"]), F.lower(e["value"]))))
    ok = ((~F.col("_tp") | F.coalesce(_compare(F.col("value"), F.col("_to"), F.col("_tv")), F.lit(False)))
          & (~F.col("_sp") | F.coalesce(_compare(F.col("score"), F.col("_so"), F.col("_sv")), F.lit(False)))
          & seg_ok & ~F.col("_bad_f"))
    return pairs.where(ok).select("rule_id", "rule_name", "kpi_name", "date", "value", "score")


def rule_activity(registry: DataFrame, matches: DataFrame) -> DataFrame:
    """Accepted rules, newest first, with how often and when each matched: noisy and dead rules."""
    seen = matches.groupBy(F.col("rule_id").alias("id")).agg(
        F.count(F.lit(1)).alias("matches"), F.min("date").alias("first_match"), F.max("date").alias("last_match"))
    return (registry.where("accepted").join(seen, "id", "left")
            .select("id", "name", "trigger_kpi", "condition_json", "webhook_url", "enabled", "created_at",
                    F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"), "first_match", "last_match")
            .orderBy(F.col("created_at").desc(), F.col("id").desc()))


def alert_payloads(matches: DataFrame, anomalies: DataFrame, rules: DataFrame,
                   triggered_at: Column | None = None) -> DataFrame:
    """JSON alert per match with an idempotency key stable across runs."""
    triggered_at = triggered_at if triggered_at is not None else F.current_timestamp()
    cond = rules.select(F.col("id").alias("rule_id"), F.col("condition_json"), "webhook_url")
    joined = (matches.join(anomalies.select("kpi_name", "date", "baseline", "scenario_tag"),
                           ["kpi_name", "date"], "left")
              .join(cond, "rule_id", "left"))
    body = F.struct(
        F.col("rule_name").alias("automation_name"), F.col("kpi_name"),
        F.date_format("date", "yyyy-MM-dd").alias("date"), F.col("value"), F.col("baseline"),
        F.col("score").alias("anomaly_score"), F.col("scenario_tag"),
        F.try_parse_json("condition_json").alias("condition"),
        F.date_format(F.to_utc_timestamp(triggered_at, F.current_timezone()),
                      "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("triggered_at"))
    key = F.sha2(F.concat_ws("|", F.col("rule_id").cast("string"), F.col("kpi_name"),
                             F.date_format("date", "yyyy-MM-dd")), 256)
    return joined.select("rule_id", "kpi_name", "date", key.alias("idempotency_key"),
                         F.to_json(body, {"ignoreNullFields": "false"}).alias("payload"),
                         "webhook_url", "rule_name")


# --- delivery ---------------------------------------------------------------------------------

DISPATCH_SCHEMA = ("rule_id bigint, rule_name string, kpi_name string, date date, "
                   "idempotency_key string, payload string, status string, response_code int, "
                   "response_body string")
TIMEOUT_SECONDS = 7.0

Transport = Callable[[str, str, dict], tuple[int | None, str]]


def http_transport(url: str, payload: str, headers: dict) -> tuple[int | None, str]:
    """POST ``payload`` as JSON; returns (status code, body).  Raises on transport errors."""
    req = urllib.request.Request(url, data=payload.encode(), method="POST",
                                 headers={"Content-Type": "application/json", **headers})
    try:
        with urllib.request.urlopen(req, timeout=TIMEOUT_SECONDS) as resp:
            return resp.status, resp.read().decode(errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode(errors="replace")


def dry_run_transport(url: str, payload: str, headers: dict) -> tuple[int | None, str]:
    """Sends nothing: accepts every well-formed alert, for previews and rehearsals."""
    json.loads(payload)
    return 202, "dry run: not sent"


def dispatch(outbox: DataFrame, transport: Transport = http_transport) -> DataFrame:
    """Deliver each outbox row from the executors and record the outcome.

    2xx is ``success``, anything else ``failed``; the whole body is
    recorded; a transport error gives a null code and its message.  A task that
    runs again may have sent its alerts before it was lost, so it sends none of them and
    records them as ``unconfirmed``.  Each alert is posted at most once; the idempotency
    key travels as a header, for receivers that are told to expect an alert again.
    """
    # Ship this module's functions (the transports) with the task, so delivery
    # works on executors where the package is not installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get()
        again = task is not None and task.attemptNumber() > 0
        for pdf in batches:
            statuses, codes, bodies = [], [], []
            for url, payload, key in zip(pdf["webhook_url"], pdf["payload"], pdf["idempotency_key"]):
                if again:
                    statuses.append("unconfirmed")
                    codes.append(None)
                    bodies.append("an earlier attempt may have sent this alert")
                    continue
                try:
                    code, body = transport(url, payload, {"Idempotency-Key": key})
                except Exception as err:  # a failed delivery is an outcome, not a job failure
                    code, body = None, f"{type(err).__name__}: {err}"
                statuses.append("success" if code is not None and 200 <= code < 300 else "failed")
                codes.append(code)
                bodies.append(body or "")
            yield pd.DataFrame({
                "rule_id": pdf["rule_id"], "rule_name": pdf["rule_name"], "kpi_name": pdf["kpi_name"],
                "date": pdf["date"], "idempotency_key": pdf["idempotency_key"],
                "payload": pdf["payload"], "status": statuses,
                "response_code": pd.array(codes, dtype="Int32"), "response_body": bodies})
    cols = ["rule_id", "rule_name", "kpi_name", "date", "idempotency_key", "payload", "webhook_url"]
    # Without a shuffle here, only tasks are ever run again, and they know it.
    return outbox.select(*cols).mapInPandas(send, DISPATCH_SCHEMA)
