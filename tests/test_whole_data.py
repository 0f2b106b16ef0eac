"""Nothing is lost on the way: missing columns are reported, exports keep their text, replays their counts."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from kpiforge.operators import drivers, rules
from kpiforge.plans import jobs, prepare
from kpiforge.plans.mart import OpsMart
from tests.test_jobs import clean_feeds, write_feeds


def test_missing_columns_are_named_and_cost_quality(spark):
    feeds = clean_feeds(spark)
    feeds["fact_comms"] = feeds["fact_comms"].drop("channel", "response_minutes")
    feeds["dim_customer"] = feeds["dim_customer"].drop("tier")
    raw_dir = write_feeds(spark, feeds)
    report = {r.table_name: r for r in prepare.contract_report(spark, raw_dir).collect()}
    assert report["dim_customer"].details == "Missing columns: tier"
    assert report["fact_comms"].details == "Missing columns: channel, response_minutes"
    assert report["fact_jobs"].status == "passed"
    assert OpsMart(spark, raw_dir).dq_schema_drift.first().score == 70.0


def test_export_keeps_padding_quotes_and_line_breaks(spark):
    values = ["  padded ", 'say "hi", twice', "two\nlines", "back\\slash"]  # made up for the test
    path = tempfile.mkdtemp(prefix="kpiforge-csv-") + "/out"
    spark.createDataFrame([(v,) for v in values], "text string").write.options(**jobs.CSV_OPTIONS).csv(path)
    found = [r.text for r in spark.read.options(**jobs.CSV_OPTIONS).csv(path).collect()]
    assert sorted(found) == sorted(values)


def test_changes_that_cancel_out_have_no_shares(spark):
    day = dt.date(2026, 3, 20)
    rows = [("k", day, "site", name, target, 10.0, base, 10.0) for name, target, base in (
        ("a", 1.0, 2 / 3), ("b", 0.0, 1 / 6), ("c", 0.0, 1 / 6), ("d", 0.1 * 3, 0.3))]
    svb = spark.createDataFrame(rows, """kpi_name string, date date, dimension string, segment string, target_numerator double,
        target_denominator double, baseline_numerator double, baseline_denominator double""")
    for parts in (1, 4):
        shares = drivers.driver_contributions(svb.repartition(parts)).select("contribution_share").collect()
        assert {r.contribution_share for r in shares} == {0.0}


def test_whole_webhook_responses_are_recorded(spark):
    outbox = spark.createDataFrame([(1, "r", "k", dt.date(2026, 3, 2), "key", "{}", "http://x.invalid")],
                                   "rule_id bigint, rule_name string, kpi_name string, date date, idempotency_key string, "
                                   "payload string, webhook_url string")
    sent = rules.dispatch(outbox, lambda url, payload, headers: (200, "x" * 5000))
    assert sent.select(F.length("response_body")).first()[0] == 5000
