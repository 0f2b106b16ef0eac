"""Facts stored by day: partial reads, late rows, withdrawals and failed loads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kpiforge.operators import clean
from kpiforge.plans import day_facts, jobs
from kpiforge.plans.day_facts import DayFacts
from kpiforge.plans.mart import OpsMart
from kpiforge.plans.stored import StoredMart, current_mart
from kpiforge.sources.raw import FACT_TABLES
from kpiforge.sources.store import TableStore
from tests.builders import comm, frames, incident, job
from tests.helpers import assert_same_rows
from tests.test_jobs import write_feeds

DAYS = [dt.date(2026, 3, 2) + dt.timedelta(days=i) for i in range(4)]
KEYS = [int(f"{day:%Y%m%d}") for day in DAYS]


def facts_of(feeds):
    return {name: feeds[name] for name in FACT_TABLES}


@pytest.fixture
def feeds(spark):
    return frames(
        spark, fact_jobs=[job(f"J{i}", day) for i, day in enumerate(DAYS[:3])] + [job("J0", DAYS[0])],
        fact_comms=[comm(f"C{i}", day, f"J{i}") for i, day in enumerate(DAYS[:3])],
        fact_incidents=[incident("I1", DAYS[1], "J1")])


def test_stored_results_equal_those_of_the_raw_feeds(spark, sf001):
    stored, raw = current_mart(spark, sf001), OpsMart(spark, sf001)
    for name in ("jobs", "comms", "incidents", "events", "calendar", "fact_days", "kpi_daily", "anomalies",
                 "segment_stats", "dq_checks"):
        assert_same_rows(getattr(stored, name).toPandas(), getattr(raw, name).toPandas())
    assert current_mart(spark, sf001).facts.version == stored.facts.version


def test_a_whole_load_sends_each_row_once_and_gathers_none_before(spark, feeds, monkeypatch):
    monkeypatch.setattr(day_facts, "PART_ROWS", 1)
    parts = day_facts.day_parts(feeds["fact_jobs"])
    assert parts == {KEYS[0]: 2}
    rows = clean.rows_to_store(feeds["fact_jobs"], "fact_jobs", parts)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange"):]
    assert_same_rows(rows.toPandas(), clean.rows_to_store(feeds["fact_jobs"], "fact_jobs").toPandas())


def test_a_what_if_rewrites_its_days_only_and_is_seen_by_no_other_reader(spark, feeds, tmp_path):
    facts = DayFacts(TableStore(spark, str(tmp_path)))
    facts.load(facts_of(feeds), "a")
    changed = feeds["fact_jobs"].withColumn("job_id", F.concat("job_id", F.lit("-changed")))
    trial = facts.what_if({"fact_jobs": changed}, [KEYS[1]])
    assert {row["job_id"] for row in trial.rows("fact_jobs").collect()} == {"J0", "J1-changed", "J2"}
    assert trial.summary("fact_days").count() == 3 and trial.rows("fact_comms").count() == 3
    assert [place for place, load in trial.places.items() if load == trial.version] == [("fact_jobs", KEYS[1])]
    for reader in (facts, DayFacts(TableStore(spark, str(tmp_path)))):
        assert reader.source == "a" and {row["job_id"] for row in reader.rows("fact_jobs").collect()} == {"J0", "J1", "J2"}


def test_a_question_about_one_day_reads_its_files_only(spark, feeds, tmp_path):
    facts = DayFacts(TableStore(spark, str(tmp_path)))
    facts.load(facts_of(feeds), "a")
    assert facts.rows("fact_jobs").count() == 3
    one = facts.rows("fact_jobs").where(F.col("date_key") == KEYS[1])
    assert [row["job_id"] for row in one.collect()] == ["J1"]
    scan = one._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() in (0, 1)
    assert "PartitionFilters: [" in scan.verboseStringWithOperatorId() and "date_key" in scan.verboseStringWithOperatorId()
    assert facts.rows("fact_automation_events").isEmpty()


def test_late_rows_touch_their_days_alone_and_repeats_change_nothing(spark, feeds, tmp_path):
    facts = DayFacts(TableStore(spark, str(tmp_path)))
    facts.load(facts_of(feeds), "a")
    first = facts.version
    late = frames(spark, fact_jobs=[job("J9", DAYS[1]), job("J1", DAYS[1])], fact_comms=[comm("C9", DAYS[3])])
    for _ in range(2):
        assert facts.add(facts_of(late), "b") == [KEYS[1], KEYS[3]]
        assert facts.places["fact_jobs", KEYS[0]] == facts.places["fact_comms", KEYS[1]] == first
        assert sorted(row["job_id"] for row in facts.rows("fact_jobs").collect()) == ["J0", "J1", "J2", "J9"]
    reopened = DayFacts(TableStore(spark, str(tmp_path)))
    assert (reopened.places, reopened.source) == (facts.places, "b")
    both = {name: feeds[name].unionByName(late[name]) for name in FACT_TABLES}
    again = OpsMart(spark, "unused", overrides=both)
    stored = StoredMart(reopened, "unused", "")
    for name in ("fact_days", "calendar"):
        assert_same_rows(getattr(stored, name).toPandas(), getattr(again, name).toPandas())

    facts.withdraw("fact_jobs", F.col("job_id") == "J0", KEYS, "c")
    assert sorted(row["job_id"] for row in facts.rows("fact_jobs").collect()) == ["J1", "J2", "J9"]
    assert ("fact_jobs", KEYS[0]) not in facts.places
    assert facts.add({"fact_jobs": feeds["fact_jobs"]}, "d") == KEYS[:3]
    assert facts.rows("fact_jobs").count() == 4


def test_a_failed_load_leaves_the_old_state(spark, feeds, tmp_path):
    facts = DayFacts(TableStore(spark, str(tmp_path)))
    facts.load(facts_of(feeds), "a")
    bad = feeds["fact_jobs"].withColumn("date", F.lit("not a date"))
    with pytest.raises(Exception, match="date"):
        facts.add({"fact_jobs": bad}, "b")
    assert facts.source == "a" and facts.rows("fact_jobs").count() == 3
    assert DayFacts(TableStore(spark, str(tmp_path))).version == facts.version


def test_changed_feeds_are_loaded_again(spark, feeds):
    folder = write_feeds(spark, feeds)
    assert current_mart(spark, folder).kpi_daily.select("date").distinct().count() == 3
    feeds["fact_jobs"].unionByName(frames(spark, fact_jobs=[job("J8", DAYS[3])])["fact_jobs"]).coalesce(1).write.mode(
        "overwrite").parquet(f"{folder}/fact_jobs.parquet")
    assert current_mart(spark, folder).kpi_daily.select("date").distinct().count() == 4


def test_withdrawn_batches_equal_a_mart_without_them(spark, sf0001):
    moved = {(r.kpi_name, r.date): r for r in jobs.batch_withdrawal(spark, sf0001).collect()}
    raw = OpsMart(spark, sf0001).raw("fact_jobs")
    gone = raw.where("date_key between 20260608 and 20260614 and endswith(source_batch, '-2')")
    assert not gone.isEmpty()
    rest = raw.where("not coalesce(date_key between 20260608 and 20260614 and endswith(source_batch, '-2'), false)")
    before = {(r.kpi_name, r.date): r for r in OpsMart(spark, sf0001).kpi_daily.collect()}
    after = {(r.kpi_name, r.date): r for r in OpsMart(spark, sf0001, overrides={"fact_jobs": rest}).kpi_daily.collect()}
    want = {key for key in before.keys() | after.keys()
            if key not in after or key not in before or after[key].value != before[key].value}
    assert moved.keys() == want and want
    for key, row in moved.items():
        assert row.change == ("restated" if key in after else "removed")
        assert row.value_before == before[key].value
        assert (row.value_after, row.status_after) == (
            (after[key].value, after[key].status) if key in after else (None, None))
