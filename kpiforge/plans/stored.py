"""The mart read from its stored tables instead of the raw feeds.

The facts are stored by day, cleaned and without repeated rows, and small results such as the
KPI table are stored with the version of the data they come from.  ``current_mart`` looks at the
sizes and times of the feed files and loads them again only if they changed.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kpiforge.operators import clean, daily
from kpiforge.operators.quality import DEFAULT_AS_OF
from kpiforge.plans.day_facts import DayFacts
from kpiforge.plans.mart import OpsMart
from kpiforge.sources.raw import DIMENSION_TABLES, FACT_TABLES, feed_states
from kpiforge.sources.store import TableStore

#: Feeds that the stored results depend on beside the facts.
OTHER_FEEDS = DIMENSION_TABLES + ("api_requests", "feedback")


class StoredMart(OpsMart):
    """``context`` names everything beside the stored facts that results depend on."""

    def __init__(self, facts: DayFacts, raw_dir: str, context: str, as_of: dt.date = DEFAULT_AS_OF,
                 overrides: dict[str, DataFrame] | None = None):
        super().__init__(facts.spark, raw_dir, as_of, overrides=overrides)
        self.facts, self.context = facts, context
        self._key = f"{facts.version}-{hashlib.sha256(f'{context} {as_of}'.encode()).hexdigest()[:16]}"

    def keep(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        found = self.facts.store.kept(name, self._key)
        return self.facts.store.keep(name, self._key, build()) if found is None else found

    def rows_for_distinct(self, table: str) -> DataFrame:
        return self.facts.rows(table).select(*(name for name, _ in clean.CLEAN_COLUMNS[table]))

    @cached_property
    def jobs(self) -> DataFrame:
        return self.rows_for_distinct("fact_jobs")

    @cached_property
    def comms(self) -> DataFrame:
        return self.rows_for_distinct("fact_comms")

    @cached_property
    def incidents(self) -> DataFrame:
        return self.rows_for_distinct("fact_incidents")

    @cached_property
    def events(self) -> DataFrame:
        return self.rows_for_distinct("fact_automation_events")

    @cached_property
    def calendar(self) -> DataFrame:
        return self.facts.summary("calendar")

    @cached_property
    def fact_days(self) -> DataFrame:
        return self.facts.summary("fact_days")

    @cached_property
    def jobs_by_day(self) -> DataFrame:
        return self.fact_days.select(*daily.jobs_daily(self.jobs).columns)

    @cached_property
    def comms_by_day(self) -> DataFrame:
        return self.fact_days.select(*daily.comms_daily(self.comms).columns)

    @cached_property
    def incidents_by_day(self) -> DataFrame:
        return self.fact_days.select(*daily.incidents_daily(self.incidents).columns)

    @cached_property
    def events_by_day(self) -> DataFrame:
        return self.fact_days.select(*daily.events_daily(self.events).columns)


def fact_source(states: dict[str, str]) -> str:
    return " ".join(states.get(name, "") for name in FACT_TABLES)


def other_source(states: dict[str, str]) -> str:
    return " ".join(states.get(name, "") for name in OTHER_FEEDS)


def current_mart(spark: SparkSession, raw_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> StoredMart:
    """The stored mart of a folder of raw feeds, loaded first if its facts changed or were never loaded."""
    states = feed_states(spark, raw_dir, FACT_TABLES + OTHER_FEEDS)
    facts = DayFacts(TableStore.for_input(spark, raw_dir))
    if facts.source != fact_source(states):
        raw = OpsMart(spark, raw_dir)
        facts.load({name: raw.raw(name) for name in FACT_TABLES}, fact_source(states))
    return StoredMart(facts, raw_dir, other_source(states), as_of)
