"""The operations mart as a lazily built graph of DataFrames.

``OpsMart`` reads the raw feeds of one input folder with their declared
schemas and exposes every derived table as an attribute.  Nothing runs until
an action: each attribute only extends the logical plan, and frames that
several outputs share (the clean facts, the per-day counters, the KPI table)
are defined once, so Spark reuses their exchanges inside a query.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.operators import (anomaly, clean, daily, drivers, explain, governance, kpis, quality,
                                rules, star)
from kpiforge.sources.raw import read_as_found, read_raw
from kpiforge.sources.store import materialize


class OpsMart:
    def __init__(self, spark: SparkSession, raw_dir: str, as_of: dt.date = quality.DEFAULT_AS_OF,
                 audit_ids: DataFrame | None = None, registry: DataFrame | None = None,
                 overrides: dict[str, DataFrame] | None = None, raw_format: str = "parquet"):
        self.spark = spark
        self.raw_format = raw_format
        self.raw_dir = raw_dir
        self.as_of = as_of
        self.audit_ids = audit_ids
        self.registry = registry
        self._overrides = overrides or {}

    def keep(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Store a small result that several outputs read."""
        return materialize(build(), name)

    def raw(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return read_raw(self.spark, self.raw_dir, name, self.raw_format)

    # clean layer ---------------------------------------------------------------------------
    @cached_property
    def jobs(self) -> DataFrame:
        return clean.clean_jobs(self.raw("fact_jobs"))

    @cached_property
    def comms(self) -> DataFrame:
        return clean.clean_comms(self.raw("fact_comms"))

    @cached_property
    def incidents(self) -> DataFrame:
        return clean.clean_incidents(self.raw("fact_incidents"))

    @cached_property
    def events(self) -> DataFrame:
        return clean.clean_automation_events(self.raw("fact_automation_events"))

    @cached_property
    def calendar(self) -> DataFrame:
        """Calendar plus a job-day flag (materialized: one row per observed day).

        One job scans the feeds once and serves both the calendar and the
        job-date spine; job date keys come from date-checked raw rows, since
        dropping repeated rows cannot change that set.
        """
        dim_date = clean.build_dim_date(self.raw("fact_jobs"), self.raw("fact_comms"),
                                        self.raw("fact_incidents"), self.raw("fact_automation_events"))
        job_keys = self.rows_for_distinct("fact_jobs").select("date_key")
        return self.keep("calendar", lambda: clean.calendar_with_job_flag(dim_date, job_keys))

    @cached_property
    def dim_date(self) -> DataFrame:
        return self.calendar.drop("has_job")

    @cached_property
    def spine(self) -> DataFrame:
        """Job dates: the grain of every daily KPI."""
        return self.calendar.where("has_job").select("date", "date_key")

    @cached_property
    def fact_days(self) -> DataFrame:
        """Counters of all four facts per date_key (materialized: one row per day).

        The whole-mart outputs (KPI table, quality scores) read every fact, and
        Spark cannot reuse one fact's de-duplication across branches that
        prune different columns, so the counters are stored once.
        """
        return self.keep("fact_days", lambda: daily.fact_days(self.jobs, self.comms, self.incidents, self.events))

    @cached_property
    def jobs_by_day(self) -> DataFrame:
        """Job counters per date_key (one row per day)."""
        return daily.jobs_daily(self.jobs)

    @cached_property
    def comms_by_day(self) -> DataFrame:
        """Comm counters per date_key (one row per day)."""
        return daily.comms_daily(self.comms)

    @cached_property
    def incidents_by_day(self) -> DataFrame:
        """Incident counters per date_key (one row per day)."""
        return daily.incidents_daily(self.incidents)

    @cached_property
    def events_by_day(self) -> DataFrame:
        """Automation savings per date_key (one row per day)."""
        return daily.events_daily(self.events)

    def rows_for_distinct(self, table: str) -> DataFrame:
        """Conformed rows of a fact with repeats kept, for distinct-count consumers only."""
        return clean.conformed_rows(self.raw(table), table)

    def dim(self, name: str) -> DataFrame:
        return self.raw(name)

    def clean_tables(self) -> dict[str, DataFrame]:
        """The ten clean-layer tables under their mart names."""
        out = {"fact_jobs": self.jobs, "fact_comms": self.comms, "fact_incidents": self.incidents,
               "fact_automation_events": self.events, "dim_date": self.dim_date}
        for name in ("dim_site", "dim_customer", "dim_carrier", "dim_product", "dim_category"):
            out[name] = self.dim(name)
        return out

    def delivered_tables(self) -> dict[str, DataFrame]:
        """The clean-layer tables without the columns that their feeds lack, for checks of the schema.

        Reading with the declared schema fills such columns with nulls.
        """
        out = self.clean_tables()
        if self.raw_format == "parquet":
            for name in out.keys() - self._overrides.keys() - {"dim_date"}:
                found = read_as_found(self.spark, self.raw_dir, name)
                have = set(found.columns) if found is not None else set()
                out[name] = out[name].drop(*(c for c in self.raw(name).columns if c not in have))
        return out

    # per-day counters ----------------------------------------------------------------------
    @cached_property
    def spine_daily(self) -> DataFrame:
        """Per job date counters of jobs, comms and incidents."""
        return daily.spine_daily(self.spine, self.fact_days)

    # quality -------------------------------------------------------------------------------
    @cached_property
    def dq_parts(self) -> DataFrame:
        return quality.dq_parts(self.spine_daily)

    @cached_property
    def dq_daily_score(self) -> DataFrame:
        return quality.dq_daily_score(self.dq_parts)

    @cached_property
    def dq_freshness(self) -> DataFrame:
        return quality.dq_freshness(self.dim_date, self.as_of)

    @cached_property
    def dq_schema_drift(self) -> DataFrame:
        expected = {t: [c for c, _ in clean.CLEAN_COLUMNS[t]] for t in quality.DRIFT_TABLES}
        return quality.dq_schema_drift(self.spark, self.delivered_tables(), expected)

    @cached_property
    def dq_checks(self) -> DataFrame:
        return quality.dq_checks(self.dq_parts, self.dq_freshness, self.dq_schema_drift)

    @cached_property
    def dq_overall(self) -> DataFrame:
        return quality.dq_overall_score(self.dq_daily_score, self.dq_freshness, self.dq_schema_drift)

    # usage and feedback --------------------------------------------------------------------
    @cached_property
    def usage_log(self) -> DataFrame:
        return governance.usage_log(self.raw("api_requests"))

    @cached_property
    def feedback_judged(self) -> DataFrame:
        return governance.feedback_ingest(self.raw("feedback"), self.audit_ids)

    # KPIs ----------------------------------------------------------------------------------
    @cached_property
    def definitions(self) -> DataFrame:
        return kpis.kpi_definitions(self.spark)

    @cached_property
    def kpi_wide(self) -> DataFrame:
        """Unrounded values of the twelve KPIs per job date (materialized: one row per day)."""
        comm_minutes_7d = daily.trailing_sums(self.fact_days.select("date_key", "comm_minutes"),
                                              ["comm_minutes"], 7, self.spine)
        wide = kpis.kpi_wide(
            self.spine_daily, comm_minutes_7d, self.automation_savings, self.dq_daily_score,
            self.dq_overall, kpis.framework_adoption_pct(self.definitions),
            kpis.requests_per_day(self.usage_log, self.spine),
            kpis.mean_rating_per_day(self.feedback_judged.where("accepted"), self.spine))
        return wide

    @cached_property
    def automation_savings(self) -> DataFrame:
        return kpis.automation_savings(self.fact_days.select("date_key", "hours_saved", "gbp_saved"),
                                       self.spine)

    @cached_property
    def kpi_daily(self) -> DataFrame:
        """The governed long KPI table (materialized: KPIs x days rows)."""
        return self.keep("kpi_daily", lambda: kpis.kpi_long(self.kpi_wide, self.definitions))

    # anomalies -----------------------------------------------------------------------------
    def scored(self, window_days: int = 14, min_history: int = 14) -> DataFrame:
        return anomaly.rolling_median_mad(self.kpi_daily, window_days, min_history)

    def detect(self, threshold: float = 3.0, window_days: int = 14, min_history: int = 14,
               kpi_names: list[str] | None = None) -> DataFrame:
        return anomaly.detect_anomalies(self.scored(window_days, min_history), threshold, kpi_names,
                                        self.registry)

    @cached_property
    def anomalies(self) -> DataFrame:
        """Anomalies at the default settings (materialized: at most one row per KPI and day)."""
        return self.keep("anomalies", lambda: self.detect())

    # star and segment statistics -------------------------------------------------------------
    def _dims(self):
        return (self.dim("dim_site"), self.dim("dim_customer"), self.dim("dim_category"),
                self.dim("dim_carrier"), self.dim("dim_product"))

    @cached_property
    def comms_star(self) -> DataFrame:
        sites, customers, categories, carriers, products = self._dims()
        return star.comms_star(self.comms, self.dim_date, sites, customers, categories, carriers,
                               products, self.incidents)

    @cached_property
    def jobs_star(self) -> DataFrame:
        sites, customers, categories, carriers, products = self._dims()
        return star.jobs_star(self.jobs, self.dim_date, sites, customers, carriers, products,
                              categories, self.comms, self.incidents)

    @cached_property
    def sla_segment_stats(self) -> DataFrame:
        sites, customers, categories, carriers, products = self._dims()
        return star.sla_segment_stats(self.comms, self.dim_date, sites, customers, categories,
                                      carriers, products, self.incidents)

    @cached_property
    def exception_segment_stats(self) -> DataFrame:
        """Distinct counts only, so the star is built from rows with repeats kept."""
        sites, customers, categories, carriers, products = self._dims()
        rows = star.jobs_star(self.rows_for_distinct("fact_jobs"), self.dim_date, sites, customers,
                              carriers, products, categories, self.rows_for_distinct("fact_comms"),
                              self.rows_for_distinct("fact_incidents"))
        return star.exception_segment_stats(rows)

    @cached_property
    def segment_stats(self) -> DataFrame:
        """Both rate KPIs' per-day segment counts (materialized: days x segments rows)."""
        sla = self.sla_segment_stats.withColumn("kpi_name", F.lit(drivers.SLA_KPI))
        exc = self.exception_segment_stats.withColumn("kpi_name", F.lit(drivers.EXCEPTION_KPI))
        return self.keep("segment_stats", lambda: sla.unionByName(exc))

    def segment_changes(self, baseline_days: int = 14) -> DataFrame:
        """Every segment's counts of a day against its mean over the days before."""
        return drivers.segment_vs_baseline(self.segment_stats, self.spine_keys, baseline_days)

    @cached_property
    def spine_keys(self) -> DataFrame:
        return self.spine

    @cached_property
    def driver_contributions(self) -> DataFrame:
        return self.keep("contributions", lambda: drivers.driver_contributions(self.segment_changes()))

    @cached_property
    def driver_evidence(self) -> DataFrame:
        return drivers.driver_evidence(self.driver_contributions)

    def sla_top_drivers(self, top_n: int = 3) -> DataFrame:
        return drivers.rate_top_drivers(self.driver_contributions, drivers.SLA_KPI,
                                        drivers.SLA_WEIGHTS, top_n)

    def exception_top_drivers(self, top_n: int = 3) -> DataFrame:
        return drivers.rate_top_drivers(self.driver_contributions, drivers.EXCEPTION_KPI,
                                        drivers.EXCEPTION_WEIGHTS, top_n, pinned_dimension="product_family")

    @cached_property
    def dq_site_days(self) -> DataFrame:
        return drivers.dq_site_days(self.jobs, self.dim_date, self.dim("dim_site"))

    def dq_top_drivers(self, top_n: int = 3) -> DataFrame:
        return drivers.dq_top_drivers(self.dq_site_days, self.spine_keys, top_n)

    def top_drivers(self, top_n: int = 3) -> DataFrame:
        return drivers.top_drivers(self.sla_top_drivers(top_n), self.exception_top_drivers(top_n),
                                   self.dq_top_drivers(top_n))

    # explanations ----------------------------------------------------------------------------
    @cached_property
    def snapshot(self) -> DataFrame:
        return explain.kpi_snapshot(self.kpi_daily, self.anomalies)

    @cached_property
    def anomaly_drivers(self) -> DataFrame:
        """Top three drivers of every default anomaly."""
        return self.top_drivers(3).join(self.anomalies.select("kpi_name", "date"),
                                        ["kpi_name", "date"], "left_semi")

    @cached_property
    def expected_impact(self) -> DataFrame:
        return explain.expected_impact(self.anomaly_drivers)

    @cached_property
    def recommended_actions(self) -> DataFrame:
        return explain.recommended_actions(self.expected_impact)

    def explain_targets(self, targets: DataFrame, top_n: int = 3) -> DataFrame:
        """Explanations of arbitrary (kpi_name, date, request_id) targets."""
        keys = targets.select("kpi_name", "date").distinct()
        drv = self.top_drivers(top_n).join(keys, ["kpi_name", "date"], "left_semi")
        acts = explain.recommended_actions(explain.expected_impact(drv))
        ev = self.driver_evidence.join(keys, ["kpi_name", "date"], "left_semi")
        return explain.explain(targets, self.snapshot, drv, acts, ev)

    def worst_sla_segments(self) -> DataFrame:
        return explain.worst_sla_segments(self.comms, self.dim("dim_site"), self.dim("dim_customer"),
                                          self.spine_keys)

    def worst_exception_segments(self) -> DataFrame:
        return explain.worst_exception_segments(
            self.rows_for_distinct("fact_jobs"), self.dim("dim_site"), self.dim("dim_product"),
            self.rows_for_distinct("fact_incidents"), self.spine_keys)

    # rules -----------------------------------------------------------------------------------
    @cached_property
    def rule_registry(self) -> DataFrame:
        return rules.rule_registry(self.raw("automations"))

    @cached_property
    def rule_matches(self) -> DataFrame:
        return self.match_rules(self.rule_registry)

    def match_rules(self, registry: DataFrame) -> DataFrame:
        """Matches of the default anomalies with the rules of ``registry``."""
        drv = self.top_drivers(rules.SEGMENT_DRIVER_DEPTH).join(
            self.anomalies.select("kpi_name", "date"), ["kpi_name", "date"], "left_semi")
        return rules.rule_matches(registry, self.anomalies, drv)
