"""Queries of the preparation stage: clean layer, calendar, contracts, constraints.

Each function takes a SparkSession and the folder of raw feeds and returns a
DataFrame; nothing is computed until the caller runs an action.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.operators import contracts, scenarios
from kpiforge.plans.mart import OpsMart
from kpiforge.sources.raw import DIMENSION_TABLES, FACT_TABLES, read_as_found, read_raw


def clean_jobs(spark: SparkSession, raw_dir: str) -> DataFrame:
    return OpsMart(spark, raw_dir).jobs


def clean_comms(spark: SparkSession, raw_dir: str) -> DataFrame:
    return OpsMart(spark, raw_dir).comms


def clean_incidents(spark: SparkSession, raw_dir: str) -> DataFrame:
    return OpsMart(spark, raw_dir).incidents


def clean_automation_events(spark: SparkSession, raw_dir: str) -> DataFrame:
    return OpsMart(spark, raw_dir).events


def build_dim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    return OpsMart(spark, raw_dir).dim_date


def job_date_spine(spark: SparkSession, raw_dir: str) -> DataFrame:
    return OpsMart(spark, raw_dir).spine


def classify_events(spark: SparkSession, raw_dir: str, as_of: dt.date = scenarios.DEFAULT_CLASSIFY_AS_OF
                    ) -> DataFrame:
    m = OpsMart(spark, raw_dir)
    return scenarios.classify_events(m.jobs, m.comms, m.incidents, as_of)


def contract_required_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    frames = {t: read_as_found(spark, raw_dir, t) for t in contracts.INPUT_TABLES}
    return contracts.required_columns(spark, frames)


def contract_type_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = OpsMart(spark, raw_dir)
    return contracts.type_check({t: m.raw(t) for t in FACT_TABLES})


def contract_null_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = OpsMart(spark, raw_dir)
    return contracts.null_check({"fact_jobs": m.jobs, "fact_comms": m.comms,
                                 "fact_incidents": m.incidents, "fact_automation_events": m.events})


def contract_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = OpsMart(spark, raw_dir)
    return contracts.contract_report(spark, m.delivered_tables())


def key_uniqueness(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = OpsMart(spark, raw_dir)
    names = list(DIMENSION_TABLES) + list(FACT_TABLES) + ["automations", "feedback"]
    return contracts.key_uniqueness({t: m.raw(t) for t in names})


def foreign_key_orphans(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = OpsMart(spark, raw_dir)
    return contracts.foreign_key_orphans({t: m.raw(t) for t in list(DIMENSION_TABLES) + list(FACT_TABLES)})


def csv_ingest(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Load all feeds from header CSV files and report rows, filled cells and text length per column.

    Quoted line breaks are kept, so a file is read by one task: deliver large feeds as several files.
    """
    reports = []
    for name in DIMENSION_TABLES + FACT_TABLES:
        feed = read_raw(spark, csv_dir, name, "csv")
        columns = [F.struct(
            F.lit(c).alias("column_name"), F.count(F.col(c)).alias("filled"),
            (F.coalesce(F.sum(F.length(c)), F.lit(0)) if kind == "string" else F.lit(None)).cast("bigint")
            .alias("characters")) for c, kind in feed.dtypes]
        reports.append(feed.agg(F.count(F.lit(1)).alias("row_count"), F.array(*columns).alias("_c"))
                       .select(F.lit(name).alias("table_name"), "row_count", F.inline("_c"))
                       .select("table_name", "column_name", "row_count", "filled", "characters"))
    return reduce(DataFrame.unionAll, reports)
