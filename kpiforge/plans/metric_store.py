"""Queries of the metric store: KPI definitions, who may see them and what a change would do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpiforge.operators import access, kpis
from kpiforge.plans.mart import OpsMart
from kpiforge.plans.stored import current_mart
from kpiforge.sources.store import TableStore


def changed_definitions(mart: OpsMart) -> DataFrame:
    return kpis.apply_definition_changes(mart.definitions, mart.raw("kpi_definition_changes"))


def kpi_definitions(spark: SparkSession, raw_dir: str, role: str = "exec") -> DataFrame:
    """Apply the batch of definition changes, store the result and list what ``role`` may read.

    The result is stored as ``metric_store``; ``kpi_definitions`` keeps the definitions that the
    loaded KPI table was judged by.
    """
    store = TableStore.for_input(spark, raw_dir)
    store.replace("metric_store", changed_definitions(OpsMart(spark, raw_dir)))
    return access.definitions_for_role(store.read("metric_store"), role).select("kpi_name", *kpis.DEFINITION_CHANGE)


def metrics_by_role(spark: SparkSession, raw_dir: str) -> DataFrame:
    return access.metrics_by_role(changed_definitions(OpsMart(spark, raw_dir)))


def definition_impact(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily KPI statuses that the batch of definition changes would alter, before it goes live."""
    m = current_mart(spark, raw_dir)
    return kpis.definition_impact(m.kpi_daily, m.definitions, changed_definitions(m))
