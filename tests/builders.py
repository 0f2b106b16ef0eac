"""Small raw feeds built inside tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kpiforge.sources.raw import RAW_SCHEMAS

RAW_FEEDS = ["dim_site", "dim_customer", "dim_carrier", "dim_product", "dim_category", "fact_jobs",
             "fact_comms", "fact_incidents", "fact_automation_events", "automations", "api_requests",
             "feedback"]


def key(day: dt.date) -> int:
    return int(day.strftime("%Y%m%d"))


def job(job_id, day, site=1, customer=1, carrier=1, product=1, promised=None, delivered=None,
        status="Delivered", dup=0, value="100.00"):
    promised = promised or day + dt.timedelta(days=2)
    return (job_id, day.isoformat(), key(day), site, customer, 1, carrier, product, value,
            promised.isoformat(), key(promised),
            delivered.isoformat() if delivered else None, key(delivered) if delivered else None,
            status, "Medium", dup, "batch-1")


def comm(comm_id, day, job_id=None, site=1, customer=1, category=1, sensitive=1, breached=0,
         response="30", minutes=10, carrier=1, product=1):
    return (comm_id, day.isoformat(), key(day), site, customer, category, "email", minutes, sensitive,
            response, breached, job_id, carrier, product)


def incident(incident_id, day, job_id=None, site=1, itype="Damage", severity="Low", lost=30, product=1):
    return (incident_id, day.isoformat(), key(day), site, job_id, itype, severity, lost, product)


def frames(spark: SparkSession, **rows) -> dict[str, DataFrame]:
    """Raw feeds from row lists; unnamed feeds get one-row dimensions or nothing."""
    defaults = {
        "dim_site": [(1, "North Depot"), (2, "South Depot")],
        "dim_customer": [(1, "Acme", "Gold"), (2, "Bolt", "Silver")],
        "dim_carrier": [(1, "Fastline"), (2, "Slowline")],
        "dim_product": [(1, "Glazing"), (2, "Roofing")],
        "dim_category": [(1, "Delay"), (2, "Damage claim")],
    }
    out = {}
    for name in RAW_FEEDS:
        data = rows.get(name, defaults.get(name, []))
        out[name] = spark.createDataFrame(data, RAW_SCHEMAS[name])
    return out
