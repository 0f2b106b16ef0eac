"""Conform raw feeds into the clean layer and build the calendar.

Each cleaner drops exact repeated rows (rows equal in every raw column), keeps
the contract columns with their contract types, and fails the job on an event
date that does not parse.  Flagged ``-DUP`` copies are distinct rows and stay:
duplicates are read from the source's flag, never guessed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.functions.scalars import (
    date_to_key,
    optional_date,
    parse_plain_number,
    parse_whole_number,
    required_date,
)

# Contract columns of each clean table, in contract order, with their types.
CLEAN_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "fact_jobs": [
        ("job_id", "string"), ("date_key", "int"), ("site_id", "bigint"),
        ("customer_id", "bigint"), ("team_id", "bigint"), ("carrier_id", "bigint"),
        ("product_id", "bigint"), ("value_gbp", "double"), ("promised_date_key", "int"),
        ("delivered_date_key", "int"), ("status", "string"), ("priority", "string"),
        ("duplicate_flag", "bigint"), ("source_batch", "string"),
    ],
    "fact_comms": [
        ("comm_id", "string"), ("date_key", "int"), ("site_id", "bigint"),
        ("customer_id", "bigint"), ("category_id", "bigint"), ("channel", "string"),
        ("minutes_spent", "bigint"), ("sla_sensitive_bool", "int"),
        ("response_minutes", "bigint"), ("breached_bool", "int"), ("job_id", "string"),
        ("carrier_id", "bigint"), ("product_id", "bigint"),
    ],
    "fact_incidents": [
        ("incident_id", "string"), ("date_key", "int"), ("site_id", "bigint"),
        ("job_id", "string"), ("incident_type", "string"), ("severity", "string"),
        ("minutes_lost", "bigint"), ("product_id", "bigint"),
    ],
    "fact_automation_events": [
        ("event_id", "string"), ("date_key", "int"), ("site_id", "bigint"),
        ("event_type", "string"), ("hours_saved", "double"), ("gbp_saved", "double"),
        ("notes", "string"),
    ],
    "dim_date": [
        ("date_key", "int"), ("date", "date"), ("week", "int"), ("month", "int"),
        ("quarter", "int"), ("day_name", "string"),
    ],
    "dim_site": [("site_id", "bigint"), ("site_name", "string")],
    "dim_customer": [("customer_id", "bigint"), ("customer_name", "string"), ("tier", "string")],
    "dim_carrier": [("carrier_id", "bigint"), ("carrier_name", "string")],
    "dim_product": [("product_id", "bigint"), ("product_family", "string")],
    "dim_category": [("category_id", "bigint"), ("category_name", "string")],
}

# Columns allowed to be null after cleaning; every other contract column is required.
NULLABLE_COLUMNS = {("fact_jobs", "delivered_date_key"), ("fact_automation_events", "notes")}


# Text columns of each fact whose dates belong in the calendar.
OBSERVED_DATES = {"fact_jobs": ["date", "promised_date", "delivered_date"], "fact_comms": ["date"],
                  "fact_incidents": ["date"], "fact_automation_events": ["date"]}


def _conform(df: DataFrame, table: str, overrides: dict[str, Column], extra: tuple[Column, ...] = ()) -> DataFrame:
    cols = []
    for name, dtype in CLEAN_COLUMNS[table]:
        expr = overrides.get(name, F.col(name))
        cols.append(expr.cast(dtype).alias(name))
    return df.select(*cols, *extra)


def _checked_key(date_text: str, key: str, label: str) -> Column:
    """The raw key, guarded so that an unparseable text date fails the job.

    The guard rides on the key column, so it runs whenever the key is used.
    """
    return F.when(required_date(F.col(date_text), label).isNotNull(), F.col(key))


def conformed_rows(raw: DataFrame, table: str, extra: tuple[Column, ...] = ()) -> DataFrame:
    """Contract columns of a raw fact with date checks, without dropping repeated rows.

    For consumers that only count distinct ids or collect distinct keys,
    where exact repeated rows cannot change the result: they skip the
    full-row de-duplication shuffle.
    """
    overrides = {"date_key": _checked_key("date", "date_key", f"{table}.date")}
    if table == "fact_jobs":
        overrides["promised_date_key"] = _checked_key("promised_date", "promised_date_key",
                                                      "fact_jobs.promised_date")
        overrides["value_gbp"] = parse_plain_number(F.col("value_gbp"))
    if table == "fact_comms":
        overrides["response_minutes"] = parse_whole_number(F.col("response_minutes"))
    return _conform(raw, table, overrides, extra)


def rows_to_store(raw: DataFrame, table: str, day_parts: dict[int, int] | None = None) -> DataFrame:
    """Distinct clean rows with a hash of all their raw columns and the calendar dates they mention.

    With ``day_parts`` the rows come out dealt by day, and the days it names in as many parts.  Equal rows
    meet in the same part, so one shuffle serves both the search for repeated rows and the storing by day, and
    no task gathers distinct rows before it.
    """
    columns = raw.columns
    row_hash = F.xxhash64(*columns)
    if day_parts is not None:
        known = F.create_map(*(F.lit(x) for pair in day_parts.items() for x in pair)).cast("map<bigint,int>")
        parts = F.coalesce(F.element_at(known, F.coalesce("date_key", F.lit(0))), F.lit(1))
        raw = raw.withColumn("_part", F.pmod(row_hash, parts)).repartition("date_key", "_part")
    dates = F.array_compact(F.array(*[optional_date(F.col(c)) for c in OBSERVED_DATES[table]]))
    return conformed_rows(raw.distinct(), table, (row_hash.alias("row_hash"), dates.alias("seen_dates")))


def clean_jobs(raw_jobs: DataFrame) -> DataFrame:
    """Distinct raw jobs with parsed money and checked booking and promise dates."""
    return _conform(raw_jobs.distinct(), "fact_jobs", {
        "date_key": _checked_key("date", "date_key", "fact_jobs.date"),
        "promised_date_key": _checked_key("promised_date", "promised_date_key",
                                          "fact_jobs.promised_date"),
        "value_gbp": parse_plain_number(F.col("value_gbp")),
    })


def clean_comms(raw_comms: DataFrame) -> DataFrame:
    """Distinct raw comms with response minutes read as whole numbers."""
    return _conform(raw_comms.distinct(), "fact_comms", {
        "date_key": _checked_key("date", "date_key", "fact_comms.date"),
        "response_minutes": parse_whole_number(F.col("response_minutes")),
    })


def clean_incidents(raw_incidents: DataFrame) -> DataFrame:
    """Distinct raw incidents, columns as given."""
    return _conform(raw_incidents.distinct(), "fact_incidents", {
        "date_key": _checked_key("date", "date_key", "fact_incidents.date"),
    })


def clean_automation_events(raw_events: DataFrame) -> DataFrame:
    """Distinct raw automation events, columns as given."""
    return _conform(raw_events.distinct(), "fact_automation_events", {
        "date_key": _checked_key("date", "date_key", "fact_automation_events.date"),
    })


def build_dim_date(raw_jobs: DataFrame, raw_comms: DataFrame, raw_incidents: DataFrame,
                   raw_events: DataFrame) -> DataFrame:
    """Calendar of every date observed in the feeds, with calendar attributes.

    Dates come from the jobs' booking, promise and delivery text and from the
    event dates of the other feeds; text that does not parse is ignored, and
    days without activity are absent.  Each feed is scanned once, and the
    distinct dates are partially aggregated before the single shuffle.
    """
    def observed(df: DataFrame, table: str) -> DataFrame:
        parsed = F.array(*[optional_date(F.col(c)) for c in OBSERVED_DATES[table]])
        return df.select(F.explode(parsed).alias("date"))

    return calendar_of(observed(raw_jobs, "fact_jobs").unionByName(observed(raw_comms, "fact_comms"))
                       .unionByName(observed(raw_incidents, "fact_incidents"))
                       .unionByName(observed(raw_events, "fact_automation_events")))


def calendar_of(dates: DataFrame) -> DataFrame:
    """Calendar attributes of the distinct dates in ``date``."""
    dates = dates.where(F.col("date").isNotNull()).distinct()
    return dates.select(
        date_to_key(F.col("date")).alias("date_key"),
        F.col("date"),
        F.weekofyear("date").alias("week"),
        F.month("date").alias("month"),
        F.quarter("date").alias("quarter"),
        F.date_format("date", "EEEE").alias("day_name"),
    )


def calendar_with_job_flag(dim_date: DataFrame, job_keys: DataFrame) -> DataFrame:
    """The calendar with ``has_job``: whether any job carries the day's ``date_key``.

    Lets one stored table serve both the calendar and the job-date spine.
    """
    keys = job_keys.select("date_key").distinct().withColumn("has_job", F.lit(True))
    return (dim_date.join(keys, "date_key", "left")
            .withColumn("has_job", F.coalesce("has_job", F.lit(False))))


def job_date_spine(dim_date: DataFrame, job_keys: DataFrame) -> DataFrame:
    """Calendar dates with at least one job: the grain of every daily KPI.

    ``job_keys`` holds the ``date_key`` of jobs (repeats allowed).
    """
    return dim_date.join(job_keys, "date_key", "left_semi").select("date", "date_key")
