"""Declared schemas of the raw feeds, and a reader that enforces them.

Raw feeds keep text where the source system exports text (dates, money,
response minutes) so that bad cells reach the cleaning step and the contract
checks instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_SCHEMAS: dict[str, str] = {
    "dim_site": ("site_id bigint, site_name string"),
    "dim_customer": ("customer_id bigint, customer_name string, tier string"),
    "dim_carrier": ("carrier_id bigint, carrier_name string"),
    "dim_product": ("product_id bigint, product_family string"),
    "dim_category": ("category_id bigint, category_name string"),
    "fact_jobs": (
        "job_id string, date string, date_key bigint, site_id bigint, customer_id bigint, "
        "team_id bigint, carrier_id bigint, product_id bigint, value_gbp string, "
        "promised_date string, promised_date_key bigint, delivered_date string, "
        "delivered_date_key bigint, status string, priority string, duplicate_flag bigint, "
        "source_batch string"),
    "fact_comms": (
        "comm_id string, date string, date_key bigint, site_id bigint, customer_id bigint, "
        "category_id bigint, channel string, minutes_spent bigint, sla_sensitive_bool bigint, "
        "response_minutes string, breached_bool bigint, job_id string, carrier_id bigint, "
        "product_id bigint"),
    "fact_incidents": (
        "incident_id string, date string, date_key bigint, site_id bigint, job_id string, "
        "incident_type string, severity string, minutes_lost bigint, product_id bigint"),
    "fact_automation_events": (
        "event_id string, date string, date_key bigint, site_id bigint, event_type string, "
        "hours_saved double, gbp_saved double, notes string"),
    "automations": (
        "id bigint, name string, trigger_kpi string, condition_json string, "
        "webhook_url string, enabled int, created_at timestamp"),
    "api_requests": (
        "request_id string, requested_at timestamp, endpoint string, method string, "
        "role string, status_code int"),
    "feedback": (
        "id bigint, audit_id bigint, rating int, notes string, created_at timestamp"),
    "kpi_definition_changes": (
        "change_id bigint, kpi_name string, direction string, threshold_good double, "
        "threshold_bad double, owner_role string, refresh_cadence string, reason string, "
        "requested_at timestamp"),
    "questions": (
        "question_id string, question string, kpi_name string, date date, role string, "
        "asked_at timestamp"),
    "explain_audit": (
        "audit_id bigint, explained_at timestamp, kpi_name string, date date, role string, "
        "request_id string"),
}

DIMENSION_TABLES = ("dim_site", "dim_customer", "dim_carrier", "dim_product", "dim_category")
FACT_TABLES = ("fact_jobs", "fact_comms", "fact_incidents", "fact_automation_events")

#: Quotes are doubled, line breaks may stand inside quotes, and white space belongs to the value.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def table_path(raw_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{raw_dir.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, raw_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw feed with its declared schema; a missing feed is an error.

    ``fmt`` is ``parquet`` or ``csv`` (header row, one folder or file per
    feed).  CSV cells are read as text and cast to the declared types, so an
    unreadable number becomes null and is caught by the contract checks
    rather than failing the read.  CSV spells empty text and null the same
    way, so empty text cells arrive as null.
    """
    if fmt == "parquet":
        return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(raw_dir, name))
    if fmt == "csv":
        return read_csv_feed(spark, table_path(raw_dir, name, "csv"), name)
    raise ValueError(f"unsupported raw format: {fmt}")


def read_csv_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A header CSV feed as text columns cast to the feed's declared schema."""
    declared = [c.strip().split(" ", 1) for c in RAW_SCHEMAS[name].split(",")]
    # A fixed line separator keeps carriage returns inside values as they are.
    text = spark.read.options(**CSV_OPTIONS, lineSep="\n", mode="PERMISSIVE").csv(path)
    missing = [c for c, _ in declared if c not in text.columns]
    if missing:
        raise ValueError(f"{path} lacks columns: {', '.join(sorted(missing))}")
    return text.select(*[F.col(c).try_cast(t).alias(c) if t != "string" else F.nullif(F.col(c), F.lit("")).alias(c)
                         for c, t in declared])


def read_as_found(spark: SparkSession, raw_dir: str, name: str) -> DataFrame | None:
    """Read a feed with whatever schema it carries, or None when it cannot be read.

    Used by the column-contract check, which must report a feed that lost
    columns rather than fail on it.
    """
    try:
        return spark.read.parquet(table_path(raw_dir, name))
    except Exception:  # an absent or unreadable feed is reported, not raised
        return None


def feed_states(spark: SparkSession, raw_dir: str, names: tuple[str, ...], fmt: str = "parquet") -> dict[str, str]:
    """A digest of each feed's files, their sizes and times, to tell whether the feed changed; reads no file."""
    paths = [table_path(raw_dir, name, fmt) for name in names]
    files = spark.read.format("binaryFile").load(paths).select(
        F.regexp_extract("path", rf"/([^/]+)\.{fmt}(/[^/]*)?$", 1).alias("name"),
        F.concat_ws(" ", "path", "length", F.unix_micros("modificationTime")).alias("file"))
    digests = files.groupBy("name").agg(F.sha2(F.array_join(F.array_sort(F.collect_list("file")), "\n"), 256).alias("digest"))
    return {row["name"]: row["digest"] for row in digests.collect()}
