"""Column contracts of the clean layer, and key and reference constraints.

Contracts are checked with one aggregate per table: every type and null
count of a table comes out of a single scan.  Only the per-table verdicts
(a handful of rows) ever reach the Spark driver, to decide whether a load
may go on.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.scalars import PLAIN_NUMBER
from kpiforge.operators.clean import CLEAN_COLUMNS, NULLABLE_COLUMNS

CHECKED_TABLES = ["fact_jobs", "fact_comms", "fact_incidents", "fact_automation_events", "dim_date",
                  "dim_site", "dim_customer", "dim_carrier", "dim_product", "dim_category"]
INPUT_TABLES = ["dim_site", "dim_customer", "dim_carrier", "dim_product", "dim_category",
                "fact_jobs", "fact_comms", "fact_incidents", "fact_automation_events"]
WHOLE_TYPES = ("int", "bigint")
DECIMAL_TYPES = ("double",)


def expected_kind(dtype: str) -> str | None:
    """Contract kind of a column type: 'int', 'float', or None for text and dates."""
    if dtype in WHOLE_TYPES:
        return "int"
    if dtype in DECIMAL_TYPES:
        return "float"
    return None


def contract_columns(table: str) -> list[tuple[str, str]]:
    return CLEAN_COLUMNS[table]


def required_columns(spark: SparkSession, frames: dict[str, DataFrame | None]) -> DataFrame:
    """Per expected table: whether it could be read and the contract columns it lacks."""
    rows = []
    for table in INPUT_TABLES:
        df = frames.get(table)
        expected = [c for c, _ in contract_columns(table)]
        present = df is not None
        have = set(df.columns) if present else set()
        rows.append((table, present, sorted(c for c in expected if c not in have)))
    return spark.createDataFrame(rows, "table_name string, present boolean, missing array<string>")


def _not_numeric(col) -> F.Column:
    """True for a non-null cell whose trimmed text is not a plain decimal number."""
    return col.isNotNull() & ~F.trim(col.cast("string")).rlike(PLAIN_NUMBER)


def type_check(raw_frames: dict[str, DataFrame]) -> DataFrame:
    """Per raw fact and numeric contract column: non-null values that are not numbers."""
    out = None
    for table, df in raw_frames.items():
        checks = []
        for name, dtype in contract_columns(table):
            kind = expected_kind(dtype)
            if kind is None or name not in df.columns:
                continue
            is_text = dict(df.dtypes)[name] == "string"
            bad = F.count_if(_not_numeric(F.col(name))) if is_text else F.lit(0)
            checks.append((name, kind, bad))
        if not checks:
            continue
        agg = df.agg(*[b.cast("bigint").alias(f"c{i}") for i, (_, _, b) in enumerate(checks)])
        stacked = agg.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(n).alias("column_name"),
                     F.lit(k).alias("expected"), F.col(f"c{i}").alias("bad_count"))
            for i, (n, k, _) in enumerate(checks)])).alias("r")).select("r.*")
        out = stacked if out is None else out.unionByName(stacked)
    return out


def null_check(clean_frames: dict[str, DataFrame]) -> DataFrame:
    """Per clean fact and required contract column: the number of nulls."""
    out = None
    for table, df in clean_frames.items():
        cols = [c for c, _ in contract_columns(table) if (table, c) not in NULLABLE_COLUMNS]
        agg = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in cols])
        stacked = agg.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).alias("null_count")) for c in cols])).alias("r")).select("r.*")
        out = stacked if out is None else out.unionByName(stacked)
    return out


def contract_report(spark: SparkSession, clean_frames: dict[str, DataFrame]) -> DataFrame:
    """One passed/failed row per clean table with ordered error details.

    A table lacking contract columns fails on that alone; otherwise each
    contract column is checked in order, type before nulls.
    """
    parts = []
    for table in CHECKED_TABLES:
        df = clean_frames.get(table)
        expected = contract_columns(table)
        have = set(df.columns) if df is not None else set()
        missing = sorted(c for c, _ in expected if c not in have)
        if missing:
            parts.append(spark.createDataFrame(
                [(table, "failed", "Missing columns: " + ", ".join(missing))],
                "table_name string, status string, details string"))
            continue
        actual = dict(df.dtypes)
        errors = []
        for name, dtype in expected:
            kind = expected_kind(dtype)
            if kind is not None:
                bad = (F.count_if(_not_numeric(F.col(name))) if actual[name] == "string"
                       else F.lit(0))
                errors.append(F.when(bad > 0, F.lit(f"{name} type mismatch expected {kind}")))
            if (table, name) not in NULLABLE_COLUMNS:
                nulls = F.count_if(F.col(name).isNull())
                errors.append(F.when(nulls > 0, F.concat(F.lit(f"{name} has "), nulls.cast("string"),
                                                         F.lit(" null(s)"))))
        details = F.concat_ws("; ", *errors)
        parts.append(df.agg(details.alias("d")).select(
            F.lit(table).alias("table_name"),
            F.when(F.col("d") == "", "passed").otherwise("failed").alias("status"),
            F.when(F.col("d") == "", "All required checks passed").otherwise(F.col("d")).alias("details")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Declared keys checked for uniqueness: table -> key columns (each checked alone).
DECLARED_KEYS = {
    "dim_site": ["site_id"], "dim_customer": ["customer_id"], "dim_carrier": ["carrier_id"],
    "dim_product": ["product_id"], "dim_category": ["category_id"], "fact_jobs": ["job_id"],
    "fact_comms": ["comm_id"], "fact_incidents": ["incident_id"],
    "fact_automation_events": ["event_id"], "automations": ["id", "name"], "feedback": ["id"],
}


def key_uniqueness(frames: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more rows, with how many distinct full rows share them.

    Rows are first counted per (key, full row), which Spark combines
    map-side, so a key repeated on millions of rows never gathers in one task.
    """
    out = None
    for table, keys in DECLARED_KEYS.items():
        df = frames.get(table)
        if df is None:
            continue
        for key in keys:
            others = [c for c in df.columns if c != key]
            per_row = (df.where(F.col(key).isNotNull())
                       .groupBy(F.col(key).cast("string").alias("key_value"), *others)
                       .agg(F.count(F.lit(1)).alias("_n")))
            dup = (per_row.groupBy("key_value")
                   .agg(F.sum("_n").cast("bigint").alias("row_count"),
                        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
                   .where(F.col("row_count") > 1)
                   .select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
                           "key_value", "row_count", "distinct_rows"))
            out = dup if out is None else out.unionByName(dup)
    return out


# References checked for orphans: (child table, child column, parent table, parent column).
REFERENCES = [
    ("fact_jobs", "site_id", "dim_site", "site_id"),
    ("fact_comms", "site_id", "dim_site", "site_id"),
    ("fact_incidents", "site_id", "dim_site", "site_id"),
    ("fact_automation_events", "site_id", "dim_site", "site_id"),
    ("fact_jobs", "customer_id", "dim_customer", "customer_id"),
    ("fact_jobs", "carrier_id", "dim_carrier", "carrier_id"),
    ("fact_jobs", "product_id", "dim_product", "product_id"),
    ("fact_comms", "customer_id", "dim_customer", "customer_id"),
    ("fact_comms", "carrier_id", "dim_carrier", "carrier_id"),
    ("fact_comms", "product_id", "dim_product", "product_id"),
    ("fact_comms", "category_id", "dim_category", "category_id"),
    ("fact_incidents", "product_id", "dim_product", "product_id"),
    ("fact_comms", "job_id", "fact_jobs", "job_id"),
    ("fact_incidents", "job_id", "fact_jobs", "job_id"),
]


def foreign_key_orphans(frames: dict[str, DataFrame]) -> DataFrame:
    """Distinct non-null child keys without a parent, with the rows holding them.

    One pass over a fact turns all its references into rows and counts them by key, so each fact is
    read once, and the join with the parents sees one row per distinct key.
    """
    counts, parents = [], []
    for child in dict.fromkeys(reference[0] for reference in REFERENCES):
        keys = F.array(*[F.struct(F.lit(ccol).alias("child_column"), F.lit(parent).alias("parent_table"),
                                  F.col(ccol).cast("string").alias("key_value"))
                         for table, ccol, parent, _ in REFERENCES if table == child])
        counts.append(frames[child].select(F.explode(keys).alias("_r")).select(
            F.lit(child).alias("child_table"), "_r.*"))
    for parent, pcol in dict.fromkeys(reference[2:] for reference in REFERENCES):
        parents.append(frames[parent].select(F.lit(parent).alias("parent_table"),
                                             F.col(pcol).cast("string").alias("key_value")))
    columns = ["child_table", "child_column", "parent_table", "key_value"]
    counted = (reduce(DataFrame.unionByName, counts).where(F.col("key_value").isNotNull())
               .groupBy(*columns).agg(F.count(F.lit(1)).cast("bigint").alias("orphan_rows")))
    known = reduce(DataFrame.unionByName, parents).where(F.col("key_value").isNotNull()).distinct()
    return counted.join(known, ["parent_table", "key_value"], "left_anti").select(*columns, "orphan_rows")
