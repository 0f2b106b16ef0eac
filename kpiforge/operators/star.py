"""Star joins of the facts to their dimensions, and per-segment daily counts.

Two analyses slice a rate KPI by six dimensions: the SLA breach rate over
communications and the exception rate over jobs.  Dimensions are small and
reach the facts through joins that Spark broadcasts when their size is under
the broadcast threshold; fact-to-fact joins (comms or jobs to incidents on
``job_id``) shuffle on the job id, with missing and very frequent ids spread out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

NO_INCIDENT = "No incident"
NO_CATEGORY = "No comm category"
UNKNOWN_CARRIER = "Unknown carrier"
UNKNOWN_PRODUCT = "Unknown product"

# Dimension name -> column of the star rows that holds its segment label.
DIMENSIONS = [
    ("site", "site_name"),
    ("customer_tier", "customer_tier"),
    ("category", "category_name"),
    ("incident_type", "incident_type"),
    ("carrier", "carrier_name"),
    ("product_family", "product_family"),
]


#: A key with more rows than this on the right side of a join is dealt out to several tasks.
HOT_ROWS = 200_000
#: At most this many such keys are looked for, the most frequent ones.
HOT_KEYS = 1000
NULL_PARTS = 1024


def hot_keys(rows: DataFrame, key: str) -> dict:
    """The keys with more than HOT_ROWS rows and the number of parts that their rows are dealt out to."""
    counts = rows.groupBy(key).count().where(F.col("count") > HOT_ROWS).orderBy(F.desc("count")).limit(HOT_KEYS)
    return {row[key]: -(-row["count"] // HOT_ROWS) for row in counts.collect()}


def left_join_on_key(left: DataFrame, right: DataFrame, key: str, hot: dict | None = None) -> DataFrame:
    """Left join on ``key`` that reads each side once and stays balanced.

    Rows of ``left`` without a key never match; they are spread over many tasks instead of
    gathering in one.  ``hot`` names keys that hold many rows of ``right``, with a number of parts: these
    rows are dealt out to the parts, and each row of ``left`` with such a key meets all of them.
    """
    def parts_of(side: DataFrame) -> Column:
        known = F.create_map(*(F.lit(x).cast(kind) for pair in hot.items()
                               for x, kind in zip(pair, (side.schema[key].dataType, "int"))))
        return F.coalesce(F.element_at(known, F.col(key)), F.lit(1))

    unmatched = F.pmod(F.xxhash64(*(c for c in left.columns)), F.lit(NULL_PARTS)).cast("int")
    part = F.when(F.col(key).isNull(), unmatched).otherwise(0)
    right = right.where(F.col(key).isNotNull())
    if not hot:
        return left.withColumn("_part", part).join(
            right.withColumn("_part", F.lit(0)), [key, "_part"], "left").drop("_part")
    spread = left.withColumn("_parts", parts_of(left)).withColumn("_part", F.explode(
        F.when(F.col("_parts") > 1, F.sequence(F.lit(0), F.col("_parts") - 1)).otherwise(F.array(part))))
    dealt = right.withColumn("_part", F.pmod(F.xxhash64(*right.columns), parts_of(right)).cast("int")).withColumn(
        "_match", F.lit(True))
    # A hot key has matches for certain, so a row of it without one only met an empty part.
    return (spread.join(dealt, [key, "_part"], "left").where((F.col("_parts") == 1) | F.col("_match"))
            .drop("_part", "_parts", "_match"))


def _comm_dims(comms: DataFrame, dim_date: DataFrame, sites: DataFrame, customers: DataFrame,
               categories: DataFrame, carriers: DataFrame, products: DataFrame) -> DataFrame:
    return (comms
            .join(dim_date.select("date_key", "date"), "date_key")
            .join(sites, "site_id")
            .join(customers.select("customer_id", F.col("tier").alias("customer_tier")), "customer_id")
            .join(categories, "category_id")
            .join(carriers, "carrier_id", "left")
            .join(products, "product_id", "left")
            .withColumn("carrier_name", F.coalesce("carrier_name", F.lit(UNKNOWN_CARRIER)))
            .withColumn("product_family", F.coalesce("product_family", F.lit(UNKNOWN_PRODUCT))))


def comms_star(comms: DataFrame, dim_date: DataFrame, sites: DataFrame, customers: DataFrame,
               categories: DataFrame, carriers: DataFrame, products: DataFrame,
               incidents: DataFrame) -> DataFrame:
    """Comms widened with their dimensions, repeated once per incident on their job."""
    base = _comm_dims(comms, dim_date, sites, customers, categories, carriers, products)
    inc = incidents.where(F.col("job_id").isNotNull()).select(
        "job_id", "incident_id", F.col("incident_type").alias("_itype"))
    star = left_join_on_key(base, inc, "job_id", hot_keys(inc, "job_id"))
    return star.select(
        "comm_id", "incident_id", "date", "site_name", "customer_tier", "category_name",
        F.coalesce("_itype", F.lit(NO_INCIDENT)).alias("incident_type"),
        "carrier_name", "product_family", "sla_sensitive_bool", "breached_bool")


def _stack_dimensions(df: DataFrame, measures: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(dim).alias("dimension"), F.col(col).alias("segment"))
                      for dim, col in DIMENSIONS])
    return (df.select("date", *measures, F.explode(pairs).alias("_d"))
            .select("date", F.col("_d.dimension").alias("dimension"),
                    F.col("_d.segment").alias("segment"), *measures))


def sla_segment_stats(comms: DataFrame, dim_date: DataFrame, sites: DataFrame, customers: DataFrame,
                      categories: DataFrame, carriers: DataFrame, products: DataFrame,
                      incidents: DataFrame) -> DataFrame:
    """Per date, dimension and segment: sensitive-and-breached and sensitive comm counts.

    Counts follow the star's grain (a comm counts once per incident on its
    job).  Instead of materializing that repetition, incidents are first
    reduced to a count per (job, incident type) and each comm carries that
    count as a weight, so the shuffle carries one row per comm and type.
    Comms are sent with the keys of their dimensions and get the labels afterwards.
    """
    keyed = comms.select("job_id", "date_key", "site_id", "customer_id", "category_id", "carrier_id", "product_id",
                         "sla_sensitive_bool", "breached_bool")
    per_type = (incidents.where(F.col("job_id").isNotNull())
                .groupBy("job_id", F.coalesce("incident_type", F.lit(NO_INCIDENT)).alias("_itype"))
                .agg(F.count(F.lit(1)).alias("_n")))
    joined = _comm_dims(left_join_on_key(keyed, per_type, "job_id"), dim_date, sites, customers, categories, carriers,
                        products)
    sensitive = (F.col("sla_sensitive_bool") == 1)
    weighted = joined.select(
        "date", "site_name", "customer_tier", "category_name", "carrier_name", "product_family",
        F.coalesce("_itype", F.lit(NO_INCIDENT)).alias("incident_type"),
        F.coalesce("_n", F.lit(1)).alias("_w"),
        F.coalesce(sensitive & (F.col("breached_bool") == 1), F.lit(False)).cast("long").alias("_b"),
        F.coalesce(sensitive, F.lit(False)).cast("long").alias("_s"),
    )
    stacked = _stack_dimensions(weighted, ["_w", "_b", "_s"])
    return (stacked.groupBy("date", "dimension", "segment")
            .agg(F.sum(F.col("_w") * F.col("_b")).cast("bigint").alias("numerator"),
                 F.sum(F.col("_w") * F.col("_s")).cast("bigint").alias("denominator")))


def jobs_star(jobs: DataFrame, dim_date: DataFrame, sites: DataFrame, customers: DataFrame,
              carriers: DataFrame, products: DataFrame, categories: DataFrame,
              comms: DataFrame, incidents: DataFrame) -> DataFrame:
    """Jobs widened with dimensions, each incident of the job and each same-day comm category."""
    base = (jobs.select("job_id", "date_key", "site_id", "customer_id", "carrier_id", "product_id")
            .join(dim_date.select("date_key", "date"), "date_key")
            .join(sites, "site_id")
            .join(customers.select("customer_id", F.col("tier").alias("customer_tier")), "customer_id")
            .join(carriers, "carrier_id")
            .join(products, "product_id"))
    inc = incidents.where(F.col("job_id").isNotNull()).select(
        "job_id", "incident_id", F.col("incident_type").alias("_itype"))
    # Dealt by the keys of the join, so that one shuffle serves both it and the search for repeated rows.
    cats = (comms.where(F.col("job_id").isNotNull())
            .join(categories, "category_id")
            .join(dim_date.select("date_key", F.col("date").alias("_day")), "date_key")
            .select(F.col("job_id").alias("_job"), "_day", "category_name").repartition("_job", "_day").distinct())
    with_inc = left_join_on_key(base, inc, "job_id", hot_keys(inc, "job_id"))
    with_cat = with_inc.join(cats, (F.col("job_id") == F.col("_job")) & (F.col("date") == F.col("_day")), "left")
    return with_cat.select(
        "job_id", "incident_id", "date", "site_name", "customer_tier",
        F.coalesce("category_name", F.lit(NO_CATEGORY)).alias("category_name"),
        F.coalesce("_itype", F.lit(NO_INCIDENT)).alias("incident_type"),
        "carrier_name", "product_family")


def _segments_of(star: DataFrame, key: str) -> DataFrame:
    """Every different date, dimension and segment of each value of ``key``.

    Jobs are not sent for it: the rows of ``jobs_star`` come dealt and sorted by job and date.  A window gathers the
    segments of one id at a time, where a grouping would hold all ids of a task in memory.
    """
    each = Window.partitionBy(key, "date")
    labels = [F.collect_set(F.struct(F.lit(dim).alias("dimension"), F.col(column).alias("segment"))).over(each)
              for dim, column in DIMENSIONS]
    return (star.withColumn("_row", F.monotonically_increasing_id())
            .select("date", key, "_row", F.min("_row").over(each).alias("_first"), F.flatten(F.array(*labels)).alias("_labels"))
            .where(F.col("_row") == F.col("_first"))
            .select("date", key, F.explode("_labels").alias("_d")).select("date", key, "_d.*"))


def exception_segment_stats(star: DataFrame) -> DataFrame:
    """Per job date, dimension and segment: distinct incidents and distinct jobs."""
    incidents = _segments_of(star.where(F.col("incident_id").isNotNull()), "incident_id")
    return (_segments_of(star, "job_id").unionByName(incidents, allowMissingColumns=True)
            .groupBy("date", "dimension", "segment")
            .agg(F.count("incident_id").alias("numerator"), F.count("job_id").alias("denominator")))
