"""Day-to-day running of the depots: undelivered jobs, communications without a job, staff hours to come.

All three reduce the facts to days and segments first, so what is spread over dates or compared
with other dates no longer grows with the number of jobs or communications.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kpiforge.functions.scalars import key_to_date
from kpiforge.operators.star import left_join_on_key

#: Weeks of history behind a forecast.
FORECAST_WEEKS = 8


def _is_flagged_copy() -> Column:
    return F.coalesce(F.col("duplicate_flag") == 1, F.lit(False))


# backlog ---------------------------------------------------------------------------------------

def delivery_backlog_daily(jobs: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site and date: jobs booked but not delivered yet, and those of them past their promised date.

    Covers every date from the first to the last booking, also for sites without jobs.  An
    undelivered job counts as open only while its status says that it is in progress; copies that the
    source flags are left out.
    """
    days = jobs.agg(F.min(key_to_date(F.col("date_key"))).alias("_first"), F.max(key_to_date(F.col("date_key"))).alias("_last"))
    underway = F.lower(F.trim("status")) == "in progress"
    # Jobs with the same three dates share a row from here on.
    spans = jobs.where(~_is_flagged_copy() & (F.col("delivered_date_key").isNotNull() | underway)).groupBy(
        "site_id", key_to_date(F.col("date_key")).alias("_booked"), key_to_date(F.col("promised_date_key")).alias("_promised"),
        key_to_date(F.col("delivered_date_key")).alias("_delivered")).agg(
        F.count(F.lit(1)).alias("_jobs"), F.sum("value_gbp").alias("_value"))
    until = F.least(F.date_sub("_delivered", 1), F.col("_last"))
    open_days = (spans.crossJoin(F.broadcast(days)).where(F.col("_booked") <= until)
                 .withColumn("date", F.explode(F.sequence(F.col("_booked"), until))))
    late = F.col("_promised") < F.col("date")
    counts = open_days.groupBy("site_id", "date").agg(
        F.sum("_jobs").alias("open_jobs"), F.sum(F.when(late, F.col("_jobs"))).alias("overdue_jobs"),
        F.sum(F.when(late, F.col("_value"))).alias("overdue_value_gbp"),
        F.min(F.when(late, F.col("_promised"))).alias("oldest_promise"))
    grid = sites.select("site_id").crossJoin(F.broadcast(days)).where(F.col("_first").isNotNull()).select(
        "site_id", F.explode(F.sequence("_first", "_last")).alias("date"))
    return grid.join(counts, ["site_id", "date"], "left").select(
        "site_id", "date", F.coalesce("open_jobs", F.lit(0)).cast("bigint").alias("open_jobs"),
        F.coalesce("overdue_jobs", F.lit(0)).cast("bigint").alias("overdue_jobs"),
        F.coalesce("overdue_value_gbp", F.lit(0.0)).alias("overdue_value_gbp"), "oldest_promise")


# communications without a job ------------------------------------------------------------------

_ANY, _NONE = "any", "none"


def _recorded_as(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(_NONE))


def link_comms(comms: DataFrame, jobs: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Every communication with ``outcome`` and ``linked_job_id``; both are null where its own job is known.

    A communication concerns the latest job booked up to its date for the same customer and depot; carrier and
    product must agree where both sides name them.  Several such jobs on that latest date make it 'ambiguous'.

    Jobs are reduced to the least and greatest id per customer, depot, carrier, product and day, and
    communications to their distinct days, before they meet.  A busy customer thus costs as many rows
    as it has days, not its jobs times its communications.  ``keep`` may store the communications once their own
    jobs are looked up: they are read three times from there on, and only those without a job are sent again.
    """
    own = jobs.select("job_id").distinct().withColumn("_known", F.lit(True))
    judged = keep(left_join_on_key(comms, own, "job_id"))
    place = ["customer_id", "site_id"]
    named = ["carrier_id", "product_id"]
    looked_up = [*place, *named, "date_key"]
    lost = judged.where(F.col("_known").isNull())
    booked = jobs.where(~_is_flagged_copy() & F.col("customer_id").isNotNull() & F.col("site_id").isNotNull())
    booked = booked.groupBy(*looked_up).agg(F.min("job_id").alias("_least"), F.max("job_id").alias("_most"))
    asked = lost.where(F.col("customer_id").isNotNull() & F.col("site_id").isNotNull()).select(*looked_up).distinct()
    # All that follows happens within a customer and depot, so both sides are dealt by these once.
    dealt = booked.withColumn("_asks", F.lit(False)).unionByName(
        asked.withColumn("_asks", F.lit(True)), allowMissingColumns=True).repartition(*place)
    dealt = dealt.withColumn("_asked", F.max("_asks").over(Window.partitionBy(*place))).where("_asked")
    # A communication that names a carrier looks among jobs with this carrier and with none; one without
    # a carrier looks among all jobs.  The same holds for products.
    for column in named:
        wants = F.when(F.col(column).isNull(), F.array(F.lit(_ANY))).otherwise(F.array(_recorded_as(column), F.lit(_NONE)))
        offers = F.array(_recorded_as(column), F.lit(_ANY))
        dealt = dealt.withColumn(f"_{column}", F.explode(F.when(F.col("_asks"), wants).otherwise(offers)))
    # The range takes in all rows of a day: the jobs that share its latest date are compared by their ids.
    until = Window.partitionBy(*place, *(f"_{column}" for column in named)).orderBy("date_key").rangeBetween(
        Window.unboundedPreceding, 0)
    on_day = Window.partitionBy(*place, *(f"_{column}" for column in named), "date_key")
    dealt = dealt.withColumn("_day_least", F.min("_least").over(on_day)).withColumn("_day_most", F.max("_most").over(on_day))
    latest = F.last(F.when(~F.col("_asks"), F.struct("date_key", "_day_least", "_day_most")), ignorenulls=True).over(until)
    found = (dealt.withColumn("_job", latest).where("_asks")
             .groupBy(*looked_up).agg(F.max("_job.date_key").alias("_day"), F.collect_list("_job").alias("_jobs")))
    at_latest = F.filter("_jobs", lambda job: job["date_key"] == F.col("_day"))
    found = found.select(F.to_json(F.struct(*looked_up)).alias("_key"),
                         F.array_min(F.transform(at_latest, lambda job: job["_day_least"])).alias("_least"),
                         F.array_max(F.transform(at_latest, lambda job: job["_day_most"])).alias("_most"))
    key = F.when(F.col("customer_id").isNotNull() & F.col("site_id").isNotNull(), F.to_json(F.struct(*looked_up)))
    answered = left_join_on_key(lost.withColumn("_key", key), found, "_key")
    outcome = (F.when(F.col("_least").isNull(), "none")
               .when(F.col("_least") == F.col("_most"), "linked").otherwise("ambiguous"))
    answered = (answered.withColumn("outcome", outcome)
                .withColumn("linked_job_id", F.when(F.col("outcome") == "linked", F.col("_least"))))
    nothing = F.lit(None).cast("string")
    return judged.where("_known").select(*comms.columns, nothing.alias("outcome"), nothing.alias("linked_job_id")).unionByName(
        answered.select(*comms.columns, "outcome", "linked_job_id"))


# staffing --------------------------------------------------------------------------------------

def workload_forecast(comms: DataFrame, sites: DataFrame, cutoff: dt.date, horizon: int = 14) -> DataFrame:
    """Hours that each site's staff will spend on communications on each of the ``horizon`` days after ``cutoff``.

    The forecast is the site's mean over the same weekday of the last weeks up to the cutoff, days without
    communications included.  Beside it stand the actual hours, null beyond the last communication.
    """
    day = key_to_date(F.col("date_key"))
    hours = comms.groupBy("site_id", day.alias("date")).agg((F.sum("minutes_spent") / 60).alias("_hours"))
    first = F.lit(cutoff - dt.timedelta(days=7 * FORECAST_WEEKS - 1))
    bounds = comms.agg(F.greatest(first, F.min(F.when(day <= F.lit(cutoff), day))).alias("_from"),
                       F.max(day).alias("_last"), F.count_if(day <= F.lit(cutoff)).alias("_rows"))
    grid = sites.select("site_id").crossJoin(F.broadcast(bounds))
    past = grid.where("_rows > 0").select("site_id", F.explode(F.sequence(F.col("_from"), F.lit(cutoff))).alias("date"))
    usual = (past.join(hours, ["site_id", "date"], "left").groupBy("site_id", F.weekday("date").alias("_weekday"))
             .agg(F.avg(F.coalesce("_hours", F.lit(0.0))).alias("_usual")))
    ahead = F.sequence(F.lit(cutoff + dt.timedelta(days=1)), F.lit(cutoff + dt.timedelta(days=horizon)))
    coming = grid.withColumn("date", F.explode(ahead)).withColumn("_weekday", F.weekday("date"))
    return (coming.join(usual, ["site_id", "_weekday"], "left").join(hours, ["site_id", "date"], "left").select(
        "site_id", "date", F.greatest(F.coalesce("_usual", F.lit(0.0)), F.lit(0.0)).alias("forecast_hours"),
        F.when(F.col("date") <= F.col("_last"), F.coalesce("_hours", F.lit(0.0))).alias("actual_hours")))
