"""Mart storage: tables replaced whole, append-only logs, and exports.

A replaced table is written to a fresh version folder first and only then
recorded in a small commit log, so readers always see either the previous
complete version or the new complete one, never a half-written table.
Old versions are left in place for the operator's retention policy.
"""

from __future__ import annotations

import hashlib
import json
import re
import tempfile
import uuid
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

COMMIT_SCHEMA = (
    "table_name string, path string, schema_json string, committed_at timestamp, run_id string")
#: places is JSON: for each day the load that holds its rows.
DAYS_SCHEMA = "places string, schema_json string, committed_at timestamp"


def work_root(spark: SparkSession) -> str:
    """Shared folder for the mart's tables, logs and stream checkpoints.

    ``spark.kpiforge.workDir`` wins; otherwise a ``kpiforge`` folder under the
    cluster's ``spark.checkpoint.dir``.  Only a local-mode session without
    either falls back to a folder of its own.
    """
    explicit = spark.conf.get("spark.kpiforge.workDir", None)
    if explicit:
        return explicit.rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if not shared:
        shared = spark.sparkContext.getCheckpointDir()
    if shared:
        return shared.rstrip("/") + "/kpiforge"
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session with no shared folder configured: keep
        # this session's outputs in a fresh folder of its own.
        own = tempfile.mkdtemp(prefix="kpiforge-")
        spark.conf.set("spark.kpiforge.workDir", own)
        return own
    raise RuntimeError("set spark.checkpoint.dir (or spark.kpiforge.workDir) to a shared folder")


def materialize(df: DataFrame, label: str = "frame") -> DataFrame:
    """Store a small, often-read result as a table in the shared checkpoint folder and read it back.

    Used on per-day results (bounded by the number of days and segments,
    not by data volume) that many later steps read: those steps then plan
    and run against a stored table instead of re-deriving it from the raw
    facts, and a lost executor cannot force the raw facts to be re-read.
    A written table costs one job, where ``checkpoint()`` recomputes its
    input once more to save it.  Without a shared folder, a cluster
    session fails.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/materialized/{new_run_id()}-{label}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def input_slug(raw_dir: str) -> str:
    """Stable folder name for the outputs derived from one input folder."""
    tail = re.sub(r"[^A-Za-z0-9._-]+", "_", raw_dir.rstrip("/").split("/")[-1]) or "root"
    return f"{tail}-{hashlib.sha1(raw_dir.encode()).hexdigest()[:10]}"


def new_run_id() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def one_row(spark: SparkSession, schema: str, *values) -> DataFrame:
    """A single row without a Python worker, which ``createDataFrame`` would start."""
    fields = StructType.fromDDL(schema).fields
    return spark.range(1, numPartitions=1).select(
        *(F.lit(value).cast(field.dataType).alias(field.name) for field, value in zip(fields, values)))


class TableStore:
    """Versioned tables and append-only logs under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_input(cls, spark: SparkSession, raw_dir: str) -> "TableStore":
        return cls(spark, f"{work_root(spark)}/{input_slug(raw_dir)}")

    # replaced tables -------------------------------------------------------
    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/_commit_log")
        except AnalysisException:
            return None

    def replace(self, name: str, df: DataFrame, run_id: str | None = None) -> str:
        """Write ``df`` as the new whole version of ``name``; returns its path."""
        run_id = run_id or new_run_id()
        path = f"{self.root}/tables/{name}/v-{new_run_id()}"
        df.write.parquet(path)
        commit = one_row(self.spark, COMMIT_SCHEMA, name, path, df.schema.json(), datetime.now(timezone.utc), run_id)
        # Commits are partitioned by table, so a read lists only its own table's commits.
        commit.write.mode("append").partitionBy("table_name").parquet(f"{self.root}/_commit_log")
        return path

    def current_path(self, name: str) -> tuple[str, StructType] | None:
        commits = self._commits()
        if commits is None:
            return None
        row = (commits.filter(F.col("table_name") == name)
               .orderBy(F.col("committed_at").desc(), F.col("run_id").desc())
               .select("path", "schema_json").first())
        if row is None:
            return None
        return row["path"], StructType.fromJson(json.loads(row["schema_json"]))

    def read(self, name: str) -> DataFrame | None:
        """Newest complete version of ``name``, or None if it was never written."""
        found = self.current_path(name)
        if found is None:
            return None
        path, schema = found
        return self.spark.read.schema(schema).parquet(path)

    def keep(self, name: str, key: str, df: DataFrame) -> DataFrame:
        """Store a small result under ``key``, such as the version of the data it was made from."""
        path = f"{self.root}/kept/{name}/{key}/v-{new_run_id()}"
        df.write.parquet(path)
        one_row(self.spark, "path string, schema_json string", path, df.schema.json()).write.mode("append").parquet(
            f"{self.root}/kept/{name}/{key}/_ready")
        return self.spark.read.schema(df.schema).parquet(path)

    def kept(self, name: str, key: str) -> DataFrame | None:
        """What was stored under ``key``, or None."""
        try:
            found = self.spark.read.schema("path string, schema_json string").parquet(
                f"{self.root}/kept/{name}/{key}/_ready").first()
        except AnalysisException:
            return None
        schema = StructType.fromJson(json.loads(found["schema_json"]))
        return self.spark.read.schema(schema).parquet(found["path"])

    # tables replaced day by day ----------------------------------------------
    def _day_places(self, name: str) -> tuple[dict[str, str], StructType | None]:
        try:
            newest = (self.spark.read.schema(DAYS_SCHEMA).parquet(f"{self.root}/_days/{name}")
                      .orderBy(F.col("committed_at").desc()).first())
        except AnalysisException:
            newest = None
        if newest is None:
            return {}, None
        return json.loads(newest["places"]), StructType.fromJson(json.loads(newest["schema_json"]))

    def replace_days(self, name: str, df: DataFrame) -> None:
        """Make ``df`` all there is of the days in its ``date`` column; files of other days stay as they are.

        The new days become visible together.  One writer at a time.
        """
        load = new_run_id()
        path = f"{self.root}/by_day/{name}/load={load}"
        df.write.partitionBy("date").parquet(path)
        days = self.spark.read.schema(df.schema).parquet(path).select("date").distinct().collect()
        places = self._day_places(name)[0] | {row["date"].isoformat(): load for row in days}
        one_row(self.spark, DAYS_SCHEMA, json.dumps(places), df.schema.json(), datetime.now(timezone.utc)).write.mode(
            "append").parquet(f"{self.root}/_days/{name}")

    def read_days(self, name: str, days: list[date] | None = None) -> DataFrame | None:
        """Rows of the given days, or of all; only their files are opened.  None if there are none."""
        places, schema = self._day_places(name)
        wanted = places.keys() if days is None else places.keys() & {day.isoformat() for day in days}
        folder = f"{self.root}/by_day/{name}"
        if not wanted:
            return None
        return (self.spark.read.schema(schema).option("basePath", folder)
                .parquet(*(f"{folder}/load={places[day]}/date={day}" for day in sorted(wanted)))
                .select(*schema.names))

    # append-only logs ------------------------------------------------------
    def log_path(self, name: str) -> str:
        return f"{self.root}/logs/{name}"

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.log_path(name))

    def read_log(self, name: str, schema: StructType) -> DataFrame:
        """All rows of a log; an empty frame of ``schema`` before the first append."""
        try:
            return self.spark.read.schema(schema).parquet(self.log_path(name))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    # exports ---------------------------------------------------------------
    def export_path(self, run_id: str) -> str:
        return f"{self.root}/exports/{run_id}"
