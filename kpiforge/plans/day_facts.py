"""Clean facts kept by day, so that a question about a few days reads only their files.

Every load writes the days it touches into a folder of its own and then adds one record that names
them.  The newest record of each day tells where its rows lie.  Until a load's record is
written, readers see the state before it; a load that fails leaves nothing visible.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from copy import copy
from datetime import datetime, timezone
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.operators import clean, daily
from kpiforge.sources.raw import FACT_TABLES
from kpiforge.sources.store import TableStore, new_run_id, one_row

#: replaced and written are JSON: the days of each table.
LOAD_SCHEMA = "version string, source string, loaded_at timestamp, whole boolean, replaced string, written string"

#: Rows of a day that one task takes in a load of everything.
PART_ROWS = 250_000


def day_parts(raw: DataFrame) -> dict[int, int]:
    """The days with more than PART_ROWS rows, and the number of parts to deal each out to."""
    busy = raw.where(F.col("date_key").isNotNull()).groupBy("date_key").count().where(F.col("count") > PART_ROWS)
    return {row["date_key"]: -(-row["count"] // PART_ROWS) for row in busy.collect()}


def _schema(table: str) -> str:
    columns = ", ".join(f"{name} {kind}" for name, kind in clean.CLEAN_COLUMNS[table])
    return f"{columns}, row_hash bigint, seen_dates array<date>"


class DayFacts:
    """The four facts of one mart as they were when this object was made or last loaded."""

    def __init__(self, store: TableStore):
        self.store, self.spark = store, store.spark
        self.version, self.source = None, None
        #: Which load holds the rows of a table's day.
        self.places: dict[tuple[str, int], str] = {}
        self._frames: dict[tuple[str, ...], DataFrame] = {}
        try:
            loads = self.spark.read.schema(LOAD_SCHEMA).parquet(f"{store.root}/_loads").orderBy("loaded_at").collect()
        except AnalysisException:
            loads = []
        for load in loads:
            self._follow(load["version"], load["source"], load["whole"], json.loads(load["replaced"]),
                         json.loads(load["written"]))

    def _follow(self, version: str, source: str, whole: bool, replaced: dict, written: dict) -> None:
        gone = {(table, day) for table, days in replaced.items() for day in days}
        self.places = {} if whole else {place: v for place, v in self.places.items() if place not in gone}
        self.places |= {(table, day): version for table, days in written.items() for day in days}
        self.version, self.source = version, source

    def _folder(self, table: str) -> str:
        return f"{self.store.root}/days/{table}"

    def _files(self, table: str, versions: tuple[str, ...]) -> DataFrame:
        """All rows that the given loads wrote; their folders are listed once."""
        key = (table, *versions)
        if key not in self._frames:
            self._frames[key] = (
                self.spark.read.schema(f"{_schema(table)}, load string")
                .option("basePath", self._folder(table))
                .parquet(*(f"{self._folder(table)}/load={version}" for version in versions))
                .select(*(name for name, _ in clean.CLEAN_COLUMNS[table]), "row_hash", "seen_dates", "load"))
        return self._frames[key]

    def rows(self, table: str, days: list[int] | None = None) -> DataFrame:
        """Clean rows of a fact, of all days or the given ones, with row_hash and seen_dates.

        row_hash tells rows apart that differ only in raw columns that the clean layer lacks.
        """
        placed: dict[str, list[int]] = {}
        for (name, day), version in self.places.items():
            if name == table and (days is None or day in days):
                placed.setdefault(version, []).append(day)
        if not placed:
            return self.spark.createDataFrame([], _schema(table))
        # Both columns are folder names, so this picks folders before any file is opened.
        current = reduce(Column.__or__, ((F.col("load") == version) & F.col("date_key").isin(found_days)
                                         for version, found_days in placed.items()))
        return self._files(table, tuple(sorted(placed))).where(current).drop("load")

    def summary(self, name: str) -> DataFrame:
        """A small table of this version: fact_days, seen_dates or calendar."""
        return self.store.kept(name, self.version)

    def _write(self, rows: dict[str, DataFrame], days: dict[str, list[int]] | None, source: str, publish: bool = True) -> None:
        """Store ``rows`` as all there is of the given days of each table, or of all days.

        Without ``publish`` no record is written, so only this object knows them.
        """
        version, before = new_run_id(), copy(self)

        def put(table: str) -> None:
            # Rebalancing gives a busy day several files and keeps quiet days together in one task.
            # The rows of a whole load are dealt like that already.
            dealt = rows[table] if days is None else rows[table].hint("rebalance", "date_key")
            dealt.write.partitionBy("date_key").parquet(f"{self._folder(table)}/load={version}")

        with ThreadPoolExecutor(len(rows)) as pool:
            list(pool.map(put, rows))
        fresh = reduce(DataFrame.unionByName, [
            self._files(table, (version,)).select(F.lit(table).alias("table_name"), "date_key",
                                                  F.explode("seen_dates").alias("date")) for table in rows]).distinct()
        whole = days is None
        if not whole:
            replaced = F.lit(False)
            for table, keys in days.items():
                replaced |= (F.col("table_name") == table) & F.col("date_key").isin(keys)
            fresh = before.summary("seen_dates").where(~replaced).unionByName(fresh)
        seen = self.store.keep("seen_dates", version, fresh)
        touched = None if whole else sorted({day for keys in days.values() for day in keys})
        written: dict[str, list[int]] = {table: [] for table in rows}
        for row in seen.select("table_name", "date_key").distinct().collect():
            if row["table_name"] in rows and (whole or row["date_key"] in days[row["table_name"]]):
                written[row["table_name"]].append(row["date_key"])
        self._follow(version, source, whole, days or {}, written)
        try:
            counts = daily.fact_days(*(self.rows(table, touched) for table in FACT_TABLES))
            if not whole:
                counts = before.summary("fact_days").where(~F.col("date_key").isin(touched)).unionByName(counts)
            counts = self.store.keep("fact_days", version, counts)
            self.store.keep("calendar", version, clean.calendar_with_job_flag(
                clean.calendar_of(seen.select("date")), counts.where("jobs > 0")))
            if publish:
                one_row(self.spark, LOAD_SCHEMA, version, source, datetime.now(timezone.utc), whole, json.dumps(days or {}),
                        json.dumps(written)).write.mode("append").parquet(f"{self.store.root}/_loads")
        except BaseException:
            self.__dict__.update(before.__dict__)
            raise

    def load(self, raw: dict[str, DataFrame], source: str) -> None:
        """Replace everything with the given raw facts; ``source`` names the state of the feeds."""
        self._write({table: clean.rows_to_store(raw[table], table, day_parts(raw[table])) for table in FACT_TABLES}, None, source)

    def add(self, raw: dict[str, DataFrame], source: str) -> list[int]:
        """Add raw rows that came late or are new; rows that are stored already change nothing.

        Only the days of these rows are read and written.  Returns them.
        """
        fresh = {table: clean.rows_to_store(rows, table) for table, rows in raw.items()}
        keys = reduce(DataFrame.unionByName, [rows.select(F.lit(table).alias("table_name"), "date_key")
                                              for table, rows in fresh.items()]).distinct().collect()
        days = {table: [row["date_key"] for row in keys if row["table_name"] == table] for table in fresh}
        days = {table: found for table, found in days.items() if found}
        if days:
            self._write({table: self.rows(table, found).unionByName(fresh[table]).distinct()
                         for table, found in days.items()}, days, source)
        return sorted({day for found in days.values() for day in found})

    def withdraw(self, table: str, condition: Column, days: list[int], source: str) -> None:
        """Take the rows of ``table`` that meet ``condition`` out of the given days."""
        days = [day for day in days if (table, day) in self.places]
        if days:
            kept = self.rows(table, days).where(~F.coalesce(condition, F.lit(False)))
            self._write({table: kept}, {table: days}, source)

    def what_if(self, raw: dict[str, DataFrame], days: list[int]) -> DayFacts:
        """These facts with the given raw rows as all there is of ``days``; other readers go on seeing the stored ones."""
        trial = copy(self)
        if days:
            trial._write({table: clean.rows_to_store(rows.where(F.col("date_key").isin(days)), table)
                          for table, rows in raw.items()}, {table: days for table in raw}, "what if", publish=False)
        return trial
