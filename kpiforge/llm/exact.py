"""Exact deduplication by a stream whose disk-backed state keeps one entry per distinct text.

A first pass writes a ledger: each row's identifier, the digest of its
normalised text and where its content lies.  A stream then consumes the ledger.
Its state, held by the session's state store on disk and never expired, keeps
for each digest the row that stays, its content locator and the group's size.
Rows are pre-aggregated before they reach the state, so a text repeated
by a third of all rows costs one state update per task.

Rows that hit an existing digest are checked against the whole text of the row
that stays.  Texts that share a digest but differ are grouped by the text itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.storage import new_folder, written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STREAM_CONF = {
    "spark.sql.streaming.stateStore.providerClass": STATE_STORE,
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    # Otherwise every partition's store reserves 4 MB of disk, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """Text with A-Z lower-cased and nothing else changed; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def stream_state(ledger: DataFrame, path: str) -> DataFrame:
    """Run the ledger stored at ``path`` through the stream; one row per digest.

    Each micro-batch writes the state entries it changed to a folder of its own,
    so a batch replayed after a lost driver replaces its own output only.
    """
    spark = ledger.sparkSession
    out = new_folder(spark, "dedup-state")
    entry = F.struct("doc_id", "row_no", "content")
    state = (spark.readStream.schema(ledger.schema).parquet(path)
             .groupBy("digest").agg(F.max(entry).alias("keeper"), F.count(F.lit(1)).alias("group_size")))

    def save(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out}/changes/batch={batch}")

    before = {key: spark.conf.get(key, None) for key in STREAM_CONF}
    for key, value in STREAM_CONF.items():
        spark.conf.set(key, value)
    try:
        (state.writeStream.outputMode("update").foreachBatch(save)
         .option("checkpointLocation", f"{out}/checkpoint")
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value is not None else spark.conf.unset(key)
    schema = "digest string, keeper struct<doc_id: bigint, row_no: bigint, content: string>, group_size bigint"
    changes = spark.createDataFrame([], schema) if ledger.isEmpty() else (
        spark.read.schema(schema).parquet(f"{out}/changes"))
    # Both values only grow from batch to batch, so the largest is the newest.
    return changes.groupBy("digest").agg(F.max("keeper").alias("keeper"),
                                         F.max("group_size").alias("group_size"))


def deduplicate(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Mark in ``docs`` (doc_id, text, any other columns) the row that stays of each text.

    Returns doc_id, digest, keep_id, group_size and kept for every row.  Of equal
    texts the largest doc_id stays.  Where one doc_id repeats with the same text,
    exactly one of its rows is marked as kept; a null doc_id stays only if its
    whole group has none.  Null text counts as empty text.
    """
    spark = docs.sparkSession
    path = new_folder(spark, "dedup-ledger")
    docs.select(F.col("doc_id").cast("long"), digest(normalised(F.col("text"))).alias("digest"),
                F.monotonically_increasing_id().alias("row_no"),
                F.input_file_name().alias("content")).write.parquet(path)
    ledger = spark.read.schema("doc_id bigint, digest string, row_no bigint, content string").parquet(path)
    state = written(stream_state(ledger, path), "dedup-keepers")
    collided = written(differing_texts(docs, digest), "dedup-collisions")
    if collided.isEmpty():
        return _marked(ledger, state, ["digest"])
    # Rare: texts that differ share a digest. They are grouped by the text itself.
    text = normalised(F.col("text"))
    rows = docs.select("doc_id", text.alias("body"), digest(text).alias("digest"),
                       F.monotonically_increasing_id().alias("row_no")).join(collided, "digest", "left_semi")
    rows = written(rows, "dedup-collided-rows")
    groups = rows.groupBy("digest", "body").agg(F.max(F.struct("doc_id", "row_no")).alias("keeper"),
                                                F.count(F.lit(1)).alias("group_size"))
    return (_marked(ledger.join(collided, "digest", "left_anti"), state, ["digest"])
            .unionByName(_marked(rows, groups, ["digest", "body"])))


def _marked(rows: DataFrame, groups: DataFrame, key: list[str]) -> DataFrame:
    return rows.join(groups, key).select(
        "doc_id", "digest", F.col("keeper.doc_id").alias("keep_id"), "group_size",
        (F.col("row_no") == F.col("keeper.row_no")).alias("kept"))


def differing_texts(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Digests under which whole texts differ.

    All texts of a group are the same bytes exactly if its smallest and largest
    are; each task sends at most these two, however often a text repeats.
    """
    text = normalised(F.col("text"))
    return (docs.select(digest(text).alias("digest"), text.alias("body"))
            .groupBy("digest").agg(F.min("body").alias("least"), F.max("body").alias("most"))
            .filter("least != most").select("digest"))


def kept_rows(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; one row for each text."""
    marks = written(deduplicate(docs), "dedup-marks")
    text = F.struct(*(docs[c] for c in docs.columns))
    rows = docs.select(text.alias("row"), F.col("doc_id").alias("id"),
                       sha256(normalised(F.col("text"))).alias("key"))
    kept = marks.filter("kept").select(F.col("doc_id").alias("keep_id"), "digest")
    stays = rows.join(kept, (F.col("key") == kept["digest"]) & F.col("id").eqNullSafe(kept["keep_id"]), "left_semi")
    # Only where a doc_id repeats with the same text can more than one row be left.
    again = written(marks.groupBy("digest", "doc_id").count().filter("count > 1").select("digest"), "dedup-repeats")
    if not again.isEmpty():
        stays = (stays.join(again, stays["key"] == again["digest"], "left_anti").unionByName(
            stays.join(again, stays["key"] == again["digest"], "left_semi").dropDuplicates(["key", "id"])))
    return stays.select("row.*")


def document_groups(spark, sf_dir: str) -> DataFrame:
    """Which documents say the same, and which one of them a corpus should keep."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return deduplicate(docs).select("doc_id", "keep_id", "group_size", "kept",
                                    F.col("digest").alias("text_sha256"))
