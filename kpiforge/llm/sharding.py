"""Random shards of a corpus by a two-pass external shuffle.

Pass one scatters the records over buckets that fit in memory, by a seeded
hash.  Pass two shuffles each bucket by Fisher-Yates.  The buckets one after another are
then a random order of the whole corpus, and equal slices of it are the shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from kpiforge.llm.storage import written

BUCKET_BYTES = 32 << 20
BUCKET_ROWS = 1 << 20


def fisher_yates(n: int, seed: int) -> np.ndarray:
    """A random order of 0..n-1: each place, from the last, swaps with one at or before it."""
    draw = np.random.default_rng(seed)
    order = list(range(n))
    picks = (draw.random(n) * np.arange(1, n + 1)).astype(np.int64).tolist()
    for i in range(n - 1, 0, -1):
        j = picks[i]
        order[i], order[j] = order[j], order[i]
    return np.array(order, np.int64)


def text_bytes(text: str = "text"):
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 17,
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All rows of ``docs`` as row (a struct of their columns), shard, and slot: the place in it, gapless from 0.

    Shard sizes differ by one row at most.  Records are scattered by a hash of
    their place in the input, so neither repeated ids nor copies gather in one
    bucket; null or empty texts are records like any other.  An empty table
    gives an empty result.
    """
    total = docs.agg(F.sum(text_bytes()).alias("bytes"), F.count(F.lit(1)).alias("rows")).first()
    rows = total["rows"]
    buckets = max(1, -(-(total["bytes"] or 0) // bucket_bytes), -(-rows // BUCKET_ROWS))
    numbered = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"),
                           F.monotonically_increasing_id().alias("place"))
    scattered = written(numbered.withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit(seed), "place"), F.lit(buckets))), "scattered")
    sizes = scattered.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    # One row for each bucket: a few million for a hundred terabytes.
    starts = sizes.select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("start"))

    def shuffle(table: pa.Table) -> pa.Table:
        """Sorted by place first, so that a task that runs again gives the same order."""
        table = table.combine_chunks()
        start, bucket = table.column("start")[0].as_py(), table.column("bucket")[0].as_py()
        order = fisher_yates(table.num_rows, seed * 1_000_003 + bucket)
        by_place = np.argsort(table.column("place").to_numpy())
        place = start + np.arange(table.num_rows)
        first = -(-np.arange(shards + 1) * rows // shards)
        shard = np.searchsorted(first, place, "right") - 1
        return pa.table({"row": table.column("row").take(pa.array(by_place[order])),
                         "shard": pa.array(shard, pa.int32()), "slot": pa.array(place - first[shard])})

    schema = StructType([scattered.schema["row"], StructField("shard", IntegerType()),
                         StructField("slot", LongType())])
    return scattered.join(starts, "bucket").groupBy("bucket").applyInArrow(shuffle, schema)


def write_shards(docs: DataFrame, path: str, shards: int, seed: int = 17) -> None:
    """Write the shuffled rows as one Parquet folder for each shard, in slot order within each file.

    The folders are called shard=0, shard=1, ...; files hold the columns of ``docs`` as the struct ``row``, and slot.
    """
    (shuffle_into_shards(docs, shards, seed).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark, sf_dir: str) -> DataFrame:
    """Deal all documents out to sixteen random training shards of equal row counts."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return shuffle_into_shards(docs, 16).select(
        "row.doc_id", text_bytes("row.text").alias("size"),
        F.crc32(F.coalesce("row.text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
