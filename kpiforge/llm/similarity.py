"""Groups of near copies by an exact join on the Jaccard similarity of word n-grams.

Each text's n-grams are put in one order for the whole corpus, rarest first.  Two similar sets
must share an n-gram among the first few of both, so only those are joined.  N-grams that occur
once in the corpus come first and can match nothing: an ordinary document, whose first n-grams are
all of this kind, takes no part in the join.  Pairs that could still be similar by their lengths,
by the places of the shared n-gram and by how the rest of both sets is spread are compared in full, once.

Texts with equal sets are one node.  Within a group of near copies, all are first compared
with the member that has the fewest rare n-grams; only what this leaves apart is
compared any further, so a large group doesn't turn into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.components import connected_components
from kpiforge.llm.frequency import Frequencies, count_items, map_of, on_map
from kpiforge.llm.storage import written
from kpiforge.llm.textbytes import LOWER, SPACE, Hasher, mix, slices, words

#: N-gram hashes have 52 bits, so that they sort together with a 12-bit row number.
HASH_BITS = 52

@dataclass
class Sets:
    """The n-gram sets of some rows: all hashes, each row's in order, and where each row starts."""
    grams: np.ndarray
    first: np.ndarray
    names: np.ndarray  # a hash of the whole set, as a long

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.first)


def gram_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Sets:
    """Distinct n-grams of ``size`` words; a text with fewer words is one n-gram."""
    data = LOWER[data]
    starts, ends, rows = words(data, offsets, SPACE)
    each = Hasher(data).of(starts, ends)
    count = np.bincount(rows, minlength=len(offsets) - 1)
    place = np.arange(len(rows)) - np.concatenate(([0], np.cumsum(count)))[rows]
    whole = (place + size <= count[rows]) | (place == 0)
    padded = np.concatenate((each, np.zeros(size, np.uint64)))
    gram = np.zeros(len(each), np.uint64)
    for k in range(size):
        inside = place + k < count[rows]
        gram = mix(gram + np.where(inside, padded[k:len(each) + k], np.uint64(0)) + np.uint64(k + 1))
    keys = np.unique((rows[whole].astype(np.uint64) << np.uint64(HASH_BITS))
                     | (gram[whole] >> np.uint64(64 - HASH_BITS)))
    first = np.searchsorted(keys >> np.uint64(HASH_BITS), np.arange(len(offsets), dtype=np.uint64))
    grams = keys & np.uint64((1 << HASH_BITS) - 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams + np.uint64(1)), dtype=np.uint64)))
    names = mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64))
    return Sets(grams, first, names.view(np.int64))


def rows_as_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, Sets]]:
    for batch in batches:
        for part, data, offsets in slices(batch, "text"):
            yield part, gram_sets(data, offsets, size)


def name_sets(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, the number of n-grams and the name of the set, for every row."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in rows_as_sets(batches, size):
            yield pa.record_batch({"doc_id": part.column("doc_id"), "n": pa.array(sets.sizes),
                                   "name": pa.array(sets.names)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(name, "doc_id bigint, n bigint, name bigint")


def first_grams(docs: DataFrame, size: int, percent: int, order: Frequencies) -> DataFrame:
    """The n-grams of each set that a similar set must share: gram, name, n, and place from the rarest."""
    held = docs.sparkSession.sparkContext.broadcast(order)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, seen = held.value, set()
        for _, sets in rows_as_sets(batches, size):
            rows = np.repeat(np.arange(len(sets.sizes)), sets.sizes)
            frequency = order.frequency(sets.grams)
            sorted_by = np.lexsort((sets.grams, frequency, rows))
            n = sets.sizes[rows]
            place = np.arange(len(rows)) - sets.first[rows]
            new = np.array([not (name in seen or seen.add(name)) for name in sets.names.tolist()], bool)
            take = np.flatnonzero((place <= n - -(-percent * n // 100)) & (frequency[sorted_by] > 0) & new[rows])
            yield pa.record_batch({
                "gram": pa.array(sets.grams[sorted_by[take]].astype(np.int64)), "name": pa.array(sets.names[rows[take]]),
                "n": pa.array(n[take], pa.int32()), "place": pa.array(place[take], pa.int32())})

    return docs.select("text").mapInArrow(choose, "gram bigint, name bigint, n int, place int")


def may_be_similar(n: Column, place: Column, m: Column, other_place: Column, percent: int) -> Column:
    """Length and positional filter for two sets that share an n-gram at these places."""
    needed = F.ceil(percent * (n + m) / (100 + percent))
    return ((100 * F.least(n, m) >= percent * F.greatest(n, m))
            & (F.least(n - place, m - other_place) >= needed))


def needed_sets(docs: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """name and n-grams of every set that occurs in ``pairs``, once each, and maybe of some others."""
    names = pairs.select(F.col("a").alias("name")).unionByName(pairs.select(F.col("b").alias("name")))
    held = docs.sparkSession.sparkContext.broadcast(map_of(names, "name"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, seen = held.value, set()
        for _, sets in rows_as_sets(batches, size):
            take = [i for i in np.flatnonzero(on_map(wanted, sets.names)).tolist()
                    if not (sets.names[i] in seen or seen.add(sets.names[i]))]
            yield pa.record_batch({"name": pa.array(sets.names[take], pa.int64()), "grams": pa.array(
                [sets.grams[sets.first[i]:sets.first[i + 1]].tobytes() for i in take], pa.binary())})

    return docs.select("text").mapInArrow(choose, "name bigint, grams binary").dropDuplicates(["name"])


#: The rest of two sets is compared by how many n-grams fall between these hashes.
PIVOTS = np.arange(0, 17, dtype=np.uint64) << np.uint64(HASH_BITS - 4)


def similar(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets are similar enough; sets that are spread too differently are not compared in full."""
    needed = -(-percent * (len(x) + len(y)) // (100 + percent))
    apart = np.abs(np.diff(np.searchsorted(x, PIVOTS)) - np.diff(np.searchsorted(y, PIVOTS))).sum()
    if apart > len(x) + len(y) - 2 * needed:
        return False
    at = np.minimum(np.searchsorted(y, x), len(y) - 1)
    return np.count_nonzero(y[at] == x) >= needed


def compare(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) whose sets are similar."""
    if pairs.isEmpty():
        return pairs
    sets = written(needed_sets(docs, pairs, size), "sets")
    both = (pairs.join(sets.select(F.col("name").alias("a"), F.col("grams").alias("x")), "a")
            .join(sets.select(F.col("name").alias("b"), F.col("grams").alias("y")), "b"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [similar(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), percent)
                    for x, y in zip(batch.column("x"), batch.column("y"))]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return written(both.mapInArrow(check, "a bigint, b bigint"), "similar")


def ordered(one: str, other: str) -> list[Column]:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def link_sets(docs: DataFrame, size: int, percent: int, total: int) -> DataFrame:
    """Node and component of every set that is similar to another one."""
    order = count_items(docs, lambda data, offsets: gram_sets(data, offsets, size).grams, total)
    grams = written(first_grams(docs, size, percent, order).distinct(), "first-grams")
    # The member with the fewest rarer n-grams before this one is the likeliest to be what the others copy.
    centre = F.min(F.struct("place", "n", "name")).alias("centre")
    lists = (grams.groupBy("gram").agg(centre, F.min("name").alias("least"), F.max("name").alias("most"))
             .filter("least != most").select("gram", "centre"))
    members = written(grams.join(lists, "gram"), "members")
    near = may_be_similar(F.col("n"), F.col("place"), F.col("centre.n"), F.col("centre.place"), percent)
    first = written(members.filter(near & (F.col("name") != F.col("centre.name")))
                    .select(*ordered("name", "centre.name")).distinct(), "pairs")
    links = compare(docs, first, size, percent)
    groups = connected_components(links)

    # Members in another component than their centre may still be similar to any other member.
    labelled = (members.join(groups.select(F.col("node").alias("name"), "component"), "name", "left")
                .join(groups.select(F.col("node").alias("middle"), F.col("component").alias("around")),
                      F.col("centre.name") == F.col("middle"), "left")
                .select("gram", "name", "n", "place", F.coalesce("component", "name").alias("component"),
                        F.coalesce("around", "centre.name").alias("around"), F.col("centre.name").alias("middle")))
    labelled = written(labelled, "labelled")
    band = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100 / percent)) + 1e-9)
    outside = (labelled.filter("component != around")
               .select("gram", F.explode(F.array(band - 1, band, band + 1)).alias("band"), F.col("name").alias("one"),
                       F.col("n").alias("m"), F.col("place").alias("at"), F.col("component").alias("own")))
    inside = labelled.filter("name != middle").withColumn("band", band)
    rest = (outside.join(inside, ["gram", "band"])
            .filter((F.col("own") != F.col("component"))
                    & may_be_similar(F.col("n"), F.col("place"), F.col("m"), F.col("at"), percent))
            .select(*ordered("one", "name")).distinct())
    more = compare(docs, written(rest.join(first, ["a", "b"], "left_anti"), "pairs"), size, percent)
    return groups if more.isEmpty() else connected_components(links.unionByName(more))


def near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text).

    Rows are linked if their sets of ``size``-word n-grams have a Jaccard similarity of ``percent``
    or more; component_id is the smallest doc_id that links lead to.  A text with fewer words is
    one n-gram.  Null texts and texts without words have none and stay alone.  Words are
    runs without ASCII white space, compared with A-Z in lower case.
    """
    named = written(name_sets(docs, size), "named-sets")
    total = named.agg(F.sum("n")).first()[0] or 0
    groups = link_sets(docs, size, percent, total)
    node = F.coalesce("component", "name")
    placed = (named.filter("n > 0").join(groups, F.col("name") == F.col("node"), "left")
              .select("doc_id", "n", node.alias("group")))
    least = placed.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    alone = named.filter("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return placed.join(least, "group").select("doc_id", F.col("n").alias("n_shingles"), "component_id").unionByName(alone)


def one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group, those with its smallest doc_id stay."""
    copies = written(near_copies(docs, size, percent).filter("doc_id != component_id")
                     .select(F.col("doc_id").alias("copy_id")).distinct(), "copies")
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")


def document_families(spark, sf_dir: str) -> DataFrame:
    """Which documents are near copies of one another: four-word n-grams, 85 percent in common."""
    return near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"), 4, 85)
