"""How often hashed items of a corpus occur, and fixed-size maps of sets of longs.

Both are of bounded size whatever the corpus: when the maps fill up, they let through
more than they need to, but never less.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.textbytes import slices

#: Items that one task counts.
RANGE_ITEMS = 2_000_000
#: Items gathered before they are sent.
BUFFERED_ITEMS = 4_000_000
MAP_BITS = 1 << 27
#: Most frequent items that are told apart by their exact counts.
RANKED = 400_000


@dataclass
class Frequencies:
    """How frequent items are: once or more often, and exact counts of the most frequent."""
    ranges: int
    repeated: np.ndarray  # a bit for each item that occurs more than once
    ranked: np.ndarray
    counts: np.ndarray

    def frequency(self, items: np.ndarray) -> np.ndarray:
        """0 for items that occur once, 1 for repeated ones, and the count of the most frequent."""
        bit = bit_of(items, self.ranges)
        found = (self.repeated[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1
        rank = found.astype(np.int64)
        again = np.flatnonzero(found)
        if len(self.ranked) and len(again):
            short = shortened(items[again], self.ranges)
            at = np.minimum(np.searchsorted(self.ranked, short), len(self.ranked) - 1)
            rank[again] = np.where(self.ranked[at] == short, self.counts[at], 1)
        return rank


def shortened(items: np.ndarray, ranges: int) -> np.ndarray:
    """An item's range and 32 more bits of it."""
    return (items % np.uint64(ranges)) << np.uint64(32) | (items // np.uint64(ranges)) & np.uint64(0xFFFFFFFF)


def bit_of(items: np.ndarray, ranges: int) -> np.ndarray:
    """The bit that stands for an item; every range has a stretch of whole bytes."""
    width = MAP_BITS // ranges // 8 * 8
    low = (items // np.uint64(ranges)) & np.uint64(0xFFFFFFFF)
    return ((items % np.uint64(ranges)) * np.uint64(width) + low % np.uint64(width)).astype(np.int64)


def count_items(docs: DataFrame, items_of: Callable[[np.ndarray, np.ndarray], np.ndarray], total: int) -> Frequencies:
    """Count the items, as hashes of at most 64 bits, that ``items_of`` finds in all texts of ``docs``.

    ``total`` is about how many there are.
    Tasks send each range of items as one sorted array, with its own repeats summed up, and
    one task counts each range.  What comes back to the driver is of fixed size.
    """
    ranges = min(max(1, -(-total // RANGE_ITEMS)), MAP_BITS // 64)
    keep = -(-RANKED // ranges)

    def send(gathered: list[np.ndarray]) -> pa.RecordBatch:
        items, counts = np.unique(shortened(np.concatenate(gathered), ranges), return_counts=True)
        cuts = np.searchsorted(items, np.arange(ranges + 1, dtype=np.uint64) << np.uint64(32))
        low, more = (items & np.uint64(0xFFFFFFFF)).astype(np.uint32), counts > 1
        return pa.record_batch([
            pa.array(np.arange(ranges), pa.int32()),
            pa.array([low[a:b][~more[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
            pa.array([low[a:b][more[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
            pa.array([counts[a:b][more[a:b]].astype(np.uint32).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
        ], ["part", "once", "more", "counts"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, held = [], 0
        for batch in batches:
            for _, data, offsets in slices(batch, "text"):
                gathered.append(items_of(data, offsets))
                held += len(gathered[-1])
                if held >= BUFFERED_ITEMS:
                    yield send(gathered)
                    gathered, held = [], 0
        if held:
            yield send(gathered)

    def count(table: pa.Table) -> pa.Table:
        read = lambda name: np.frombuffer(b"".join(table.column(name).to_pylist()), np.uint32)
        once, more = read("once"), read("more")
        items = np.concatenate((once, more))
        each = np.concatenate((np.ones(len(once), np.int64), read("counts")))
        order = np.argsort(items)
        items, each = items[order], each[order]
        new = np.flatnonzero(np.concatenate(([True], items[1:] != items[:-1])))
        items, each = items[new], np.add.reduceat(each, new)
        items, each = items[each > 1], each[each > 1]
        width = MAP_BITS // ranges // 8 * 8
        bits = np.zeros(width, bool)
        bits[items % width] = True
        top = np.argsort(-each, kind="stable")[:keep]
        part = table.column("part")[0].as_py()
        return pa.table({"part": pa.array([part], pa.int32()),
                         "repeated": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary()),
                         "ranked": pa.array([(items[top].astype(np.uint64) | np.uint64(part << 32)).tobytes()], pa.binary()),
                         "counts": pa.array([each[top].tobytes()], pa.binary())})

    rows = {row["part"]: row for row in docs.select("text").mapInArrow(
        gather, "part int, once binary, more binary, counts binary").groupBy("part").applyInArrow(
        count, "part int, repeated binary, ranked binary, counts binary").collect()}
    empty = {"repeated": bytes(MAP_BITS // ranges // 8), "ranked": b"", "counts": b""}
    join = lambda name: b"".join(bytes(rows.get(part, empty)[name]) for part in range(ranges))
    ranked, counts = np.frombuffer(join("ranked"), np.uint64), np.frombuffer(join("counts"), np.int64)
    order = np.argsort(ranked)
    return Frequencies(ranges, np.frombuffer(join("repeated"), np.uint8), ranked[order], counts[order])


def map_of(df: DataFrame, column: str) -> np.ndarray:
    """A map with a bit set for every value of a long column."""
    bit = F.pmod(F.col(column), F.lit(MAP_BITS)) + 1  # Spark's bitmaps count from 1
    parts = (df.select(F.bitmap_bucket_number(bit).alias("bucket"), F.bitmap_bit_position(bit).alias("at"))
             .groupBy("bucket").agg(F.bitmap_construct_agg("at").alias("bits")).collect())
    found = np.zeros(MAP_BITS // 8, np.uint8)
    for row in parts:
        at = (row["bucket"] - 1) * 4096
        found[at:at + 4096] = np.frombuffer(row["bits"], np.uint8)
    return found


def on_map(found: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each long may be among those that the map was made of."""
    bit = values % MAP_BITS
    return (found[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
