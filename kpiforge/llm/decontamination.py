"""Benchmark decontamination by pigeonhole edit matching.

An item that occurs in a text with at most k edits is cut into k + 1 pieces; one of them
must occur unchanged.  All pieces are searched at once, and around each hit
Myers' bit-parallel algorithm finds the true edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Edits allowed for each character of an item.
ERROR_RATE = 0.05
#: Characters of benchmark text that one search holds in memory.
BLOCK_CHARS = 2_000_000
FOUND = "doc_id bigint, item_id bigint, distance int, start int, end int"


def plain(text: str | None) -> str:
    """Lower case, with single spaces: differences in layout are no edits."""
    return " ".join((text or "").lower().split())


def masks(item: str) -> dict[str, int]:
    """For each character, the bits of its places in the item."""
    places: dict[str, int] = {}
    for i, character in enumerate(item):
        places[character] = places.get(character, 0) | 1 << i
    return places


def nearest(places: dict[str, int], size: int, text: str) -> tuple[int, int]:
    """Least edit distance between the item and any part of ``text``, and where that part ends.

    Each step updates a whole column of the distance table, held as two numbers with one
    bit for each row: where the distance rises and where it falls.
    """
    every, top = (1 << size) - 1, 1 << size - 1
    rises, falls, distance = every, 0, size
    best, end = size, 0
    for at, character in enumerate(text, 1):
        equal = places.get(character, 0)
        diagonal = (((equal & rises) + rises) ^ rises) | equal | falls
        right_up = falls | every & ~(diagonal | rises)
        right_down = rises & diagonal
        distance += bool(right_up & top) - bool(right_down & top)
        if distance < best:
            best, end = distance, at
        right_up, right_down = right_up << 1 & every, right_down << 1 & every
        steady = equal | falls
        rises, falls = right_down | every & ~(steady | right_up), right_up & steady
    return best, end


class Search:
    """All items of one block, ready to be looked for in texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = [(item_id, text, int(len(text) * error_rate)) for item_id, text in items if text]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, edits) in enumerate(self.items):
            cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
            for begin, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[begin:end], []).append((number, begin))
        self.pieces = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.pieces.add_word(piece, (len(piece), owners))
        if pieces:
            self.pieces.make_automaton()
        self.masks: dict[int, dict[str, int]] = {}

    def find(self, text: str) -> dict[int, tuple[int, int, int]]:
        """Of each item found, the best match: distance, start and end."""
        best: dict[int, tuple[int, int, int]] = {}
        if not self.items:
            return best
        tried: set[tuple[int, int]] = set()
        for last, (size, owners) in self.pieces.iter(text):
            for number, begin in owners:
                item_id, item, edits = self.items[number]
                start = last + 1 - size - begin
                # Hits a few characters apart lie in the same stretch of text.
                near = (number, start // (edits + 1))
                if best.get(item_id, (1,))[0] == 0 or near in tried:
                    continue
                tried.add(near)
                if start >= 0 and text.startswith(item, start):
                    best[item_id] = (0, start, start + len(item))
                    continue
                if number not in self.masks:
                    self.masks[number] = masks(item)
                # Wide enough for all starts that share the entry in ``tried``.
                low = max(0, start - 2 * edits)
                distance, end = nearest(self.masks[number], len(item), text[low:start + len(item) + 2 * edits])
                if distance <= edits and distance < best.get(item_id, (edits + 1,))[0]:
                    best[item_id] = (distance, max(0, low + end - len(item)), low + end)
        return best


def blocks_of(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The distinct items with text (item_id, text), in blocks of about ``block_chars`` characters."""
    items = benchmark.filter("length(trim(text)) > 0").select("item_id", "text").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // block_chars))
    for number in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == number).collect()
        yield [(row["item_id"], plain(row["text"])) for row in rows]


def find_items(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE,
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Every pair of a row in ``docs`` (doc_id, text) and a benchmark item (item_id, text) that it contains.

    Items are compared in blocks of bounded size, each with all rows.  Offsets count
    characters of the text in lower case with single spaces; start is approximate where
    there are edits.  Null and empty texts and items match nothing.  A repeated item
    counts once; a repeated row gives its pairs again.
    """
    def one_block(items: list[tuple[int, str]]) -> DataFrame:
        held = docs.sparkSession.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block = Search(held.value, error_rate)
            for batch in batches:
                found = [(doc_id, item_id, *match)
                         for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                         for item_id, match in block.find(plain(text.as_py())).items()]
                if found:
                    yield pa.record_batch([pa.array(column, kind) for column, kind in zip(
                        zip(*found), (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()))],
                        ["doc_id", "item_id", "distance", "start", "end"])

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, FOUND)

    return reduce(DataFrame.unionByName, map(one_block, blocks_of(benchmark, block_chars)))


def clean_rows(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE,
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with all their columns."""
    for items in blocks_of(benchmark, block_chars):
        held = docs.sparkSession.sparkContext.broadcast(items)

        def keep(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            block = Search(held.value, error_rate)
            for batch in batches:
                yield batch.filter(pa.array([not block.find(plain(text.as_py())) for text in batch.column("text")],
                                            pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def benchmark_leaks(spark, sf_dir: str) -> DataFrame:
    """Which documents contain which benchmark items, and how closely."""
    return find_items(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                      spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
