"""Language identification by prediction by partial matching.

Each language gets a tree of byte contexts of up to four bytes, counted on training
texts and then frozen.  A byte costs minus the log of its share in the longest context
that has seen it; every context that hasn't adds the cost of an escape.  The language
whose tree codes the whole text in the fewest bits is the prediction.

The trees are kept as flat tables.  A path in a tree is a number made of its bytes, and
one entry holds the cost under every language, so a text is scored without a loop over
its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.llm.textbytes import LOWER, slices

#: Bytes of context, besides the byte that is coded.
DEPTH = 4
#: Most training texts of each language.
MOST_EXAMPLES = 400
#: Labelled texts of more bytes than this aren't used for training.
MOST_BYTES = 50_000
UNDETERMINED = "und"
SLICE = 1 << 19
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def paths(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte, it and the DEPTH bytes before it as one number; before a text stand spaces."""
    code = data.astype(np.uint64)
    out = code.copy()
    for k in range(1, DEPTH + 1):
        before = np.full(len(code), 32, np.uint64)
        before[k:] = code[:-k]
        for j in range(k):
            at = offsets[:-1] + j
            before[at[at < offsets[1:]]] = 32
        out |= before << np.uint64(8 * k)
    return out


def last(path: np.ndarray, size: int) -> np.ndarray:
    return path & np.uint64((1 << 8 * size) - 1)


class Table:
    """Rows of costs by path: a direct hit in most cases, a search in sorted keys in the others."""

    def __init__(self, keys: np.ndarray, costs: np.ndarray):
        self.keys, self.costs = keys, costs
        bits = max(10, int(np.ceil(np.log2(len(keys) + 1))) + 2)
        self.shift = np.uint64(64 - bits)
        self.slots = np.zeros(1 << bits, np.int32)
        self.slots[self._slot(keys)] = np.arange(len(keys), dtype=np.int32)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * _SPREAD) >> self.shift

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of each key, and the positions of those that have none."""
        row = self.slots[self._slot(keys)]
        other = np.flatnonzero(self.keys[row] != keys)
        if not len(other):
            return row, other
        search = np.minimum(np.searchsorted(self.keys, keys[other]), len(self.keys) - 1)
        row[other] = search
        return row, other[self.keys[search] != keys[other]]


@dataclass
class Trees:
    languages: list[str]
    symbols: list[Table]   # by length of context: cost of a byte after it
    escapes: list[Table]   # by length of context: cost of leaving it

    def costs(self, path: np.ndarray, depth: int = DEPTH) -> np.ndarray:
        """Bits of each path's last byte in its context, under every language."""
        table = self.symbols[depth]
        row, unseen = table.find(last(path, depth + 1))
        out = table.costs[row]
        if len(unseen):
            out[unseen] = self.backed_off(path[unseen], depth)
        return out

    def backed_off(self, path: np.ndarray, depth: int) -> np.ndarray:
        """Leave a context that hasn't seen the byte for the next shorter one; after the empty one all bytes are alike."""
        table = self.escapes[depth]
        row, unseen = table.find(last(path >> np.uint64(8), depth))
        cost = table.costs[row]
        cost[unseen] = 0
        return cost + self.shorter(path, depth)

    def shorter(self, path: np.ndarray, depth: int) -> np.ndarray:
        return self.costs(path, depth - 1) if depth else np.full((len(path), len(self.languages)), 8.0, np.float32)


def grow(texts: dict[str, list[str]]) -> Trees:
    """Count the contexts of each language's texts and freeze their costs."""
    languages = sorted(texts)
    trees = Trees(languages, [], [])
    every = []
    for language in languages:
        batch = pa.record_batch({"text": pa.array(texts[language], pa.string())})
        every.append(np.concatenate([np.zeros(0, np.uint64), *(
            paths(LOWER[data], offsets) for _, data, offsets in slices(batch, "text"))]))
    for depth in range(DEPTH + 1):
        counts = [np.unique(last(path, depth + 1), return_counts=True) for path in every]
        keys = np.unique(np.concatenate([np.zeros(1, np.uint64), *(k for k, _ in counts)]))
        contexts = np.unique(keys >> np.uint64(8))
        costs = np.zeros((len(keys), len(languages)), np.float32)
        leave = np.zeros((len(contexts), len(languages)), np.float32)
        less = trees.shorter(keys, depth)
        for i, (key, count) in enumerate(counts):
            place = np.searchsorted(contexts, key >> np.uint64(8))
            total = np.bincount(place, count, len(contexts)) + np.bincount(place, minlength=len(contexts))
            kinds = np.bincount(place, minlength=len(contexts))
            known = total > 0
            # The shorter context shares out the escape's part among the bytes that this one hasn't seen.
            seen = np.bincount(place, np.exp2(-less[np.searchsorted(keys, key), i].astype(float)), len(contexts))
            leave[known, i] = np.log2(total[known] / kinds[known]) + np.log2(np.maximum(1 - seen[known], 1e-6))
            costs[np.searchsorted(keys, key), i] = np.log2(total[place] / count)
        trees.escapes.append(Table(contexts, leave))
        # Bytes that only other languages have seen here cost an escape and what shorter contexts say.
        trees.symbols.append(Table(keys, costs))
        shorter = trees.backed_off(keys, depth)
        trees.symbols[depth].costs = np.where(costs > 0, costs, shorter)
    return trees


def learn(docs: DataFrame, most: int = MOST_EXAMPLES) -> Trees:
    """Grow a tree for each value of lang, from at most ``most`` rows of each with a text of up to MOST_BYTES."""
    draw = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "text")
    known = docs.filter("lang is not null and text is not null").filter(F.octet_length("text") <= MOST_BYTES)
    chosen = known.select("lang", "text", F.row_number().over(draw).alias("place")).filter(F.col("place") <= most)
    texts: dict[str, list[str]] = {}
    for row in chosen.orderBy("lang", "place").toLocalIterator():
        texts.setdefault(row["lang"], []).append(row["text"])
    return grow(texts)


def identify(docs: DataFrame, trees: Trees) -> DataFrame:
    """Language of every row of ``docs`` (doc_id, text), with its probability and bits for each byte.

    Null texts and texts without a letter are ``und`` with probability 0, as is
    everything if no language was learned.  Equal costs go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        names = np.array([*trees.languages, UNDETERMINED], object)
        for batch in batches:
            for part, data, offsets in slices(batch, "text", SLICE):
                lettered = pc.fill_null(pc.match_substring_regex(part.column("text"), r"\pL"), False).to_numpy(False)
                lettered &= bool(trees.languages)
                bits = np.zeros((part.num_rows, max(1, len(trees.languages))))
                full = np.flatnonzero(np.diff(offsets) * lettered)
                if len(full):
                    costs = trees.costs(paths(LOWER[data], offsets))
                    sums = np.add.reduceat(costs, offsets[:-1][np.diff(offsets) > 0], 0, np.float64)
                    bits[np.diff(offsets) > 0] = sums
                best = np.where(lettered, bits.argmin(1), len(trees.languages))
                odds = np.exp2(-np.minimum(bits - bits.min(1, keepdims=True), 1000))
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "lang_pred": pa.array(names[best], pa.string()),
                    "score": pa.array(np.where(lettered, 1 / odds.sum(1), 0.0)),
                    "bits_per_byte": pa.array(bits.min(1) / np.maximum(np.diff(offsets), 1))})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id bigint, lang_pred string, score double, bits_per_byte double")


def document_languages(spark, sf_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    return identify(docs, learn(docs.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte")
