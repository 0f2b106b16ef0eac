"""Stretches of text that repeat the same words over and over.

A dictionary of basic factors names every stretch of 1, 2, 4, ... words so that equal
stretches of one text have equal names.  Occurrences of a stretch close behind one another form
arithmetic progressions; the distances within and between them propose periods.  The
dictionary then tells how far each proposal reaches to both sides, and equal findings fall together.

All texts of a slice are searched at once, without a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.textbytes import SPACE, Hasher, mix, slices, words

#: Fewest words of a repetitive stretch.
SHORTEST = 12
#: Progressions of one factor lie more than half its length apart, so three fit into twice the length.
NEIGHBOURS = (-3, -2, -1, 1, 2, 3)


@dataclass
class Runs:
    """Maximal stretches [start, end) of words that repeat with the given smallest period."""
    starts: np.ndarray
    ends: np.ndarray
    periods: np.ndarray


def name_factors(keys: np.ndarray, places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Number equal keys alike from 1 on; a key that occurs once gets 0, as do all other places.

    Also returns the places of repeated keys, by key and then by place.
    """
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    group = np.cumsum(new) - 1
    repeated = (np.bincount(group, minlength=1) > 1)[group]
    names, found = np.zeros(size + 1, np.uint32), places[order[repeated]]
    names[found] = group[repeated] + 1
    return names, found


def propose(names: np.ndarray, found: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods of up to twice ``length`` at which factors of that length come back."""
    name = names[found]
    gap = np.diff(found)
    joined = (name[1:] == name[:-1]) & (2 * gap <= length)
    chain = np.concatenate(([0], np.cumsum(~joined)))
    first = np.flatnonzero(np.concatenate(([True], ~joined)))
    last = np.append(first[1:], len(found)) - 1
    many = first[last > first]
    at, period = [found[many]], [gap[many]]
    for step in NEIGHBOURS:
        other = chain + step
        here = np.flatnonzero((other >= 0) & (other < len(first)))
        here = here[name[first[other[here]]] == name[here]]
        for edge in (first, last):
            place, back = found[here], found[edge[other[here]]]
            near = np.abs(place - back) <= 2 * length
            at.append(np.minimum(place, back)[near])
            period.append(np.abs(place - back)[near])
    return np.concatenate(at), np.concatenate(period)


def reach(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
    """How many words agree from places ``a`` and ``b`` on, or before them."""
    far = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        shift = -far - (1 << k) if backwards else far
        one, two = a + shift, b + shift
        inside = one >= 0
        name = levels[k][np.where(inside, one, -1)]
        far += (inside & (name > 0) & (name == levels[k][np.where(inside, two, -1)])).astype(np.int64) << k
    return far


def find_runs(keys: np.ndarray, shortest: int = SHORTEST) -> Runs:
    """All runs of at least ``shortest`` words and two periods, by start.

    ``keys`` are numbers of the words; words of different texts have different ones.
    """
    size = len(keys)
    names, found = name_factors(keys, np.arange(size), size)
    levels, starts, periods = [], [], []
    while len(found):
        levels.append(names)
        length = 1 << (len(levels) - 1)
        if 4 * length > shortest:
            at, period = propose(names, found, length)
            # Neighbouring places with the same period belong to the same run.
            pairs = np.unique(period * (size + 1) + at)
            pairs = pairs[np.concatenate(([True], np.diff(pairs) > 1))] if len(pairs) else pairs
            starts.append(pairs % (size + 1))
            periods.append(pairs // (size + 1))
        left = np.sort(found)
        left = left[left + length < size]
        left = left[names[left + length] > 0]
        names, found = name_factors((names[left].astype(np.uint64) << np.uint64(32))
                                    | names[left + length], left, size)
    if not starts:
        return Runs(*(np.zeros(0, np.int64) for _ in range(3)))
    start, period = np.concatenate(starts), np.concatenate(periods)
    end = start + period + reach(levels, start, start + period)
    start = start - reach(levels, start, start + period, backwards=True)
    long = end - start >= np.maximum(shortest, 2 * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return Runs(start[new], end[new], period[new])


def joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, keep: np.ndarray,
                 texts: int) -> pa.Array:
    """The kept words of each text with one space between them."""
    starts, ends, rows = starts[keep], ends[keep], rows[keep]
    more = np.zeros(len(rows), bool)
    more[:-1] = rows[1:] == rows[:-1]
    edge = np.zeros(len(data) + 1, np.int8)
    edge[starts] += 1
    np.subtract.at(edge, ends, 1)
    taken = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    taken[ends[more]] = True
    body = np.where(SPACE[data], np.uint8(32), data)[taken]
    sizes = np.bincount(rows, ends - starts + more, texts).astype(np.int64)
    offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
    return pa.StringArray.from_buffers(texts, pa.py_buffer(offsets), pa.py_buffer(body))


def repetitive_stretches(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Repetitive stretches of every row of ``docs`` (doc_id, text), and its text without the repeats.

    Returns doc_id, n_words, runs (start, length and smallest period, in words from 0, by
    start) and collapsed: the words joined by one space, less those that a run repeats after its
    first period.  A run has at least ``shortest`` words and two periods, and no neighbouring
    word continues it.  Null, empty and blank texts have no words, no runs and an empty
    collapsed text.  Each row is judged by itself, so repeated rows give repeated results.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in slices(batch, "text"):
                starts, ends, rows = words(data, offsets, SPACE)
                keys = mix(Hasher(data).of(starts, ends) + rows.astype(np.uint64))
                runs = find_runs(keys, shortest)
                first = np.searchsorted(rows, np.arange(part.num_rows + 1))
                row = rows[runs.starts]
                edge = np.zeros(len(starts) + 1, np.int64)
                np.add.at(edge, runs.starts + runs.periods, 1)
                np.subtract.at(edge, runs.ends, 1)
                spans = pa.StructArray.from_arrays(
                    [pa.array(runs.starts - first[row]), pa.array(runs.ends - runs.starts),
                     pa.array(runs.periods)], ["start", "length", "period"])
                cuts = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "n_words": pa.array(np.diff(first)),
                    "runs": pa.ListArray.from_arrays(pa.array(cuts), spans),
                    "collapsed": joined_words(data, starts, ends, rows, np.cumsum(edge[:-1]) == 0, part.num_rows)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, "
                "collapsed string")


def run_report(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Per document the number of runs, its longest one, and digests of all runs and of the text without repeats.

    Of runs of equal length the first counts, then the one with the smaller period.  Documents
    without a run have nulls in the columns of the longest one.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (repetitive_stretches(docs, shortest).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length",
        (-F.col("best.period")).alias("period"),
        F.floor(1000 * F.col("best.length") / -F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"), "n_words"))
