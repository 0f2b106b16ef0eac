"""Removal of long byte strings that occur more than once, by a distributed merge sort of suffixes.

Not every suffix is sorted.  Every string of the full length has one byte, its anchor, chosen by
the content around it alone, so equal strings have equal anchors, and only suffixes that start at
anchors can tell them.  Of these, only the ones whose first bytes occur again are sorted.

Tasks sort their suffixes into runs and exchange them front-coded: each suffix as the length of the prefix
that it shares with the one before it, and the rest.  A loser tree merges the runs and
carries those lengths along, so no known prefix is compared twice.  The merged order gives for
each string how far its right part agrees with others; where the bytes left of the anchor agree as well,
the string is a repeat.

A line that very many texts have in common would bring all their suffixes to one task.  Strings at such anchors
are counted by their hashes instead, which any number of tasks can share.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.llm.frequency import Frequencies, count_items, map_of, on_map
from kpiforge.llm.storage import written
from kpiforge.llm.textbytes import Hasher, mix, slices

#: Bytes whose hash decides which byte of a string is its anchor.
GRAM = 16
#: Suffixes of one run.
RUN = 30_000
#: Text bytes whose repeated suffixes one task merges.
PART_BYTES = 8 << 20
#: Suffixes with the same beginning that one task merges; the strings of larger crowds are counted by hash.
CROWD = 10_000
_PLACE_BITS = np.uint64(30)
RUN_SCHEMA = ("part int, count int, shared binary, sizes binary, tails binary, lefts binary, left_sizes binary, "
              "least binary, many binary, names binary")


class Anchors:
    """The anchors of all strings of ``length`` bytes in a slice of texts.

    Strings that start at ``low`` to ``high`` have their anchor at ``at``, fewer than ``reach`` bytes on.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int):
        # The bytes that make an anchor lie within the string as well.
        self.length, self.reach = length, min(length * 3 // 4, length - GRAM + 1)
        self.data, self.hasher = data, Hasher(data)
        self.at = self.low = self.high = np.zeros(0, np.int64)
        count = len(data) - GRAM + 1
        if count < length - GRAM + 1 or count <= 0:
            return
        sums = self.hasher.sums
        best = (sums[GRAM:] - sums[:-GRAM]) * self.hasher.inverses[:count]
        best ^= best >> np.uint64(32)
        best *= np.uint64(0x94D049BB133111EB)
        best >>= _PLACE_BITS
        best <<= _PLACE_BITS
        best |= np.arange(count, dtype=np.uint64)
        width = 1
        while width * 2 <= self.reach:
            best = np.minimum(best[:-width], best[width:])
            width *= 2
        if width < self.reach:
            best = np.minimum(best[:width - self.reach], best[self.reach - width:])
        # Strings end within their own text.
        ends = offsets[1:] - length + 1
        change = np.zeros(len(data) + 1, np.int8)
        full = ends > offsets[:-1]
        change[offsets[:-1][full]] += 1
        change[ends[full]] -= 1
        starts = np.flatnonzero(np.cumsum(change, dtype=np.int8)[:len(best)])
        anchor = (best[starts] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
        new = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (np.diff(starts) > 1)))) \
            if len(starts) else np.zeros(0, np.int64)
        self.at, self.low = anchor[new], starts[new]
        self.high = starts[np.append(new[1:], len(starts)) - 1] if len(new) else self.low

    def common(self) -> np.ndarray:
        """Hashes of what equal strings share from the anchor on, however far before it they start."""
        return self.hasher.of(self.at, self.at + self.length - self.reach + 1)

    def names(self) -> np.ndarray:
        """Hashes of all that the strings of an anchor cover, with its place in it."""
        whole = self.hasher.of(self.low, self.high + self.length)
        return mix(whole + (self.at - self.low).astype(np.uint64)).view(np.int64)

    def strings(self, take: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all strings of the anchors ``take``, the anchor of each, and where it starts, counted from there."""
        sizes = self.high[take] - self.low[take] + 1
        anchor = np.repeat(take, sizes)
        starts = self.low[anchor] + np.arange(len(anchor)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return self.hasher.of(starts, starts + self.length), anchor, starts - self.at[anchor]


def shared_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes need no comparison."""
    most = min(len(a), len(b))
    while known < most:
        x, y = a[known:known + 64], b[known:known + 64]
        if x != y:
            size = min(len(x), len(y))
            differ = int.from_bytes(x[:size]) ^ int.from_bytes(y[:size])
            return known + size - (differ.bit_length() + 7) // 8
        known += 64
    return most


def merge_runs(runs: list[list[bytes]], shared: list[list[int]]) -> tuple[list[tuple[int, int]], list[int]]:
    """Merge sorted runs; ``shared`` has each string's common prefix with the one before it in its run.

    Returns run and place of every string in the merged order, and its common prefix with the one before.
    Every player knows its common prefix with the last winner.  Whoever has more of it is smaller;
    only at a tie are bytes compared, from there on.
    """
    size = 1
    while size < len(runs):
        size *= 2
    at = [0] * len(runs)
    head: list[bytes | None] = [run[0] if run else None for run in runs] + [None] * (size - len(runs))
    known = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's common prefix is now that with the winner."""
        if head[b] is None:
            return a, b
        if head[a] is None:
            return b, a
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        both = shared_prefix(head[a], head[b], known[a])
        winner, loser = (a, b) if head[a][both:both + 1] <= head[b][both:both + 1] else (b, a)
        known[loser] = both
        return winner, loser

    losers = [0] * size
    level = list(range(size))
    node = size
    while len(level) > 1:
        node //= 2
        games = [play(level[i], level[i + 1]) for i in range(0, len(level), 2)]
        losers[node:node + len(games)] = [loser for _, loser in games]
        level = [winner for winner, _ in games]
    winner, order, prefixes = level[0], [], []
    while head[winner] is not None:
        order.append((winner, at[winner]))
        prefixes.append(known[winner])
        at[winner] += 1
        if at[winner] < len(runs[winner]):
            head[winner], known[winner] = runs[winner][at[winner]], shared[winner][at[winner]]
        else:
            head[winner] = None
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
    return order, prefixes


def make_run(records: dict[int, tuple], parts: int) -> Iterator[pa.RecordBatch]:
    """Sort suffixes and front-code them, one run for each part."""
    by_part: dict[int, list] = {}
    for name, record in records.items():
        by_part.setdefault(record[0], []).append((record[1], name, *record[2:]))
    rows = []
    for part, suffixes in by_part.items():
        suffixes.sort(key=lambda s: s[0])
        shared = [0] + [shared_prefix(a[0], b[0], 0) for a, b in zip(suffixes, suffixes[1:])]
        tails = [s[0][k:] for s, k in zip(suffixes, shared)]
        pack = lambda values, kind: np.array(values, kind).tobytes()
        rows.append((part, len(suffixes), pack(shared, np.int32), pack([len(t) for t in tails], np.int32), b"".join(tails),
                     b"".join(s[2] for s in suffixes), pack([len(s[2]) for s in suffixes], np.int32),
                     pack([s[3] for s in suffixes], np.int32), pack([s[4] for s in suffixes], bool),
                     pack([s[1] for s in suffixes], np.int64)))
    names = [column.split()[0] for column in RUN_SCHEMA.split(", ")]
    kinds = [pa.int32(), pa.int32()] + [pa.binary()] * 8
    yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)


def sorted_runs(docs: DataFrame, length: int, parts: int, seen: Frequencies, crowd: int = CROWD) -> DataFrame:
    """Front-coded runs of the suffixes that may repeat, without crowds.

    What a task finds several times it sends once, marked.
    """
    held = docs.sparkSession.sparkContext.broadcast(seen)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records: dict[int, tuple] = {}
        for batch in batches:
            for _, data, offsets in slices(batch, "text"):
                anchors = Anchors(data, offsets, length)
                common = anchors.common()
                often = held.value.frequency(common)
                take = np.flatnonzero((often > 0) & (often <= crowd))
                part = (common[take] % np.uint64(parts)).tolist()
                text = data.tobytes()
                for name, part, at, low, high in zip(anchors.names()[take].tolist(), part, anchors.at[take].tolist(),
                                                     anchors.low[take].tolist(), anchors.high[take].tolist()):
                    if name not in records:
                        records[name] = (part, text[at:high + length], text[low:at], at - high, False)
                    elif not records[name][4]:
                        records[name] = (*records[name][:4], True)
                if len(records) >= RUN:
                    yield from make_run(records, parts)
                    records = {}
        if records:
            yield from make_run(records, parts)

    return docs.select("text").mapInArrow(sort, RUN_SCHEMA)


def repeated_strings(table: pa.Table, length: int) -> pa.Table:
    """Merge one part's runs and tell which strings occur again.

    Returns for each suffix, by name, ranges of string starts, counted from its anchor.
    """
    runs, shared = [], []
    for count, prefix, sizes, tails in zip(*(table.column(c).to_pylist() for c in ("count", "shared", "sizes", "tails"))):
        prefix, ends = np.frombuffer(prefix, np.int32).tolist(), np.cumsum(np.frombuffer(sizes, np.int32)).tolist()
        run, last, begin = [], b"", 0
        for k, end in zip(prefix, ends):
            last = last[:k] + tails[begin:end]
            run.append(last)
            begin = end
        runs.append(run)
        shared.append(prefix)
    order, prefixes = merge_runs(runs, shared)
    first = np.concatenate(([0], np.cumsum([len(run) for run in runs])))
    order = np.array([first[run] + place for run, place in order])
    join = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
    sizes = join("left_sizes", np.int32).astype(np.int64)
    ends, hasher = np.cumsum(sizes)[order], Hasher(join("lefts", np.uint8))
    sizes, least = sizes[order], join("least", np.int32)[order]
    many, names, prefixes = join("many", bool)[order], join("names", np.int64)[order], np.array(prefixes)
    found = np.zeros((len(order), length + 1), np.int8)
    for before in range(int(least.min()), int(sizes.max()) + 1):
        here = np.flatnonzero((least <= before) & (before <= sizes))
        # Suffixes agree as far as needed between two places where the common prefix is shorter.
        right = np.cumsum(prefixes < length - before)[here].astype(np.uint64)
        left = hasher.of(ends[here] - before, ends[here])
        _, group, count = np.unique(mix(left + right), return_inverse=True, return_counts=True)
        found[here, before] = (count[group] > 1) | many[here]
    edges = np.diff(found, axis=1, prepend=np.int8(0))
    row, begin = np.nonzero(edges == 1)
    _, end = np.nonzero(edges == -1)
    return pa.table({"name": names[row], "first": pa.array(1 - end, pa.int32()), "last": pa.array(-begin, pa.int32())})


def crowded_strings(docs: DataFrame, length: int, seen: Frequencies, crowd: int) -> DataFrame:
    """Like ``repeated_strings``, for the suffixes of crowds."""
    spark = docs.sparkSession
    held = spark.sparkContext.broadcast(seen)

    def crowded(anchors: Anchors) -> np.ndarray:
        return np.flatnonzero(held.value.frequency(anchors.common()) > crowd)

    def strings(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        anchors = Anchors(data, offsets, length)
        return anchors.strings(crowded(anchors))[0]

    # An anchor has half its reach of strings on average.
    again = spark.sparkContext.broadcast(
        count_items(docs, strings, int(seen.counts[seen.counts > crowd].sum()) * length * 3 // 8))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times: Counter[int] = Counter()
        for batch in batches:
            for _, data, offsets in slices(batch, "text"):
                anchors = Anchors(data, offsets, length)
                names, few = anchors.names(), []
                for i in crowded(anchors).tolist():
                    times[names[i]] += 1
                    # Two of the same are enough to tell that their strings repeat.
                    if times[names[i]] <= 2:
                        few.append(i)
                found, anchor, start = anchors.strings(np.array(few, np.int64))
                take = np.flatnonzero(again.value.frequency(found))
                yield pa.record_batch({"string": found[take].view(np.int64), "name": names[anchor[take]],
                                       "start": pa.array(start[take], pa.int32())})

    places = docs.select("text").mapInArrow(find, "string bigint, name bigint, start int")
    repeated = written(places.groupBy("string").count().filter("count > 1").select("string"), "crowded")
    # Starts in a row make one range.
    row = F.row_number().over(Window.partitionBy("name").orderBy("start"))
    return (places.join(repeated, "string").select("name", "start").distinct()
            .withColumn("range", F.col("start") - row).groupBy("name", "range")
            .agg(F.min("start").alias("first"), F.max("start").alias("last")).select("name", "first", "last"))


def suffix_places(docs: DataFrame, length: int, seen: Frequencies) -> DataFrame:
    """Where in which text (key) each suffix that may repeat has its anchor; a task gives equal texts once."""
    held = docs.sparkSession.sparkContext.broadcast(seen)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[int] = set()
        for batch in batches:
            for part, data, offsets in slices(batch, "text"):
                anchors = Anchors(data, offsets, length)
                keys = part.column("key").to_numpy()
                new = np.array([not (key in known or known.add(key)) for key in keys.tolist()], bool)
                row = np.searchsorted(offsets, anchors.at, "right") - 1
                take = np.flatnonzero((held.value.frequency(anchors.common()) > 0) & new[row])
                yield pa.record_batch({"name": anchors.names()[take], "key": keys[row[take]],
                                       "at": pa.array(anchors.at[take] - offsets[row[take]])})

    return docs.select("key", "text").mapInArrow(place, "name bigint, key bigint, at bigint")


def remove_repeats(docs: DataFrame, length: int = 400, crowd: int = CROWD) -> DataFrame:
    """Cut from each text every byte of a string of ``length`` bytes that also starts anywhere else.

    Returns doc_id, n_bytes, the removed spans (start, end, in bytes of the UTF-8 text) and what is kept, as
    bytes, since a cut may split a character.  All strings are judged on the given texts, and no string crosses
    from one text to another.  Null counts as empty; shorter texts stay whole; equal rows remove
    each other.  ``length`` must be more than GRAM.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("key"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    seen = count_items(docs, lambda data, offsets: Anchors(data, offsets, length).common(), total // 80)
    parts = max(1, -(-total // PART_BYTES))
    repeats = sorted_runs(docs, length, parts, seen, crowd).groupBy("part").applyInArrow(
        lambda table: repeated_strings(table, length), "name bigint, first int, last int").distinct()
    if (seen.counts > crowd).any():
        repeats = repeats.unionByName(crowded_strings(docs, length, seen, crowd))
    repeats = written(repeats, "repeats")
    spans = written(suffix_places(docs, length, seen).join(repeats, "name")
                    .select("key", F.struct((F.col("at") + F.col("first")).alias("start"),
                                            (F.col("at") + F.col("last") + length).alias("end")).alias("span"))
                    .groupBy("key").agg(F.collect_set("span").alias("found")), "spans")
    held = docs.sparkSession.sparkContext.broadcast(map_of(spans, "key"))

    def having(repeats: bool):
        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(on_map(held.value, batch.column("key").to_numpy()) == repeats))
        return docs.mapInArrow(choose, docs.schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for body, found in zip(batch.column("body"), batch.column("found").to_pylist()):
                body, spans = body.as_py(), []
                for span in sorted(found or [], key=lambda s: s["start"]):
                    if spans and span["start"] <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], span["end"])
                    else:
                        spans.append(span)
                edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(body)]
                rows.append((spans, b"".join(body[a:b] for a, b in zip(edges[::2], edges[1::2]))))
            spans, kept = zip(*rows) if rows else ((), ())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": batch.column("n_bytes"),
                                   "spans": pa.array(spans, SPANS), "kept": pa.array(kept, pa.binary())})

    size = F.octet_length("text").cast("long").alias("n_bytes")
    body = F.col("text").cast("binary")
    result = "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"
    touched = having(True).join(spans, "key", "left").select("doc_id", size, body.alias("body"), "found").mapInArrow(cut, result)
    return touched.unionByName(having(False).select(
        "doc_id", size, F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"), body.alias("kept")))


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def document_repeats(spark, sf_dir: str) -> DataFrame:
    """How much of each document also stands elsewhere, in passages of 400 bytes or more."""
    found = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"), 400)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
