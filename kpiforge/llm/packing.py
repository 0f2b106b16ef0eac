"""Packing of tokenised documents into fixed-length training sequences.

Pieces are first packed best-fit, the longest first.  A swap-based local search then works on
the sequences that are left underfull: it moves a piece, exchanges one for one or two
for one, always so that the fuller of two sequences gains.  That raises the
sum of squared fills until sequences run empty and fall away.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.storage import written
from kpiforge.llm.textbytes import slices

#: Pieces that one task packs together; each such group leaves one underfull sequence at most or so.
GROUP_PIECES = 50_000
#: Distinct words whose ids a Python worker remembers.
REMEMBERED = 500_000
#: Rounds of local search without an end in sight.
ROUNDS = 50


#: Bytes of text that are tokenised together.
SLICE = 4 << 20


#: Latin letters in lower case that Unicode composition leaves as they are.
LETTERS = re.compile("[a-z\u00df-\u00f6\u00f8-\u00ff]+")


class Words:
    """Token ids of words, remembered from text to text.

    For tokenizers that lower-case, drop white space and split letters from other characters: for these, a
    word has the same ids in either case and with a space before the full stop.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.whole, self.letters = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.letters.normalizer = normalizers.Sequence([])
        self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def learn(self, words: list[str], tokenizer) -> None:
        if words:
            coded = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
            ends = np.searchsorted(np.array(coded.word_ids, np.int64), np.arange(len(words)), "right")
            self.known.update(zip(words, range(len(self.starts) - 1, len(self.starts) - 1 + len(words))))
            self.starts = np.concatenate([self.starts, self.starts[-1] + ends])
            self.ids = np.concatenate([self.ids, np.array(coded.ids, np.uint32)])

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, each followed by ``end``, and where each text starts."""
        # The capital sigma has two lower-case forms; the tokenizer chooses.
        lower = pa.array([text if "\u03a3" in text else text.lower() for text in texts.to_pylist()], pa.large_string())
        marked = pc.replace_substring_regex(pc.replace_substring(lower, "\n", " "), r"(\pL)([.,]) ", r"\1 \2 ")
        split = pc.split_pattern(marked, " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self.forget()
        new = set(words).difference(self.known)
        plain = list(filter(LETTERS.fullmatch, new))
        self.learn(plain, self.letters)
        self.learn(list(new.difference(plain)), self.whole)
        place = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))[coded.indices.to_numpy()]
        begin, length = self.starts[place], self.starts[place + 1] - self.starts[place]
        before = np.concatenate(([0], np.cumsum(length)))
        ids = self.ids[np.repeat(begin - before[:-1], length) + np.arange(before[-1])]
        first = before[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return np.insert(ids, first[1:], end).astype("<u4"), first + np.arange(len(first))


@lru_cache(maxsize=1)
def words_of(path: str) -> Words:
    """One memory of words for all tasks that a Python worker runs."""
    return Words(path)


def tokenise(docs: DataFrame, tokenizer: str, length: int, end: int) -> DataFrame:
    """Cut each row's token ids, followed by ``end``, into pieces of at most ``length``.

    ``tokenizer`` is a file of the tokenizers library that the tasks can read, of the kind that
    ``Words`` describes.  Returns doc_id, piece, start, length and ids (little-endian unsigned
    32-bit).  Null and empty texts are the end token alone.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = words_of(tokenizer)
        for batch in batches:
            for part, _, _ in slices(batch, "text", SLICE):
                ids, first = words.encode(pc.fill_null(part.column("text"), ""), end)
                pieces = -(-np.diff(first) // length)
                row = np.repeat(np.arange(part.num_rows), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * length
                size = np.minimum(np.diff(first)[row] - start, length)
                cuts = np.append(first[row] + start, len(ids)).astype(np.int32) * 4
                yield pa.record_batch({
                    "doc_id": part.column("doc_id").take(pa.array(row)), "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start), "length": pa.array(size),
                    "ids": pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(cuts), pa.py_buffer(ids)])})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def best_fit(lengths: list[int], room: int) -> list[list[int]]:
    """Longest first, each piece into the sequence that it fills best."""
    bins: list[list[int]] = []
    by_space: list[list[int]] = [[] for _ in range(room + 1)]
    open_spaces = 0  # bit s is set if a bin has s free
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        size = lengths[i]
        fits = open_spaces >> size
        if fits:
            space = size + (fits & -fits).bit_length() - 1
            b = by_space[space].pop()
            if not by_space[space]:
                open_spaces &= ~(1 << space)
            bins[b].append(i)
        else:
            space, b = room, len(bins)
            bins.append([i])
        by_space[space - size].append(b)
        if space > size:
            open_spaces |= 1 << (space - size)
    return bins


def gain(fuller: list[tuple[int, int]], other: list[tuple[int, int]], space: int
         ) -> tuple[list[tuple[int, int]], list[tuple[int, int]]] | None:
    """Pieces to take out of the fuller sequence and those of the other that replace them.

    ``fuller`` and ``other`` hold (length, piece) in order of length.  The first gain found fills
    the fuller sequence as far as that kind of exchange can: a move, then one for one, then
    two small pieces for a larger one, then one piece for two smaller ones.
    """
    sizes = [size for size, _ in other]
    k = bisect_right(sizes, space) - 1
    if k >= 0:
        return [], [other[k]]
    best, found = 0, None
    for item in fuller:
        k = bisect_right(sizes, item[0] + space) - 1
        if k >= 0 and sizes[k] - item[0] > best:
            best, found = sizes[k] - item[0], ([item], [other[k]])
    if found:
        return found
    for item in fuller:
        low, high = 0, len(other) - 1
        while low < high:
            more = sizes[low] + sizes[high] - item[0]
            if more > space:
                high -= 1
            else:
                if more > best:
                    best, found = more, ([item], [other[low], other[high]])
                low += 1
    if found:
        return found
    for item in other:
        low, high = 0, len(fuller) - 1
        while low < high:
            more = item[0] - fuller[low][0] - fuller[high][0]
            if more > space:
                low += 1
            else:
                if more > best:
                    best, found = more, ([fuller[low], fuller[high]], [item])
                high -= 1
    return found


def improve(bins: list[list[int]], lengths: list[int], room: int) -> list[list[int]]:
    """Local search over the underfull sequences; full ones stay as they are."""
    fill = lambda b: sum(lengths[i] for i in b)
    done = [b for b in bins if fill(b) == room]
    under = [sorted((lengths[i], i) for i in b) for b in bins if fill(b) < room]
    total = lambda b: sum(size for size, _ in b)
    for _ in range(ROUNDS):
        under.sort(key=total, reverse=True)
        # No exchange can save a sequence if the free space of all is less than one.
        if sum(room - total(b) for b in under) < room:
            break
        changed, source = False, len(under) - 1
        for i in range(len(under)):
            if i >= source:
                break
            while under[source] and (space := room - total(under[i])) > 0:
                found = gain(under[i], under[source], space)
                if not found:
                    break
                changed = True
                for a, b, moved in ((i, source, found[0]), (source, i, found[1])):
                    for item in moved:
                        under[a].remove(item)
                        insort(under[b], item)
            if not under[source]:
                source -= 1
        under = [b for b in under if b]
        if not changed:
            break
    return done + [[i for _, i in b] for b in under]


def pack(pieces: DataFrame, length: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, which have doc_id, piece and length (1 to ``length``).

    Pieces are dealt at random to groups of about ``group_pieces``, and each group is
    packed in one task.  An empty table gives an empty result.
    """
    groups = max(1, -(-pieces.count() // group_pieces))
    place = F.monotonically_increasing_id()
    dealt = pieces.withColumns({"place": place}).withColumn("pack", F.pmod(F.xxhash64("place"), F.lit(groups)))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place", ignore_index=True)
        lengths = rows["length"].tolist()
        bins = improve(best_fit(lengths, length), lengths, length)
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for number, members in enumerate(bins):
            at = 0
            for i in members:
                sequence[i], offset[i] = number, at
                at += lengths[i]
        rows["sequence_id"] = sequence * groups + rows["pack"]
        rows["offset"] = offset
        return rows.drop(columns=["place", "pack"])

    return dealt.groupBy("pack").applyInPandas(fill, pieces.schema.add("sequence_id", "long").add("offset", "long"))


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 4096, end: int = 1) -> DataFrame:
    """Where each document's tokens stand in as few sequences of ``length`` tokens as the search finds."""
    pieces = tokenise(docs, tokenizer, length, end)
    numbers = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(written(numbers, "pieces"), length)


def packed_tokens(docs: DataFrame, tokenizer: str, length: int = 4096, end: int = 1) -> DataFrame:
    """Like ``pack_documents``, with the token ids of each piece: all that training needs.

    ``ids`` are little-endian unsigned 32-bit numbers; a sequence is its pieces' ids in order of offset.
    """
    pieces = written(tokenise(docs, tokenizer, length, end).withColumn("key", F.monotonically_increasing_id()), "pieces")
    return pack(pieces.drop("ids"), length).join(pieces.select("key", "ids"), "key").drop("key")


def document_sequences(spark, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into training sequences of 4,096 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{folder}/word_bpe_49k.json")
