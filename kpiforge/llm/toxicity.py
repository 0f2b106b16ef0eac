"""Toxic spans and document scores from a linear-chain conditional random field.

Only whole documents carry labels, so token labels come first: a token of a toxic
document counts as toxic if its word, or the beginning of its word, occurs in toxic
documents far more often than chance allows.  A two-state chain is then trained on these
labels.  Forward-backward gives each token's marginal probability; a document's
score is a logistic function of its marginals, fitted on documents that the chain hasn't seen.

All tokens of a slice of documents are handled at once: with two states, the forward
and backward messages are single log-odds, which advance over all sentences together.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.textbytes import LOWER, PUNCTUATION, Hasher, mix, slices, words

BUCKETS = 1 << 20
#: Letters of a word's beginning that make features of their own, beside the whole word.
PREFIXES = (4, 5, 6)
#: Most labelled documents of each class that training reads.
MOST_EXAMPLES = 1500
#: Labelled documents with more bytes of text than this aren't used for training.
MOST_BYTES = 50_000
#: Sentences, and the cells of tables in running text, end at these characters.
SENTENCE_END = np.zeros(256, bool)
SENTENCE_END[list(b"\n.!?|")] = True
EPOCHS = 8
RATE = 0.5
#: By how much a feature must beat the luckiest of all features, as a log-likelihood.
SURE = 2.0
#: Tokens whose marginal reaches this are reported as toxic.
SPAN_AT = 0.5
#: Documents that score this much are toxic.
TOXIC_AT = 0.7


@dataclass
class Chain:
    """What speaks for the toxic state, as log-odds, and how a document's tokens add up."""
    weights: np.ndarray    # of each feature
    bias: float
    moves: np.ndarray      # of the steps clean-toxic, toxic-clean and toxic-toxic; clean-clean is 0
    document: np.ndarray   # constant, strongest token, expected number of toxic tokens


@dataclass
class Tokens:
    features: np.ndarray  # tokens x features, as buckets
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    first: np.ndarray     # where each sentence starts, and the end


def tokenise(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    data = LOWER[data]
    starts, ends, rows = words(data, offsets, PUNCTUATION)
    hasher = Hasher(data)
    columns = [hasher.of(starts, ends)]
    columns += [hasher.of(starts, np.minimum(starts + k, ends)) + np.uint64(k) for k in PREFIXES]
    features = (np.stack(columns, 1) % np.uint64(BUCKETS)).astype(np.int32)
    breaks = np.concatenate(([0], np.cumsum(SENTENCE_END[data])))[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (breaks[1:] != breaks[:-1]) | (rows[1:] != rows[:-1])
    return Tokens(features, starts, ends, rows, np.append(np.flatnonzero(new), len(starts)))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def messages(emissions: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log-odds of every token; their sum is its marginal.

    Step t handles the t-th token of all sentences that have one, so the
    number of steps is the longest sentence's length.
    """
    forward, backward = emissions.astype(np.float64), np.zeros(len(emissions))
    if len(first) < 2:
        return forward, backward
    enter, leave, stay = np.exp(moves)
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = first[:-1][order], lengths[order]
    end = begin + lengths - 1
    longer = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), "right")
    for t in range(1, lengths[0]):
        here = begin[:longer[t]] + t
        odds = np.exp(np.minimum(forward[here - 1], 30))
        forward[here] += np.log((odds * stay + enter) / (odds * leave + 1))
        here = end[:longer[t]] - t
        odds = np.exp(np.minimum(emissions[here + 1] + backward[here + 1], 30))
        backward[here] = np.log((odds * stay + leave) / (odds * enter + 1))
    return forward, backward


def emissions(tokens: Tokens, chain: Chain) -> np.ndarray:
    return chain.weights[tokens.features].sum(1) + chain.bias


def evidence(marginal: np.ndarray, rows: np.ndarray, documents: int) -> np.ndarray:
    """Per document: a constant, the strongest token's log-odds, and the log of the expected toxic tokens."""
    strongest = np.full(documents, -12.0)
    np.maximum.at(strongest, rows, np.clip(marginal, -12, 12))
    expected = np.bincount(rows, sigmoid(marginal), documents)
    return np.stack([np.ones(documents), strongest, np.log(expected + 1e-3)], 1)


def label_tokens(features: np.ndarray, rows: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Tokens of toxic documents with a feature that prefers such documents beyond chance.

    Near copies of one document would make all its words look telling, so of the
    documents with the same least pair of neighbouring words only one is counted.
    """
    words = features[:, 0].astype(np.uint64)
    pairs = mix(words[:-1] * np.uint64(BUCKETS) + words[1:])
    least = np.full(len(toxic), np.iinfo(np.uint64).max)
    np.minimum.at(least, rows[:-1], pairs)
    single = np.zeros(len(toxic), bool)
    single[np.unique(least, return_index=True)[1]] = True
    counted = single[rows]
    seen = np.unique(rows[counted, None].astype(np.int64) * BUCKETS + features[counted])
    bad = toxic[seen // BUCKETS]
    with_bad = np.bincount(seen[bad] % BUCKETS, minlength=BUCKETS).astype(float)
    with_good = np.bincount(seen[~bad] % BUCKETS, minlength=BUCKETS).astype(float)
    share, total = np.clip(toxic[single].mean(), 1e-6, 1 - 1e-6), with_bad + with_good
    rate = with_bad / np.maximum(total, 1)
    gain = with_bad * np.log(np.maximum(rate, 1e-9) / share) + with_good * np.log(
        np.maximum(1 - rate, 1e-9) / (1 - share))
    telling = (gain > np.log(np.count_nonzero(total) + 1) + SURE) & (rate > 1 - (1 - share) * 0.1)
    return telling[features].any(1) & toxic[rows]


def train(texts: list[str], toxic: np.ndarray) -> Chain:
    """Fit the chain on three quarters of the documents and the document score on the rest.

    Without examples of both classes nothing is learned and every score is 0.
    """
    chain = Chain(np.zeros(BUCKETS, np.float32), -6.0, np.zeros(3), np.array([-30.0, 0, 0]))
    if not len(toxic) or toxic.all() or not toxic.any():
        return chain
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    parts = [(part, tokenise(data, offsets)) for part, data, offsets in slices(batch, "text")]
    rows = np.cumsum([0, *(part.num_rows for part, _ in parts)])
    features = np.concatenate([tokens.features for _, tokens in parts])
    row_of = np.concatenate([tokens.rows.astype(np.int32) + row for (_, tokens), row in zip(parts, rows)])
    held = np.arange(len(texts)) % 4 == 3
    labels = np.split(label_tokens(features, row_of, toxic) & ~held[row_of],
                      np.cumsum([len(t.starts) for _, t in parts])[:-1])
    del features, row_of
    speed, move_speed = np.full(BUCKETS, 1e-6), np.full(3, 1e-6)
    for _ in range(EPOCHS):
        for (part, tokens), label, row in zip(parts, labels, rows):
            use = ~held[tokens.rows + row]
            score = emissions(tokens, chain)
            forward, backward = messages(score, tokens.first, chain.moves)
            error = np.where(use, label - sigmoid(forward + backward), 0)
            slope = np.bincount(tokens.features.ravel(), np.repeat(error, tokens.features.shape[1]), BUCKETS)
            speed += slope ** 2
            chain.weights += (RATE * slope / np.sqrt(speed)).astype(np.float32)
            slope = _move_slope(tokens, label, use, score, forward, backward, chain.moves)
            move_speed += slope ** 2
            chain.moves += RATE * slope / np.sqrt(move_speed)
    proof = []
    for part, tokens in parts:
        forward, backward = messages(emissions(tokens, chain), tokens.first, chain.moves)
        proof.append(evidence(forward + backward, tokens.rows, part.num_rows))
    chain.document = fit_logistic(np.concatenate(proof)[held], toxic[held])
    return chain


def _move_slope(tokens: Tokens, label: np.ndarray, use: np.ndarray, score: np.ndarray, forward: np.ndarray,
                backward: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Counts of each kind of step in the labels, less those that the chain expects."""
    inner = use.copy()
    inner[tokens.first[:-1]] = False
    here = np.flatnonzero(inner)
    before, after = np.clip(forward[here - 1], -30, 30), np.clip(score[here] + backward[here], -30, 30)
    odds = np.exp(np.stack([moves[0] + after, moves[1] + before, moves[2] + before + after]))
    was, now = label[here - 1], label[here]
    seen = np.array([(~was & now).sum(), (was & ~now).sum(), (was & now).sum()])
    return seen - (odds / (1 + odds.sum(0))).sum(1)


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Penalised logistic regression by Newton's method, each class counting half."""
    if y.all() or not y.any():
        return np.array([0.0, 1.0, 0.0])
    share = np.where(y, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = sigmoid(x @ w)
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (share * (y - p)) - penalty * w)
    return w


def fit(docs: DataFrame, labels: DataFrame, most: int = MOST_EXAMPLES) -> Chain:
    """Learn from the labelled documents of at most MOST_BYTES, in one task: at most ``most`` of each class.

    Labels without a value or a document are left out; of differing labels for
    one document the higher one counts.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic")))]
        chain = train([text for text, _ in rows], np.array([toxic == 1 for _, toxic in rows], bool))
        yield pa.record_batch({"chain": pa.array([pickle.dumps(vars(chain))])})

    known = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    pick = [known.filter(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for kind in (0, 1)]
    chosen = pick[0].unionByName(pick[1]).withColumnRenamed("doc_id", "labelled")
    found = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .filter(F.octet_length("text") <= MOST_BYTES)
             .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))
             .select("doc_id", "text", "toxic").repartition(1).sortWithinPartitions("doc_id", "text"))
    learned = found.mapInArrow(learn, "chain binary").first()
    return Chain(**pickle.loads(learned["chain"])) if learned else train([], np.zeros(0, bool))


def scored(batches: Iterator[pa.RecordBatch], chain: Chain) -> Iterator[tuple[pa.RecordBatch, np.ndarray, pa.Array]]:
    """Rows with the score and the toxic spans of each."""
    for batch in batches:
        for part, data, offsets in slices(batch, "text"):
            tokens = tokenise(data, offsets)
            forward, backward = messages(emissions(tokens, chain), tokens.first, chain.moves)
            marginal = forward + backward
            scores = sigmoid(evidence(marginal, tokens.rows, part.num_rows) @ chain.document)
            yield part, scores, toxic_spans(tokens, marginal, data, offsets)


def score_documents(docs: DataFrame, chain: Chain) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text): doc_id, score and the toxic spans.

    Spans hold start and end in code points and the strongest marginal; toxic
    tokens side by side form one span.  Null and empty texts have no spans and
    get the score of a text without any toxic token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores, spans in scored(batches, shared.value):
            yield pa.record_batch({"doc_id": part.column("doc_id"), "score": pa.array(scores), "spans": spans})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id bigint, score double, spans array<struct<start:int,end:int,probability:double>>")


def civil_rows(docs: DataFrame, chain: Chain, limit: float = TOXIC_AT) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores, _ in scored(batches, shared.value):
            yield part.filter(pa.array(scores < limit))

    return docs.mapInArrow(keep, docs.schema)


def toxic_spans(tokens: Tokens, marginal: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    probability = sigmoid(marginal)
    toxic = np.flatnonzero(probability >= SPAN_AT)
    rows = tokens.rows[toxic]
    opens = np.ones(len(toxic), bool)
    opens[1:] = (np.diff(toxic) > 1) | (np.diff(rows) > 0)
    begin = np.flatnonzero(opens)
    end = np.append(begin[1:], len(toxic))[:len(begin)] - 1
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    base = points[offsets[rows[begin]]]
    strongest = np.maximum.reduceat(probability[toxic], begin) if len(begin) else np.zeros(0)
    spans = pa.StructArray.from_arrays(
        [pa.array(points[tokens.starts[toxic[begin]]] - base, pa.int32()),
         pa.array(points[tokens.ends[toxic[end]]] - base, pa.int32()), pa.array(strongest)],
        ["start", "end", "probability"])
    counts = np.bincount(rows[begin], minlength=len(offsets) - 1)
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), spans)


def document_toxicity(spark, sf_dir: str) -> DataFrame:
    """How toxic each document is, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    chain = fit(docs, labels.filter(~held_out))
    return score_documents(docs, chain).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_AT).cast("int").alias("predicted"), "spans")
