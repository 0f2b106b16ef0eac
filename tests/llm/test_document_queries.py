"""The queries over whole sample folders return the columns and values that plain Python works out."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from kpiforge.llm import exact, language, personal, repeats, sharding, similarity, toxicity, urls

A_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(params=["sf0001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def texts(folder):
    """All (doc_id, text) rows; null texts are empty."""
    table = pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    return [(doc_id, text or "") for doc_id, text in zip(*(table[c].to_pylist() for c in ("doc_id", "text")))]


def rows_of(frame, *columns):
    """The given columns, which must come first and in this order."""
    assert frame.columns[:len(columns)] == list(columns)
    return Counter(map(tuple, frame.select(*columns).collect()))


def luhn(digits):
    doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))]
    return sum(doubled) % 10 == 0


def found_data(text):
    def digits(match):
        return re.sub("[^0-9]", "", match[0])

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    return {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text) if passes(m)]
            for kind, (pattern, passes) in kinds.items()}


def test_personal_data(spark, folder, texts):
    expected = Counter()
    for doc_id, text in texts:
        found = found_data(text)
        digest = sha256(",".join(span for spans in found.values() for span in spans).encode()).hexdigest()
        expected[doc_id, *map(len, found.values()), digest] += 1
    assert rows_of(personal.document_personal_data(spark, folder), "doc_id", "n_email", "n_ip", "n_card", "n_phone",
                   "base_sha256") == expected


def test_shards(spark, folder, texts):
    found = sharding.document_shards(spark, folder)
    assert found.columns[:7] == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    rows, slots = found.collect(), defaultdict(list)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == Counter(
        (doc_id, len(text.encode()) + 1, crc32(text.encode())) for doc_id, text in texts)
    for row in rows:
        slots[row["shard"]].append(row["slot"])
    assert sorted(slots) == list(range(16))
    assert all(sorted(places) == list(range(len(places))) for places in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_exact_copies(spark, folder, texts):
    groups = defaultdict(list)
    for doc_id, text in texts:
        groups[text.translate(A_Z)].append(doc_id)
    found = exact.document_groups(spark, folder)
    assert rows_of(found.drop("kept"), "doc_id", "keep_id", "group_size", "text_sha256") == Counter(
        (doc_id, max(ids), len(ids), sha256(text.encode()).hexdigest()) for text, ids in groups.items() for doc_id in ids)
    assert found.where("kept").count() == len(groups)


def test_near_copies(spark, folder, texts):
    sets = []
    for doc_id, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(A_Z))
        sets.append((doc_id, {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()))
    parent = {doc_id: doc_id for doc_id, _ in sets}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, (a, left) in enumerate(sets):
        for b, right in sets[:i]:
            if left and 100 * min(len(left), len(right)) >= 85 * max(len(left), len(right)):
                shared = len(left & right)
                if 100 * shared >= 85 * (len(left) + len(right) - shared):
                    low, high = sorted((root(a), root(b)))
                    parent[high] = low
    assert rows_of(similarity.document_families(spark, folder), "doc_id", "n_shingles", "component_id") == Counter(
        (doc_id, len(found), root(doc_id)) for doc_id, found in sets)


def test_repeats(spark, folder, texts):
    length, seen = 400, Counter()
    encoded = [(doc_id, text.encode()) for doc_id, text in texts]
    for _, text in encoded:
        seen.update(hash(text[i:i + length]) for i in range(len(text) - length + 1))
    expected = Counter()
    for doc_id, text in encoded:
        kept, end, spans, until = bytearray(), 0, 0, -1
        for i in range(len(text)):
            if i + length <= len(text) and seen[hash(text[i:i + length])] > 1:
                end = i + length
            if i >= end:
                kept.append(text[i])
            else:
                spans, until = spans + (until != i), i + 1
        expected[doc_id, len(text), len(text) - len(kept), spans, sha256(kept).hexdigest()] += 1
    assert rows_of(repeats.document_repeats(spark, folder), "doc_id", "n_bytes", "n_removed", "n_spans",
                   "kept_sha256") == expected


@pytest.mark.parametrize("query, parts, part, columns", [
    (toxicity.document_toxicity, 3, 1, ["doc_id", "held_out", "score", "predicted"]),
    (language.document_languages, 4, 2, ["doc_id", "held_out", "lang_pred", "score"])])
def test_held_out_documents(spark, folder, texts, query, parts, part, columns):
    found = query(spark, folder)
    assert found.columns[:4] == columns
    rows = found.collect()
    assert Counter((r["doc_id"], r["held_out"]) for r in rows) == Counter(
        (doc_id, crc32(str(doc_id).encode()) % parts == part) for doc_id, _ in texts)
    assert all(0 <= r["score"] <= 1 for r in rows)
    if "predicted" in columns:
        assert all(r["predicted"] == (r["score"] >= 0.7) for r in rows)
    else:
        blank = {doc_id for doc_id, text in texts if not any(c.isalpha() for c in text)}
        assert all((r["lang_pred"] == "und") == (r["doc_id"] in blank) for r in rows)


def test_verdicts_follow_the_rules(spark, folder):
    rules = {("com", "/"): "allow", ("example.com", "/en/"): "block", ("www.example.com", "/en/"): "allow",
             ("net", "/es/"): "block", ("net", "/fr/"): "block"}
    given = pq.read_table(f"{folder}/pages.parquet", columns=["page_id", "url"])
    expected = Counter()
    for page_id, url in zip(given["page_id"].to_pylist(), given["url"].to_pylist()):
        after = (url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", after)[0]
        path = re.match(r"[^?#]*", after[len(host):])[0]
        host = host.translate(A_Z)
        fits = [rule for rule in rules if path.startswith(rule[1]) and (host == rule[0] or host.endswith("." + rule[0]))]
        best = max(fits, key=lambda rule: len("".join(rule)), default=None)
        expected[page_id, host, path, best and "".join(best), best and rules[best]] += 1
    found = urls.page_verdicts(spark, folder)
    assert found.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    assert Counter((r["page_id"], r["host"], r["path"], r["rule"], r["rule"] and r["verdict"])
                   for r in found.collect()) == expected
    assert found.where("verdict is null or verdict not in ('allow', 'block')").isEmpty()
