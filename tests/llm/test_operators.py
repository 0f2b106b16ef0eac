"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from kpiforge.llm import (decontamination, exact, language, packing, pages, personal, repeats, sharding, similarity,
                          toxicity)

SCHEMA = "doc_id bigint, text string, bucket string, name string, `key` string"
A_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def texts(seed: int, words: int = 60) -> list[tuple[int, str | None]]:
    """Random texts with copies, near copies, odd characters, null and empty ones, and a repeated row."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)] + ["Ünï", "naïve.", "😀", "É"]
    rows: list[tuple[int, str | None]] = []
    for i in range(25):
        rows.append((i, " ".join(draw.choices(vocabulary, k=words + i))))
    for i in range(25, 60):
        near = rows[i % 9][1].split(" ")
        for _ in range(i % 6):
            near[draw.randrange(len(near))] = draw.choice(vocabulary)
        rows.append((i, " ".join(near)))
    rows += [(60, rows[0][1].upper()), (61, None), (62, ""), (63, ""), (64, "a b"), (65, "A  b"), (5, rows[5][1]),
             (66, "x" * 30_000), (67, " \t\n")]
    return rows


@pytest.fixture(scope="module")
def rows():
    return texts(3)


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Other columns carry names that operators use themselves."""
    return spark.createDataFrame([(i, text, "b", "n", "k") for i, text in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_match_grouping_by_text(docs, rows, nothing):
    groups: dict[str, list[int]] = {}
    for i, text in rows:
        groups.setdefault((text or "").translate(A_Z), []).append(i)
    want = sorted((i, max(ids), len(ids), hashlib.sha256(text.encode()).hexdigest())
                  for text, ids in groups.items() for i in ids)
    found = exact.deduplicate(docs).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.digest) for r in found) == want
    assert sum(r.kept for r in found) == len(groups)
    kept = exact.kept_rows(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact.deduplicate(nothing).count() == 0


def test_texts_under_one_digest_are_told_apart_by_their_bytes(docs, rows):
    """A digest of the length alone collides often; the groups must be the same as with a good one."""
    from pyspark.sql import functions as F

    weak = exact.deduplicate(docs, lambda text: F.length(text).cast("string"))
    good = exact.deduplicate(docs)
    answer = lambda df: sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in df.collect())
    assert answer(weak) == answer(good)


def test_shards_hold_every_row_once_and_equal_counts(docs, rows, nothing):
    found = sharding.shuffle_into_shards(docs, 4, bucket_bytes=20_000).collect()
    assert Counter((r.row.doc_id, r.row.text) for r in found) == Counter(rows)
    slots = {shard: sorted(r.slot for r in found if r.shard == shard) for shard in range(4)}
    assert all(s == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shuffle_into_shards(nothing, 4).count() == 0


def test_fisher_yates_is_a_fair_permutation():
    seen = Counter(tuple(sharding.fisher_yates(3, seed)) for seed in range(3000))
    assert len(seen) == 6 and min(seen.values()) > 400


PERSONAL = [  # made up for the test
    "mail a.b@x.org%c@y.net, or @x.org", "ip 1.2.3.4.5.6.7.8 and 999.1.1.1", "card 4111 1111 1111 1111 or 4111-1111-1111-1112",
    "+1 (555) 010-9999 +44 20 7946 0958 1", "IBAN GB82 WEST 1234 5698 7654 32 not GB83 WEST 1234 5698 7654 32", "", None,
    "a" * 50_000, "1" * 20_000, "é😀 x@é.com x@a.b.c+1.2.3.4", "0 " * 5000]


def test_personal_data_matches_plain_patterns(spark):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def holds(kind: str, match: str) -> bool:
        number = re.sub("[^0-9]", "", match)
        doubled = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(number)))
        return {"email": True, "ip": kind == "ip" and all(int(x) < 256 for x in match.split(".")),
                "card": 13 <= len(number) <= 19 and doubled % 10 == 0, "phone": 9 <= len(number) <= 15}[kind]

    docs = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id int, text string")
    for row in personal.find_personal_data(docs).collect():
        text = (row.text or "")[:3000] if len(set(row.text or "")) == 1 else row.text or ""
        for kind, pattern in patterns.items():
            want = [(m.start(), m.end()) for m in re.finditer(pattern, text) if holds(kind, m[0])]
            assert [(s.start, s.end) for s in row[f"spans_{kind}"]] == want, (kind, text[:80])
    iban = personal.find_personal_data(docs).filter("doc_id = 4").first().spans_iban
    assert [(s.start, s.end) for s in iban] == [(5, 32)] and iban[0].score > personal.PRIOR["iban"]


def test_near_copies_match_all_pairs(docs, rows, nothing):
    for size, percent in ((4, 85), (5, 80), (2, 60)):
        sets = []
        for i, text in rows:
            words = re.findall("[^\x20\x09-\x0D]+", (text or "").translate(A_Z))
            sets.append((i, {tuple(words[j:j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()))
        group = list(range(len(sets)))
        for a, b in combinations(range(len(sets)), 2):
            x, y = sets[a][1], sets[b][1]
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                old, new = group[b], group[a]
                group = [new if g == old else g for g in group]
        least = {g: min(sets[i][0] for i in range(len(sets)) if group[i] == g) for g in group}
        want = sorted((i, len(s), least[g]) for (i, s), g in zip(sets, group))
        assert sorted(map(tuple, similarity.near_copies(docs, size, percent).collect())) == want
    assert similarity.near_copies(nothing).count() == 0


def test_repeated_strings_match_brute_force(docs, rows, nothing):
    length = 40
    bodies = [(text or "").encode() for _, text in rows]
    seen = Counter(body[i:i + length] for body in bodies for i in range(len(body) - length + 1))
    want = []
    for (doc_id, _), body in zip(rows, bodies):
        gone = np.zeros(len(body) + 1, int)
        for i in range(len(body) - length + 1):
            if seen[body[i:i + length]] > 1:
                gone[i] += 1
                gone[i + length] -= 1
        want.append((doc_id, bytes(np.frombuffer(body, np.uint8)[np.cumsum(gone)[:-1] == 0])))
    found = repeats.remove_repeats(docs, length).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in found) == sorted(want)
    assert all(r.n_bytes - len(r.kept) == sum(s.end - s.start for s in r.spans) for r in found)
    counted = repeats.remove_repeats(docs, length, crowd=2).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in counted) == sorted(want)
    assert repeats.remove_repeats(nothing, length).count() == 0


def test_a_line_in_very_many_texts_does_not_fill_one_task(spark):
    line = " ".join(f"term{i}" for i in range(45))
    around = lambda i: hashlib.shake_128(str(i).encode()).hexdigest(128)
    docs = spark.createDataFrame([(i, around(i) + line + around(-i - 1)) for i in range(6_000)], "doc_id long, text string")
    seen = repeats.count_items(docs, lambda data, offsets: repeats.Anchors(data, offsets, 400).common(), 50_000)
    most = repeats.sorted_runs(docs, 400, 1, seen, crowd=1000).groupBy("part").agg({"count": "sum"}).collect()
    assert all(row[1] < 2000 for row in most)
    assert {len(r.kept) for r in repeats.remove_repeats(docs, crowd=1000).collect()} == {512 + len(line)}


def test_merge_keeps_order_and_common_prefixes():
    draw = random.Random(5)
    word = lambda: bytes(draw.choices(b"ab", k=draw.randint(0, 9)))
    for _ in range(100):
        runs = [sorted(word() for _ in range(draw.randint(0, 6))) for _ in range(draw.randint(1, 6))]
        shared = [[0] + [repeats.shared_prefix(a, b, 0) for a, b in zip(run, run[1:])] for run in runs]
        order, prefixes = repeats.merge_runs(runs, shared)
        merged = [runs[run][place] for run, place in order]
        assert merged == sorted(sum(runs, []))
        assert prefixes[1:] == [len(os.path.commonprefix([a, b])) for a, b in zip(merged, merged[1:])]


def test_edit_distance_matches_the_full_table():
    def slow(item: str, text: str) -> int:
        before = [0] * (len(text) + 1)
        for i, x in enumerate(item, 1):
            now = [i]
            for j, y in enumerate(text, 1):
                now.append(min(before[j] + 1, now[-1] + 1, before[j - 1] + (x != y)))
            before = now
        return min(before)

    draw = random.Random(7)
    for _ in range(300):
        item, text = ("".join(draw.choices("abc", k=draw.randint(*size))) for size in ((1, 12), (0, 20)))
        assert decontamination.nearest(decontamination.masks(item), len(item), text)[0] == slow(item, text)


def test_benchmark_items_are_found_with_edits(spark, docs, rows, nothing):
    item = " ".join(rows[1][1].split()[5:45])
    edited = item.replace("w1", "v1", 2)
    benchmark = spark.createDataFrame([(1, item), (2, "nowhere to be found in any of these texts"), (3, None), (4, "")],
                                      "item_id int, text string")
    more = docs.union(spark.createDataFrame([(900, f"begin {edited.upper()} end", "b", "n", "k")], SCHEMA))
    found = {(r.doc_id, r.item_id): r.distance for r in decontamination.find_items(more, benchmark, 0.05, 100).collect()}
    assert found[(1, 1)] == 0 and 0 < found[(900, 1)] <= 2 and {i for _, i in found} == {1}
    kept = decontamination.clean_rows(more, benchmark)
    assert kept.columns == docs.columns
    assert kept.count() == more.count() - sum(i in {d for d, _ in found} for i in [*(i for i, _ in rows), 900])
    assert decontamination.find_items(nothing, benchmark).count() == 0


def test_packing_keeps_all_tokens_and_fills_sequences(docs, rows, nothing):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    coder, length = Tokenizer.from_file(path), 64
    pieces = packing.tokenise(docs, path, length, 1).collect()
    want = sorted((i, n, tuple(ids[at:at + length])) for i, text in rows
                  for ids in [coder.encode(text or "", add_special_tokens=False).ids + [1]]
                  for n, at in enumerate(range(0, len(ids), length)))
    assert sorted((r.doc_id, r.piece, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in pieces) == want
    packed = packing.pack_documents(docs, path, length).collect()
    sequences: dict[int, list] = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= length
    assert len(sequences) <= len(packing.best_fit([r.length for r in packed], length))
    assert packing.pack_documents(nothing, path, length).count() == 0


def test_local_search_saves_sequences_that_best_fit_leaves():
    lengths = [44, 24, 24, 22, 21, 17, 8, 6, 6, 28]
    first = packing.best_fit(lengths, 100)
    better = packing.improve(first, lengths, 100)
    assert sorted(sum(better, [])) == list(range(len(lengths))) and len(better) <= len(first)
    assert packing.gain([(50, 0), (40, 1)], [(45, 2), (30, 3)][::-1], 10) == ([(40, 1)], [(45, 2)])
    assert packing.gain([(60, 0)], [(32, 1), (33, 2)], 10) == ([(60, 0)], [(32, 1), (33, 2)])


def test_languages_are_told_apart(spark, nothing):
    kinds = {"xx": "ka lo mi ru ta ".split(), "yy": "str onk gru spl ett ".split()}
    draw = random.Random(2)
    made = [(i, " ".join("".join(draw.choices(kinds[lang], k=3)) for _ in range(12)), lang)
            for i, lang in enumerate(["xx", "yy"] * 40)]
    docs = spark.createDataFrame(made + [(100, None, "xx"), (101, "12 34!", "yy"), (102, "", None)],
                                 "doc_id int, text string, lang string")
    trees = language.learn(docs.filter("doc_id < 40"))
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, trees).collect()}
    assert all(found[i] == lang for i, _, lang in made) and {found[i] for i in (100, 101, 102)} == {"und"}
    none = language.learn(docs.filter("lang is null"))
    assert {r.lang_pred for r in language.identify(docs, none).collect()} == {"und"}
    assert language.identify(nothing, trees).count() == 0


def test_toxic_words_are_learned_from_document_labels(spark, nothing):
    """The toxic words are made up for the test."""
    draw = random.Random(4)
    plain = [f"{a}{b}on" for a in "bcdfghkl" for b in "aeiou"]
    made = []
    for i in range(400):
        words = draw.choices(plain, k=40)
        if i % 4 == 0:
            words[draw.randrange(40)] = draw.choice(["zorgish", "zorgly"])
        made.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame([(i, text) for i, text, _ in made] + [(900, None), (901, ""), (902, "é zorgly é")],
                                 "doc_id int, text string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in made if i < 300] + [(5, None), (None, 1)],
                                   "doc_id int, toxic int")
    chain = toxicity.fit(docs, labels)
    found = {r.doc_id: r for r in toxicity.score_documents(docs, chain).collect()}
    assert all((found[i].score >= toxicity.TOXIC_AT) == bool(toxic) for i, _, toxic in made)
    assert found[900].score < 0.5 and found[901].score == found[900].score
    assert [(s.start, s.end) for s in found[902].spans] == [(2, 8)]
    assert toxicity.civil_rows(docs, chain).count() == 302
    assert toxicity.score_documents(nothing, toxicity.fit(docs, labels.filter("toxic = 0"))).count() == 0


PAGE = """<html><head><title>t</title><script>var a = "</p>";</script></head><body><nav><a>Home</a></nav>{notice}
<article><h1>T &amp; {i}</h1><p>One<br>  two {i}</p><div class="comments"><p>nice!</p></div></article><footer>f</footer>"""


def test_main_text_leaves_out_everything_else(spark):
    notice = "<div>We use small files to make this site work well for you</div>"
    whole = [(i, f"http://a.example/{i}", PAGE.format(i=i, notice=notice)) for i in range(3)]
    plain = [(10 + i, "http://b.example/", f"{notice}<p>story number {i} has words of its own {i}</p>") for i in range(3)]
    found = {r.page_id: r.text for r in pages.extract_text(spark.createDataFrame(
        whole + plain + [(20, None, None), (21, "", "")], "page_id int, url string, html string")).collect()}
    assert all(found[i] == f"T & {i}\n\nOne two {i}" for i in range(3))
    assert all(found[10 + i] == f"story number {i} has words of its own {i}" for i in range(3))
    assert found[20] == found[21] == ""


def main_text(html: str) -> list[str]:
    return [text for text, kind in pages.blocks(html) if kind != pages.OTHER]


@pytest.mark.parametrize("wrapper", ['div class="layout with-sidebar"', "div class='no-sidebar'", "div id=has-comments",
                                     'div class="page sidebar"', "form"])
def test_frames_around_an_article_are_kept(wrapper):
    html = f"<{wrapper}><article><p>The story.</p></article><div class='big ad'>Buy</div></{wrapper.split()[0]}>"
    assert main_text(html) == ["The story."]


@pytest.mark.parametrize("before", ["<svg class='icon'/>", "<svg-icon></svg-icon>", "<button-group></button-group>", "<button>",
                                    "<svg><svg><title>Icon</title></svg>Icon</svg>", "<title>The <div> tag</title>"])
def test_hidden_elements_end_where_they_end(before):
    html = f"<div>{before}<article><p>The story.</p></article><button>Send</button><svg><path/></svg></div><p>More</p>"
    assert main_text(html)[0] == "The story."
    assert not {"Send", "Icon"} & set(" ".join(main_text(html)).split())


def test_text_beside_a_small_article_is_kept(spark):
    notice = "<div>We use small files to make this site work well for you</div>"
    html = "{n}<div>Story {i} stands in a plain element</div><article><p>Read this too</p></article>"
    found = pages.extract_text(spark.createDataFrame(
        [(i, f"http://a.example/{i}", html.format(n=notice, i=i)) for i in range(3)], "page_id int, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {
        i: f"Story {i} stands in a plain element\n\nRead this too" for i in range(3)}


def test_notices_are_found_on_hosts_of_any_size(spark):
    notice = "<div>notice {n} tells in some words what readers may do here</div>"
    rows = [(i, "http://a.example/", (notice.format(n=i % 20) if i < 40 else "") + f"<p>{i} is a story</p>") for i in range(5000)]
    found = pages.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"{i} is a story" for i in range(5000)}


def test_menus_of_other_pages_tell_boilerplate(spark):
    links = "home news sport weather travel money jobs letters"
    # Only the first page has text outside articles and menus.
    html = [f"<div>{links}</div><p>the story</p>"] + [
        f"<nav>{links}</nav><article><p>story {i}</p></article>" for i in range(2)]
    found = pages.extract_text(spark.createDataFrame(
        [(i, "http://a.example/", text) for i, text in enumerate(html)], "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {0: "the story", 1: "story 0", 2: "story 1"}


def test_runs_of_words_are_equal_if_their_words_are():
    tokens = np.random.default_rng(1).integers(0, 3, 200).astype(str).tolist()
    texts = [tokens[:90], tokens[90:95], [], tokens[95:]]
    joined = [" ".join(text).encode() for text in texts]
    found, row, at = pages.runs(np.frombuffer(b"".join(joined), np.uint8), np.cumsum([0] + [len(t) for t in joined]), 8)
    expected = [(i, j, tuple(text[j:j + 8])) for i, text in enumerate(texts) for j in range(len(text) - 7)]
    assert list(zip(row.tolist(), at.tolist())) == [(i, j) for i, j, _ in expected]
    assert len(set(found.tolist())) == len({run for *_, run in expected}) == len({*zip(found.tolist(), (r for *_, r in expected))})


def test_byte_probabilities_add_up_in_every_context():
    trees = language.grow({"a": ["the cat sat on the mat", "that hat"], "b": ["le chat est la", "\u00e9t\u00e9"]})
    every = np.arange(256, dtype=np.uint64)
    for context in (b"    ", b"the ", b" cha", b"xyzw", b"\xc3\xa9t\xc3", b"at\x00\x00"):
        path = every | np.uint64(int.from_bytes(context, "big") << 8)
        assert np.allclose(np.exp2(-trees.costs(path).astype(float)).sum(0), 1, atol=1e-3)


def test_languages_of_repeated_odd_and_long_rows(spark):
    rows = [(i, ["the house is on the hill", "la casa est\u00e1 en la colina"][i % 2] + f" {i}", ["en", "es"][i % 2], "x")
            for i in range(40)]
    odd = [(90, None, "en", "x"), (91, "12 34", None, "x"), (92, "the hill " * 30_000, None, "x"), (3, rows[3][1], "es", "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id int, text string, lang string, chosen string")
    found = {row["doc_id"]: row["lang_pred"] for row in language.identify(docs, language.learn(docs)).collect()}
    assert all(found[i] == ["en", "es"][i % 2] for i in range(40))
    assert (found[90], found[91], found[92]) == ("und", "und", "en")


def test_shards_are_written_with_clashing_columns(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}", i % 3) for i in range(50)], "doc_id int, text string, shard int")
    sharding.write_shards(docs, f"{tmp_path}/shards", 4)
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(map(tuple, back.select("row.*").collect())) == sorted(map(tuple, docs.collect()))
    assert sorted(row["count"] for row in back.groupBy("shard").count().collect()) == [12, 12, 13, 13]


def test_text_of_an_article_stays_however_many_pages_share_it(spark):
    shared = "this sentence stands on all three pages of the host and is part of each article"
    html = [f"<nav>menu</nav><article><div>{shared}</div><p>story {i}</p></article>" for i in range(3)]
    table = spark.createDataFrame([(i, "https://a.org/x", text) for i, text in enumerate(html)],
                                  "page_id int, url string, html string")
    assert {row["text"] for row in pages.extract_text(table).collect()} == {f"{shared}\n\nstory {i}" for i in range(3)}
