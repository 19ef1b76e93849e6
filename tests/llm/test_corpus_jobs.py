import base64
import hashlib
import io
import gzip
import math
import os
import pickle
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ridelake.llm.exact_dedup import create_index, deduplicate
from ridelake.llm.jobs import URL_RULES, default_tokenizer
from ridelake.llm.language import ContextTrees, identify_languages
from ridelake.llm.mixing import mix_sources
from ridelake.llm.packing import best_fit, pack_documents, plan_packing
from ridelake.llm.topk import nearest_vectors
from ridelake.llm.url_rules import UrlRule, judge_urls
from ridelake.llm.warc import archive_pages, file_store, read_head, split_members
from tests.llm.rows import DOCUMENTS, documents


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), DOCUMENTS)


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_exact_dedup(spark, docs):
    create_index(spark, "digests_a", 4)
    groups = defaultdict(list)
    for r in documents():
        groups[normal(r[1])].append((-len(r[1] or ""), r[0]))
    want = {i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, i in g}
    for _ in range(2):  # sent again, the delivery changes neither the answer nor the index
        assert {r[0]: tuple(r)[1:] for r in deduplicate(docs, "digests_a").collect()} == want
        assert spark.table("digests_a").count() == len(groups)


def test_later_deliveries_meet_the_index(spark):
    create_index(spark, "digests_b", 4)
    first = spark.createDataFrame([(5, "a b")], "doc_id long, text string")
    later = spark.createDataFrame([(1, "ab  "), (2, "c"), (3, "c")], "doc_id long, text string")
    assert [tuple(r)[:4] for r in deduplicate(first, "digests_b").collect()] == [(5, 5, 1, True)]
    assert sorted(tuple(r)[:4] for r in deduplicate(later, "digests_b").collect()) == [
        (1, 5, 1, False), (2, 2, 2, True), (3, 2, 2, False)]


def test_index_survives_its_session_catalog(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    create_index(spark, "digests_c", 4, str(tmp_path / "index"))
    deduplicate(docs, "digests_c").collect()
    spark.sql("DROP TABLE digests_c")
    create_index(spark, "digests_d", 4, str(tmp_path / "index"))
    assert spark.table("digests_d").count() == 2


URLS = [None, "", "no scheme", "http://", "http://Example.ORG/es/1?x=/en/", "https://a.example.org/en/163", "https://example.org/en/2/#x",
        "https://a.b.com/de/", "https://a.b.com/de", "https://com/fr/x", "https://xcom/fr/x", "https://example.org", "https://org/es/",
        "https://example.org:80/es/", "https://notexample.org/es/", "x\ny://example.org/es/a\nb", "a://b://example.org/es/"]


def judged(url, rules):
    rest = (url or "").partition("://")[2]
    host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(r.text), r.text, r.verdict) for r in rules for h, p in [r.text.split("/", 1)]
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


@pytest.mark.parametrize("rules", [URL_RULES, [UrlRule("org/", "block")], []])
def test_url_rules(spark, rules):
    pages = spark.createDataFrame(list(enumerate(URLS * 2)), "page_id long, url string")
    assert {r[0]: tuple(r)[1:] for r in judge_urls(pages, rules).collect()} == {i: judged(u, rules) for i, u in enumerate(URLS * 2)}


def test_mixing(spark, docs):
    rows = {r["doc_id"]: r for r in mix_sources(docs).collect()}
    sizes = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in documents()}
    by_source = Counter()
    for r in documents():
        by_source[r[3]] += sizes[r[0]]
    names = sorted(by_source, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, free, left = {}, set(names), 1.5 * sum(by_source.values())
    while True:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > 2 * by_source[s]}
        if not full:
            break
        target |= {s: 2 * by_source[s] for s in full}
        left, free = left - sum(2 * by_source[s] for s in full), free - full
    target |= {s: level * weight[s] for s in free}
    assert {i: r["size"] for i, r in rows.items()} == sizes
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) and math.isclose(r["target"], target[r["source"]]) for r in rows.values())
    for s in names:
        own = [r for r in rows.values() if r["source"] == s]
        assert abs(sum(r["taken"] for r in own) - target[s]) <= max(r["size"] for r in own) / 2 + 1e-6
    assert {r["doc_id"]: r for r in mix_sources(docs.repartition(7)).collect()} == rows


def test_packing(docs):
    found = defaultdict(dict)
    for r in pack_documents(docs, default_tokenizer()).collect():
        found[r["doc_id"]][r["piece"]] = r
    tokenizer, places = Tokenizer.from_file(default_tokenizer()), defaultdict(list)
    for doc_id, text, *_ in documents():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        start = 0
        for piece in range(len(found[doc_id])):
            r = found[doc_id][piece]
            assert r["start"] == start and r["ids_crc32"] == zlib.crc32(ids[start:start + r["length"]].tobytes())
            assert r["length"] == 1024 or piece == 0
            start += r["length"]
            places[r["sequence_id"]].append((r["offset"], r["length"]))
        assert start == len(ids) and len(found[doc_id]) == -(-len(ids) // 1024)
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 1024


def test_packing_plan_is_close_to_the_lower_bound():
    rng = np.random.default_rng(1)
    counts = np.bincount(np.minimum(rng.lognormal(5.5, 1, 20_000).astype(int) + 1, 1024), minlength=1025)
    plan = plan_packing(counts, 1024)
    held = np.zeros(1025, int)
    for n, lengths in plan:
        np.add.at(held, lengths, n)
        assert sum(lengths) <= 1024
    assert (held == counts).all()
    assert sum(n for n, _ in plan) <= 1.005 * (counts * np.arange(1025)).sum() / 1024 + 1


def test_packing_plan_with_every_long_length_and_few_short_ones():
    rng = np.random.default_rng(1)
    counts = np.zeros(1025, int)
    counts[513:1024], counts[100:400] = rng.integers(500, 3000, 511), rng.integers(500, 3000, 300)
    plan = plan_packing(counts, 1024)
    held = np.zeros(1025, int)
    for n, lengths in plan:
        np.add.at(held, lengths, n)
        assert sum(lengths) <= 1024
    assert (held == counts).all()
    # No two pieces over half a sequence fit together.
    assert sum(n for n, _ in plan) <= 1.005 * counts[513:].sum()


def test_packing_plan_never_needs_more_than_best_fit():
    rng = np.random.default_rng(4)
    for n in (1, 30, 300, 3000):
        lengths = np.sort(np.minimum(rng.lognormal(5, 1.2, n).astype(int) + 1, 256))[::-1].tolist()
        rooms = []
        for x in lengths:  # one piece at a time, where it leaves the least room
            fits = [k for k, room in enumerate(rooms) if room >= x]
            if fits:
                rooms[min(fits, key=rooms.__getitem__)] -= x
            else:
                rooms.append(256 - x)
        counts = np.bincount(lengths, minlength=257)
        assert sum(k for k, _ in best_fit([], counts, 256)) == len(rooms)
        plan = plan_packing(counts, 256)
        assert sum(k for k, _ in plan) <= len(rooms)
        assert sum((np.bincount(own, minlength=257) * k for k, own in plan), np.zeros(257, int)).tolist() == counts.tolist()


def vectors():
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(300)]
    rows[7] = (7, rows[0][1])
    return rows + [(300, None), (301, [None] * 8), (302, [math.nan] * 8), (303, [math.inf] + [0.0] * 7), (400, rows[0][1]), (500, [0.0] * 8)]


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr("ridelake.llm.topk.BLOCK", 16)
    found = nearest_vectors(spark.createDataFrame(vectors(), "vec_id long, embedding array<float>")).collect()
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 1024).astype(int) for i, v in vectors()
             if v is not None and None not in v and np.isfinite(v).all()}
    want = {(q, n + 1, i, s) for q in whole if q % 100 == 0
            for n, (s, i) in enumerate(sorted(((int(whole[q] @ v), i) for i, v in whole.items() if i != q), key=lambda x: (-x[0], x[1]))[:10])}
    assert {tuple(r) for r in found} == want


def test_archives(spark):
    pages = [(1, "http://a/", "x"), (2, None, "x"), (9, "http://b/\r\nc: d", "é" * 9), (4, "u", None), (5, "u", ""), (6, "u", "x\r\n\r\n")]
    found = {r[0]: tuple(r)[1:] for r in archive_pages(spark, spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    last = {1: 2, 4: 5}
    assert found == {i: (len((h or "").encode()), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode(),
                         "revisit" if i in last else "response", last.get(i)) for i, _, h in pages}


def test_archive_folders_on_s3():
    for scheme in ("s3", "s3a", "s3n"):
        store, path = file_store(f"{scheme}://bucket/archives?region=us-east-1")
        assert store.type_name == "s3" and path == "bucket/archives"


def test_members_can_be_read_alone():
    record = b"WARC/1.1\r\nWARC-Record-ID: <urn:page:%d>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    target = io.BytesIO()
    index = split_members(io.BytesIO(gzip.compress(b"".join(record % i for i in range(5)))), target)
    for i, entry in enumerate(index):
        own = gzip.decompress(target.getvalue()[entry["offset"]:entry["offset"] + entry["length"]])
        assert own == record % i and read_head(io.BytesIO(own))[1]["WARC-Record-ID"] == entry["record"]


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01" / "documents.parquet"))
    rows = identify_languages(docs).join(docs.select("doc_id", "lang", "text"), "doc_id").collect()
    tested = [r for r in rows if r["held_out"] and r["lang"] and r["lang_pred"] != "und"]
    assert len(rows) == docs.count() and all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    assert sum(r["lang"] == r["lang_pred"] for r in tested) >= 0.97 * len(tested)


def test_code_lengths_equal_brute_force():
    """Two languages learned from a few made-up words; each byte is coded after up to four before it."""
    learned = {"a": [b"abab abba", b"aab"], "b": [b"bcd bcd", b"xyz"]}
    rows = Counter()
    for lang, texts in learned.items():
        for text in texts:
            symbols = [0] * 4 + [x + 1 for x in text]
            for k in range(len(text)):
                rows[lang, sum(x * 257 ** (4 - i) for i, x in enumerate(symbols[k:k + 5]))] += 1
    trees = ContextTrees(np.array([k[0] for k in rows], object), np.array([k[1] for k in rows]), np.array(list(rows.values())))
    trees = ContextTrees.from_arrays(pickle.loads(pickle.dumps(vars(trees))))

    def bits(lang, context, symbol):
        after = Counter()
        for text in learned[lang]:
            symbols = [0] * 4 + [x + 1 for x in text]
            after.update(symbols[k] for k in range(4, len(symbols)) if symbols[k - len(context):k] == context)
        total = sum(after.values()) + len(after)
        if after[symbol]:
            return math.log2(total / after[symbol])
        return (math.log2(total / len(after)) if after else 0) + (bits(lang, context[1:], symbol) if context else 8)

    texts = ["abab", "bcd xq", "", "é"]
    scores = trees.score(pa.array(texts))
    for text, found in zip(texts, scores):
        symbols = [0] * 4 + [x + 1 for x in text.encode()]
        want = [sum(bits(lang, symbols[k - 4:k], symbols[k]) for k in range(4, len(symbols))) for lang in ("a", "b")]
        assert np.allclose(found, want, rtol=1e-4)


def test_languages_of_odd_texts(spark, docs):
    rows = {r["doc_id"]: r for r in identify_languages(docs).collect()}
    for doc_id, text, *_ in documents():
        letters = any(c.isalpha() for c in text or "")
        assert (rows[doc_id]["lang_pred"], rows[doc_id]["score"]) == (("en", 1.0) if letters else ("und", 0.0))
    unlabelled = docs.selectExpr("doc_id", "text", "cast(null as string) lang")
    assert {r["lang_pred"] for r in identify_languages(unlabelled).collect()} == {"und"}


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    create_index(spark, "digests_e", 4)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for df in (deduplicate(none, "digests_e"), mix_sources(none), pack_documents(none, default_tokenizer()), identify_languages(none),
               archive_pages(spark, pages), judge_urls(pages, URL_RULES),
               nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))):
        assert df.collect() == []
