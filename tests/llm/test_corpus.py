"""Corpus operators against brute force and exact round trips, on small made-up texts with odd rows."""

import base64
import collections
import hashlib
import os
import re
import weakref

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from kinloom.llm import (bm25_search, byte_pair_tokens, near_duplicates, quality_model, repeated_passages, source_mix, text_outliers,
                         token_files, tree_shards, web_archive)
from kinloom.llm.near_duplicates import _link_parts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, score string, size string"


def _rows():
    rng = np.random.default_rng(5)
    vocabulary = [f"w{i}" if i % 7 else f"É{i}." for i in range(400)]
    texts = [" ".join(rng.choice(vocabulary, 120)) for _ in range(12)]
    base = texts[0].split(" ")
    texts += [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in (10, 60)] + [texts[1], texts[1], texts[2] + "\n" + texts[3]]
    texts += [None, "", " \n\t ", "one two", "ONE two", "don't  stop \x85\x1c 日本語🙂", "x" * 50_000, "a b " * 5000, "<|endoftext|> 's"]
    return [(i, t, "en" if i % 3 else None, "ab"[i % 2] if i % 5 else None, len(t or ""), "extra", "extra", "extra") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "documents")
    spark.createDataFrame(_rows(), SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_encoding_equals_the_tokenizer_and_decodes_to_the_text(spark, documents, nothing):
    ranks = byte_pair_tokens.load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=byte_pair_tokens.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_pair_tokens.encode(documents, ranks)
    ids = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in encoded.collect()}
    texts = {r.doc_id: bytes(r.decoded).decode() for r in byte_pair_tokens.decode(encoded, ranks).collect()}
    assert ids == {r[0]: plain.encode_ordinary(r[1] or "") for r in _rows()}
    assert texts == {r[0]: r[1] or "" for r in _rows()}
    assert byte_pair_tokens.encode(nothing, ranks).count() == 0


def test_near_duplicates_equal_all_pairs(documents, nothing):
    sets, group = {}, {}
    for i, text, *_ in _rows():
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i], group[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set(), i
    for a in sets:
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(documents).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_links_between_parts_join_what_all_pairs_join():
    rng = np.random.default_rng(1)
    for turn in range(200):
        n, base = int(rng.integers(2, 14)), rng.choice(60, 20, replace=False)
        changed = [rng.random(20) < rng.choice([0, 0.05, 0.1, 0.3]) for _ in range(n)]
        sets = [set(np.where(c, rng.integers(0, 60, 20), base).tolist()) if rng.random() > 0.1 else set() for c in changed]
        side = np.zeros(n, int) if turn % 2 else rng.integers(1, 3, n)
        part = rng.integers(0, n, n)
        want = {(i, j) for i in range(n) for j in range(i + 1, n) if (side[i] == 0 or side[i] != side[j])
                and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])}

        def joined(links, part=part):
            part = part.tolist()
            for i, j in links:
                part = [part[i] if p == part[j] else p for p in part]
            return [part.index(p) for p in part]

        got = _link_parts(side, part, np.repeat(np.arange(n), [len(s) for s in sets]),
                          np.array([v for s in sets for v in sorted(s)], np.uint64), 80)
        assert set(got) <= want and joined(got) == joined(want)


def test_repeated_passages_go_from_later_documents_only(documents, nothing):
    rows = {r.doc_id: r for r in repeated_passages.drop_repeated_passages(documents).collect()}
    originals = {r[0]: r[1] for r in _rows()}
    assert rows[1].text == originals[1] and not rows[14].text and not rows[15].text
    for i, row in rows.items():
        kept, at = "", 0
        for start, end in row.removed:
            kept, at = kept + originals[i][at:start], end
        assert row.text == (None if originals[i] is None else kept + originals[i][at:])
    assert repeated_passages.drop_repeated_passages(nothing).count() == 0


def test_repeated_passages_may_start_and_end_inside_sentences(spark):
    passage = " ".join(f"p{i}" + "." * (i % 25 == 20) for i in range(45))
    texts = [f"Some words before {passage} and after.", f"Other text leads to {passage} here.", f"Too short: {passage[:80]} again."]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in repeated_passages.drop_repeated_passages(table).collect()}
    assert [rows[i].text for i in range(3)] == [texts[0], "Other text leads to here.", texts[2]]
    assert [rows[i].removed_words for i in range(3)] == [0, 45, 0]


def test_repeated_passages_equal_brute_force(spark):
    """Words of later texts go if they lie in a run of 30 words that stands earlier, wherever it was copied from."""
    rng = np.random.default_rng(21)
    texts, number = [], iter(range(10**6))
    for _ in range(150):
        words = []
        while len(words) < 150:
            words += [f"u{next(number)}" for _ in range(rng.integers(1, 40))]
            if texts and rng.random() < 0.6:
                source = texts[rng.integers(len(texts))]
                start = rng.integers(len(source))
                words += source[start:start + rng.integers(5, 80)] + [f"u{next(number)}"]
        texts.append(words)
    breaks = [[" ", "\n", "  "][int(x)] for x in rng.choice(3, 400, p=[0.9, 0.05, 0.05])]
    table = spark.createDataFrame([(i, "".join(w.upper() * (i % 2) + w * (1 - i % 2) + breaks[(i + k) % 400] for k, w in enumerate(words)))
                                   for i, words in enumerate(texts)], "doc_id long, text string").repartition(5)
    seen, want = set(), {}
    for i, words in enumerate(texts):
        again = set()
        for k in range(len(words) - 29):
            window = tuple(words[k:k + 30])
            if window in seen:
                again |= set(range(k, k + 30))
            seen.add(window)
        want[i] = [w for k, w in enumerate(words) if k not in again]
    found = {r.doc_id: r.text.lower().split() for r in repeated_passages.drop_repeated_passages(table).collect()}
    assert sum(map(len, want.values())) < sum(map(len, texts)) and found == want


def test_mix_meets_targets_and_flow_shares_overlapping_sources(documents, nothing):
    rows = source_mix.mix_sources(documents).collect()
    assert len(rows) == len(_rows()) and all(r["size"] == len(WORD.findall(t[1] or "")) for r, t in zip(sorted(rows), _rows(), strict=True))
    assert all(r.taken % max(1, r["size"]) == 0 and r.taken <= 3 * r["size"] for r in rows)
    assert sorted(rows) == sorted(source_mix.mix_sources(documents).collect())
    flow = source_mix.route({("a",): 100, ("a", "b"): 50, ("b",): 10}, {"a": 60, "b": 100})
    assert flow[("a",)]["a"] + flow[("a", "b")]["a"] == 60 and flow[("b",)]["b"] + flow[("a", "b")]["b"] == 100
    assert source_mix.capped_targets({"a": 10, "b": 90}, {"a": 9, "b": 1}) == {"a": 30.0, "b": 70.0}
    assert source_mix.mix_sources(nothing).count() == 0


def test_mix_passes_over_documents_that_are_too_long(spark):
    sizes = [3000] * 3 + [5 + i % 40 for i in range(400)]
    table = spark.createDataFrame([(i, "w " * n, "a" if i < 403 else "b") for i, n in enumerate(sizes + [50] * 400)], "doc_id long, text string, source string")
    for seed in range(4):
        rows = source_mix.mix_sources(table, {"a": 1, "b": 4}, seed=seed).collect()
        for source in ("a", "b"):
            of = [r for r in rows if r.sources == f'["{source}"]']
            gap = of[0].target - sum(r.taken for r in of)
            least = min(r.taken // r["size"] for r in of)
            assert -1 < gap < min(r["size"] for r in of if r.taken == least * r["size"])


def test_mixed_documents_keep_rows_with_missing_and_repeated_ids(spark):
    rows = [(None if i % 4 == 0 else i % 7, "w " * (10 + i), "ab"[i % 2]) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    want = collections.Counter({r["size"]: r.taken // r["size"] for r in source_mix.mix_sources(table).collect()})
    found = corpus_pipeline.mix(spark, table, "").collect()
    assert collections.Counter(len(r.text.split()) for r in found) == +want
    assert {tuple(r) for r in found} <= set(rows) and any(r.doc_id is None for r in found)


def test_text_statistics_equal_brute_force(documents, nothing):
    want = {}
    for i, text, *_ in _rows():
        w, seen, again, text = WORD.findall(text or ""), set(), 0, text or ""
        windows, hit = collections.Counter(zip(w, w[1:], w[2:])), set()
        for k in range(len(w) - 2):
            if windows[tuple(w[k:k + 3])] > 1:
                hit |= {k, k + 1, k + 2}
        for line in filter(WORD.search, text.split("\n")):
            again += line in seen
            seen.add(line)
        want[i] = (len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), again, len(hit), len(w) < 50 or 100 * len(hit) > 50 * len(w))
    found = text_outliers.reject_outliers(documents)
    assert {r[0]: tuple(r)[1:7] for r in found.collect()} == want
    assert text_outliers.reject_outliers(nothing).count() == 0


def test_tree_shards_number_all_documents(documents, nothing):
    rows = tree_shards.shard_by_tree(documents, ["lang", "n_chars"], shards=4).collect()
    assert sorted(r.doc_id for r in rows) == [r[0] for r in _rows()]
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert tree_shards.shard_by_tree(nothing, ["lang"], shards=4).count() == 0


def test_token_files_hold_the_tokenizers_ids(spark, documents, nothing, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, at = Tokenizer.from_file(path), 0
    plain.encode_special_tokens = True
    files = token_files.write_token_files(documents, str(tmp_path / "a"), token_files.read_text_file(spark, path), 2)
    found = {r.doc_id: r for r in token_files.read_token_files(files, str(tmp_path / "a")).collect()}
    for i, text, *_ in _rows():
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert (found[i].start, np.frombuffer(found[i].ids, "<u4").tolist()) == (at, ids)
        at += len(ids)
    first = files.orderBy("first_id").first()
    assert token_files.TokenFile(str(tmp_path / "a"), first.file, first.width).read(0).tolist() == np.frombuffer(found[0].ids, "<u4").tolist()
    none = token_files.write_token_files(nothing, str(tmp_path / "b"), token_files.read_text_file(spark, path), 2)
    assert token_files.read_token_files(none, str(tmp_path / "b")).count() == 0


def test_archives_return_every_page(spark, tmp_path):
    pages = [(1, "http://b.example/x?q=1", "same"), (2, "http://a.example/", "same"), (3, None, None), (4, "http://[bad", ""), (5, "http://a.example/ é", "é" * 9000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    captures = web_archive.write_archives(table, str(tmp_path / "r"))
    index = web_archive.write_index(captures, str(tmp_path / "i"))
    rows = {r.page_id: r for r in web_archive.read_records(web_archive.look_up(table, index, str(tmp_path / "i")), str(tmp_path / "r")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("revisit", 3), 5: ("response", None)}
    assert all(r.payload_bytes == len((p[2] or "").encode()) for p in pages for r in [rows[p[0]]])
    assert bytes(rows[5].payload).decode() == pages[4][2]


def test_search_equals_scoring_every_document(documents, nothing):
    found = bm25_search.search(documents, documents.where("doc_id in (0, 4)"), k=3).collect()
    assert [r.doc_id for r in sorted(found) if r.query_id == 0] == [0, 12, 13] or {r.doc_id for r in found if r.query_id == 0} == {0, 12, 13}
    assert [r.doc_id for r in found if r.query_id == 4 and r.rank == 1] == [4]
    assert bm25_search.search(nothing, nothing).count() == 0


def test_search_uses_every_term_of_a_long_query(spark):
    rng = np.random.default_rng(8)
    texts = [" ".join(f"t{int(x)}" for x in rng.zipf(1.3, 150) % 500) for _ in range(300)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    counts = [collections.Counter(t.split()) for t in texts]
    df, mean = collections.Counter(w for c in counts for w in c), sum(map(len, map(str.split, texts))) / len(texts)
    idf = {w: np.log(1 + (len(texts) - d + 0.5) / (d + 0.5)) for w, d in df.items()}
    want = {}
    for q in range(0, 300, 20):
        scores = [sum(idf[w] * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / mean)) for w in counts[q] if w in c) for c in counts]
        want[q] = sorted(range(300), key=lambda d: (-round(scores[d], 9), d))[:10]
    found = bm25_search.search(table, table.where("doc_id % 20 = 0")).orderBy("query_id", "rank").collect()
    assert {q: [r.doc_id for r in found if r.query_id == q] for q in want} == want


def test_quality_network_learns_a_pattern():
    rng = np.random.default_rng(3)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 5))
    texts = [" ".join(word() + ("!!" if i % 2 else "") for _ in range(80)).encode() for i in range(240)]
    model = quality_model.fit(texts[:200], np.array([1 - i % 2 for i in range(200)]), steps=60)
    paired = model.paired()
    scores = [model.score(t, paired) for t in texts[200:]]
    assert np.mean([(s >= 0.5) == (i % 2 == 0) for i, s in enumerate(scores)]) > 0.9
    assert 0 <= model.score(b"", paired) <= 1
    assert hashlib.sha256(model.filters.tobytes()).digest() == hashlib.sha256(quality_model.fit(
        texts[:200], np.array([1 - i % 2 for i in range(200)]), steps=60).filters.tobytes()).digest()


def test_archives_keep_every_row_with_repeated_and_missing_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_LINES", 2)  # captures with one key lie in several blocks
    pages = [(1, "http://a.example/", "one"), (1, "http://a.example/", "two"), (1, "http://a.example/", "three"), (2, "http://b.example/", "two"),
             (None, "http://c.example/", "two"), (None, "http://c.example/", "four"), (None, None, None), (1, "http://a.example/", "one"), (3, "http://a.example/", "three")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    index = web_archive.write_index(web_archive.write_archives(table, str(tmp_path / "r")), str(tmp_path / "i"))
    rows = web_archive.read_records(web_archive.look_up(table, index, str(tmp_path / "i")), str(tmp_path / "r")).collect()
    digest = lambda text: base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()
    assert sorted((r.page_id or 0, r.payload_digest) for r in rows) == sorted((i or 0, digest(text)) for i, _, text in pages)
    assert {(r.page_id, r.refers_to) for r in rows if r.record_type == "revisit"} == {(2, 1), (3, 1)}
    nothing = web_archive.write_index(web_archive.write_archives(table.limit(0), str(tmp_path / "r0")), str(tmp_path / "i0"))
    assert web_archive.read_records(web_archive.look_up(table, nothing, str(tmp_path / "i0")), str(tmp_path / "r0")).count() == 0


def test_mix_keeps_sources_whose_names_hold_control_characters(spark):
    names = ["a", "b\x1b", "c\x0b", 'd"\\', "é ", "", None]
    table = spark.createDataFrame([(i, "five words in each text", names[i % 7]) for i in range(210)], "doc_id long, text string, source string")
    rows = source_mix.mix_sources(table).collect()
    assert len(rows) == 210 and {r.source_size for r in rows} == {150}
    taken = collections.Counter()
    for r in rows:
        taken[r.sources] += r.taken
        assert r.target > 0
    assert all(abs(taken[r.sources] - r.target) <= 5 for r in rows)


def test_search_is_the_same_over_many_shards_and_files_of_queries(spark, monkeypatch):
    rng = np.random.default_rng(12)
    texts = [" ".join(f"t{int(x)}" for x in rng.zipf(1.4, rng.integers(1, 200)) % 900) for _ in range(700)]
    texts += [texts[3]] * 15 + [texts[3] + " t1 more"] * 3 + ["", None, "alone"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    row = next(bm25_search._index(table.where("text is not null").coalesce(1)).toArrow().to_batches(max_chunksize=1).__iter__())
    index = bm25_search.ShardIndex(row, 80.0)
    for query in range(0, 700, 7):
        own = np.unique(index.doc_terms[index.doc_start[query]:][:index.doc_count[query]])
        weights = rng.random(len(own)) + 0.1
        index.weight[own] = weights
        scores = index._score(np.arange(len(index.ids)))
        index.weight[own] = 0
        want = [d for d in np.lexsort((index.ids, -scores))[:10] if scores[d] > 0]
        ids, found = index.search(index.terms[own], weights, 10)
        assert ids.tolist() == index.ids[want].tolist() and found.tolist() == scores[want].tolist()
    whole = bm25_search.search(table, table).collect()
    monkeypatch.setattr(bm25_search, "SHARDS", 1)
    monkeypatch.setattr(bm25_search, "QUERIES", 100)
    assert sorted(bm25_search.search(table.repartition(7), table).collect()) == sorted(whole)
    assert [r.doc_id for r in sorted(whole) if r.query_id == 3] == [3, *range(700, 709)]


def test_quality_without_labels_and_of_odd_rows(documents, nothing):
    labels = documents.selectExpr("doc_id", "cast(doc_id % 2 as int) quality")
    untrained = quality_model.train_quality_model(documents, labels.limit(0))
    assert {r.score for r in quality_model.score_quality(documents, untrained).collect()} == {0.5}
    assert quality_model.score_quality(nothing, quality_model.train_quality_model(nothing, labels)).count() == 0
    scored = quality_model.score_quality(documents, quality_model.train_quality_model(documents, labels))
    rows = {r.doc_id: r for r in scored.collect()}
    assert scored.columns.count("score") == 1 and len(rows) == len(_rows()) and all(0 <= r.score <= 1 for r in rows.values())
    missing, empty = (next(r[0] for r in _rows() if r[1] == text) for text in (None, ""))
    assert rows[missing].score == rows[empty].score


def test_pipeline_of_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_tokens", "ids"] and found.count() == 0


def test_search_holds_the_index_of_one_shard_at_a_time(spark, tmp_path, monkeypatch):
    documents = spark.createDataFrame([(i, f"common word{i % 3} text{i}") for i in range(30)], "doc_id long, text string")
    bm25_search._index(documents.repartition(3)).write.option("maxRecordsPerFile", 1).parquet(f"{tmp_path}/shards")
    terms = bm25_search._query_terms(documents.limit(2)).groupBy("query").agg(F.sort_array(F.collect_set("term")).alias("terms"))
    terms.withColumn("df", F.transform("terms", lambda _: F.lit(3).cast("long"))).coalesce(1).write.parquet(f"{tmp_path}/queries")
    shards, queries = (sorted(map(str, (tmp_path / name).glob("*.parquet"))) for name in ("shards", "queries"))
    alive, others = weakref.WeakSet(), []

    class Watched(bm25_search.ShardIndex):
        def __init__(self, *args):
            others.append(len(alive))
            alive.add(self)
            super().__init__(*args)

    monkeypatch.setattr(bm25_search, "ShardIndex", Watched)
    found = list(bm25_search._search_files(queries[0], shards, 10, 30, 3.0))
    assert sum(batch.num_rows for batch in found) == 20
    assert others == [0, 0, 0]
