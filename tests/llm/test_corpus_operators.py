"""Corpus operators against brute force, on small rows made up for the tests."""

import itertools
import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from haltline.llm import (encoding, exact_dedup, language, near_dedup, neighbours, packing, quality, repeats,
                          token_counts, url_rules)
from haltline.llm.queries import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, _id string, kept string, spans string"  # the last three clash with inner names
ODD = [None, "", " ", "\t\n", "one", " one ", "Ünïcode 東京 😀", "a\u00a0b  c", "<s> </s> <|endoftext|>", "x" * 3000]


def made_up(seed, n, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def frame(spark, texts):
    """Rows with ids from 0, the last one twice."""
    rows = [(i, t, "a", None, "b") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], SCHEMA)


def test_exact_duplicates(spark):
    texts = [*ODD, "same text", "same  text", "same\ttext", "other"]
    docs = frame(spark, texts)
    got = exact_dedup.exact_duplicates(docs, frequent_share=0.3).collect()
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in [*texts, texts[-1]]]
    ids = [*range(len(texts)), len(texts) - 1]
    for r in got:
        text = plain[r.doc_id]
        assert r.text_sha256 == sha256(text.encode()).hexdigest()
        assert (r.keep_id, r.group_size) == (plain.index(text), plain.count(text))
    assert len(got) == len(ids) and sum(r.kept for r in got) == len(set(plain))
    left = exact_dedup.without_duplicates(docs, frequent_share=0.3)
    assert left.columns == docs.columns and left.count() == len(set(plain))
    assert exact_dedup.exact_duplicates(docs.limit(0)).isEmpty()


def shingles(text):
    words = WORD.findall(text or "")
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def test_near_duplicates(spark):
    rng, texts = random.Random(3), [*ODD]
    for base in range(6):
        words = made_up(base, 200).split()
        for _ in range(6):
            edited = list(words)
            for _ in range(rng.randrange(6)):
                edited[rng.randrange(200)] = "edit"
            texts.append(" ".join(edited))
    bags = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = sum((bags[a] & bags[b]).values())
            if both >= 0.8 * (sum((bags[a] | bags[b]).values())):
                label = [label[b] if x == label[a] else x for x in label]
    want = {frozenset(i for i, x in enumerate(label) if x == y) for y in set(label)}
    docs = frame(spark, texts)
    got = near_dedup.near_duplicates(docs).collect()
    classes = {}
    for r in got:
        classes.setdefault(r.class_id, set()).add(r.doc_id)
    assert set(map(frozenset, classes.values())) == want and all(k == min(v) for k, v in classes.items())
    assert sum(r.kept for r in got) == len(want) == near_dedup.one_of_each_class(docs).count()
    assert near_dedup.near_duplicates(docs.limit(0)).isEmpty()


def test_texts_of_a_bucket_are_linked_through_others():
    import pyarrow as pa

    bags = [list(range(i * 10, i * 10 + 100)) for i in range(4)] + [[1000, 1001]]  # neighbours share 90 of 110
    block = pa.table({"node": [0, 1, 2, 3, 4], "component": [0, 1, 2, 3, 4], "bag": pa.array(bags, pa.list_(pa.int32()))})
    links = near_dedup._block_links(block, 0.8).to_pylist()
    assert {x["a"] for x in links} == {1, 2, 3} and {x["b"] for x in links} == {0}


def repeats_by_hand(texts, length):
    words = [WORD.findall(t or "") for t in texts]
    first = {}
    for i, w in enumerate(words):
        for s in range(len(w) - length + 1):
            first.setdefault(tuple(w[s:s + length]), i)
    for i, w in enumerate(words):
        gone = set()
        for s in range(len(w) - length + 1):
            if first[tuple(w[s:s + length])] < i:
                gone |= set(range(s, s + length))
        yield len(w), len(gone), [x for k, x in enumerate(w) if k not in gone]


@pytest.mark.parametrize("length", [1, 12, 50])
def test_repeated_passages(spark, length):
    shared, other = made_up(1, 70), made_up(2, 55)
    texts = [*ODD, shared, "start " + shared + " end", made_up(5, 30) + "\n" + shared + " " + other, other + "  " + shared,
             " ".join(shared.split()[:49]), "la " * 200, "la " * 60, shared[len(shared) // 2:] + " " + other]
    docs = frame(spark, texts)
    want = list(repeats_by_hand(texts, length))
    got = repeats.repeats_removed(docs, length=length).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        assert (r.n_words, r.n_removed, WORD.findall(r.text or "")) == want[r.doc_id]
    left = repeats.without_repeats(docs, length=length)
    assert left.columns == docs.columns and {r.doc_id: r._id for r in left.collect()} == dict.fromkeys(range(len(texts)), "a")
    assert repeats.repeats_removed(docs.limit(0)).isEmpty()


def test_sentencepiece_ids_and_counts(spark):
    import sentencepiece

    model = tokenizer_file("piece_bpe_32k.model")
    coder = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [*ODD, "  two  spaces \u3000 wide", made_up(1, 900), "no\nspace\nat\nall" * 50]
    docs = frame(spark, texts)
    encoded = encoding.encode(docs, model, chunk_bytes=700)
    rows = encoding.decode(encoded, model).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert r.ids == coder.encode(texts[r.doc_id] or "") and r.text == (texts[r.doc_id] or "")
    for r in token_counts.count_tokens(docs, model, 100).collect():
        n = len(coder.encode(texts[r.doc_id] or ""))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((texts[r.doc_id] or "").encode()), n, n > 100)
    assert encoding.encode(docs.limit(0), model).isEmpty()


def unigram_model(scores):
    """A model with the given pieces and scores, written by hand for the tests."""
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    spec = ModelProto()
    spec.trainer_spec.model_type, spec.trainer_spec.byte_fallback = 1, True
    spec.normalizer_spec.name, spec.normalizer_spec.remove_extra_whitespaces = "identity", False
    pieces = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), *((f"<0x{b:02X}>", 0, 6) for b in range(256)),
              *((piece, score, 1) for piece, score in scores.items())]
    for piece, score, kind in pieces:
        spec.pieces.add(piece=piece, score=score, type=kind)
    return spec.SerializeToString()


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_sentencepiece_chunks_cut_within_words(spark, kind):
    import sentencepiece

    rng = random.Random(8)
    if kind == "bpe":
        model = tokenizer_file("piece_bpe_32k.model")
    else:
        pieces = {rng.choice(["", "\u2581", "\u2581\u2581"]) + "".join(rng.choices("ab", k=n)) for n in (1, 2, 3, 4) for _ in range(12)}
        model = unigram_model({p: -rng.uniform(2, 4) - len(p) for p in sorted(pieces | {"a", "b", "\u2581"})})
    coder = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [*ODD, "ab" * 300, "a" * 501, " " * 400, *("".join(rng.choices(letters, k=rng.randrange(300, 900))) for letters in (
        "ab", "ab ", "東京の a", "abé\u2581\n") for _ in range(8))]
    encoded = encoding.encode(frame(spark, texts), model, chunk_bytes=50).collect()
    assert len(encoded) == len(texts) + 1
    for r in encoded:
        text = texts[r.doc_id] or ""
        want = coder.encode(text)
        if kind == "bpe":
            assert r.ids == want
        else:  # the same pieces in another order are as good
            assert coder.decode(r.ids) == coder.decode(want)
            assert sum(map(coder.get_score, r.ids)) == pytest.approx(sum(map(coder.get_score, want)), abs=1e-3)


def test_packing(spark):
    from tokenizers import Tokenizer

    spec = tokenizer_file("byte_bpe_50k.json")
    coder = Tokenizer.from_str(spec.decode())
    texts = [*ODD, *(made_up(i, 3 * i) for i in range(1, 40))]
    got = packing.pack(frame(spark, texts), spec, capacity=128).collect()
    place, pieces = {}, Counter()
    for r in got:
        ids = coder.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [0]
        part = ids[r.start:r.start + r.length]
        assert len(part) == r.length and zlib.crc32(np.array(part, "<u4").tobytes()) == r.ids_crc32
        assert r.length == 128 or r.piece == 0
        place.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces[r.doc_id] += r.length
    for parts in place.values():
        ends = [0, *(o + n for o, n in sorted(parts))]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 128
    assert len(place) <= 1.03 * sum(pieces.values()) / 128 + 1
    assert packing.pack(frame(spark, ["a"]).limit(0), spec).isEmpty()


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(600, 8)).round(3)
    x[100:300] = x[100]  # a vector that a third of the rows has
    rows = [(i, [float(v) for v in row], "a") for i, row in enumerate(x)]
    odd = [(900, None, "a"), (950, [0.0] * 8, "a"), (1000, [1.0, None] * 4, "a"), (1050, [float("nan")] * 8, "a"), (1100, [1.0], "a")]
    df = spark.createDataFrame(rows + odd + rows[:1], "vec_id long, embedding array<double>, score string")
    got = neighbours.nearest_neighbours(df, F.col("vec_id") % 50 == 0, 5).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    found = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        assert abs(r.score - unit[r.query_id] @ unit[r.vec_id]) < 1e-12
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == list(range(0, 600, 50)) and all(len(v) == 5 for v in found.values())
    assert found[100] == [101, 102, 103, 104, 105] and found[150] == [100, 101, 102, 103, 104]
    hits = 0
    for q in found:
        score = (unit @ unit[q]).round(12)
        score[q] = -9
        hits += len(set(found[q]) & set(np.lexsort((np.arange(600), -score))[:5].tolist()))
    assert hits >= 0.9 * 5 * len(found)
    assert neighbours.nearest_neighbours(df.limit(0), F.lit(True)).isEmpty()


def test_vectors_in_small_leaves_get_all_neighbours(spark):
    x = np.random.default_rng(1).normal(size=(600, 8))
    df = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "vec_id long, embedding array<double>")
    # So low a recall is reached with one leaf, and many leaves hold fewer than 6 vectors.
    got = neighbours.nearest_neighbours(df, F.lit(True), 5, recall=0.01).groupBy("query_id").count().collect()
    assert len(got) == 600 and {r["count"] for r in got} == {5}
    few = neighbours.nearest_neighbours(df.limit(4), F.lit(True), 5).groupBy("query_id").count().collect()
    assert [r["count"] for r in few] == [3] * 4


def test_queries_of_a_leaf_are_searched_in_blocks(spark):
    x = np.random.default_rng(2).normal(size=(600, 8))
    df = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "vec_id long, embedding array<double>")
    whole, blocks = (neighbours.nearest_neighbours(df, F.lit(True), 5, block_queries=n).drop("score").collect() for n in (10_000, 50))
    assert len(whole) == 3000 and set(whole) == set(blocks)
    walks = spark.range(1000).select(F.col("id").alias("query"), F.array(F.lit(0.5)).alias("vector"), F.expr(
        "if(id < 60, array(1L, 2L), array(1L))").alias("leaves"))
    leaves = spark.createDataFrame([(1, 7), (1, 8), (2, 9), (3, 10)], "leaf long, node long")
    steps, held = neighbours._in_blocks(walks, leaves, 100)
    sizes = {(r.leaf, r.block): r["count"] for r in steps.groupBy("leaf", "block").count().collect()}
    assert len(sizes) == 11 and sum(sizes.values()) == 1060 and max(sizes.values()) < 150
    assert sorted((r.leaf, r.block, r.node) for r in held.collect()) == sorted(
        [(1, b, node) for b in range(10) for node in (7, 8)] + [(2, 0, 9)])


def test_vectors_of_a_leaf_are_searched_in_parts(spark):
    x = np.random.default_rng(2).normal(size=(600, 8))
    df = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "vec_id long, embedding array<double>")
    whole, parts = (neighbours.nearest_neighbours(df, F.lit(True), 5, block_vectors=n).drop("score").collect() for n in (50_000, 4))
    assert len(whole) == 3000 and set(whole) == set(parts)
    walks = spark.range(300).select(F.col("id").alias("query"), F.array(F.lit(0.5)).alias("vector"), F.array(F.lit(1)).alias("leaves"))
    leaf = spark.range(1000).select(F.lit(1).alias("leaf"), F.col("id").alias("node"))
    steps, held = neighbours._in_blocks(walks, leaf, 100, 100)
    met = steps.select("leaf", "block", "part", "query").join(held, ["leaf", "block", "part"]).select("query", "node")
    assert met.count() == met.distinct().count() == 300_000
    assert held.groupBy("block", "part").count().agg(F.max("count")).first()[0] < 150


def test_url_verdicts(spark):
    given = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    spam = [f"http://pills{i % 3}.example.com/buy/{i}?ref=x" for i in range(40)]
    fine = [f"http://news.example.com/read/{i}?ref=x" for i in range(60)]
    labelled = spark.createDataFrame([(u, True) for u in spam] + [(u, False) for u in fine] + [(None, True), ("x", None)],
                                     "url string, bad boolean")
    mined = url_rules.mine_rules(labelled, F.col("bad"), least=10)
    cases = {
        "http://A.Example.NET/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de?/en/": ("example.net", "/de", "net/", "block"), "http://example.net": ("example.net", "", None, "allow"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"), "s://example.com/de/#a": ("example.com", "/de/", "example.com/de/", "block"),
        "http://new.example.com/buy/77": ("new.example.com", "/buy/77", None, "block"), "no scheme/buy/": ("", "", None, "allow"),
        None: ("", "", None, "allow"), "http://x.org/fr/buy/": ("x.org", "/fr/buy/", "org/fr/", "allow"), "": ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, "a") for i, u in enumerate(cases)] * 2, "page_id int, url string, tokens string")
    got = url_rules.judge_urls(pages, given, mined).collect()
    assert len(got) == 2 * len(cases)
    assert all((r.host, r.path, r.rule, r.verdict) == list(cases.values())[r.page_id] for r in got)
    none = url_rules.mine_rules(labelled.limit(0), F.col("bad"))
    assert none.isEmpty() and url_rules.judge_urls(pages, given, none).count() == 2 * len(cases)


def test_small_sites_get_url_rules_in_a_large_crawl(spark):
    # Made-up crawl: a site with 22 blocked URLs, one with 20 blocked in one folder alone, and 12,000 URLs of others.
    urls = [(f"http://www.pills.example.com/{i}", True) for i in range(22)]
    urls += [(f"http://{'ab'[i % 2]}.mixed.example.com/{'offer' if i < 20 else 'news'}/{i}", i < 20) for i in range(60)]
    urls += [(f"http://site{i % 300}.example.com/{'offer' if i % 2 else 'news'}/{i}", False) for i in range(12_000)]
    mined = url_rules.mine_rules(spark.createDataFrame(urls, "url string, bad boolean"), F.col("bad"))
    rules = {tuple(r.tokens): (r.confidence, round(r.support * len(urls))) for r in mined.collect()}
    assert rules == {(".pills.example.com",): (1.0, 22), (".mixed.example.com", "offer"): (1.0, 20)}
    pages = {"http://new.pills.example.com/a": "block", "http://c.mixed.example.com/offer/9": "block",
             "http://a.mixed.example.com/news/9": "allow", "http://site1.example.com/offer/9": "allow"}
    got = url_rules.judge_urls(spark.createDataFrame(list(enumerate(pages)), "page_id int, url string"), {}, mined)
    assert {r.page_id: r.verdict for r in got.collect()} == dict(enumerate(pages.values()))


def brute_rules(urls, least, confidence):
    """All token sets that suffice, without those that add nothing to a smaller one."""
    found, tokens = {}, sorted({t for words, _ in urls for t in words})
    for n in range(1, len(tokens) + 1):
        for some in itertools.combinations(tokens, n):
            met = [bad for words, bad in urls if set(some) <= words]
            share = sum(met) / max(1, len(met))
            if sum(met) >= least and share >= confidence and not any(
                    set(w) < set(some) and c >= share for w, c in found.items()):
                found[some] = share
    return {k: round(v, 6) for k, v in found.items()}


def test_url_rules_equal_all_sets_tried(spark):
    rng = random.Random(6)
    urls = [({w for w in ("aa", "bb", "cc", "dd", "ee") if rng.random() < 0.6}, rng.random() < 0.5) for _ in range(300)]
    urls = [(words, bad or {"aa", "dd"} <= words) for words, bad in urls]
    rows = [("s:///" + "/".join(sorted(words)), bad) for words, bad in urls]
    mined = url_rules.mine_rules(spark.createDataFrame(rows, "url string, bad boolean"), F.col("bad"), least=15)
    assert {tuple(r.tokens): round(r.confidence, 6) for r in mined.collect()} == brute_rules(urls, 15, url_rules.CONFIDENCE)


def test_words_that_all_urls_of_a_site_share_change_no_rule(spark):
    # Made-up site, blocked in one folder; its URLs may all carry the same 30 query words.
    shared = "&".join(f"track{a}{b}=x" for a in "abcdef" for b in "ghijk")
    found = []
    for query in ("", "?" + shared):
        urls = [(f"http://www.example.com/{'offer' if i < 40 else 'news'}/{i}{query}", i < 30) for i in range(60)]
        mined = url_rules.mine_rules(spark.createDataFrame(urls, "url string, bad boolean"), F.col("bad"))
        found.append({tuple(r.tokens): r.confidence for r in mined.collect()})
    assert found[0] == found[1] == {("offer",): 0.75}


def test_column_names_and_repeated_rows(spark):
    # A name that needs quotes, and one repeated row.
    rows = [(1, made_up(1, 80), "a"), (2, made_up(1, 80) + " end", "a"), (3, made_up(2, 80), "a"), (3, made_up(2, 80), "a")]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "content-type"])
    cut = repeats.without_repeats(docs)
    assert cut.columns == docs.columns and {r.doc_id: r.text for r in cut.collect()}[2] == "end"
    assert sorted(r.doc_id for r in exact_dedup.without_duplicates(docs).collect()) == [1, 2, 3]


def test_languages(spark):
    # Two languages made up from different letters.
    def text(seed, letters):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(letters, k=rng.randrange(2, 7))) for _ in range(40))

    rows = [(i, text(i, "abcdefg") if i % 2 else text(i, "éfghijk"), "aa" if i % 2 else "bb") for i in range(80)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(df.filter("doc_id < 50"))
    got = language.identify_languages(df.filter("doc_id >= 50"), model).collect()
    assert all(r.lang_pred == ("aa" if r.doc_id % 2 else "bb") and 0 <= r.score <= 1 for r in got)
    odd = language.identify_languages(frame(spark, [None, "", "12 !?", "\u0301", "zzz"]), model).collect()
    assert {r.doc_id: r.lang_pred for r in odd if r.doc_id < 4} == dict.fromkeys(range(4), "und")
    nothing = language.learn_languages(df.limit(0))
    assert {r.lang_pred for r in language.identify_languages(df, nothing).collect()} == {"und"}


def test_quality_weighs_text_and_site(spark):
    rows = [(i, made_up(i, 60) + (" awful" if i % 4 == 0 else ""), "bad.site" if i % 4 == 0 else f"site{i % 3}", i % 4 != 0) for i in range(400)]
    df = spark.createDataFrame(rows + [(400, None, None, None), (401, "", "new", None)], "doc_id long, text string, host string, good boolean")
    model = quality.fit_classifier(df, df.filter("doc_id < 200").select("doc_id", "good"), F.col("good"))
    scored = {r.doc_id: r for r in quality.score_quality(df, model, F.col("host"), F.lit("/")).collect()}
    assert len(scored) == 402 and np.mean([scored[i].keep == (i % 4 != 0) for i in range(200, 400)]) > 0.97
    assert scored[4].host_rate < 0.3 < 0.7 < scored[1].host_rate
    kept = quality.acceptable_documents(df, model, F.col("host"), F.lit("/"))
    assert kept.columns == df.columns and kept.count() == sum(r.keep for r in scored.values())
    empty = quality.fit_classifier(df.limit(0), df.limit(0).select("doc_id", "good"), F.col("good"))
    assert quality.score_quality(df.limit(0), empty, F.col("host"), F.lit("/")).isEmpty()


def test_pipeline_runs_on_small_tables(spark, data_dir):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001"))
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 2048").isEmpty() and packed.count() > 0
