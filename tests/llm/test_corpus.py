"""Corpus operations against brute force, on small made-up tables with odd rows."""

from __future__ import annotations

import io
import os
import random
import struct
import tempfile
import zipfile
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import (chunk_encoding, decontamination, language, near_duplicates, quality, sharding, token_files,
                         toxicity, vector_search, web_archives, word_encoding)

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id bigint, text string, lang string, score string, component_id int"  # the last two names clash


def _texts() -> list[str | None]:
    # Made-up texts: odd characters, repeats, a very long one, NULL and empty ones.
    rng = random.Random(3)
    words = ["alpha", "Beta", "gamma,", "été", "İX", "H̱", "don't", "漢字", "<|endoftext|>", "<|ENDOFTEXT|>", "7", "!!", "\n", " "]
    made = [" ".join(rng.choices(words, k=rng.randrange(1, 80))) for _ in range(60)]
    return [None, "", " ", None, *made, made[0], made[0] + " end", " ".join(rng.choices(words, k=30_000))]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, "x", 1) for i, t in enumerate(_texts())], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _encoded(text: str | None) -> list[int]:
    return Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids


def test_chunks_of_any_size_encode_like_whole_texts():
    texts = [t or "" for t in _texts()]
    whole = [struct.pack(f"<{len(i)}I", *i) for i in map(_encoded, texts)]
    for bits in (1, 4, 11):
        assert chunk_encoding.ChunkEncoder(TOKENIZER, bits, max_words=50, max_chunks=5).encode(texts) == whole


def test_encoding_round_trip(docs, none):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for row in chunk_encoding.encode_documents(docs, TOKENIZER).collect():
        ids = _encoded(_texts()[row["doc_id"]])
        assert row["token_ids"] == struct.pack(f"<{len(ids)}I", *ids) and row["n_tokens"] == len(ids)
        assert row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)
    assert chunk_encoding.encode_documents(none, TOKENIZER).count() == 0


def test_words_are_encoded_once_and_give_the_tokenizers_ids():
    # Made-up texts: accents apart from their letters, marks in runs, white space of all kinds, special tokens.
    odd = ["", " ", "J\u030c \u01f0 e\u0301t\u00e9 \u0130 \u03a3\u03a3 stra\u00dfe", "a.., b?! it's 'tis $$$ x|y |", "a\tb\x0bc\x0cd\r\ne\u00a0f\x1cg",
           "A<|endoftext|>B <|ENDOFTEXT|> <|startoftext|>", "\u4f60\u597d \U0001f600, n0 12,5 \u0301a", "The end. the END, end"]
    texts = [*odd, *(t or "" for t in _texts())]
    want = [e.ids for e in Tokenizer.from_file(TOKENIZER).encode_batch(texts, add_special_tokens=False)]
    for max_words in (5, 600_000):
        encoder = word_encoding.WordEncoder(TOKENIZER, max_words)
        for step in (1, -1):
            ids, lengths = encoder.encode(pa.array(texts[::step]))
            assert [i.tolist() for i in np.split(ids, lengths.cumsum())[:-1]] == want[::step]
    encoder._learn = None  # all words are known by now
    encoder.encode(pa.array(texts))


def test_token_files_hold_every_document_in_order(spark, docs, none):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    token_files.write_token_files(docs, path, TOKENIZER, 2)
    start = 0
    for row, text in zip(token_files.token_checksums(spark, path).orderBy("doc_id").collect(), _texts(), strict=True):
        ids = [*_encoded(text), 2]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    assert [r["doc_id"] for r in token_files.read_token_files(spark, path, 5, 6).orderBy("doc_id").collect()] == [5, 6]
    listed = token_files.read_token_files(spark, path, doc_ids=[9, 2, 1_000])
    assert sorted(r["doc_id"] for r in listed.collect()) == [2, 9]
    assert token_files.read_token_files(spark, path, doc_ids=[]).count() == 0
    token_files.write_token_files(none, path + "-none", TOKENIZER, 2)
    assert token_files.token_checksums(spark, path + "-none").count() == 0


def test_near_duplicate_groups_equal_brute_force(docs, none):
    prints = []
    for text in _texts():
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    found = near_duplicates.near_duplicate_groups(docs).orderBy("doc_id").collect()
    assert [(r["fingerprint"], r["component_id"]) for r in found] == [(f"{p:016x}", g) for p, g in zip(prints, group)]
    wider = docs.withColumn("kept_id", F.lit(0)).select("text", "doc_id", "kept_id", "component_id")
    kept = near_duplicates.keep_one_of_each_group(wider)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group)) and kept.columns == wider.columns
    assert near_duplicates.near_duplicate_groups(none).count() == 0


def test_documents_without_id_link_their_neighbours(spark, monkeypatch):
    # Each text is its own fingerprint: 0, 7 and 63 are three bits apart in turn.
    monkeypatch.setattr(near_duplicates, "document_fingerprints", lambda docs, _: docs.selectExpr(
        "doc_id", "cast(text as bigint) as fingerprint"))
    rows = [(5, "0"), (None, "7"), (3, "63"), (None, "1048575"), (None, "1048574"), (9, "-1")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {int(r["fingerprint"], 16): r["component_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {0: 3, 7: 3, 63: 3, 1048575: None, 1048574: None, (1 << 64) - 1: 9}


def test_only_near_duplicates_are_dropped(spark):
    rows = [(1, "one two three"), (1, "four five six"), (2, "four five six"), (1, "one two three"),
            (None, "seven eight"), (None, "seven eight"), (None, "nine ten"), (3, "nine ten")]
    kept = near_duplicates.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == [
        (1, "four five six"), (1, "one two three"), (3, "nine ten"), (None, "seven eight")]


def test_links_find_all_pairs_within_three_bits(spark):
    rng = random.Random(5)
    bits = {rng.getrandbits(64) for _ in range(30)}
    for value in list(bits):
        for n in range(1, 6):
            for flip in rng.sample(range(64), n):
                value ^= 1 << flip
            bits.add(value)
    bits = list(bits)
    rows = [(i, b - (1 << 64) if b >> 63 else b) for i, b in enumerate(bits)]
    found = near_duplicates.near_links(spark.createDataFrame(rows, "first_id bigint, fingerprint bigint"))
    pairs = {tuple(sorted(r)) for r in found.collect()}
    assert pairs == {(i, j) for j in range(len(bits)) for i in range(j) if (bits[i] ^ bits[j]).bit_count() <= 3}


def test_links_are_joined_without_a_broadcast(spark, capsys):
    # Each fingerprint becomes some 36 rows, too many for one machine, though the table looks small.
    classes = near_duplicates.stored(spark.range(100).selectExpr("id as first_id", "xxhash64(id) as fingerprint"), "classes")
    near_duplicates.near_links(classes).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_are_removed_without_a_broadcast(spark, monkeypatch):
    # Small joins may turn into broadcasts while they run, so the plans are read afterwards.
    plans, write = [], near_duplicates.stored

    def ran(df):
        df.collect()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(near_duplicates, "stored", lambda df, kind: write(ran(df), kind))
    docs = spark.createDataFrame([(i, f"text {i // 2}") for i in range(20)], "doc_id bigint, text string")
    assert ran(near_duplicates.keep_one_of_each_group(docs)).count() == 10
    assert ran(near_duplicates.near_duplicate_groups(docs)).count() == 20
    links = spark.createDataFrame([(1, 2), (2, 3), (5, 4)], "a bigint, b bigint")
    assert sorted(map(tuple, ran(near_duplicates.smallest_reachable(links)).collect())) == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4)]
    assert any("SortMergeJoin" in p for p in plans) and not any("Broadcast" in p for p in plans)


def test_toxic_sentences_are_located(docs, none):
    # Made-up labels: texts that hold the invented insult "grobble" are toxic.
    rng = random.Random(1)
    plain = [". ".join(" ".join(rng.choices(["sun", "rain", "wind", "snow"], k=6)) for _ in range(5)) for _ in range(200)]
    texts = [t + ". You grobble" if i % 4 == 0 else t for i, t in enumerate(plain)]
    model = toxicity.fit_sentences(texts, [int(i % 4 == 0) for i in range(200)])
    score, offending = model.score("Fine weather. What a grobble! Bye")
    assert score > 0.5 and [(a, b) for a, b, _ in offending] == [(13, 28)] and model.score("Fine weather")[0] < 0.5
    assert toxicity.score_toxicity(docs, model).count() == docs.count() == toxicity.drop_toxic(docs, model).count()
    assert toxicity.score_toxicity(none, toxicity.fit_sentences([], [])).count() == 0


def _measured(spark, x, labels):
    return spark.createDataFrame(list(zip(x.tolist(), map(int, labels))), "features array<double>, label int").repartition(3)


def test_preferences_rank_good_above_bad(spark, docs, none):
    good, bad = ["Some calm words in a row. And more of them."] * 20, ["BUY!! NOW!! BUY!! NOW!!"] * 10
    x = np.array([quality.text_features(t) for t in good + bad])
    model = quality.fit_preferences(_measured(spark, x, [1] * 20 + [0] * 10))
    assert model.score(x)[:20].min() >= 0.5 > model.score(x)[20:].max()
    scores = [r["score"] for r in quality.score_quality(docs, model).collect()]
    assert len(scores) == docs.count() and 0 <= min(scores) <= max(scores) <= 1
    assert quality.score_quality(none, model).count() == 0


def test_preferences_weigh_every_pair(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, len(quality.FEATURES)))
    labels = x[:, 0] + x[:, 1] / 2 + rng.normal(size=300) > 0.5
    model = quality.fit_preferences(_measured(spark, x, labels))
    z = model.scaled(x)
    difference = (z[labels][:, None] - z[~labels][None]).reshape(-1, x.shape[1])
    slope = -(1 / (1 + np.exp(difference @ model.weights))) @ difference / len(difference) + 1e-4 * model.weights
    assert np.abs(slope).max() < 1e-3  # no better weights for all pairs together
    assert (model.score(x) < 0.5).sum() == (~labels).sum()


def test_quality_is_learned_from_all_labelled_documents(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(quality, "fit_preferences", lambda rows: seen.append(rows.groupBy("label").count().collect()))
    docs = spark.range(12_000).selectExpr("id as doc_id", "concat('text ', id) as text")
    quality.train_quality(docs.union(docs.limit(5)), docs.selectExpr("doc_id", "cast(doc_id % 3 > 0 as int) as quality"))
    assert sorted(map(tuple, seen[0])) == [(0, 4_000), (1, 8_000)]


def test_languages_are_learned_from_documents_with_any_columns(spark):
    rows = [(i, "the cat and the dog" if i % 2 else "der Hund und die Katze", "en" if i % 2 else "de", 0) for i in range(20)]
    docs = spark.createDataFrame([*rows, (None, "x", "en", 0), (20, None, "en", 0), (21, "x", None, 0)],
                                 "doc_id bigint, text string, lang string, chosen_id int")
    model = language.train_languages(docs, F.col("doc_id") > 3)
    assert [x[0] for x in model.predict(["the dog", "die Katze"])] == ["en", "de"]
    assert language.keep_known_languages(docs, model).count() == 22  # all but the NULL text


def test_documents_stay_when_no_language_is_known(docs):
    kept = language.keep_known_languages(docs, language.train_languages(docs))  # lang is NULL everywhere
    assert sorted(r["doc_id"] for r in kept.collect()) == [
        i for i, t in enumerate(_texts()) if any(c.isalpha() for c in t or "")]


def test_languages_are_told_apart(docs, none):
    model = language.fit_languages(["the cat and the dog", "der Hund und die Katze"] * 5, ["en", "de"] * 5)
    assert [x[0] for x in model.predict(["the dog", "die Katze", "", "12 !", "½ ②"])] == ["en", "de", *["und"] * 3]
    assert language.identify_languages(docs, model).count() == docs.count()
    assert language.identify_languages(none, language.fit_languages([], [])).count() == 0


@pytest.mark.parametrize("scale", [1.0, 1e12])
def test_nearest_vectors_equal_brute_force(spark, scale):
    rng = np.random.default_rng(0)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 4) * scale]) for i in range(60)]
    rows += [(60, None), (61, [1.0, None, 1.0, 1.0]), (62, [float("nan")] * 4), (63, [float("inf")] * 4)]
    found = vector_search.nearest_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"),
                                          F.col("vec_id") % 20 == 0, k=5)
    whole = {i: [int(np.floor(1024 * x)) for x in v] for i, v in rows[:60]}
    limit = (1 << 63) - 1
    want = []
    for q in (0, 20, 40):
        scores = [(-max(-limit - 1, min(limit, sum(a * b for a, b in zip(whole[q], v)))), i)
                  for i, v in whole.items() if i != q]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(sorted(scores)[:5], 1)]
    assert sorted(map(tuple, found.collect())) == want


def test_a_repeated_query_is_asked_once(spark):
    rows = [(100, [1.0, 0.0]), (100, [1.0, 0.0]), (7, [3.0, 0.0]), (8, [2.0, 0.0]), (9, [1.0, 0.0])]
    found = vector_search.nearest_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"),
                                          F.col("vec_id") == 100, k=2)
    assert sorted(tuple(r)[:3] for r in found.collect()) == [(100, 1, 7), (100, 2, 8)]


def test_shards_have_equal_bytes_and_gapless_slots(spark, docs, none):
    rows = [(i, "same text " * 30 if i % 3 == 0 else f"text {i} " * (i % 50), None, "", 0) for i in range(3_000)]
    new_path = lambda: tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/shards"
    path = new_path()
    written = sharding.write_shards(spark.createDataFrame(rows, SCHEMA), path)
    found = sharding.shard_places(written).collect()
    assert {f for f in os.listdir(path) if f.startswith("shard")} == {f"shard={i}" for i in range(16)}
    assert sorted(r[0] for r in written.select("document.*").collect()) == list(range(3_000))
    by_id = {r["doc_id"]: r["text"] for r in written.select("document.*").collect()}
    assert all(by_id[i] == text for i, text, *_ in rows)
    sizes = Counter()
    for row in found:
        sizes[row["shard"]] += row["size"]
    assert len(found) == 3_000 and len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) < 1_000
    for shard in sizes:
        assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in found)))
    for table in (docs, none):
        assert sharding.shard_places(sharding.write_shards(table, new_path())).count() == table.count()


def test_tiles_equal_those_of_plain_search():
    rng = np.random.default_rng(2)
    for _ in range(40):
        test, document = (rng.integers(1, 4, rng.integers(0, 40)).astype("uint64") for _ in range(2))
        free_test, free_document, want = [True] * len(test), [True] * len(document), []
        for n in range(len(test), 2, -1):
            for at in range(len(document) - n + 1):
                for start in range(len(test) - n + 1):
                    if all(free_test[start:start + n]) and all(free_document[at:at + n]) \
                            and list(test[start:start + n]) == list(document[at:at + n]):
                        free_test[start:start + n] = free_document[at:at + n] = [False] * n
                        want.append((start, at, n))
        assert decontamination.tile(test, document, 3) == want


def test_a_benchmark_in_several_blocks_gives_the_same_result(spark, monkeypatch):
    tests = spark.createDataFrame([(i, " ".join(f"t{i}w{j}" for j in range(8))) for i in range(9)], "item_id bigint, text string")
    docs = tests.selectExpr("item_id as doc_id", "concat('x ', text) as text").union(
        spark.createDataFrame([(50, "x y z")], "doc_id bigint, text string"))
    monkeypatch.setattr(decontamination, "TESTS_BYTES", 150)
    found = decontamination.find_test_passages(docs, tests).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, i) for i in range(9)]
    assert [r["doc_id"] for r in decontamination.drop_test_passages(docs, tests).collect()] == [50]


def test_reordered_passages_are_found(spark, none):
    test = " ".join(f"w{i}" for i in range(20))
    words = test.split()
    swapped = " ".join(["x", *words[10:], "y", *words[:10], "z"])
    docs = spark.createDataFrame([(1, test.upper(), None, "", 0), (2, swapped, None, "", 0), (3, "w1 w2 w3 w4 w5", None, "", 0),
                                  (4, None, None, "", 0), (5, "", None, "", 0)], SCHEMA)
    tests = spark.createDataFrame([(9, test), (8, None), (7, "the cat")], "item_id bigint, text string")
    found = {r["doc_id"]: r for r in decontamination.find_test_passages(docs, tests).collect()}
    assert found.keys() == {1, 2} and found[2]["coverage"] == 1 and len(found[2]["tiles"]) == 2
    assert {r["doc_id"] for r in decontamination.drop_test_passages(docs, tests).collect()} == {3, 4, 5}
    assert decontamination.find_test_passages(none, tests).count() == 0
    assert decontamination.find_test_passages(docs, tests.limit(0)).count() == 0


def test_short_and_unspaced_passages_are_found(spark):
    tests = spark.createDataFrame([(1, "Quick silver fox"), (2, "今日は天気がとても良い"), (3, "the cat"), (4, "月が綺麗")],
                                  "item_id bigint, text string")
    docs = spark.createDataFrame([(1, "A quick, silver fox ran"), (2, "彼は「今日は天気がとても良い」と言った"), (3, "the cat sat"),
                                  (4, "quick fox silver"), (5, "今日は雨"), (6, "今夜は月が綺麗だ"), (7, "fox")], "doc_id bigint, text string")
    found = decontamination.find_test_passages(docs, tests)
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(1, 1), (2, 2), (6, 4)]
    assert sorted(r["doc_id"] for r in decontamination.drop_test_passages(docs, tests).collect()) == [3, 4, 5, 7]


def test_web_archives_round_trip(spark):
    big = "<p>é</p>" * 200
    rows = [(1, "http://a", big), (2, "http://b\r\nX: y", big), (3, None, big), (4, "u", None), (5, "u", "<i>"), (6, "u", "<i>")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(2)
    archives = web_archives.write_archives(pages, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    found = {r["page_id"]: r for r in web_archives.read_archives(archives).collect()}
    assert {i: r["refers_to"] for i, r in found.items()} == {1: 3, 2: 3, 3: None, 4: None, 5: None, 6: None}
    assert found[3]["payload"].decode() == big and found[1]["payload_bytes"] == len(big.encode()) and found[4]["payload"] == b""
    assert web_archives.read_archives(web_archives.write_archives(pages.limit(0), tempfile.mkdtemp(prefix="run-", dir="/tmp"))).count() == 0


def test_zip64_directories_are_read():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for i in range(70_000):  # more members than the plain directory can count
            archive.writestr(f"m{i}", b"")
        archive.writestr("last", b"content")
    file = pa.BufferReader(out.getvalue())
    member = web_archives.archive_members(file)["last"]
    assert file.read_at(member.size, member.offset) == b"content"
