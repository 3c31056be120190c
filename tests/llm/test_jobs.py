"""The corpus jobs as they are run over a folder of tables: folds, digests and columns
against plain Python, and which documents the preparation keeps."""

from __future__ import annotations

import hashlib
import os
import random
import struct
import tempfile
from zlib import crc32

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm import jobs

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up sentences in two languages, and an invented insult that marks toxic texts.
ENGLISH = "the river and the old town lie under a wide quiet sky while people walk home with bread".split()
GERMAN = "der Fluss und die alte Stadt liegen unter einem weiten stillen Himmel wenn Leute nach Hause gehen".split()
PASSAGE = " ".join(f"quaint{i} lantern{i}" for i in range(30))


def _documents() -> list[tuple]:
    rng = random.Random(11)
    rows = []
    for i in range(400):
        words = GERMAN if i % 4 == 0 else ENGLISH
        text = ". ".join(" ".join(rng.choices(words, k=9)) for _ in range(rng.randrange(4, 9)))
        rows.append((i, text + (". you grobble" if i % 5 == 0 else ""), "de" if i % 4 == 0 else "en", f"s{i % 3}"))
    rows += [(400, None, None, None), (401, "", "en", "s0"), (402, "½ 12 !", "en", "s0"), (403, rows[1][1], "en", "s1"),
             (404, f"{rows[3][1]}. {PASSAGE}. {rows[6][1]}", "en", "s1")]
    return rows


@pytest.fixture(scope="module")
def folder(spark):
    path, docs, rng = tempfile.mkdtemp(prefix="run-", dir="/tmp"), _documents(), random.Random(2)
    tables = {
        "documents": (docs, "doc_id bigint, text string, lang string, source string"),
        "labels": ([(i, int(i % 7 > 0), int(i % 5 == 0)) for i in range(400)], "doc_id bigint, quality int, toxic int"),
        "benchmark": ([(1, PASSAGE), (2, None)], "item_id bigint, text string"),
        "pages": ([(i, f"http://x/{i}", t and t * 3) for i, t, *_ in docs], "page_id bigint, url string, html string"),
        "embeddings": ([(i, [rng.gauss(0, 1) for _ in range(64)]) for i in range(200)], "vec_id bigint, embedding array<double>"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def _fold(doc_id: int, folds: int) -> int:
    return crc32(str(doc_id).encode()) % folds


@pytest.mark.parametrize(("job", "folds", "held"), [(jobs.rate_toxicity, 5, 0), (jobs.rate_quality, 3, 1), (jobs.detect_languages, 4, 2)])
def test_models_are_checked_on_held_out_documents(spark, folder, job, folds, held):
    rows = job(spark, folder).collect()
    assert sorted(r["doc_id"] for r in rows) == [d[0] for d in _documents()]
    assert all(r["held_out"] == (_fold(r["doc_id"], folds) == held) and 0 <= r["score"] <= 1 for r in rows)
    if job is jobs.detect_languages:
        assert [r["lang_pred"] for r in sorted(rows)[400:403]] == ["und"] * 3
        right = [r["lang_pred"] == ("de" if r["doc_id"] % 4 == 0 else "en") for r in rows if r["held_out"] and r["doc_id"] < 400]
    else:
        assert all(r["predicted"] == (r["score"] >= 0.5) for r in rows)
        right = [r["predicted"] == (r["doc_id"] % 5 == 0) for r in rows if r["held_out"] and r["doc_id"] < 400]
    if job is not jobs.rate_quality:  # the made-up quality labels follow nothing in the text
        assert sum(right) >= 0.95 * len(right)


def test_token_digests(spark, folder):
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    encoded = {r["doc_id"]: tuple(r)[1:] for r in jobs.encode_texts(spark, folder, TOKENIZER).collect()}
    written = {r["doc_id"]: tuple(r)[1:4] for r in jobs.write_tokens(spark, folder, TOKENIZER).collect()}
    for doc_id, text, *_ in _documents():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        assert encoded[doc_id] == (len(ids), hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded).hexdigest())
        assert written[doc_id] == (start, len(ids) + 1, crc32(packed + struct.pack("<I", jobs.END_ID)))
        start += len(ids) + 1


def test_page_records(spark, folder):
    pages = {i: (t * 3 if t else "").encode() for i, t, *_ in _documents()}
    last = {payload: i for i, payload in pages.items() if len(payload) >= 1000}
    for row in jobs.archive_web_pages(spark, folder).collect():
        payload = pages[row["page_id"]]
        first = last.get(payload, row["page_id"])
        revisit = first != row["page_id"]
        assert tuple(row)[1:] == (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", first if revisit else None)


def test_other_jobs_cover_every_row(spark, folder):
    ids = [d[0] for d in _documents()]
    for job in (jobs.group_near_duplicates, jobs.deal_into_shards, jobs.draw_benchmark_like_texts, jobs.balance_sources):
        assert sorted(r["doc_id"] for r in job(spark, folder).collect()) == ids
    assert sorted({r["query_id"] for r in jobs.search_vectors(spark, folder).collect()}) == [0, 100]
    assert jobs.cluster_embeddings(spark, folder).count() == 200
    assert [(r["doc_id"], r["item_id"]) for r in jobs.find_benchmark_leaks(spark, folder).collect()] == [(404, 1)]


def test_the_preparation_keeps_clean_documents_only(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {r["doc_id"] for r in rows}
    toxic = {i for i in range(400) if i % 5 == 0}
    assert not kept & (toxic | {400, 401, 402, 403, 404})  # no letter, a copy, a benchmark passage
    assert len(kept) > 0.9 * (400 - len(toxic)) and all(len(r["token_ids"]) == 4 * r["n_tokens"] > 0 for r in rows)
    tokenizer, texts = Tokenizer.from_file(TOKENIZER), {i: t for i, t, *_ in _documents()}
    for row in rows:
        ids = tokenizer.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert row["token_ids"] == struct.pack(f"<{len(ids)}I", *ids)
        assert row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)
