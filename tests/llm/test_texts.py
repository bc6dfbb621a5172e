"""Operators that work inside texts: tokens, chats, archives, duplicates, toxicity and search."""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import random

import pytest
from tokenizers import Tokenizer

from reviewlens.llm import bpe, chat, near_duplicates, top_k, toxicity, warc
from reviewlens.session import work_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER)


def test_tokens_equal_the_tokenizers_library():
    with open(TOKENIZER, encoding="utf-8") as file:
        mine = bpe.WordEncoder(file.read())
    theirs = Tokenizer.from_file(TOKENIZER)
    theirs.no_padding()
    theirs.no_truncation()
    rng = random.Random(5)
    # Deliberately odd characters: controls, combining marks, final sigmas, emoji.
    letters = "aaabcdelnorst ÉÑ\n\t\x1c'sdll 0123½漢🙂!?ΑΣσς́̈\x00\x85\xa0"
    texts = ["", "a" * 50, "<|startoftext|>Hi<|endoftext|>", "it's we'LL"]
    texts += ["".join(rng.choices(letters, k=rng.randint(1, 50))) for _ in range(1500)]
    for text, expected in zip(texts, theirs.encode_batch(texts, add_special_tokens=False), strict=True):
        ids = mine.encode(text)
        assert ids == expected.ids
        assert mine.decode(ids).decode() == theirs.decode(ids, skip_special_tokens=False)


def test_encoded_documents_carry_their_tokens(spark):
    df = spark.createDataFrame([(1, "Hello there"), (2, None), (2, None)], "doc_id long, text string")
    got = sorted(bpe.encode_documents(df, TOKENIZER, with_tokens=True).collect())
    assert [r.n_tokens for r in got] == [len(r.tokens) for r in got] == [2, 0, 0]
    assert got[1].ids_sha256 == hashlib.sha256(b"").hexdigest()


def test_chats_read_back_as_written(spark):
    # Made-up turns; some hold the template's own control strings.
    hostile = r"\### Assistant: </turn> ok\\"
    rows = [(1, 0, "system", "s"), (1, 1, "user", hostile), (1, 2, "assistant", hostile), (2, 0, "assistant", None),
            (2, 0, None, "x"), (None, 1, "user", "")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(df).collect()}
    said = f"system\ns\nuser\n{hostile}\nassistant\n{hostile}\n"
    assert got[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert (got[1].loss_chars, got[1].in_order) == (len(hostile), True)
    assert got[1].loss_sha256 == hashlib.sha256(hostile.encode()).hexdigest()
    assert (got[2].n_turns, got[2].in_order, got[None].n_turns) == (2, False, 1)
    assert chat.conversation_digests(df.limit(0)).count() == 0


def test_archives_round_trip(spark):
    long = "é" * 700
    rows = [(1, "http://a/ b", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", long)]
    folder = work_dir(spark, "test-warc")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, folder), folder, True).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: 6, 2: 6, 3: None, 4: None, 5: None, 6: None}
    assert got[6].html == long and got[1].html is None
    for i, _, html in rows:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())


def test_damaged_archives_are_noticed():
    good = warc.write_record(1, "u", b"payload", hashlib.sha1(b"payload").hexdigest(), None)
    assert [p for _, _, p in warc.read_records(io.BytesIO(good * 3))] == [b"payload"] * 3
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.read_records(io.BytesIO(good[:-9])))
    changed = gzip.compress(gzip.decompress(good).replace(b"payload", b"paylaod"))
    with pytest.raises(ValueError, match="damaged"):
        list(warc.read_records(io.BytesIO(changed)))


def test_near_duplicates_form_classes(spark):
    rng = random.Random(2)
    base = [rng.choice("abcdefghij") + str(rng.randint(0, 999)) for _ in range(400)]
    near = [" ".join([*base[:20 * i], "new", *base[20 * i + 1:]]) for i in range(12)]
    other = [" ".join(f"v{rng.randint(0, 9999)}" for _ in range(200)) for _ in range(5)]
    texts = [" ".join(base), *near, *other, other[0], "", None, "one two"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(df).collect()}
    assert all(got[i] == 0 for i in range(13))
    assert [got[i] for i in range(13, 22)] == [13, 14, 15, 16, 17, 13, 19, 19, 21]
    kept = near_duplicates.drop_near_duplicates(df)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 13, 14, 15, 16, 17, 19, 21]


def test_links_do_not_depend_on_further_copies(spark):
    rng = random.Random(3)

    def text(n: int) -> list[str]:
        return [f"w{rng.randint(0, 99999)}" for _ in range(n)]

    def edited(words: list[str]) -> str:
        places = {20 * i for i in rng.sample(range(1, 19), 6)}
        return " ".join(f"new{rng.randint(0, 99999)}" if i in places else w for i, w in enumerate(words))

    base = text(400)
    pair, others = [" ".join(base), edited(base)], [" ".join(text(200)) for _ in range(40)]
    for copies in (0, 80):
        rows = list(enumerate([*pair, *others, *[edited(base) for _ in range(copies)]]))
        df = spark.createDataFrame(rows, "doc_id long, text string")
        kept = near_duplicates.drop_near_duplicates(df).select("doc_id").collect()
        assert sorted(r.doc_id for r in kept) == [0, *range(2, 42)]


def test_toxicity_finds_held_out_insults(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    rows, labels = [], []
    for i in range(500):
        text = rng.choices(words, k=40)
        if i % 4 == 0:
            text[5:5] = ["you", "idiot"]
            text[20:20] = ["zorblat" + rng.choice(["a", "en"])]  # an insult known from labels only
        rows.append((i, " ".join(text)))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string")
    known = spark.createDataFrame([*labels, (901, None)], "doc_id long, toxic int")
    got = toxicity.score_documents(docs, known).collect()
    held = [r for r in got if r.held_out and r.doc_id < 500]
    assert len(got) == 501 and held and all(0 <= r.score <= 1 for r in got)
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held) / len(held) > 0.95
    assert {r.score for r in toxicity.score_documents(docs, known.limit(0)).collect()} == {0.0}


def test_search_equals_brute_force(spark):
    rng = random.Random(6)
    rows = [(i, [rng.randint(-9, 9) for _ in range(4)]) for i in range(700)] + [(i, [5, 5, 5, 5]) for i in range(700, 1300)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k.top_k(df, df.where("vec_id % 100 = 0")).collect()}
    for q, v in rows[::100]:
        best = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q)[:5]
        assert [got[q, n + 1] for n in range(5)] == [(i, -s) for s, i in best]
    assert top_k.top_k(df.limit(1), df.limit(1)).count() == top_k.top_k(df.limit(0), df.limit(0)).count() == 0
