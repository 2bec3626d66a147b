"""Byte-level BPE against the tiktoken library; all texts are made up."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from strideline.llm import byte_bpe

ODD = [None, "", " ", "\n\n  x", "x" * 30000, "<|endoftext|>", "it's we'll 'S", "é ß 中文 🙂​", "tab\t\tend \r\n", "1234 5a6"]


@pytest.fixture(scope="module")
def tokens():
    return byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference(tokens):
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})


def mixed_text(rng, size):
    letters = rng.choice(["ab ", "aé ß\n", "the ing on  ", "l'été 12 中文 ", "e", "\t \n x'"])
    return "".join(rng.choices(letters, k=rng.randint(0, size)))


def test_ids_equal_the_library_and_decode_to_the_text(spark, tokens, reference):
    rng = random.Random(3)
    texts = ODD + [mixed_text(rng, 80) for _ in range(500)]
    rows = [(i if i else None, t, "other", 1) for i, t in enumerate(texts)] + [(5, texts[5], "again", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string, token_ids int")
    found = byte_bpe.decode_texts(byte_bpe.encode_texts(docs, tokens), tokens).collect()
    assert len(found) == len(rows)
    for r in found:
        text = texts[r.doc_id or 0] or ""
        assert (r.token_ids, bytes(r.decoded)) == (reference.encode_ordinary(text), text.encode())
    assert byte_bpe.encode_texts(docs.limit(0), tokens).count() == 0


def test_edited_texts_get_exact_ids_from_the_bytes_near_the_edit(spark, tokens, reference):
    rng = random.Random(4)
    texts = [t or "" for t in ODD] + [mixed_text(rng, 80) for _ in range(300)]
    stored = byte_bpe.encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tokens, keep_prefixes=True)
    edits = []
    for i, t in enumerate(texts):
        start = rng.randint(0, len(t))
        edits.append((i, start, min(len(t), start + rng.randint(0, 5)), mixed_text(rng, 6)) if i % 3 else (i, None, None, " appended"))
    changes = spark.createDataFrame(edits, "doc_id long, start long, end long, replacement string")
    want = {i: texts[i] + new if start is None else texts[i][:start] + new + texts[i][end:] for i, start, end, new in edits}
    found = byte_bpe.revise_texts(stored.join(changes, "doc_id"), tokens).collect()
    assert {r.doc_id: r.text for r in found} == want
    vocabulary = byte_bpe.Vocabulary(tokens)
    for r in found:
        assert r.token_ids == reference.encode_ordinary(r.text)
        assert r.last_tokens == vocabulary.prefixes(vocabulary.splitter.findall(r.text)).tolist()


def test_an_edit_in_a_long_text_is_cheap(tokens):
    vocabulary = byte_bpe.Vocabulary(tokens)
    text = "some words of a long text, " * 2000
    lasts = vocabulary.prefixes(vocabulary.splitter.findall(text))
    revised, after, work = byte_bpe.revise_prefixes(vocabulary, text, lasts, 20000, 20003, "new")
    assert work < 40 and after.tolist() == vocabulary.prefixes(vocabulary.splitter.findall(revised)).tolist()


def test_a_merge_table_must_be_complete():
    with pytest.raises(ValueError, match="not a merge"):
        byte_bpe.Vocabulary([bytes([i]) for i in range(256)] + [b"abc"])


def test_the_whole_table_decodes_to_its_texts(spark, sf001, reference):
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha"))
    found = {r.doc_id: r for r in byte_bpe.tokenized_documents(spark, sf001).collect()}
    rows = texts.collect()
    assert len(rows) == len(found) and all(found[r.doc_id].decoded_sha256 == r.sha for r in rows)
    assert all(found[r.doc_id].n_tokens == len(reference.encode_ordinary(r.text or "")) for r in rows)
