"""Encoding against the tiktoken library, over made-up texts that are full of borders between pieces."""

import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelspark.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["'", "s", "re", "ll", "ve", " ", "  ", "\n", "\t", "a", "tion", "É", "9", "!", "\0", "　", "日", "R", "😀", "٣"]
TEXTS = st.lists(st.lists(st.sampled_from(PARTS), max_size=14).map("".join), min_size=1, max_size=8)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def coders(ranks):
    return (byte_bpe._Encoder(byte_bpe.Vocabulary(ranks)),
            tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}))


@given(TEXTS, st.sampled_from([1, 2, 3, 7, 1 << 19]), st.sampled_from([2, 200]), st.sampled_from([0, 64 << 20]))
@settings(deadline=None, max_examples=400)
def test_ids_and_ends(coders, texts, window, short, cached):
    mine, library = coders
    usual = byte_bpe.WINDOW, byte_bpe.SHORT_PIECE, byte_bpe.CACHED
    try:
        byte_bpe.WINDOW, byte_bpe.SHORT_PIECE, byte_bpe.CACHED = window, short, cached
        ids, ends, bounds = mine.encode(texts)
    finally:
        byte_bpe.WINDOW, byte_bpe.SHORT_PIECE, byte_bpe.CACHED = usual
    for text, a, b in zip(texts, bounds, bounds[1:], strict=False):
        want = library.encode_ordinary(text)
        assert ids[a:b].tolist() == want
        at = 0
        for token, end in zip(want, ends[a:b].tolist(), strict=True):
            at += len(library.decode_single_token_bytes(token))
            assert end == at


def test_long_and_odd_texts(spark, ranks):
    texts = [None, "", "x" * 700_000, "Many words, one text. " * 60_000, "a", "a"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, ends string")
    found = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).orderBy("doc_id").collect()
    assert [bytes(r.decoded).decode() for r in found] == [t or "" for t in texts]


def test_another_vocabulary(spark, ranks):
    few = {bytes([b]): b for b in range(256)} | {b"ab": 256}
    docs = spark.createDataFrame([("abab",)], "text string").coalesce(1)
    for _ in range(2):
        assert [byte_bpe.encode(docs, r).first().ids for r in (few, ranks)] == [[256, 256], [ranks[b"abab"]] if b"abab" in ranks else [ranks[b"ab"]] * 2]
