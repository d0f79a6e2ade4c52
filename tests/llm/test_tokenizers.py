"""Token counts and pieces against the public tokenizer libraries, on made-up odd texts."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpora import documents  # the fixture
from rare_events.llm import pieces, token_counts

WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BITS = ["a", "b", "th", "e", "ing", " ", "  ", "\n", "\t", "'s", "'LL", "1", "23", "!", "...", "É", "e\u0301", "Σ", "ΑΣ", "İ", "ß", "\xa0",
        "日本", "🙂", "\x1c", "\x85", "<|endoftext|>", "<|startoftext|>", "<|", "ǅ", "ﬁ", "aaa", "▁", "٣", "²"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return ["".join(rng.choices(BITS, k=rng.randint(0, 25))) for _ in range(1500)] + ["a" * 3000, " " * 100, "", "the " * 4000, None]


def test_token_counts_equal_the_library(documents, texts):
    want = Tokenizer.from_file(WORD_BPE).encode_batch([t or "" for t in texts], add_special_tokens=False)
    rows = {r.doc_id: r for r in token_counts.count_tokens(documents(texts).withColumn("n_tokens", F.lit("x")), WORD_BPE).collect()}
    assert [rows[i].n_tokens for i in range(len(texts))] == [len(e.ids) for e in want]
    assert all(rows[i].n_bytes == len((t or "").encode()) and rows[i].over_limit == (len(want[i].ids) > 2048) for i, t in enumerate(texts))


def test_pieces_equal_the_library_and_decode(documents, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECE_BPE)
    encoded = pieces.encode_texts(documents(texts).withColumn("pieces", F.lit("x")), PIECE_BPE)
    rows = {r.doc_id: r for r in encoded.collect()}
    assert [rows[i].pieces for i in range(len(texts))] == model.encode([t or "" for t in texts])
    back = {r.doc_id: r.text for r in pieces.decode_pieces(encoded, PIECE_BPE).collect()}
    assert all(back[i] == (t or "").replace("▁", " ") and rows[i].restored == ("▁" not in (t or "")) for i, t in enumerate(texts))


def test_no_documents(documents):
    empty = documents(["x"]).limit(0)
    assert token_counts.count_tokens(empty, WORD_BPE).count() == 0 and pieces.encode_texts(empty, PIECE_BPE).count() == 0
