import os
import random

import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor

from pricetide.llm.piece_bpe import PieceCodec, decode_texts, encode_texts

ODD = ["", " ", "  ", "a", " a", "a ", "  a  b ", "\ta\n\nb", "é é ﬁ Ａ", "a▁b", "▁", "<s>a</s><unk><0x41>", "\x00a\x00", "日本語🙂", "​a\xa0b　c\x85", "﻿x",
       " " * 40 + "\n" + " " * 33 + "x", "a" * 50_000, "語🙂" * 5_000, " \n" * 5_000, "�"]


@pytest.fixture(scope="module")
def model(tokenizers_dir):
    return os.path.join(tokenizers_dir, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def both(model):
    return PieceCodec(model), SentencePieceProcessor(model_file=model)


def same(codec, library, texts):
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        expected = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(ids, "<u4").tolist() == expected, text[:80]
        assert codec.decode(ids) == library.decode(expected), text[:80]


def test_odd_texts(both):
    same(*both, ODD)
    same(*both, [" " * k + end for k in range(70) for end in ("", "x", "\n", "the")])


def test_every_piece_and_random_runs_of_pieces(both):
    library, draw = both[1], random.Random(5)
    pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    same(*both, pieces)
    same(*both, ["".join(draw.choices(pieces, k=12)) for _ in range(3000)])


def test_random_letters(both):
    draw = random.Random(3)
    same(*both, ["".join(draw.choices(letters, k=60)) for letters in ("aabcdehinorst ", "a e=-\n1", "aab") for _ in range(2000)])


def test_forgetting_words_changes_nothing(model, both):
    draw = random.Random(4)
    same(PieceCodec(model, memory=200), both[1], [" ".join(draw.choices(["one", "two", "three", "é", ""], k=9)) for _ in range(50)])


def test_given_documents(both, small_dir):
    same(*both, pd.read_parquet(f"{small_dir}/documents.parquet")["text"].tolist())


def test_rows_and_nulls(spark, model):
    documents = spark.createDataFrame([(1, "a b", 7), (1, "a b", 7), (2, None, 7), (None, "c", 7)], "doc_id long, text string, ids int")
    encoded = encode_texts(documents, model)
    assert sorted((r["doc_id"] or 0, len(r["ids"]) // 4) for r in encoded.collect()) == [(0, 3), (1, 4), (1, 4), (2, 2)]
    assert sorted((r["doc_id"] or 0, r["text"]) for r in decode_texts(encoded, model).collect()) == [(0, "c"), (1, "a b"), (1, "a b"), (2, "")]
    assert encode_texts(documents.limit(0), model).count() == 0

