import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricetide.llm.bpe import BytePairCodec, encode_texts

ODD = ["", "a  b", "x\n y", "  two  ", "don't we'll 12a34 ß", "<|endoftext|> a<|endoftext|>b <|endoftext|>", "\t\n\nfoo", "\x1c! !\x1c !", "\x85x \xa0 y",
       "aaaaaaaaaaaaaaaaaaa", "日本語 テキスト 🙂🙂", "é ́", "a" * 5000, "- -- --- ---- !!!!!!!", "<|endoftext", "�\x00"]


@pytest.fixture(scope="module")
def both(tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    return BytePairCodec(path), Tokenizer.from_file(path)


def same(codec, library, texts):
    for text, ids in zip(texts, codec.encode(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected, text[:80]
        assert codec.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_odd_texts(both):
    same(*both, ODD)


def test_random_letters_and_bytes(both):
    draw = random.Random(3)
    texts = ["".join(draw.choices("aabcdehinorst ", k=60)) for _ in range(2000)]
    texts += ["".join(chr(draw.choice([draw.randrange(32, 127), draw.randrange(160, 0x2FF), draw.randrange(0x4E00, 0x9000)])) for _ in range(40)) for _ in range(500)]
    same(*both, texts)


def test_given_documents(both, small_dir):
    import pandas as pd

    same(*both, pd.read_parquet(f"{small_dir}/documents.parquet")["text"].tolist())


def test_rows_and_nulls(spark, tokenizers_dir):
    documents = spark.createDataFrame([(1, "a b", 7), (1, "a b", 7), (2, None, 7), (None, "c", 7)], "doc_id long, text string, ids int")
    found = encode_texts(documents, os.path.join(tokenizers_dir, "byte_bpe_50k.json")).collect()
    assert sorted((r["doc_id"] or 0, len(r["ids"]) // 4, r["decoded"]) for r in found) == [(0, 1, "c"), (1, 2, "a b"), (1, 2, "a b"), (2, 0, "")]
    assert encode_texts(documents.limit(0), os.path.join(tokenizers_dir, "byte_bpe_50k.json")).count() == 0
