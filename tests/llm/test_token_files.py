import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricetide.llm import huffman
from pricetide.llm.token_files import read_token_files, write_token_files


@pytest.mark.parametrize("counts", [[5], [0, 3], [1, 1, 1], [2**k for k in range(30)], list(range(1, 5000))])
def test_codes_are_short_enough_and_round_trip(counts):
    lengths = huffman.code_lengths(np.array(counts))
    assert lengths.max() <= huffman.LIMIT and ((lengths > 0) == (np.array(counts) > 0)).all()
    assert sum(2.0 ** -int(x) for x in lengths if x) <= 1
    ids = np.random.default_rng(0).choice(np.flatnonzero(counts), 3001)
    packed = huffman.encode(ids, lengths, huffman.canonical_codes(lengths))
    for n in (3001,):
        assert (huffman.decode(*packed, n, huffman.decode_table(lengths)) == ids).all()


def test_lengths_are_optimal_without_a_tight_limit():
    import heapq

    counts = np.random.default_rng(1).integers(1, 1000, 200)
    heap, cost = counts.tolist(), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        pair = heapq.heappop(heap) + heapq.heappop(heap)
        cost += pair
        heapq.heappush(heap, pair)
    assert (huffman.code_lengths(counts) * counts).sum() == cost


def test_files_hold_every_text(spark, tmp_path, tokenizers_dir):
    texts = ["one two", None, "", "a  b\n c", "é" * 3000, "one two", "<|endoftext|> x", "end"]
    rows = [(10 - i, t, "x", "y") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string, start string")
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    write_token_files(documents, path, 2, str(tmp_path))
    library, start = Tokenizer.from_file(path), 0
    found = {r["doc_id"]: r for r in read_token_files(spark, str(tmp_path)).collect()}
    for doc_id, text, _, _ in sorted(rows):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (found[doc_id]["start"], found[doc_id]["n_tokens"]) == (start, len(ids))
        assert zlib.crc32(found[doc_id]["ids"]) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_no_documents(spark, tmp_path, tokenizers_dir):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), os.path.join(tokenizers_dir, "byte_bpe_50k.json"), 2, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).count() == 0
