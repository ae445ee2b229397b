import os
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from pricetide.llm.packing import _pack_group, best_fit, fewest, pack_documents, pack_pieces


def exact(lengths, size):
    """Fewest sequences, by trying every place for every piece."""
    best = len(lengths)

    def put(k, room):
        nonlocal best
        if len(room) >= best:
            return
        if k == len(lengths):
            best = len(room)
            return
        for j in range(len(room)):
            if room[j] >= lengths[k]:
                put(k + 1, room[:j] + [room[j] - lengths[k]] + room[j + 1:])
        put(k + 1, [*room, size - lengths[k]])

    put(0, [])
    return best


def test_bound_never_exceeds_the_optimum():
    draw = np.random.default_rng(2)
    for _ in range(200):
        lengths = draw.integers(1, 21, draw.integers(1, 8))
        least, (place, room) = exact(lengths.tolist(), 20), best_fit(lengths, 20)
        assert fewest(lengths, 20) <= least <= len(room)
        assert (np.bincount(place, lengths, len(room)) + room == 20).all()
    assert fewest(np.array([11, 11, 11]), 20) == 3


def check_places(rows, size):
    by = {}
    for r in rows:
        by.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in by.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= size
    return len(by)


def test_groups_exchange_pieces(spark):
    lengths = np.random.default_rng(4).integers(20, 60, 600).tolist()
    pieces = spark.createDataFrame([(k, 0, 0, n, k) for k, n in enumerate(lengths)], "doc_id long, piece int, start long, length long, ids_crc32 long")
    one, many = (pack_pieces(pieces, 100, group=g, turns=t).collect() for g, t in ((50, 1), (50, 6)))
    assert sorted(r["doc_id"] for r in many) == list(range(600))
    assert fewest(np.array(lengths), 100) <= check_places(many, 100) <= check_places(one, 100)


def test_last_sequences_of_all_groups_are_pooled(spark):
    pieces = spark.createDataFrame([(k, 0, 0, 10, k) for k in range(600)], "doc_id long, piece int, start long, length long, ids_crc32 long")
    assert check_places(pack_pieces(pieces, 100, group=25).collect(), 100) == 60


def test_certified_groups_are_left_alone():
    columns = {"doc_id": range(5), "piece": 0, "ids_crc32": 0, "pool": 3, "sequence_id": -1, "offset": 0, "open": True}
    # The three longest each need a sequence of their own; only the emptiest may still be filled.
    certified = _pack_group(100, 0)(pd.DataFrame(columns | {"length": [90, 70, 60, 10, 5]}))
    assert certified.groupby("sequence_id")["open"].first().sum() == 1
    # Best fit takes three sequences here where two would do: all gaps are open to exchange.
    gaps = _pack_group(100, 0)(pd.DataFrame({k: v if k != "doc_id" else range(6) for k, v in columns.items()} | {"length": [45, 35, 35, 30, 30, 25]}))
    assert gaps["sequence_id"].nunique() == 3 and gaps.groupby("sequence_id")["open"].first().sum() == 3


@pytest.mark.parametrize("size", [8, 4096])
def test_texts(spark, tokenizers_dir, size):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    texts = [None, "", "Some  Words here", "word " * 5000, "É́ x", "Some  Words here", "<|endoftext|>a  b"]
    documents = spark.createDataFrame([(k % 6, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, piece int")
    rows = pack_documents(documents, size, 1, path).collect()
    check_places(rows, size)
    library, expected = Tokenizer.from_file(path), []
    for k, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        expected += [(k % 6, at // size, at, len(ids[at:at + size]), zlib.crc32(np.array(ids[at:at + size], "<u4").tobytes())) for at in range(0, len(ids), size)]
    assert sorted((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == sorted(expected)
    assert pack_documents(documents.limit(0), size, 1, path).count() == 0
