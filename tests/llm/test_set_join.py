import itertools
import random
import re

import numpy as np
import pytest

from pricetide.llm.set_join import block_keys, keep_one_of_each, similar_documents


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def slow_groups(rows, size, percent):
    sets = {d: shingles(t, size) for d, t in rows}
    root = {d: d for d in sets}

    def top(d):
        while root[d] != d:
            d = root[d]
        return d

    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            a, b = sorted((top(a), top(b)))
            root[b] = a
    return {d: (len(sets[d]), top(d)) for d in sets}


@pytest.mark.parametrize("percent", [80, 85])
def test_linked_sets_share_a_key(percent):
    draw = np.random.default_rng(6)
    for _ in range(3000):
        size = int(draw.integers(1, 200))
        whole = np.unique(draw.integers(0, 1 << 64, size, np.uint64))
        fresh = draw.integers(0, 1 << 64, 60, np.uint64)
        gone, new = int(draw.integers(0, size // 5 + 1)), int(draw.integers(0, size // 5 + 1))
        other = np.union1d(draw.permutation(whole)[gone:], fresh[:new])
        if 100 * len(np.intersect1d(whole, other)) >= percent * len(np.union1d(whole, other)):
            assert len(np.intersect1d(block_keys(whole, percent), block_keys(other, percent))), (size, gone, new)


def test_sets_with_common_phrases_share_no_key():
    draw = np.random.default_rng(3)
    common = draw.integers(0, 1 << 64, 20, np.uint64)
    sets = [np.union1d(common, draw.integers(0, 1 << 64, 500, np.uint64)) for _ in range(50)]
    keys = np.concatenate([np.unique(block_keys(s, 85)) for s in sets])
    assert len(np.unique(keys)) == len(keys)


def copies(draw, text, changes):
    words = text.split()
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"n{draw.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_groups_match_all_pairs(spark, size, percent):
    # Texts made up for the test: groups of copies with changes near the
    # threshold, a passage in many texts, and odd rows.
    draw = random.Random(size)
    make = lambda n: " ".join(f"w{draw.randrange(5000)}" for _ in range(n))
    passage, texts = make(60), []
    for length in (3, 9, 40, 150, 400):
        base = make(length)
        texts += [copies(draw, base, draw.randrange(0, 1 + length // 40)) for _ in range(25)]
    texts += [make(30) + " " + passage + " " + make(5) for _ in range(30)] + [None, "", " \n", "One two", "one TWO", "É x", "é x"]
    draw.shuffle(texts)
    rows = list(enumerate(texts))
    documents = spark.createDataFrame([(d, t, "k") for d, t in rows], "doc_id long, text string, node string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(documents, size, percent).collect()}
    expected = slow_groups(rows, size, percent)
    assert found == expected
    kept = keep_one_of_each(documents, size, percent)
    assert kept.columns == documents.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted({c for _, c in expected.values()})


def test_no_documents_and_no_links(spark):
    documents = spark.createDataFrame([(1, "a b c d e", 0), (2, "f g h i j", 0)], "doc_id long, text string, x int")
    assert {tuple(r) for r in similar_documents(documents).collect()} == {(1, 1, 1), (2, 1, 2)}
    assert similar_documents(documents.limit(0)).count() == 0
