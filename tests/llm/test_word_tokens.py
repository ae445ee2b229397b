import os

import pytest
from tokenizers import Tokenizer

from pricetide.llm.word_tokens import WordTokenizer


@pytest.mark.parametrize("name, blank_runs", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_words_that_return_stay_known(tokenizers_dir, name, blank_runs):
    path, learned = os.path.join(tokenizers_dir, name), []
    words, library = WordTokenizer(path, blank_runs, memory=40), Tokenizer.from_file(path)
    learn = words._learn
    words._learn = lambda new: (learned.extend(new), learn(new))
    # Made-up words: two are in every text, the others in one.
    for k in range(12):
        text = " ".join(["of", *(f"w{'abcdefghijkl'[k]}{'xyz'[j % 3] * (j + 1)}" for j in range(25)), "common", "common,"])
        assert words.encode([text]) == [b"".join(i.to_bytes(4, "little") for i in library.encode(text, add_special_tokens=False).ids)]
    assert learned.count("common") == learned.count("common,") == 1
    assert len(words.known) + len(words.older) < 5 * 40
