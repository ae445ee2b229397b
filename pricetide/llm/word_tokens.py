"""Tokenizer-library encoding that meets each word once.

Both vocabularies split a text before every blank that follows a visible
character, so the ids of a text are those of its blank-led words in turn. The
library encodes every new word; words met before come from a bounded memory, which
forgets those that weren't met for long.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

BLANK_RUN = re.compile(r"\s ")
PUNCTUATION = ".,;:!?"
STRETCH = 1 << 19  # characters whose new words are learned together


class WordTokenizer:
    """encode() gives each text's ids as little-endian unsigned 32-bit bytes.

    blank_runs: whether the vocabulary has tokens for runs of white space;
    texts with such runs then go to the library whole. A null text is empty.
    Punctuation after a letter is a piece of its own in both vocabularies, so
    "word," is looked up as "word" and ",". New words go to the library in one
    text. Where a token shows by its spelling that a word starts or ends there,
    blanks part them; others are parted by the special token, around which the
    library encodes each side on its own, but takes longer.
    """

    def __init__(self, path: str, blank_runs: bool, memory: int = 250_000, special: str = "<|endoftext|>"):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.special, self.special_id = special, self.library.token_to_id(special)
        self.blank_runs, self.memory = blank_runs, memory
        # When `known` is full it becomes `older`, from which words that are met again return.
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.tails: dict[str, bytes] = {}
        # With tokens for white space a word's first token starts with a blank,
        # which is written as U+0120; without, its last one has a mark at its end.
        self.border = np.zeros(self.library.get_vocab_size(), bool)
        for token, k in self.library.get_vocab().items():
            self.border[k] = token.startswith("\u0120") if blank_runs else token.endswith("</w>")

    def _whole(self, text: str) -> bytes:
        ids = self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return np.array(ids, "<u4").tobytes()

    def _recall(self, word: str) -> bool:
        ids = self.older.get(word)
        if ids is not None:
            self.known[word] = ids
        return ids is not None

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words, by their stems where they end in punctuation."""
        known, stems, ended = self.known, {}, []
        for word in words:
            stem = word.rstrip(PUNCTUATION)
            if len(stem) == len(word) or not stem[-1:].lower()[-1:].isalpha():
                stem = word
            if not self.blank_runs and stem.isascii() and stem.isalpha():
                stem = stem.lower()  # as this vocabulary does itself
            if stem != word:
                ended.append((word, stem))
            if stem not in known and not self._recall(stem):
                stems[stem] = None
        self._learn_plain([w for w in stems if (self.special not in w if self.blank_runs else w.isalpha())])
        self._learn_apart([w for w in stems if w not in known])
        for word, stem in ended:
            tail = word[len(stem):]
            if tail not in self.tails:
                self.tails[tail] = self._whole(tail)
            known[word] = known[stem] + self.tails[tail]

    def _learn_plain(self, words: list[str]) -> None:
        """Words parted by blanks, if that shows where each one's ids are."""
        if not words:
            return
        ids = self._whole(" " + " ".join(words))
        borders = np.flatnonzero(self.border[np.frombuffer(ids, "<u4")])
        if len(borders) != len(words):
            return
        stops = (4 * (np.append(borders[1:], len(ids) // 4) if self.blank_runs else borders + 1)).tolist()
        self.known.update(zip(words, [ids[a:b] for a, b in zip([0, *stops], stops)]))

    def _learn_apart(self, words: list[str]) -> None:
        odd = [w for w in words if self.special in w]
        self.known.update((w, self._whole(" " + w)) for w in odd)
        words = [w for w in words if self.special not in w] if odd else words
        if not words:
            return
        ids = self._whole(" " + (self.special + " ").join(words) + self.special)
        ends = np.flatnonzero(np.frombuffer(ids, "<u4") == self.special_id).tolist()
        start = 0
        for word, end in zip(words, ends, strict=True):
            self.known[word] = ids[4 * start:4 * end]
            start = end + 1

    def encode(self, texts: list[str | None]) -> list[bytes]:
        out, waiting, size = [], [], 0
        for text in texts:
            waiting.append(text or "")
            size += len(waiting[-1])
            if size >= STRETCH:
                out += self._encode_stretch(waiting)
                waiting, size = [], 0
        return out + self._encode_stretch(waiting)

    def _encode_stretch(self, texts: list[str]) -> list[bytes]:
        """A few texts, whose new words are learned together."""
        if len(self.known) > self.memory:
            self.older, self.known = self.known, {}
        known, split, new = self.known, [], {}
        for text in texts:
            if self.blank_runs and BLANK_RUN.search(text):
                split.append((text, []))
                continue
            head, *rest = (text if self.blank_runs else text.replace("\n", " ")).split(" ")
            split.append((head, rest))
            new.update(dict.fromkeys([w for w in rest if w not in known]))
        self._learn([w for w in new if not self._recall(w)])
        return [(self._whole(head) if head else b"") + b"".join(map(known.__getitem__, rest)) for head, rest in split]


@lru_cache(maxsize=2)
def word_tokenizer(path: str, blank_runs: bool) -> WordTokenizer:
    """The worker process's tokenizer, kept between tasks."""
    return WordTokenizer(path, blank_runs)
