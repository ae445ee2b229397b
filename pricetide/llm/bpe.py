"""Byte-level BPE that guesses first and merges only where the guess fails.

Longest matches propose the tokens of a word. They are right exactly if no
merge across any border between neighbours would have come first, which is
tested for all borders of a batch at once. Words that fail are merged exactly.

Nulls and empty texts have no tokens. Repeated rows stay rows of their own and
further columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from pricetide.llm.corpus import read_table, texts_of, tokenizer_file
from pricetide.llm.word_tokens import BLANK_RUN

# How the byte-level vocabulary parts a text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
NEVER = 1 << 40  # later than any merge
BREAK = "Ā"  # stands between words; no byte maps to it


def byte_letters() -> dict[str, int]:
    """The vocabulary file writes visible Latin-1 characters as themselves and
    each other byte, in order, as the next character from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class BytePairCodec:
    """encode() and decode() as the tokenizers library does for the same file,
    without truncation and padding."""

    def __init__(self, path: str, memory: int = 700_000):
        with open(path, encoding="utf-8") as file:
            saved = json.load(file)
        letters = byte_letters()
        spell = lambda token: bytes(letters[c] for c in token)
        vocabulary = {spell(t): i for t, i in saved["model"]["vocab"].items() if all(c in letters for c in t)}
        self.special = {t["content"]: t["id"] for t in saved["added_tokens"]}
        vocabulary = {t: i for t, i in vocabulary.items() if i not in self.special.values()}
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        size = max([*vocabulary.values(), *self.special.values()]) + 1
        self.spelling = [b""] * size
        for token, i in [*vocabulary.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.spelling[i] = token
        self.single = np.array([vocabulary[bytes([b])] for b in range(256)], np.int64)
        # Each merge: the pair, its rank and what it makes.
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in saved["model"]["merges"]]
        made = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in ((spell(a), spell(b)) for a, b in pairs)]
        self.made = np.array([new for _, _, new in made], np.int64)
        self.rank = np.full(size, -1, np.int64)
        self.left, self.right = np.arange(size), np.arange(size)
        twice = set()
        for rank, (a, b, new) in enumerate(made):
            if self.rank[new] >= 0:
                twice.add(new)
            self.rank[new], self.left[new], self.right[new] = rank, a, b
        keys = np.array([a << 32 | b for a, b, _ in made], np.int64)
        by = np.argsort(keys)
        self.pair_keys, self.pair_ranks = np.append(keys[by], np.iinfo(np.int64).max), np.append(by, NEVER)
        # A token may only be proposed if its own bytes merge into it.
        sound = np.ones(size, bool)
        sound[self.made] = self._fit(self.left[self.made], self.right[self.made], 2 * self.rank[self.made])
        for a, b, new in made:
            sound[new] &= sound[a] and sound[b] and new not in twice
        self.proposer = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            if sound[i]:
                self.proposer.add_word(token.decode("latin-1"), i)
        self.proposer.add_word(BREAK, -1)
        self.proposer.make_automaton()
        self.memory, self.known = memory, {}

    def _fit(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether no merge joins a's end with b's start sooner than `before`.

        Merges are undone, latest first. While a and b touch, a merge of the two
        with a lower rank than the step that used one of them up came first. Of
        equal ranks the left one goes first, hence the odd numbers for b.
        """
        a, b = a.copy(), b.copy()
        until = np.broadcast_to(np.asarray(before, np.int64), a.shape).copy()
        fit, rows = np.ones(len(a), bool), np.arange(len(a))
        while len(rows):
            x, y = a[rows], b[rows]
            keys = x << 32 | y
            found = np.searchsorted(self.pair_keys, keys)
            clash = (self.pair_keys[found] == keys) & (2 * self.pair_ranks[found] < until[rows])
            fit[rows[clash]] = False
            ra, rb = self.rank[x], self.rank[y]
            go = ~clash & ((ra >= 0) | (rb >= 0))
            rows, x, y, ra, rb = rows[go], x[go], y[go], ra[go], rb[go]
            first = ra > rb
            until[rows] = np.where(first, 2 * ra, 2 * rb + 1)
            a[rows] = np.where(first, self.right[x], x)
            b[rows] = np.where(first, y, self.left[y])
        return fit

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a << 32 | b
        found = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[found] == keys, self.pair_ranks[found], NEVER)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Exact merging of many words side by side: in each round every word
        does its merge of lowest rank, from left to right."""
        out = [b""] * len(words)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        ids = self.single[np.frombuffer(b"".join(words), np.uint8)]
        ranks = np.full(len(ids), NEVER)  # of the pair that starts here
        inside = np.flatnonzero(word[:-1] == word[1:])
        ranks[inside] = self._ranks(ids[inside], ids[inside + 1])
        while len(ids):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(ids))
            best = np.minimum.reduceat(ranks, starts)
            done = best == NEVER
            data = ids.astype("<u4").tobytes()
            for k, at, size in zip(word[starts[done]].tolist(), starts[done].tolist(), sizes[done].tolist()):
                out[k] = data[4 * at:4 * (at + size)]
            more = np.repeat(~done, sizes)
            ids, word, ranks, best = ids[more], word[more], ranks[more], np.repeat(best, sizes)[more]
            hits = np.flatnonzero(ranks == best)
            # Of a run of hits such as "aaaa" every other one is merged.
            runs = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
            place = np.arange(len(hits)) - np.repeat(runs, np.diff(runs, append=len(hits)))
            hits = hits[place % 2 == 0]
            ids[hits] = self.made[ranks[hits]]
            keep = np.ones(len(ids), bool)
            keep[hits + 1] = False
            moved = (np.cumsum(keep) - 1)[hits]
            ids, word, ranks = ids[keep], word[keep], ranks[keep]
            ranks[moved] = NEVER
            for at in (moved, moved[moved > 0] - 1):
                at = at[at + 1 < len(ids)]
                inner = word[at] == word[at + 1]
                ranks[at] = NEVER
                ranks[at[inner]] = self._ranks(ids[at[inner]], ids[at[inner] + 1])
        return out

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words that PIECES has parted, all verified together."""
        if not words:
            return []
        spelled = [w.encode() for w in words]
        joined = BREAK.join(w.decode("latin-1") for w in spelled) + BREAK
        ids = np.fromiter((i for _, i in self.proposer.iter_long(joined)), np.int64)
        ends = np.flatnonzero(ids < 0)
        touching = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
        pairs, which = np.unique(ids[touching] << 32 | ids[touching + 1], return_inverse=True)
        wrong = touching[~self._fit(pairs >> 32, pairs & 0xFFFFFFFF)[which]]
        failed = np.unique(np.searchsorted(ends, wrong)).tolist()
        data, stops = ids.astype("<u4").tobytes(), (4 * ends).tolist()
        out = [data[a:b] for a, b in zip([0, *(s + 4 for s in stops)], stops)]
        for k, merged in zip(failed, self.merge([spelled[k] for k in failed])):
            out[k] = merged
        return out

    def _learn(self, chunks: list[str]) -> dict[str, bytes]:
        """Ids of stretches of text that start and end where words do."""
        marked: list[list[str | int]] = []
        for chunk in chunks:
            sides = self.parts.split(chunk) if self.parts and "<" in chunk or self.parts and len(self.special) > 1 else [chunk]
            marked.append([x for side in sides for x in ([self.special[side]] if side in self.special else PIECES.findall(side))])
        words = list({w for row in marked for w in row if isinstance(w, str)})
        ids = dict(zip(words, self.encode_words(words)))
        return {c: b"".join(ids[w] if isinstance(w, str) else w.to_bytes(4, "little") for w in row) for c, row in zip(chunks, marked)}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if len(self.known) > self.memory:
            self.known.clear()
        known, split, new = self.known, [], {}
        for text in texts:
            # A blank after a visible character always starts a new word.
            head, *rest = [text or ""] if not text or BLANK_RUN.search(text) else text.split(" ")
            rest = [" " + w for w in rest]
            split.append((head, rest))
            new.update((w, None) for w in rest if w not in known)
        known.update(self._learn(list(new)))
        heads = self._learn(list({head for head, _ in split}))
        return [heads[head] + b"".join(map(known.__getitem__, rest)) for head, rest in split]

    def decode(self, ids: bytes) -> str:
        spelling = self.spelling
        return b"".join([spelling[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def codec(path: str) -> BytePairCodec:
    """The worker process's codec, kept between tasks."""
    return BytePairCodec(path)


def encode_texts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """(doc_id, ids, decoded): ids as little-endian unsigned 32-bit integers and
    the text that they decode to."""
    return _coded(documents, tokenizer, pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.string())]), lambda ids, text: (ids, text))


def _coded(documents: DataFrame, tokenizer: str, schema: pa.Schema, of) -> DataFrame:
    from pyspark.sql.pandas.types import from_arrow_schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer)
        for batch in batches:
            rows = [of(ids, own.decode(ids)) for ids in own.encode(batch.column("text").to_pylist())]
            columns = [batch.column("doc_id"), *(pa.array([r[k] for r in rows], field.type) for k, field in enumerate(list(schema)[1:]))]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    return texts_of(documents).mapInArrow(run, from_arrow_schema(schema))


def document_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens and digests of ids and decoded text per document."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])
    digest = lambda ids, text: (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
    return _coded(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), schema, digest)
