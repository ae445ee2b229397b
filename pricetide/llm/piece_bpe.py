"""SentencePiece BPE by a table of each prefix's last token.

In a merged text the token that ends a prefix depends on that prefix alone. An
automaton proposes the tokens that end at each character; the right one is the
only one that fits the last token of what lies before it, that is, no merge
across their border would have come first. The table is filled from left to right and
read backwards.

Nulls and empty texts have no tokens but begin and end. Repeated rows stay rows
of their own and further columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pricetide.llm.corpus import read_table, texts_of, tokenizer_file

SPACE = "▁"
WORD = re.compile(f"{SPACE}({SPACE}*[^{SPACE}]*)")
NEVER = 1 << 40  # later than any merge
BREAK = "\n"  # stands between words; no piece holds it


def number(i: int) -> bytes:
    return i.to_bytes(4, "little")


class PieceCodec:
    """encode() and decode() as the sentencepiece library does for a BPE model
    with byte fallback that takes texts as they are, with a space before them.

    Raises ValueError for models of another kind.
    """

    def __init__(self, path: str, memory: int = 16_000_000):
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_file=path)
        ids = range(library.get_piece_size())
        pieces = [library.id_to_piece(i) for i in ids]
        own = [i for i in ids if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        bytes_from = next((i for i in ids if library.is_byte(i)), None)
        taken = library.normalize("ﬁＡ  b ") == f"{SPACE}ﬁＡ{SPACE * 2}b{SPACE}"
        if bytes_from is None or not taken or any(library.is_unused(i) or BREAK in pieces[i] or SPACE in pieces[i].lstrip(SPACE) for i in own):
            raise ValueError(f"{path}: not a BPE model with byte fallback, spaces first and no changes to texts")
        self.begin, self.end, self.bytes_from = library.bos_id(), library.eos_id(), bytes_from
        self.spelling = [b""] * len(ids)
        for i in own:
            self.spelling[i] = pieces[i].replace(SPACE, " ").encode()
        for b in range(256):
            self.spelling[bytes_from + b] = bytes([b])
        # Runs of spaces have one score, below all others: they merge last and from the left.
        self.runs = {len(pieces[i]): number(i) for i in own if not pieces[i].strip(SPACE)}
        self.space = next(i for i in own if pieces[i] == SPACE)
        self._learn_merges({pieces[i]: i for i in own if pieces[i].strip(SPACE) or i == self.space}, library.get_score)
        scores = {library.get_score(i) for i in own if not pieces[i].strip(SPACE) and i != self.space}
        if len(scores) > 1 or scores and max(scores) >= min(library.get_score(i) for i in own if pieces[i].strip(SPACE)):
            raise ValueError(f"{path}: runs of spaces merge before other pieces")
        self.memory = self.room = memory
        self.known: dict[str, bytes] = {}

    def _learn_merges(self, vocabulary: dict[str, int], score) -> None:
        """The merge that makes each piece, and the rank of every pair that merges."""
        long = [p for p in vocabulary if len(p) > 1]
        rank = {vocabulary[p]: k for k, p in enumerate(sorted(long, key=lambda p: -score(vocabulary[p])))}
        if len({score(vocabulary[p]) for p in long}) < len(long) or any(c not in vocabulary for p in long for c in p):
            raise ValueError("pieces of equal score, or of characters that aren't pieces")
        self.pairs, splits = {}, {}
        for piece in long:
            new = vocabulary[piece]
            for k in range(1, len(piece)):
                a, b = vocabulary.get(piece[:k]), vocabulary.get(piece[k:])
                if a is not None and b is not None:
                    self.pairs[a << 32 | b] = 2 * rank[new]
                    splits.setdefault(new, []).append((a, b))
        # rank, left and right part; a character is never merged.
        self.made = {vocabulary[p]: (-1, 0, 0) for p in vocabulary if len(p) == 1}
        for new in sorted(splits, key=rank.get):
            for a, b in splits[new]:
                if a in self.made and b in self.made and self._fits(a, b, 2 * rank[new]):
                    self.made[new] = (rank[new], a, b)
                    break
        self.fitting: dict[int, bool] = {}
        self.proposer = ahocorasick.Automaton()
        for piece, i in vocabulary.items():
            if i in self.made:  # other pieces never come out of merging
                self.proposer.add_word(piece, (i, len(piece), number(i)))
        self.proposer.make_automaton()

    def _fits(self, a: int, b: int, until: int = NEVER) -> bool:
        """Whether no merge joins a's end with b's start before `until`.

        Merges are undone, latest first. Of equal ranks the left one goes first,
        hence the odd numbers for b.
        """
        pairs, made = self.pairs, self.made
        while pairs.get(a << 32 | b, NEVER) >= until:
            (x, _, right), (y, left, _) = made[a], made[b]
            if x > y:
                until, a = 2 * x, right
            elif y >= 0:
                until, b = 2 * y + 1, left
            else:
                return True
        return False

    def _merge(self, words: list[str]) -> list[bytes]:
        """Ids of many words that start with a space and hold no other."""
        text = BREAK.join(words) + BREAK
        last: list[tuple[int, int, bytes] | None] = [None] * (len(text) + 1)
        fitting = self.fitting
        if len(fitting) > 4_000_000:
            fitting.clear()
        done = -1
        for end, token in self.proposer.iter(text):
            if end != done:
                before = last[end + 1 - token[1]]
                if before is not None:
                    pair = before[0] << 32 | token[0]
                    fits = fitting.get(pair)
                    if fits is None:
                        fits = fitting[pair] = self._fits(before[0], token[0])
                    if not fits:
                        continue
                last[end + 1], done = token, end
        out = []
        for word, stop in zip(words, accumulate(len(w) + 1 for w in words)):
            start, at, ids = stop - 1 - len(word), stop - 1, []
            while at > start:
                if last[at]:
                    ids.append(last[at][2])
                    at -= last[at][1]
                else:  # a character without a piece
                    ids.extend(number(self.bytes_from + b) for b in reversed(text[at - 1].encode()))
                    at -= 1
            out.append(b"".join(ids[::-1]))
        return out

    def _spaces(self, count: int) -> bytes:
        sizes: list[int] = []
        for _ in range(count):
            sizes.append(1)
            while len(sizes) > 1 and sizes[-2] + sizes[-1] in self.runs:
                sizes[-2:] = [sizes[-2] + sizes[-1]]
        return b"".join(map(self.runs.__getitem__, sizes))

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words, each led by one space more than it is written with."""
        bare = [w.lstrip(SPACE) for w in words]
        found = dict.fromkeys(bare)
        found.pop("", None)
        found = dict(zip(found, self._merge([SPACE + w for w in found])))
        found[""], alone = number(self.space), number(self.space)
        out = {}
        for word, rest in zip(words, bare):
            ids, more = found[rest], len(word) - len(rest)
            if more and ids.startswith(alone):  # the space merged with nothing, so it joins the run
                ids, more = ids[4:], more + 1
            out[word] = self._spaces(more) + ids if more else ids
        return out

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers, begin and end included."""
        split = []
        for text in texts:
            text = (text or "").replace(" ", SPACE)
            split.append([] if not text else WORD.findall(SPACE + text) if SPACE * 2 in text or text[0] == SPACE or text[-1] == SPACE else text.split(SPACE))
        known = self.known
        new = list({w for words in split for w in words if w not in known})
        self.room -= sum(map(len, new)) + 10 * len(new)
        if self.room < 0:
            known.clear()
            self.room = self.memory
            new = list({w for words in split for w in words})
        known.update(self._learn(new))
        return [number(self.begin) + b"".join(map(known.__getitem__, words)) + number(self.end) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of ids that encode() gave."""
        spelling = self.spelling
        text = b"".join([spelling[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")
        return text.removeprefix(" ")


@lru_cache(maxsize=1)
def codec(path: str) -> PieceCodec:
    """The worker process's codec, kept between tasks."""
    return PieceCodec(path)


def encode_texts(documents: DataFrame, model: str) -> DataFrame:
    """(doc_id, ids): ids as little-endian unsigned 32-bit integers, begin and end included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = codec(model).encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return texts_of(documents).mapInArrow(run, "doc_id long, ids binary")


def decode_texts(encoded: DataFrame, model: str) -> DataFrame:
    """(doc_id, text) of what encode_texts() returned."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [codec(model).decode(ids) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def document_piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens and digests of ids and decoded text per document."""
    own = tokenizer_file("piece_bpe_32k.model")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = codec(own).encode(batch.column("text").to_pylist())
            columns = [
                batch.column("doc_id"),
                pa.array([len(i) // 4 for i in ids], pa.int64()),
                pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string()),
                pa.array([hashlib.sha256(codec(own).decode(i).encode()).hexdigest() for i in ids], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    documents = texts_of(read_table(spark, tables_dir, "documents"))
    return documents.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
