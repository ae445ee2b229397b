"""Document quality from rules that vote or abstain.

Each rule looks at a few counts of a text. Expectation-maximisation over how
often each combination of votes occurs estimates every rule's accuracy without
labels; a document's votes then give its probability of being good. There are
at most 3 ** len(RULES) combinations, whatever the size of the corpus.

Nulls and empty texts have no words, fail the base rule and are not kept.
Repeated rows are judged alike; other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricetide.llm.corpus import hash_words, keep, read_table, texts_of, window_hashes

SYMBOLS = "#*$%&|<>"
MARKS = b".,;:!?"
BLANKS = " \t\n\r\v\f"
GOOD, BAD, ABSTAIN = 0, 1, 2


@dataclass
class TextCounts:
    n_words: int = 0
    word_chars: int = 0
    n_symbols: int = 0
    n_dup_lines: int = 0
    n_repeat_words: int = 0
    n_lines: int = 0
    n_upper: int = 0
    n_plain: int = 0
    n_ends: int = 0

    @property
    def base_failed(self) -> bool:
        return self.n_words < 50 or 100 * self.n_repeat_words > 50 * self.n_words


def repeated_words(hashes: np.ndarray, size: int = 3) -> int:
    """Words inside windows of `size` words that occur more than once."""
    windows = window_hashes(hashes, size)
    if len(windows) < 2:
        return 0
    by = np.argsort(windows)
    same = windows[by[1:]] == windows[by[:-1]]
    inside = np.zeros(len(hashes), bool)
    for k in range(size):
        inside[by[1:][same] + k] = True
        inside[by[:-1][same] + k] = True
    return int(inside.sum())


def count_text(text: str | None) -> TextCounts:
    words = text.encode("utf-8", "surrogatepass").split() if text else []
    if not words:
        return TextCounts()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    upper = sum(map(str.isupper, map(str.strip, text.split(" "))))
    bare = [w.rstrip(MARKS) for w in words]
    plain = sum(len(w) - len(b) < 2 and (b.isalnum() or b.decode("utf-8", "replace").isalnum()) for w, b in zip(words, bare))
    return TextCounts(
        n_words=len(words), word_chars=len(text) - sum(map(text.count, BLANKS)), n_symbols=sum(map(text.count, SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)), n_repeat_words=repeated_words(hash_words(words)), n_lines=len(lines),
        n_upper=upper, n_plain=plain, n_ends=sum(map(text.count, ".?!")))


def between(value: float, good: float, bad: float) -> int:
    """A vote on a share of which less is better, with room for doubt."""
    return GOOD if value <= good else BAD if value >= bad else ABSTAIN


# What each rule votes on: shares of the words or lines, all low in good prose.
RULES = {
    "symbols": lambda c: between(c.n_symbols / c.n_words, 0.02, 0.1),
    "repeated_lines": lambda c: between(c.n_dup_lines / c.n_lines, 0.1, 0.5),
    "repeated_words": lambda c: between(c.n_repeat_words / c.n_words, 0.1, 0.3),
    "shouting": lambda c: between(c.n_upper / c.n_words, 0.1, 0.3),
    "odd_words": lambda c: between(1 - c.n_plain / c.n_words, 0.1, 0.3),
    "no_sentences": lambda c: ABSTAIN if c.n_words < 30 else between(c.n_words / (c.n_ends + 1), 40, 100),
}


def votes(counts: TextCounts) -> int:
    """All rules' votes as one number in base 3."""
    code = 0
    for rule in RULES.values():
        code = 3 * code + (rule(counts) if counts.n_words else ABSTAIN)
    return code


def count_votes(documents: DataFrame) -> dict[int, int]:
    """How many documents cast each combination of votes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[int] = Counter()
        for batch in batches:
            total.update(votes(count_text(t)) for t in batch.column(0).to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int64()), pa.array(total.values(), pa.int64())], ["votes", "n"])

    counted = texts_of(documents).select("text").mapInArrow(count, "votes long, n long").groupBy("votes").agg(F.sum("n").alias("n"))
    return {r["votes"]: r["n"] for r in counted.collect()}


def learn_quality(counted: dict[int, int], rounds: int = 100) -> np.ndarray:
    """Probability of being good for every combination of votes.

    For good and for bad documents each rule has its own chances of voting good,
    bad or not at all. They start from the belief that rules are mostly right,
    which also stays as a few documents' worth of evidence.
    """
    rules = len(RULES)
    every = np.arange(3**rules)
    cast = every[:, None] // 3 ** np.arange(rules - 1, -1, -1) % 3
    weight = np.zeros(len(every))
    weight[list(counted)] = list(counted.values())
    belief = np.array([[8.0, 1.0, 1.0], [3.0, 6.0, 1.0]])  # class by vote
    good = np.where((cast == BAD).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        log = np.zeros((2, len(every)))
        for c, share in enumerate((good, 1 - good)):
            own = weight * share
            log[c] = np.log(own.sum() + 1)
            for j in range(rules):
                chance = np.bincount(cast[:, j], own, 3) + belief[c]
                log[c] += np.log(chance / chance.sum())[cast[:, j]]
        good = 1 / (1 + np.exp(np.clip(log[1] - log[0], -500, 500)))
    return good


COUNTS = pa.schema([("doc_id", pa.int64()), *((n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
                    ("base_failed", pa.bool_()), ("votes", pa.int64())])


def judge(documents: DataFrame, least: float = 0.5) -> DataFrame:
    """Counts, votes, probability of being good, and verdict per document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [count_text(t) for t in batch.column("text").to_pylist()]
            columns = [batch.column("doc_id"), *([getattr(c, n) for c in found] for n in COUNTS.names[1:-1]), [votes(c) for c in found]]
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) if isinstance(x, list) else x for x, f in zip(columns, COUNTS)], schema=COUNTS)

    counted = keep(texts_of(documents).mapInArrow(run, from_arrow_schema(COUNTS)), "text-counts")
    good = learn_quality({r["votes"]: r["count"] for r in counted.groupBy("votes").count().collect()})
    # One row per combination of votes.
    quality = documents.sparkSession.createDataFrame(list(enumerate(good.tolist())), "votes long, quality double")
    return counted.join(F.broadcast(quality), "votes").select(
        *COUNTS.names, "quality", (~F.col("base_failed") & (F.col("quality") >= least)).alias("kept"))


def keep_good(documents: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that judge() keeps, with all their columns."""
    good = learn_quality(count_votes(documents))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [count_text(t) for t in batch.column("text").to_pylist()]
            yield batch.filter(pa.array([not c.base_failed and good[votes(c)] >= least for c in found], pa.bool_()))

    return documents.mapInArrow(run, documents.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judge(read_table(spark, tables_dir, "documents"))
