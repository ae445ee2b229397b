"""Toxicity scores from character n-grams.

A text's features are the hashed character n-grams that it contains. They are
scaled by naive Bayes log-count ratios (how much likelier an n-gram is in toxic
than in clean texts), and a logistic model is fitted on the scaled features. Only the
`features` n-grams whose shares in toxic and clean texts differ most get a weight.

Training takes at most `sample` labelled documents, drawn by a hash of their
id; every document is scored, over its whole text. Null and empty texts get the
score of a text without known n-grams. Labels that are null or other than 0 and
1 are not used, of repeated labels the highest counts. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm.corpus import keep, read_table, texts_of

SIZES = (4, 5, 6)  # characters in an n-gram
BITS = 20  # of a feature's number
SAMPLE = 20_000  # most labelled documents to learn from
FEATURES = 4_096  # n-grams that the model weighs


def ngrams(text: str | None) -> np.ndarray:
    """Numbers of all n-grams of a text, with repeats. Case is ignored, and white
    space and the text's ends count as blanks."""
    chars = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
    chars = np.where(chars < 32, 32, chars).astype(np.uint32)
    found = []
    for size in SIZES:
        count = max(0, len(chars) - size + 1)
        h = np.full(count, size, np.uint32)
        for k in range(size):
            h = (h + chars[k:k + count]) * np.uint32(0x9E3779B1)
            h ^= h >> np.uint32(15)
        found.append(h >> np.uint32(32 - BITS))
    return np.concatenate(found)


@dataclass
class ToxicityModel:
    weights: np.ndarray  # for each n-gram number, 0 for those not weighed
    bias: float

    def score(self, text: str | None) -> float:
        found = ngrams(text)
        found = np.unique(found[self.weights[found] != 0])
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[found].sum(), -500, 500))))


def is_held_out() -> F.Column:
    """Documents whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def count_classes(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """In how many clean and toxic texts each n-gram occurs, and the number of
    texts of both kinds. A task sends one row per filled slice of the counts."""
    slices, width = 64, (1 << BITS) // 64

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                total[toxic, np.unique(ngrams(text))] += 1
        rows = [(k, total[:, k * width:(k + 1) * width].tobytes()) for k in range(slices)]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())], ["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[k] = total.get(k, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array([c.tobytes() for c in total.values()], pa.binary())], ["slice", "counts"])

    schema = "slice int, counts binary"
    found = np.zeros((slices, 2, width), np.int64)
    for row in texts.select("text", "toxic").mapInArrow(count, schema).repartition("slice").mapInArrow(add, schema).collect():
        found[row["slice"]] = np.frombuffer(row["counts"], np.int64).reshape(2, width)
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    return found.transpose(1, 0, 2).reshape(2, -1), np.array([sizes.get(0, 0), sizes.get(1, 0)])


def fit_logistic(rows: list[np.ndarray], toxic: np.ndarray, scale: np.ndarray, penalty: float = 0.01, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Weights of the scaled features and the bias, by full-batch Adam."""
    column = np.concatenate(rows)
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    value = scale[column]
    w = np.zeros(len(scale) + 1)  # the last one is the bias
    first, second = np.zeros_like(w), np.zeros_like(w)
    w[-1] = np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 1))
    for t in range(1, rounds + 1):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, value * w[column], len(rows)) + w[-1], -30, 30)))
        wrong = (p - toxic) / len(toxic)
        slope = np.append(np.bincount(column, value * wrong[row], len(scale)) + penalty * w[:-1] / len(scale), wrong.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        w -= 0.05 * first / (1 - 0.9**t) / (np.sqrt(second / (1 - 0.99**t)) + 1e-8)
    return w[:-1], float(w[-1])


def learn_toxicity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE, features: int = FEATURES) -> ToxicityModel:
    """Fit on a sample of the labelled documents that aren't held out."""
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    labels = labels.where(~is_held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    # At most `sample` pairs of numbers are broadcast.
    texts = keep(texts_of(documents).join(F.broadcast(labels), "doc_id").select("text", "toxic"), "labelled-texts")
    counts, sizes = count_classes(texts)
    weights = np.zeros(1 << BITS, np.float32)
    if not sizes.all():  # nothing to tell apart
        return ToxicityModel(weights, float(np.log((sizes[1] + 0.5) / (sizes[0] + 1.5))))
    share = (counts + 1) / (sizes[:, None] + 2)
    ratio = np.log(share[1] / share[0])
    surprise = (share[1] - share[0]) ** 2 / (share.mean(axis=0) * (1 - share.mean(axis=0)))
    chosen = np.sort(np.argsort(-surprise, kind="stable")[:features])
    number = np.full(1 << BITS, -1)
    number[chosen] = np.arange(len(chosen))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [number[np.unique(ngrams(t))] for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([r[r >= 0].astype("<u2").tobytes() for r in rows], pa.binary()), batch.column("toxic")], ["found", "toxic"])

    # At most `sample` short lists of feature numbers reach the driver.
    rows = texts.mapInArrow(select, "found binary, toxic int").collect()
    w, bias = fit_logistic([np.frombuffer(r["found"], "<u2").astype(np.int64) for r in rows], np.array([r["toxic"] for r in rows]), ratio[chosen])
    weights[chosen] = w * ratio[chosen]
    return ToxicityModel(weights, bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score): the likelihood of being toxic, from 0 to 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return texts_of(documents).mapInArrow(run, "doc_id long, score double")


def keep_clean(documents: DataFrame, model: ToxicityModel, below: float = 0.5) -> DataFrame:
    """The documents that score below the threshold, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score(t) < below for t in batch.column("text").to_pylist()], pa.bool_()))

    return documents.mapInArrow(run, documents.schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's score, and whether its label was held out."""
    documents = read_table(spark, tables_dir, "documents")
    scored = score_toxicity(documents, learn_toxicity(documents, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
