"""Hard negatives by exact integer products of packed vectors.

Numbers become whole numbers, and several candidates share one wide integer: their
numbers, made positive by a bias, lie in fields too wide to overflow. One product
with an anchor's numbers then gives the scores of all of them, exactly. Anchors
and candidates meet block by block, and each task returns only its best rows.

Rows with a null vec_id, label or vector, with an empty vector or with null or
non-finite numbers take no part, nor do those whose whole numbers have a length of
2 ** 31 or more, whose scores may not fit 64 bits. Vectors of different
sizes don't meet. Rows that repeat a vec_id are rows of their own. Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.llm.corpus import keep

SCALE = 256
BLOCK = 4096  # candidates, and anchors, that meet at once
EXACT = 53  # bits of a whole number that a double holds
WIDE = 16  # fields of an integer beyond that


def packed_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """The inner product of every anchor with every candidate, as 64-bit integers.

    Both are matrices of whole numbers. Doubles carry the packed integers while
    they stay exact; larger ones are Python's.
    """
    low, least = np.abs(anchors).max(), np.abs(candidates).max()
    a, b = anchors + low, candidates + least
    # No field's sum is larger than this.
    width = (int(a.sum(axis=1).max()) * int(b.max())).bit_length() or 1
    small = width <= EXACT
    fields = EXACT // width if small else WIDE
    if not small:
        a, b, low, least = (x.astype(np.int64).astype(object) for x in (a, b, low, least))
    rows = -(-len(b) // fields)
    packed = np.zeros((rows, b.shape[1]), b.dtype)
    for k in range(fields):
        part = b[k * rows:(k + 1) * rows]
        packed[:len(part)] += part * (1 << width * k)
    products = a @ packed.T
    products = products.astype(np.int64) if small else products
    fields = [products >> width * k & (1 << width) - 1 for k in range(fields)]
    biased = np.concatenate(fields, axis=1)[:, :len(b)]
    whole = (lambda x: x.astype(np.int64)) if small else (lambda x: x)
    scores = biased - whole(a.sum(axis=1) * least)[:, None] - whole(b.sum(axis=1) * low)[None] + whole(low * least * a.shape[1])
    return scores.astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, among: np.ndarray, count: int) -> np.ndarray:
    """Places of the `count` highest scores among some, ties by smaller id."""
    if len(among) > count:
        among = among[scores[among] >= np.partition(scores[among], -count)[-count]]
    return among[np.lexsort((ids[among], -scores[among]))[:count]]


def _vectors(table: pa.Table) -> np.ndarray:
    numbers = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.floor(numbers.astype(np.float64).reshape(len(table), -1) * SCALE)


def _meetings(anchors: pa.Table, candidates: pa.Table, same: bool):
    """Scores of the anchors of one label with all candidates of the same label, or of others."""
    a, b = _vectors(anchors), _vectors(candidates)
    kinds, others = anchors["kind"].to_numpy(), candidates["kind"].to_numpy()
    for kind in np.unique(kinds):
        mine, there = np.flatnonzero(kinds == kind), np.flatnonzero((others == kind) == same)
        if len(there):
            yield mine, there, packed_scores(a[mine], b[there])


def _table(names: str, rows: list[tuple]) -> pa.Table:
    columns = zip(*rows) if rows else [[] for _ in names.split()]
    return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names.split(), columns)})


def _positives(count: int):
    def find(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(candidates):
            own, rows, ids = anchors["row"].to_numpy(), candidates["row"].to_numpy(), candidates["vec_id"].to_numpy()
            for mine, there, scores in _meetings(anchors, candidates, same=True):
                for anchor, row in zip(own[mine].tolist(), scores):
                    best = _best(row, ids[there], np.flatnonzero(rows[there] != anchor), count)
                    found += [(anchor, i, s) for i, s in zip(ids[there[best]].tolist(), row[best].tolist())]
        return _table("row positive_id positive_score", found)

    return find


def _negatives(count: int, low: int, high: int):
    def find(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(candidates):
            own, ids = anchors["row"].to_numpy(), candidates["vec_id"].to_numpy()
            positives = anchors["positives"].to_pylist()
            for mine, there, scores in _meetings(anchors, candidates, same=False):
                for k, row in zip(mine.tolist(), scores):
                    for place, positive in enumerate(positives[k]):
                        least, most = -(-low * positive // 100), high * positive // 100
                        best = _best(row, ids[there], np.flatnonzero((row >= least) & (row <= most)), count)
                        found += [(own[k], place, i, s) for i, s in zip(ids[there[best]].tolist(), row[best].tolist())]
        return _table("row place negative_id negative_score", found)

    return find


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, kind, v): rows that take part; kind is a hash of the label."""
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.xxhash64("label").alias("kind"), "label", F.col("embedding").alias("v"))
    rows = rows.where("vec_id is not null and label is not null and size(v) > 0")
    length = F.expr(f"sqrt(aggregate(v, 0D, (s, x) -> s + pow(floor(double(x) * {SCALE}), 2)))")
    fine = F.expr(f"forall(v, x -> x is not null and not isnan(x) and abs(x) < {2 ** 31 // SCALE})")
    return rows.where(fine).where(length < 2 ** 31).drop("label")


def _blocks(rows: DataFrame, number: int, others: int, mine: str, other: str) -> DataFrame:
    """Every row once for each block of the other side. The numbers of both are
    integers: keys of unequal types would be dealt to different tasks."""
    dealt = rows.withColumn(mine, F.expr(f"int(pmod(xxhash64(row), {number}))"))
    return dealt.withColumns({other: F.explode(F.sequence(F.lit(0), F.lit(others - 1))), "numbers": F.size("v")})


def mine_negatives(embeddings: DataFrame, anchors: str = "vec_id % 50 = 0", positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    The anchors are the rows that `anchors`, a condition on vec_id, picks. An anchor's
    positives are the rows of its label with the highest scores; for each, the
    negatives are the best rows of other labels whose scores lie between `low` and `high`
    percent of the positive's. Ties go to the smaller vec_id.
    """
    rows = keep(whole_vectors(embeddings).withColumn("row", F.monotonically_increasing_id()), "whole-vectors")
    asked = rows.where(anchors).toDF(*rows.columns)
    count, queries = rows.count(), asked.count()
    number, groups = max(1, -(-count // BLOCK)), max(1, -(-queries // BLOCK))
    everywhere = _blocks(rows, number, groups, "block", "part").groupBy("numbers", "part", "block")

    def meet(queries: DataFrame, find, schema: str) -> DataFrame:
        return _blocks(queries, groups, number, "part", "block").groupBy("numbers", "part", "block").cogroup(everywhere).applyInArrow(find, schema)

    def best(found: DataFrame, keys: list[str], score: str, vec_id: str, most: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), vec_id)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    near = meet(asked, _positives(positives), "row long, positive_id long, positive_score long")
    near = keep(best(near, ["row"], "positive_score", "positive_id", positives).withColumn("place", (F.col("rank") - 1).cast("long")).drop("rank"), "positives")
    listed = near.groupBy("row").agg(F.expr("transform(array_sort(collect_list(struct(place, positive_score))), p -> p.positive_score)").alias("positives"))
    hard = meet(asked.join(listed, "row"), _negatives(negatives, low, high), "row long, place long, negative_id long, negative_score long")
    hard = best(hard, ["row", "place"], "negative_score", "negative_id", negatives)
    joined = hard.join(near, ["row", "place"]).join(asked.select("row", F.col("vec_id").alias("anchor_id")), "row")
    return joined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
