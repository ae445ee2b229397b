"""Near-duplicate vectors by iterative quantisation and Hamming tables.

Rotations learned from a sample turn each vector into balanced bits of which
similar vectors share most. Every table holds TABLE_BITS of them; vectors of one
label that agree in a whole table entry are compared with their original numbers.
Large entries are cut into blocks, and every pair of blocks is a task's matrix
product that returns counts and groups, not pairs.

Vectors of different lengths don't link; each length has rotations of its own.
Null vectors, zero vectors, ones with null or non-finite numbers and ones without
label link with nothing. Rows that repeat a vec_id count as further vectors of that id. Other
columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricetide.llm.components import connected_components, groups_within
from pricetide.llm.corpus import keep, read_table

SAMPLE = 10_000  # most vectors that the rotations are learned from, in equal shares for each length
TABLES, TABLE_BITS = 24, 16
BLOCK = 1_000  # vectors of one table entry that are compared at once


def learn_rotations(sample: np.ndarray, bits: int, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """The mean, and a projection to `bits` balanced signs. As many rotations as
    needed are learned, each from another random start.

    Vectors in crowds are thinned first, so that a crowd counts about once: bits
    balanced within a crowd would part its vectors."""
    draw = np.random.default_rng(64)
    near = np.concatenate([(part @ sample.T > 0.8).sum(axis=1) for part in np.array_split(sample, len(sample) // 1000 + 1)])
    thin = sample[draw.random(len(sample)) * near < 1]
    sample = thin if len(thin) else sample[:1]
    mean = sample.mean(axis=0) if len(sample) > 1 else np.zeros(sample.shape[1])
    axes = np.linalg.svd(sample - mean, full_matrices=len(sample) < sample.shape[1])[2].T
    placed, found = (sample - mean) @ axes, []
    while sum(r.shape[1] for r in found) < bits:
        rotation = np.linalg.qr(draw.normal(size=(axes.shape[1], axes.shape[1])))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(np.where(placed @ rotation >= 0, 1.0, -1.0).T @ placed)
            rotation = (u @ v).T
        found.append(axes @ rotation)
    return mean, np.hstack(found)[:, :bits]


def usable(embeddings: DataFrame) -> DataFrame:
    """(vec_id, label, unit): vectors that can be compared, at length 1."""
    numbers = F.col("embedding").cast("array<double>")
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "label", numbers.alias("v")).where("vec_id is not null and label is not null and v is not null")
    # Scaled by the largest number first, so that squares don't overflow.
    fine = vectors.where("forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(v, x -> x <> 0)")
    scaled = fine.withColumn("v", F.expr("transform(v, x -> x / array_max(transform(v, y -> abs(y))))"))
    return scaled.select("vec_id", "label", F.expr("transform(v, x -> x / sqrt(aggregate(v, 0D, (s, y) -> s + y * y)))").alias("unit"))


def table_entries(vectors: DataFrame, rotations: dict[int, tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Adds each vector's entry in every table, by the rotations for its length."""

    def run(batches):
        powers = 1 << np.arange(TABLE_BITS)
        for batch in batches:
            for length, part in batch.groupby(batch["unit"].map(len)):
                mean, projection = rotations[length]
                bits = (np.stack(part["unit"]) - mean) @ projection >= 0
                yield part.assign(entries=list((bits.reshape(len(part), TABLES, TABLE_BITS) @ powers).astype(np.int32)))

    kind = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInPandas(run, f"vec_id long, label {kind}, unit array<double>, row long, entries array<int>")


def _compare(cosine: float):
    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (_, i, j), rows in cell.sort_values("row").groupby(["bucket", "i", "j"], sort=False):
            units, entries = np.stack(rows["unit"]), np.stack(rows["entries"])
            block, table = rows["block"].to_numpy(), int(rows["table"].iloc[0])
            left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
            a, b = np.nonzero(units[left] @ units[right].T >= cosine)
            a, b = left[a], right[b]
            if i == j:
                a, b = a[a < b], b[a < b]
            # A pair counts in the first table where both have the same entry.
            first = (entries[a, :table] != entries[b, :table]).all(axis=1)
            a, b = a[first], b[first]
            if len(a):
                number = np.bincount(a, minlength=len(rows)) + np.bincount(b, minlength=len(rows))
                least = groups_within(a, b, len(rows))
                rows, some = rows["row"].to_numpy(), number > 0
                out.append(pd.DataFrame({"row": rows[some], "n": number[some], "least": rows[least[some]]}))
        return pd.concat(out) if out else pd.DataFrame({"row": [], "n": [], "least": []}, dtype="int64")

    return compare


def similar_vectors(embeddings: DataFrame, cosine: float = 0.93, sample: int = SAMPLE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) per vector."""
    every = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"))
    vectors = usable(embeddings).withColumn("row", F.monotonically_increasing_id())
    vectors = keep(vectors, "unit-vectors")
    alone = every.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    lengths = [r["length"] for r in vectors.select(F.size("unit").alias("length")).distinct().collect()]
    if not lengths:
        return alone
    order = Window.partitionBy(F.size("unit")).orderBy(F.xxhash64("vec_id"), "row")
    drawn = vectors.select("unit", F.row_number().over(order).alias("n")).where(F.col("n") <= max(1, sample // len(lengths))).select("unit").toPandas()["unit"]
    rotations = {n: learn_rotations(np.stack(part), TABLES * TABLE_BITS) for n, part in drawn.groupby(drawn.map(len))}
    coded = keep(table_entries(vectors, rotations), "vector-codes")
    listed = coded.select("row", "label", F.size("unit").alias("length"), F.posexplode("entries").alias("table", "entry"))
    listed = listed.select("row", "table", F.xxhash64("label", "length", "table", "entry").alias("bucket"))
    sizes = listed.groupBy("bucket").count().where("count > 1").select("bucket", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    met = listed.join(sizes, "bucket").withColumn("block", F.expr("pmod(xxhash64(row), blocks)"))
    paired = met.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))).withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
    # Small entries share a group, so that each has enough to do.
    cells = coded.sparkSession.conf.get("spark.sql.shuffle.partitions")
    cell = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("bucket"), F.lit(16 * int(cells)))).otherwise(F.xxhash64("bucket", "i", "j"))
    rows = paired.withColumn("cell", cell).join(coded.select("row", "unit", "entries"), "row")
    found = keep(rows.groupBy("cell").applyInPandas(_compare(cosine), "row long, n long, least long"), "vector-links")
    ids = vectors.select("row", "vec_id")
    number = found.groupBy("row").agg(F.sum("n").alias("n")).join(ids, "row").groupBy("vec_id").agg(F.max("n").alias("n_links"))
    links = found.join(ids, "row").select(F.col("vec_id").alias("a"), "least").join(ids.select(F.col("row").alias("least"), F.col("vec_id").alias("b")), "least").select("a", "b")
    groups = connected_components(links).select(F.col("node").alias("vec_id"), F.col("component").alias("component_id"))
    joined = every.join(number, "vec_id", "left").join(groups, "vec_id", "left")
    joined = joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return joined.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))
