"""Fuzzy removal of repeated lines across a corpus.

Lines are compared by their sets of character shingles. MinHash signatures in
bands bring likely pairs together, whole signatures sort out most unlike ones
before any text is moved, the exact Jaccard similarity decides, and of every group of connected lines the first one (by doc_id and line number) stays.

Case and white space don't count. Lines of fewer than SHINGLE characters have no
shingles and only go as exact repeats; blank lines part paragraphs and always
stay. Null texts stay null, documents that lose
all lines stay with an empty text. Documents with the same id are told apart by
nothing but their id: a line that goes, goes from all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pricetide.llm.components import connected_components, groups_within
from pricetide.llm.corpus import keep, mix, read_table, texts_of
from pricetide.llm.set_join import FILTER_BITS, bucket_pairs, common_counts, hash_filter

SHINGLE = 5  # characters
BANDS, ROWS = 8, 4  # a pair of similarity 0.8 meets in some band in 98.5 % of cases
SIMILARITY = 0.8
NEAR = 17  # of the signature's BANDS * ROWS values that pairs have in common; one in 7,000 of similarity 0.8 has fewer
STRETCH = 1 << 16  # characters hashed at once
BLOCK = 500  # lines that are compared at once


def plain(line: str) -> str:
    return " ".join(line.lower().split())


def line_hash(line: str) -> int:
    return xxhash.xxh64_intdigest(line.encode("utf-8", "surrogatepass")) - (1 << 63)


def shingle_hashes(text: str) -> np.ndarray:
    """One 32-bit hash for each stretch of five characters."""
    h = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint32)
    for step in (1, 2, 1):
        h = (h[:-step] * np.uint32(0x9E3779B1)) ^ (h[step:] * np.uint32(0x85EBCA77) + np.uint32(step))
        h ^= h >> np.uint32(15)
    return h * np.uint32(0xC2B2AE3D)


def band_keys(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A row of BANDS keys for each line of at least SHINGLE characters, and its
    signature, of which each value is cut to a byte."""
    draw = np.random.default_rng(8)
    flips = draw.integers(0, 1 << 32, BANDS * ROWS, np.uint32)
    factors = draw.integers(0, 1 << 31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
    out, signs, at = np.empty((len(lines), BANDS), np.int64), np.empty((len(lines), BANDS * ROWS), np.uint8), 0
    while at < len(lines):
        end, size = at, 0
        while end < len(lines) and (end == at or size + len(lines[end]) <= STRETCH):
            size += len(lines[end])
            end += 1
        sizes = np.array([len(x) for x in lines[at:end]])
        hashes = shingle_hashes("".join(lines[at:end]))
        starts = np.cumsum(sizes) - sizes
        inside = np.ones(len(hashes) + SHINGLE, bool)  # but for shingles that span lines
        for k in range(1, SHINGLE):
            inside[starts[1:] - k] = False
        hashes = hashes[inside[: len(hashes)]]
        counts = sizes - SHINGLE + 1
        starts = np.cumsum(counts) - counts
        least = [np.minimum.reduceat((hashes ^ f) * a, starts).astype(np.uint64) for f, a in zip(flips, factors)]
        for band in range(BANDS):
            key = np.full(end - at, band, np.uint64)
            for row in least[band * ROWS:(band + 1) * ROWS]:
                key = mix(key + row)
            out[at:end, band] = key.view(np.int64)
        signs[at:end] = np.array(least).T
        at = end
    return out, signs


def sign_lines(documents: DataFrame) -> DataFrame:
    """(line, doc_id, line_no, keys, sign) for every line that isn't blank; lines
    without shingles have no keys and no signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, numbers, lines = [], [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                for k, line in enumerate((text or "").split("\n")):
                    if line := plain(line):
                        ids.append(doc_id)
                        numbers.append(k)
                        lines.append(line)
            signed = np.array([len(x) >= SHINGLE for x in lines], bool)
            ends = np.concatenate([[0], np.cumsum(signed * BANDS)]).astype(np.int32)
            keys, signs = band_keys([x for x in lines if len(x) >= SHINGLE])
            signs = iter(signs)
            yield pa.RecordBatch.from_arrays(
                [pa.array([line_hash(x) for x in lines], pa.int64()), pa.array(ids, pa.int64()), pa.array(numbers, pa.int32()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1))), pa.array([next(signs).tobytes() if s else None for s in signed], pa.binary())],
                ["line", "doc_id", "line_no", "keys", "sign"])

    return texts_of(documents).where("doc_id is not null").mapInArrow(run, "line long, doc_id long, line_no int, keys array<long>, sign binary")


def line_texts(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """(line, text) of the wanted lines.

    A bitmap of fixed size keeps most other lines out of the shuffle; the join
    decides.
    """
    bitmap = hash_filter(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for text in batch.column("text").to_pylist():
                for line in (text or "").split("\n"):
                    if len(line := plain(line)) >= SHINGLE:
                        h = line_hash(line)
                        if int(bitmap[(h & ((1 << FILTER_BITS) - 1)) >> 6]) >> (h & 63) & 1:
                            found[h] = line
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(found.values(), pa.string())], ["line", "text"])

    lines = texts_of(documents).mapInArrow(run, "line long, text string")
    return lines.join(wanted, "line", "left_semi").groupBy("line").agg(F.first("text").alias("text"))


def as_rows(signs: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(signs), np.uint8).reshape(-1, BANDS * ROWS)


def signed_pairs(pairs: DataFrame, signs: DataFrame) -> DataFrame:
    """(a, b, sign, near): pairs with b's signature, and whether a's is near it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = (as_rows(batch.column("sign").to_pylist()) == as_rows(batch.column("sign_a").to_pylist())).sum(axis=1) >= NEAR
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), batch.column("sign"), pa.array(near)], ["a", "b", "sign", "near"])

    sided = pairs.join(signs.withColumnRenamed("line", "b"), "b").join(signs.select(F.col("line").alias("a"), F.col("sign").alias("sign_a")), "a")
    return sided.select("a", "b", "sign", "sign_a").mapInArrow(run, "a long, b long, sign binary, near boolean")


def _with_partners(cell: pd.DataFrame) -> pd.DataFrame:
    """The lines whose signature is near another one's of the same two blocks."""
    cell = cell.sort_values(["a", "i", "j", "line"], ignore_index=True)
    group, signs = cell.groupby(["a", "i", "j"]).ngroup().to_numpy(), as_rows(cell["sign"].tolist())
    found, rows, step = np.zeros(len(cell), bool), np.arange(len(cell)), 1
    while len(rows := rows[rows + step < len(cell)]) and len(rows := rows[group[rows] == group[rows + step]]):
        near = rows[(signs[rows] == signs[rows + step]).sum(axis=1) >= NEAR]
        found[near] = found[near + step] = True
        step += 1
    return cell.loc[found, ["cell", "a", "i", "j", "line"]]


def similar(pairs: DataFrame) -> DataFrame:
    """Which pairs (a, b, text_a, text_b) have the exact similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for x, y in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist()):
                x, y = ({t[k:k + SHINGLE] for k in range(len(t) - SHINGLE + 1)} for t in (x, y))
                alike.append(len(x & y) >= SIMILARITY * len(x | y))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(alike, pa.bool_())], ["a", "b", "alike"])

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long, alike boolean")


def _link_followers(cell: pd.DataFrame) -> pd.DataFrame:
    """Links among lines that met the same leading line, a block at a time."""
    out = []
    for _, rows in cell.groupby(["a", "i", "j"], sort=False):
        rows, known = rows.sort_values("line"), {}
        sets = [np.array(list({known.setdefault(t[k:k + SHINGLE], len(known)) for k in range(len(t) - SHINGLE + 1)})) for t in rows["text"]]
        sizes, both = np.array([len(x) for x in sets]), common_counts(sets)
        a, b = np.nonzero(np.triu(both >= SIMILARITY * (sizes[:, None] + sizes - both), 1))
        least, lines = groups_within(a, b, len(rows)), rows["line"].to_numpy()
        moved = np.flatnonzero(least != np.arange(len(rows)))
        out.append(pd.DataFrame({"a": lines[moved], "b": lines[least[moved]]}))
    return pd.concat(out) if out else pd.DataFrame({"a": [], "b": []}, dtype="int64")


def line_links(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """(a, b): links that connect all similar lines that share a band's bucket.

    Every line is compared with the smallest of its bucket. Blocks of the lines that
    met this one are compared with each other, unless all are like it. Texts are
    read for lines with a near signature only.
    """
    signs = lines.where("sign is not null").groupBy("line").agg(F.first("sign").alias("sign"))
    met = keep(signed_pairs(keep(bucket_pairs(lines, "line"), "bucket-pairs"), signs), "signed-pairs")
    sizes = met.groupBy("a").agg(F.count("*").alias("n")).where("n > 1").select("a", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    blocks = met.select("a", F.col("b").alias("line"), "sign").join(sizes, "a").withColumn("block", F.expr("pmod(xxhash64(line), blocks)"))
    blocks = blocks.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))).withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
    cells = 16 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cell = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("a"), F.lit(cells))).otherwise(F.xxhash64("a", "i", "j"))
    followers = blocks.select(cell.alias("cell"), "a", "i", "j", "line", "sign").groupBy("cell").applyInPandas(_with_partners, "cell long, a long, i long, j long, line long")
    followers, near = keep(followers, "near-followers"), met.where("near").select("a", "b")
    texts = keep(line_texts(documents, near.select(F.col("a").alias("line")).union(near.select("b")).union(followers.select("line")).distinct()), "line-texts")
    sided = near.join(texts.select(F.col("line").alias("b"), F.col("text").alias("text_b")), "b").join(texts.select(F.col("line").alias("a"), F.col("text").alias("text_a")), "a")
    links = keep(similar(sided), "line-pairs").where("alike").select("a", "b")
    unsettled = followers.join(links.withColumnRenamed("b", "line"), ["a", "line"], "left_anti").select("a").distinct()
    more = followers.join(unsettled, "a", "left_semi").join(texts, "line").groupBy("cell").applyInPandas(_link_followers, "a long, b long")
    return links.union(more)


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, line_no) of every line that an earlier one makes superfluous."""
    lines = keep(sign_lines(documents), "lines")
    groups = connected_components(line_links(documents, lines))
    lines = lines.select("line", "doc_id", "line_no")
    lines = lines.join(groups.withColumnRenamed("node", "line"), "line", "left").withColumn("line", F.coalesce("component", "line"))
    place = F.struct("doc_id", "line_no")
    first = lines.groupBy("line").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last").select("line", "first")
    return lines.join(first, "line").where(place != F.col("first")).select("doc_id", "line_no").distinct()


@F.pandas_udf(StringType())
def without_lines(texts: pd.Series, numbers: pd.Series) -> pd.Series:
    """Texts without the lines of these numbers; null where there are none."""
    out = []
    for text, gone in zip(texts, numbers):
        gone = None if gone is None else set(gone)
        out.append(None if gone is None else "\n".join([line for k, line in enumerate(text.split("\n")) if k not in gone]))
    return pd.Series(out, dtype=object)


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without their superfluous lines, with all their columns."""
    return _without(documents, repeated_lines(documents), "dropped").select(*documents.columns)


def _without(documents: DataFrame, repeated: DataFrame, dropped: str) -> DataFrame:
    """Removes the lines and adds a column of their numbers, whose name gets
    underscores while `documents` has such a column."""
    while dropped in documents.columns:
        dropped += "_"
    gone = repeated.groupBy("doc_id").agg(F.collect_list("line_no").alias(dropped)).withColumnRenamed("doc_id", f"{dropped}_from")
    joined = documents.join(gone, documents["doc_id"] == gone[f"{dropped}_from"], "left").select(documents["*"], gone[dropped])
    text = F.when(F.col(dropped).isNotNull(), F.col("text"))
    return joined.withColumn("text", F.when(F.col(dropped).isNull(), F.col("text")).otherwise(without_lines(text, F.col(dropped))))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without repeated lines, and how many went."""
    documents = texts_of(read_table(spark, tables_dir, "documents"))
    cleaned = _without(documents, repeated_lines(documents), "dropped_lines")
    return cleaned.select("doc_id", F.coalesce(F.size("dropped_lines"), F.lit(0)).alias("n_dropped"), "text")
