"""Exact Jaccard self-join of word-shingle sets, for groups of similar texts.

A set's sorted hashes are cut into blocks by position in the hash range. Two
sets that are similar enough differ in fewer elements than there are blocks to
compare, so they agree on a whole block among the fullest ones of both. Index lists
are kept by block content: a block that differs is skipped with all its elements.
Full blocks tell more than those of one shingle, which may be a common phrase.

All sets of a list are compared with one leading set. What two of them share
follows from what sets each apart from the leader, so the others' answers are
derived from the leader's, for blocks of sets at a time. Only links that join
groups are returned, not all pairs.

Equal sets are one node from the start. A null or blank text has an empty set and
links with nothing. Rows without doc_id are left out; rows that repeat a doc_id
are taken as one more copy. Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pricetide.llm.components import connected_components, groups_within
from pricetide.llm.corpus import keep, mix, read_table, texts_of, word_shingles

FILTER_BITS = 24
BLOCK = 500  # followers of one leader that are compared at once
WIDTH = 1.5  # ratio of the largest set sizes of neighbouring classes


def set_node(found: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(mix(found).sum(dtype=np.uint64) + np.uint64(len(found))).view(np.int64))


def block_keys(found: np.ndarray, percent: int) -> np.ndarray:
    """Keys of the blocks that a set has to share with any set it links to.

    Sizes a <= b link only if their difference is at most (a + b)(1 - t)/(1 + t).
    Blocks are laid out by the size class of the larger set, so a set has keys for
    its own class, and for the next if a set of that class can link to it. Of each
    it needs one more filled block than elements can differ. Any order will do that
    is the same for all sets: the best block that two sets share is among those of both.
    """
    size, out = len(found), []
    if not size:
        return np.empty(0, np.int64)
    level, top = 0, 4
    while top < size:
        level, top = level + 1, int(top * WIDTH)
    for level, top, below in ((level, top, 0), (level + 1, int(top * WIDTH), top)):
        if 100 * size < percent * below:
            break
        partner = min(top, 100 * size // percent)
        differ = (size + partner) * (100 - percent) // (100 + percent)
        blocks = 2 * top * (100 - percent) // (100 + percent) * 9 // 8 + 3
        place = (found >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(place.astype(np.int64), prepend=-1))
        sums, places, held = np.add.reduceat(mix(found), starts), place[starts], np.diff(starts, append=size)
        if len(starts) <= differ:  # too few are filled: empty ones count as well
            empty = np.setdiff1d(np.arange(blocks, dtype=np.uint64), places)
            sums, places = np.append(sums, np.zeros(len(empty), np.uint64)), np.append(places, empty)
        else:
            fullest = np.lexsort((sums, -held))[: differ + 1]
            sums, places = sums[fullest], places[fullest]
        out.append(mix(mix(sums + places) + np.uint64(level)).view(np.int64))
    return np.concatenate(out)


def index_sets(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, node, keys) per document; node is null for empty sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [word_shingles(t, words) for t in batch.column("text").to_pylist()]
            keys = [block_keys(s, percent) for s in sets]
            offsets = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_node(s) if len(s) else None for s in sets], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys) if keys else [], pa.int64()))], ["doc_id", "n_shingles", "node", "keys"])

    return texts_of(documents).where("doc_id is not null").mapInArrow(run, "doc_id long, n_shingles long, node long, keys array<long>")


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size over the hashes of a one-column table. It reaches the
    driver as at most 2 ** (FILTER_BITS - 6) numbers."""
    h = hashes.columns[0]
    marks = hashes.select(F.expr(f"shiftright({h} & {(1 << FILTER_BITS) - 1}, 6)").alias("word"), F.expr(f"shiftleft(1L, cast({h} & 63 as int))").alias("bit"))
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for row in marks.groupBy("word").agg(F.expr("bit_or(bit)").alias("bits")).collect():
        bitmap[row["word"]] = row["bits"]
    return bitmap


def bucket_pairs(index: DataFrame, member: str) -> DataFrame:
    """(a, b): every member of a bucket with the bucket's smallest one.

    `index` is a kept table of members and the keys of their buckets. Buckets of two are read off
    their smallest and largest member. Only members of larger ones are shuffled
    again; a bitmap of fixed size keeps most others out, and the join decides.
    """
    listed = index.select(member, F.explode("keys").alias("key"))
    crowded = listed.groupBy("key").agg(F.min(member).alias("a"), F.max(member).alias("b"), F.count("*").alias("n")).where("a < b")
    crowded = keep(crowded, "crowded-buckets")
    large = crowded.where("n > 2").select("key", "a")
    bitmap = hash_filter(large.select("key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("keys")
            owner = np.repeat(batch.column(member).to_numpy(), keys.value_lengths().to_numpy())
            keys = keys.flatten().to_numpy()
            hit = bitmap[(keys & ((1 << FILTER_BITS) - 1)) >> 6] >> (keys & 63) & 1 == 1
            yield pa.RecordBatch.from_arrays([pa.array(owner[hit]), pa.array(keys[hit])], ["b", "key"])

    found = index.where(F.size("keys") > 0).select(member, "keys").mapInArrow(run, "b long, key long")
    return crowded.where("n = 2").select("a", "b").union(found.join(large, "key").where("a <> b").select("a", "b")).distinct()


def wanted_sets(documents: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(node, elements) of the wanted nodes. A bitmap of fixed size keeps most
    other sets out of the shuffle; the join decides."""
    bitmap = hash_filter(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for text in batch.column("text").to_pylist():
                if len(elements := word_shingles(text, words)):
                    node = set_node(elements)
                    if int(bitmap[(node & ((1 << FILTER_BITS) - 1)) >> 6]) >> (node & 63) & 1:
                        found[node] = elements.tobytes()
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(found.values(), pa.binary())], ["node", "elements"])

    sets = texts_of(documents).mapInArrow(run, "node long, elements binary")
    return sets.join(wanted, "node", "left_semi").dropDuplicates(["node"])


PAIRS = pa.schema([("leader", pa.int64()), ("node", pa.int64()), ("leader_size", pa.int64()), ("size", pa.int64()), ("overlap", pa.int64()), ("differ", pa.binary())])


def compare_with_leaders(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Each pair's overlap, and the elements that only one of the two has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for leader, node, x, y in zip(*(batch.column(n).to_pylist() for n in ("leader", "node", "x", "y"))):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                differ = np.setxor1d(x, y, assume_unique=True)
                rows.append((leader, node, len(x), len(y), (len(x) + len(y) - len(differ)) // 2, differ.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(PAIRS)], schema=PAIRS)

    sided = pairs.join(sets.select("node", F.col("elements").alias("y")), "node").join(sets.select(F.col("node").alias("leader"), F.col("elements").alias("x")), "leader")
    return sided.select("leader", "node", "x", "y").mapInArrow(run, from_arrow_schema(PAIRS))


def common_counts(rows: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """How many elements every two of the rows have in common."""
    elements, place, often = np.unique(np.concatenate(rows), return_inverse=True, return_counts=True)
    column = np.where(often > 1, np.cumsum(often > 1) - 1, -1)[place]
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])[column >= 0]
    column, out = column[column >= 0], np.zeros((len(rows), len(rows)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [at, at + width]))
        held = np.zeros((len(rows), width), np.float32)
        held[owner[part], column[part] - at] = 1
        out += held @ held.T
    return out


def _link_followers(percent: int):
    """Links among the sets that met the same leader. What two of them share
    follows from what sets them apart from the leader."""

    def link(cell: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, rows in cell.groupby(["leader", "i", "j"], sort=False):
            rows = rows.sort_values("node")
            nodes, sizes, groups = (rows[c].to_numpy() for c in ("node", "size", "component"))
            if len(rows) < 2 or (groups == groups[0]).all():
                continue
            differ = [np.frombuffer(d, np.uint64) for d in rows["differ"]]
            apart = np.array([len(d) for d in differ])
            apart = apart[:, None] + apart - 2 * common_counts(differ)  # elements that only one of two sets has
            both = (sizes[:, None] + sizes - apart) / 2
            a, b = np.nonzero((100 * both >= percent * (both + apart)) & (groups[:, None] != groups))
            least = groups_within(a, b, len(rows))
            moved = np.flatnonzero(least != np.arange(len(rows)))
            out.append(pd.DataFrame({"a": nodes[moved], "b": nodes[least[moved]]}))
        return pd.concat(out) if out else pd.DataFrame({"a": [], "b": []}, dtype="int64")

    return link


def linked_nodes(documents: DataFrame, index: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, component) of all nodes that link to another."""
    pairs = keep(bucket_pairs(index, "node").toDF("leader", "node"), "index-pairs")
    sets = keep(wanted_sets(documents, pairs.select("node").union(pairs.select("leader")).distinct(), words), "sets")
    met = keep(compare_with_leaders(pairs, sets), "overlaps")
    links = met.where(f"100 * overlap >= {percent} * (leader_size + size - overlap)").select(F.col("leader").alias("a"), F.col("node").alias("b"))
    groups = keep(connected_components(links), "groups")
    # Two sets in one index list both met its leader. Where a leader's followers
    # are in several groups, blocks of them are compared with each other.
    followers = met.select("leader", "node", "size", "differ").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = followers.groupBy("leader").agg(F.count("*").alias("n"), F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    blocks = followers.join(sizes.select("leader", F.ceil(F.col("n") / BLOCK).alias("blocks")), "leader").withColumn("block", F.expr("pmod(xxhash64(node), blocks)"))
    met_blocks = blocks.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))).withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
    cells = 16 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cell = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("leader"), F.lit(cells))).otherwise(F.xxhash64("leader", "i", "j"))
    more = met_blocks.select(cell.alias("cell"), "leader", "i", "j", "node", "size", "component", "differ").groupBy("cell").applyInPandas(_link_followers(percent), "a long, b long")
    return connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) per document: documents link when their
    sets' intersection is at least `percent` percent of the union; component_id is
    the smallest doc_id that links reach."""
    index = keep(index_sets(documents, words, percent), "shingle-index")
    groups = linked_nodes(documents, index.where("node is not null"), words, percent)
    rows = index.select("doc_id", "n_shingles", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    # Null components are documents without words, which stay alone.
    first = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("first"))
    return rows.join(first, "component", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def keep_one_of_each(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The first document of every group of similar ones, with all its columns."""
    first = similar_documents(documents, words, percent).where("doc_id = component_id").select(F.col("doc_id").alias("first_id")).distinct()
    return documents.join(first, documents["doc_id"] == first["first_id"], "left_semi").dropDuplicates(["doc_id"])


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles."""
    return similar_documents(read_table(spark, tables_dir, "documents"), words=4, percent=85)
